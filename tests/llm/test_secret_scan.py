"""Tests for secret detection, classification and redaction. All credentials here are fake."""

import random
import re
from hashlib import sha256

import pytest

from marketframe.llm import jobs
from marketframe.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    table,
    collect_sorted,
)

FAKE_ACCESS_KEY = "AKIA" + "Q7" * 8
FAKE_HEX_SECRET = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def reference_report(text):
    spans = sorted(
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, pattern, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match.groups()[-1]) >= min_length
    )
    counts = [
        sum(span[1] == rule_idx for span in spans) for rule_idx in range(len(RULES))
    ]
    return *counts, sha256(",".join(span[2] for span in spans).encode()).hexdigest()


def test_secret_report_matches_reference(spark, tmp_path):
    fragments = [
        "token",
        "ApiKey",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "😀",
        "abcde",
        FAKE_ACCESS_KEY,
        "AKIA1",
        FAKE_HEX_SECRET,
    ]
    texts = [
        f'é token = "{FAKE_HEX_SECRET}"',
        "token:token: abcdefg",
        f"é{FAKE_HEX_SECRET} " * 3000,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(200)
    ]
    rows = [(n, text, None, None) for n, text in enumerate(texts)]
    rows += [
        rows[0],
        (None, FAKE_ACCESS_KEY, None, "a"),
        (0, FAKE_ACCESS_KEY, None, "a"),
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    report = jobs.secret_report(spark, str(tmp_path))
    actual = collect_sorted(report)
    assert [row[:5] for row in actual] == sort_rows(
        (row[0], *reference_report(row[1])) for row in rows
    )
    assert actual[2][5] == "assign:2:43,hex:11:43,live:11:43"
    assert "Python" not in report._jdf.queryExecution().executedPlan().toString()


def test_owner_counts_distinguish_examples_from_live_credentials(spark, no_broadcasts):
    rows = [(n, f"see {FAKE_ACCESS_KEY}", None, f"owner{n % 5}") for n in range(10)]
    rows += [(n, f"see {FAKE_HEX_SECRET}", None, "one owner") for n in range(100, 400)]
    rows += [(n, "secret=k3J9x0Qm", None, f"owner{n}") for n in range(500, 509)]
    rows += [(600, "password=changeme1 token: because", None, None)]
    findings = scan_secrets(table(spark, rows))
    assert collect_sorted(
        findings.select("kind", "n_repositories", "n_owners", "verdict").distinct()
    ) == [
        ("access", 10, 5, "example"),
        ("assign", 1, 1, "placeholder"),
        ("assign", 9, 9, "live"),
        ("hex", 300, 1, "live"),
    ]


@pytest.mark.parametrize("setting", ["spark", "no_broadcasts"])
def test_redacts_only_live_secrets(spark, request, setting):
    request.getfixturevalue(setting)
    redactions = {
        f'😀 token = "zz{FAKE_HEX_SECRET}zz" é {FAKE_ACCESS_KEY}': '😀 token = "<SECRET>" é <SECRET>',
        f"{FAKE_ACCESS_KEY}{FAKE_HEX_SECRET} end": "<SECRET> end",
        f"é{FAKE_HEX_SECRET} " * 2000: "é<SECRET> " * 2000,
    }
    texts = [*redactions, "password=changeme", *EDGE_CASE_TEXTS]
    docs = documents(spark, texts)
    expected = documents(spark, [redactions.get(text, text) for text in texts])
    duplicated_df = docs.union(docs)
    assert collect_sorted(
        redact_secrets(duplicated_df, scan_secrets(duplicated_df))
    ) == collect_sorted(expected.union(expected))


def test_only_full_placeholders_prose_and_labelled_checksums_are_false_positives(spark):
    verdicts = {
        "password=sunshine": "live",
        "password: sunshine": "live",
        "api_key=Zk9your_Q7x81LmPw2": "live",
        "token=example9Zk3LmQ": "live",
        "secret=k3xxxxxxJ9": "live",
        f"key {FAKE_HEX_SECRET}": "live",
        "api_key=YOUR_API_KEY_HERE": "placeholder",
        "token=sk-xxxxxxxx": "placeholder",
        "the secret: patience.": "placeholder",
        f"see commit {FAKE_HEX_SECRET}": "checksum",
    }
    findings = scan_secrets(documents(spark, verdicts)).select("doc_id", "verdict")
    assert collect_sorted(findings) == list(enumerate(verdicts.values()))


def test_repository_and_owner_counts_match_reference(spark):
    rng = random.Random(2)
    secrets = [f"{n:024x}" for n in range(30)]
    rows = [
        (
            rng.randrange(150),
            " ".join(rng.choices(secrets, range(30), k=3)),
            None,
            owner,
        )
        for owner in rng.choices([None, *"abcdefgh"], k=200)
    ]
    expected = set()
    for secret in secrets:
        if repositories := {
            (owner, doc_id) for doc_id, text, _, owner in rows if secret in text
        }:
            expected.add(
                (
                    sha256(secret.encode()).hexdigest(),
                    len(repositories),
                    len(dict(repositories)),
                )
            )
    findings = scan_secrets(table(spark, rows)).select(
        "secret_hash", "n_repositories", "n_owners"
    )
    assert set(collect_sorted(findings)) == expected
