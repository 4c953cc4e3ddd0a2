"""Tests for URL rules, canonicalization and the Bloom filter. All URLs are synthetic."""

import posixpath
import random
import re
from urllib.parse import quote, unquote, urlsplit

import pytest
from pyspark.sql.functions import col, xxhash64

from marketframe.llm import urls
from marketframe.scratch import create_literal_df
from tests.llm.corpus import collect_sorted, with_conflicting_columns

RULES = [
    urls.UrlRule("block", "net"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
]


def pages(spark, addresses):
    return with_conflicting_columns(
        create_literal_df(spark, enumerate(addresses), "page_id long, url string")
    )


def test_longest_matching_rule_wins_with_blocklist_fallback(spark):
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=a://b/": ("example.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.example.org/a\nb": ("É.example.org", "/a\nb", None, "allow"),
        "https://www.example.org/bad/#top": ("www.example.org", "/bad/", None, "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = pages(
        spark, ["http://example.org/bad", "http://a.example.net/en/x?q", "", None] * 2
    )
    result_df = urls.filter_urls(pages(spark, cases), blocklist_df, RULES)
    assert [row[1:5] for row in collect_sorted(result_df)] == list(cases.values())


def test_canonical_url_normalizes_variants(spark):
    cases = {
        "HTTPS://me@WWW.Example.org.:443//a//B/?z=1&utm_id=x&a=2#top": "example.org/a/B?a=2&z=1",
        "http://example.org/?gclid=1": "example.org",
        "http://example.org:8080/" + "a" * 100_000: "example.org:8080/" + "a" * 100_000,
        "file:///etc": None,
    }
    actual = collect_sorted(
        pages(spark, cases).select("page_id", urls.canonical_url(col("url")))
    )
    assert [row[1] for row in actual] == list(cases.values())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(40_000).withColumn("url_hash", xxhash64("id"))
    n_blocks = 4000 * urls.BITS_PER_URL // 512
    bloom_filter = urls.build_bloom_filter(hashes_df.filter("id < 4000"), n_blocks)
    candidates_df = urls.probe_bloom_filter(hashes_df, bloom_filter, n_blocks).filter(
        "may_be_listed"
    )
    counts = dict(candidates_df.groupBy(col("id") < 4000).count().collect())
    assert counts[True] == 4000 and 0 < counts[False] < 360


def test_saturated_bloom_filter_and_skewed_url_do_not_affect_verdicts(
    spark, no_broadcasts
):
    url_ids = [*range(2000), *[6] * 1000]
    blocklist_df = pages(spark, [f"http://example.org/{n}" for n in range(0, 2000, 2)])
    pages_df = pages(spark, [f"http://example.org/{n}" for n in url_ids])
    actual = collect_sorted(urls.filter_urls(pages_df, blocklist_df, max_blocks=1))
    assert [row[4] for row in actual] == [
        "allow" if n % 2 else "block" for n in url_ids
    ]


def test_pages_are_read_once(spark, no_broadcasts):
    pages_df = pages(spark, [f"http://example.org/{n}" for n in range(50)])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = pages_df.select("page_id", "url").mapInArrow(
        count_rows, "page_id long, url string"
    )
    actual = collect_sorted(
        urls.filter_urls(instrumented_df, pages_df.filter("page_id < 10"))
    )
    assert [row[4] for row in actual] == ["block"] * 10 + [
        "allow"
    ] * 40 and rows_read.value == 50


@pytest.mark.parametrize("addresses", [[], ["http://example.org/"]])
def test_empty_blocklist_blocks_nothing(spark, addresses):
    result_df = urls.filter_urls(pages(spark, addresses), pages(spark, []), RULES)
    assert [row.verdict for row in result_df.collect()] == ["allow"] * len(addresses)


def plain_canonical(url):
    def normalize_escapes(text):
        return re.sub(
            "%[0-9A-Fa-f]{2}", lambda match: quote(unquote(match[0]), safe=""), text
        )

    parts = urlsplit(url)
    path = posixpath.normpath("/" + normalize_escapes(parts.path).lstrip("/"))
    query = sorted(
        param
        for param in normalize_escapes(parts.query).split("&")
        if param[:4] not in "utm_"
    )
    return parts.hostname.removeprefix("www."), path, *query


def test_blocklist_verdicts_match_reference_canonicalization(spark):
    rng = random.Random(3)
    hosts = ["example.org", "WWW.example.org:80", "other.example.org"]
    segments = [
        "bad",
        "%62ad",
        "BAD",
        "x",
        "",
        ".",
        "..",
        "%2e%2E",
        "a%2fb",
        "a%2Fb",
        "%",
        "%2562",
    ]
    queries = ["", "", "?a=1&b=2", "?b=%32&a=1", "?utm_id=7"]
    addresses = [
        f"http://{rng.choice(hosts)}/{'/'.join(rng.choices(segments, k=3))}{rng.choice(queries)}"
        for _ in range(3000)
    ]
    blocklist = addresses[:40]
    canonical_blocklist = set(map(plain_canonical, blocklist))
    expected = [
        "block" if plain_canonical(url) in canonical_blocklist else "allow"
        for url in addresses
    ]
    actual = collect_sorted(
        urls.filter_urls(pages(spark, addresses), pages(spark, blocklist))
    )
    assert [row[4] for row in actual] == expected and 100 < expected.count(
        "block"
    ) < 2000


def test_block_rule_wins_tie_between_equal_length_rules(spark):
    rules = [urls.UrlRule("allow", "a.org"), urls.UrlRule("block", "org", "/fr")]
    result_df = urls.filter_urls(
        pages(spark, ["http://a.org/fr"]), pages(spark, []), rules
    )
    assert result_df.first()[3:5] == ("org/fr", "block")
