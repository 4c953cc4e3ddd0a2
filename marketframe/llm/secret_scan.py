"""Finding credentials, and telling live ones from examples by who else has them.

A key that turns up under many owners was copied from documentation, whereas one that only few
have is probably theirs. Everything here runs on built-in functions, and a candidate is hashed
before it leaves the task that read it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from marketframe.llm.texts import document_text, evaluate_once, text_hash
from marketframe.operators.joins import fits_broadcast, lookup_join
from marketframe.scratch import materialize


@dataclass(frozen=True)
class SecretPattern:
    """A Java regular expression whose match ends with the secret's value, in `value_group`."""

    kind: str
    regex: str
    value_group: int = 0
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# Whole values that only stand in for a secret: a telling word among the usual others, a key that
# says it is an example, a blank to fill in, or one character over and over.
PLACEHOLDER_KEYWORD_REGEX = r"(?:your|example|changeme|placeholder|dummy|redacted)"
FILLER_WORD_REGEX = r"(?:my|an?|own|api|access|auth|key|token|secret|password|passwd|value|goes|here|[_-])"
PLACEHOLDER_REGEX = (
    rf"(?i:^{FILLER_WORD_REGEX}{{0,8}}{PLACEHOLDER_KEYWORD_REGEX}{FILLER_WORD_REGEX}{{0,8}}[0-9]{{0,4}}\.?$)"
    r"|^AKIA[A-Z0-9]*EXAMPLE$"
    r"|(?i:^(?:[a-z]{2,4}[_-]?)?x{6,}$)"
    r"|^(.)\1*+$"
)
# A whole match that is part of a sentence, as in "the secret: patience".
PROSE_REGEX = r"^(?:[Ss]ecret|[Tt]oken): +[A-Za-z][a-z]{0,14}\.?$"
# What stands before a hexadecimal value that is a checksum and no credential.
CHECKSUM_LABEL_REGEX = (
    r"(?i)\b(?:commit|revision|checksum|digest|etag|md5|sha-?[0-9]*)\W{1,3}$"
)
LABEL_LOOKBACK_CHARS = 16
VERDICTS = ("live", "example", "placeholder", "checksum")
MIN_EXAMPLE_OWNERS = 5
MIN_EXAMPLE_REPOSITORIES = 10
REDACTION_TOKEN = "<SECRET>"


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    min_owners: int = MIN_EXAMPLE_OWNERS,
    min_repositories: int = MIN_EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """One row per candidate in the whole texts, with how widely the corpus shares its value.

    Matches of one kind are leftmost and never overlap. `start`, `value_start` and the exclusive
    `end` count code points; `doc_id` and `text_hash` name the text. The `verdict` is `example`
    for a value found under `min_owners` owners and in `min_repositories` repositories or more,
    else `placeholder` if all of it looks made up, `checksum` if it is labelled so, and else `live`.

    `repository` and `owner` name columns, in which null counts as one more name. A null text is
    empty. Repeated rows give their candidates once, no rows give none, and other columns are
    ignored.
    """
    candidates = materialize(_find_candidates(docs, repository, owner, patterns))
    holders = candidates.select("secret_hash", "owner", "repository").distinct()
    per_owner = holders.groupBy("secret_hash", "owner").count()
    ownership = per_owner.groupBy("secret_hash").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )
    # Most values occur once, and need no row in the lookup.
    copied = ownership.filter("n_repositories > 1")
    counted = lookup_join(candidates, copied, ["secret_hash"], "left")
    counted = counted.fillna(1, ["n_repositories", "n_owners"])
    is_example = (col("n_owners") >= min_owners) & (
        col("n_repositories") >= min_repositories
    )
    verdict = when(is_example, "example").otherwise(col("looks"))
    return counted.withColumn("verdict", verdict).drop("looks")


def redact_secrets(
    docs: DataFrame,
    findings: DataFrame,
    verdicts: Sequence[str] = ("live",),
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Replace the values of the `findings` with these verdicts by `<SECRET>`.

    Values that overlap are replaced together. All rows and columns stay, null texts too, and
    `n_chars`, if there is one, follows a changed text. If the findings are too many to broadcast,
    only the texts that match one of the scan's `patterns` are shuffled to meet them.
    """
    stretches = materialize(
        _get_unredacted_ranges(findings.filter(col("verdict").isin(*verdicts)))
    )
    if fits_broadcast(stretches):
        return _apply_redactions(docs, broadcast(stretches))
    is_suspect = lit(False)
    for pattern in patterns:
        is_suspect |= coalesce(col("text").rlike(pattern.regex), lit(False))
    return docs.filter(~is_suspect).union(
        _apply_redactions(docs.filter(is_suspect), stretches)
    )


def join_by_text(rows: DataFrame, per_text: DataFrame) -> DataFrame:
    """Left join on `doc_id` and `text_hash`, in which null ids match each other."""
    other = per_text.withColumnsRenamed(
        {"doc_id": "other_id", "text_hash": "other_hash"}
    )
    joined = rows.join(
        other, expr("doc_id <=> other_id AND text_hash = other_hash"), "left"
    )
    return joined.drop("other_id", "other_hash")


def _find_candidates(
    docs: DataFrame, repository: str, owner: str, patterns: Sequence[SecretPattern]
) -> DataFrame:
    """Locate the matches by running sums over their lengths and those of the gaps before them."""
    key = ["doc_id", "text_hash", "repository", "owner"]
    texts = docs.select(
        "doc_id",
        text_hash(),
        col(repository).alias("repository"),
        col(owner).alias("owner"),
        document_text().alias("text"),
    )
    found = concat(*(_extract_matches(col("text"), pattern) for pattern in patterns))
    matches = (
        texts.select(*key, posexplode(found)).select(*key, "pos", "col.*").distinct()
    )
    so_far = Window.partitionBy(*key, "kind").orderBy("pos")
    end = F.sum(col("gap_chars") + col("n_chars")).over(so_far)
    byte_end = F.sum("stride_bytes").over(so_far)
    located = matches.select(
        *key,
        "kind",
        (end - col("n_chars")).alias("start"),
        (end - col("value_chars")).alias("value_start"),
        end.alias("end"),
        (byte_end - col("value_bytes")).alias("value_byte_start"),
        byte_end.alias("byte_end"),
        "secret_hash",
        "looks",
        "is_long_enough",
    )
    return located.filter("is_long_enough").drop("is_long_enough")


def _extract_matches(text: Column, pattern: SecretPattern) -> Column:
    def described(match: Column) -> Column:
        whole = match["whole"]
        value = match["value"]
        gap = match["gap"]
        is_labelled = right(gap, lit(LABEL_LOOKBACK_CHARS)).rlike(CHECKSUM_LABEL_REGEX)
        looks = (
            when(
                value.rlike(PLACEHOLDER_REGEX) | whole.rlike(PROSE_REGEX), "placeholder"
            )
            .when(is_labelled & whole.rlike("^[0-9a-f]+$"), "checksum")
            .otherwise("live")
        )
        return struct(
            lit(pattern.kind).alias("kind"),
            length(gap).alias("gap_chars"),
            length(whole).alias("n_chars"),
            length(value).alias("value_chars"),
            (octet_length(gap) + octet_length(whole)).alias("stride_bytes"),
            octet_length(value).alias("value_bytes"),
            sha2(value, 256).alias("secret_hash"),
            looks.alias("looks"),
            (length(value) >= pattern.min_length).alias("is_long_enough"),
        )

    def with_gaps(wholes: Column) -> Column:
        # A text without a match is searched only once.
        matched = when(size(wholes) > 0, text).otherwise("")
        values = regexp_extract_all(matched, lit(pattern.regex), pattern.value_group)
        gaps = F.slice(split(matched, pattern.regex), 1, size(wholes))
        zipped = arrays_zip(wholes, values, gaps)
        named = zipped.cast("array<struct<whole: string, value: string, gap: string>>")
        return transform(named, described)

    return evaluate_once(regexp_extract_all(text, lit(pattern.regex), 0), with_gaps)


def _get_unredacted_ranges(findings: DataFrame) -> DataFrame:
    """Per text, the byte ranges `kept` before each run of values, and where the `rest` starts."""
    ordered = Window.partitionBy("doc_id", "text_hash").orderBy(
        "value_byte_start", "byte_end"
    )
    covered = F.max("byte_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    start = zeroifnull("covered")
    stretch = struct(
        start.alias("start"), (col("value_byte_start") - start).alias("size")
    )
    opens_run = expr("covered IS NULL OR value_byte_start > covered")
    return (
        findings.withColumn("covered", covered)
        .groupBy("doc_id", "text_hash")
        .agg(
            sort_array(collect_list(when(opens_run, stretch))).alias("kept"),
            F.max("byte_end").alias("rest"),
        )
    )


def _apply_redactions(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    def spliced(data: Column) -> Column:
        # Bytes can be cut by position in constant time, which characters cannot.
        before = transform(
            "kept", lambda part: substr(data, part["start"] + 1, part["size"])
        )
        after = substr(data, col("rest") + 1)
        return array_join(
            array_append(before, after).cast("array<string>"), REDACTION_TOKEN
        )

    rows = join_by_text(
        docs.select("doc_id", text_hash(), struct("*").alias("row")), stretches
    )
    data = make_valid_utf8("row.text").cast("binary")
    text = when(isnotnull("rest"), evaluate_once(data, spliced)).alias("text")
    changed = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withField("n_chars", n_chars)
    row = when(col("text").isNull(), col("row")).otherwise(changed)
    return rows.select("row", text).select(row.alias("row")).select("row.*")
