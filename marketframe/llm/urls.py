"""URL filtering based on host and path rules and a blocklist of arbitrary size.

The blocklist is compressed into a size-bounded blocked Bloom filter (Putze et al., 2007), which
rules out nearly all pages without a shuffle. Only possible matches are joined with the blocklist.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_or,
    broadcast,
    char,
    coalesce,
    col,
    concat,
    conv,
    expr,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from marketframe.operators.joins import lookup_join
from marketframe.scratch import materialize

# A block is one cache line of eight longs, and a URL sets one bit in each of them.
WORDS_PER_BLOCK = 8
BITS_PER_URL = 12
MAX_BLOCKS = 1 << 20
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_REGEX = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
UNRESERVED_CHAR_REGEX = r"^[A-Za-z0-9._~-]$"
_PERCENT_ESCAPE_REGEX = "%[0-9A-Fa-f]{2}"
_URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule for paths starting with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule has to allow or block: {self.verdict!r}")

    @property
    def name(self) -> str:
        """The host and path, as in `example.net/en/`."""
        return self.host + self.path


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the URL is null or has no host.

    Strips the scheme, user info, default port, `www.`, fragment, tracking parameters and redundant
    slashes, lowercases the host and sorts the query parameters. Following RFC 3986, unreserved
    characters are decoded, other escapes are uppercased, and `.` and `..` segments are resolved.
    """
    host = regexp_replace(_extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = _normalize_path(_decode_unreserved(_extract_url_part(url, 2)))
    query_params = F.filter(
        split(_decode_unreserved(_extract_url_part(url, 3)), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_REGEX),
    )
    query = regexp_replace(array_join(sort_array(query_params), "&"), "(?s)^(?=.)", "?")
    return concat(nullif(host, lit("")), path, query)


def filter_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching `rule`, `verdict` and `is_listed` per page.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked if its canonical URL equals that of a `url` in `blocklist_df`, and allowed otherwise.
    A URL that is null or has no `://` gets an empty host and path and is never listed. Duplicate
    pages and null ids are processed like any other row, duplicate blocklist entries have no
    effect, and an empty blocklist blocks nothing. Other columns are ignored.

    The Bloom filter has at most `max_blocks` blocks of 64 bytes. A larger blocklist only sends more
    pages to the exact join, which spreads skewed URLs over several tasks. Pages are scanned once.
    """
    canonical = canonical_url(col("url")).alias("canonical")
    join_keys = ["url_hash", "canonical"]
    url_hash = xxhash64("canonical")
    entries_df = materialize(
        blocklist_df.select(canonical).distinct().withColumn("url_hash", url_hash)
    )
    required_blocks = math.ceil(
        entries_df.count() * BITS_PER_URL / (64 * WORDS_PER_BLOCK)
    )
    n_blocks = max(1, min(required_blocks, max_blocks))

    host = _extract_host(col("url")).alias("host")
    path = _extract_url_part(col("url"), 2).alias("path")
    parsed_df = pages_df.select("page_id", host, path, canonical).withColumn(
        "url_hash", url_hash
    )
    probed_df = probe_bloom_filter(
        parsed_df, materialize(build_bloom_filter(entries_df, n_blocks)), n_blocks
    )
    # Materializing is far cheaper than parsing again. Only possible matches need their join key.
    probed_df = materialize(
        probed_df.withColumn("canonical", expr("if(may_be_listed, canonical, '')"))
    )
    lookup_df = entries_df.withColumn("is_listed", lit(True))
    joined_df = lookup_join(
        probed_df.filter("may_be_listed"), lookup_df, join_keys, "left"
    )
    flagged_df = joined_df.unionByName(
        probed_df.filter("NOT may_be_listed"), allowMissingColumns=True
    )

    is_listed = isnotnull("is_listed")
    blocklist_verdict = when(is_listed, "block").otherwise("allow")
    return flagged_df.withColumn("best", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("best.name").alias("rule"),
        coalesce("best.verdict", blocklist_verdict).alias("verdict"),
        is_listed.alias("is_listed"),
    )


def build_bloom_filter(entries_df: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over `url_hash`, with one row of words per non-empty `block`."""
    word_aggs = [bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()]
    return entries_df.groupBy(_block_index(n_blocks).alias("block")).agg(*word_aggs)


def probe_bloom_filter(df: DataFrame, bloom_df: DataFrame, n_blocks: int) -> DataFrame:
    """Add `may_be_listed`, which is false only if the row's `url_hash` is not in the filter."""
    joined_df = df.withColumn("block", _block_index(n_blocks)).join(
        broadcast(bloom_df), "block", "left"
    )
    all_bits_set = lit(True)
    for word, mask in _bloom_bit_masks().items():
        all_bits_set &= zeroifnull(word).bitwiseAND(mask) != 0
    return joined_df.select(*df.columns, all_bits_set.alias("may_be_listed"))


def _block_index(n_blocks: int) -> Column:
    return pmod(xxhash64("url_hash"), lit(n_blocks))


def _bloom_bit_masks() -> dict[str, Column]:
    return {
        f"word_{word}": expr(
            f"shiftleft(1L, int(shiftright(url_hash, {6 * word}) & 63))"
        )
        for word in range(WORDS_PER_BLOCK)
    }


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, cases = col("host"), []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        cases.append(
            when(host_matches & col("path").startswith(rule.path), rule_struct)
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def _decode_unreserved(text: Column) -> Column:
    def decode_token(token: Column) -> Column:
        escape = left(token, lit(3))
        rest = substr(token, lit(4))
        character = char(conv(substr(escape, lit(2)), 16, 10).cast("int"))
        decoded = when(character.rlike(UNRESERVED_CHAR_REGEX), character).otherwise(
            upper(escape)
        )
        return when(
            escape.rlike(_PERCENT_ESCAPE_REGEX), concat(decoded, rest)
        ).otherwise(token)

    return array_join(
        transform(split(text, f"(?={_PERCENT_ESCAPE_REGEX})"), decode_token), ""
    )


def _normalize_path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = left(acc, length(acc) - length(substring_index(acc, "/", -1)) - 1)
        return when(segment == "..", parent).otherwise(concat(acc, lit("/"), segment))

    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    return aggregate(segments, lit(""), resolve_segment)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_REGEX, group)


def _extract_host(url: Column) -> Column:
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )
