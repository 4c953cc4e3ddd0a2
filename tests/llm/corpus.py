"""Helpers for building small test corpora. All texts in this folder are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketframe.scratch import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two Words",
    "ÀÉ àé\u00a0x 😀 y",
    "12 ... 34",
    "a\x00b c d",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "fingerprint",
    "component_id",
    "stays",
    "lane",
    "prediction",
    "score",
    "matches",
    "kind",
    "start",
    "end",
    "kept",
    "text_hash",
    "size",
    "shard",
    "slot",
    "length",
    "piece",
    "position",
    "n_tokens",
    "host",
    "path",
    "rule",
    "list",
    "page",
    "state",
    "loss",
    "name",
    "leader",
    "came_from",
    "document",
    "words",
    "lines",
    "n_words",
    "phrase",
    "n",
    "rank",
    "tree",
    "index",
    "level",
    "digest",
    "leaf",
    "proof",
    "root",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return table(
        spark,
        [(doc_id, text, "en", f"src{doc_id % 7}") for doc_id, text in enumerate(texts)],
    )


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return with_conflicting_columns(
        create_literal_df(spark, rows_with_length, DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Coalesce to three partitions and add columns that collide with operators' internal names."""
    return df.coalesce(3).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def random_text(n_words: int, seed: int) -> str:
    """Generate random words that are unlikely to share an n-gram with text from another seed."""
    choices = random.Random(seed).choices
    return " ".join("".join(choices("abcdefghijklmnop", k=5)) for _ in range(n_words))


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
