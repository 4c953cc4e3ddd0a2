"""Quality rules: what a text says about itself, and which of its lines its host keeps repeating.

Menus, cookie notices and signatures recur across the documents of one host. Lines are normalised
and hashed where they are read, the distinct documents that hold each are counted per host, and
those above a limit are removed. A document that loses too much is rejected.

Everything here runs on built-in functions, and to judge a corpus no text leaves its task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from marketframe.llm.texts import document_text, evaluate_once, text_hash
from marketframe.operators.joins import lookup_join, split_join
from marketframe.scratch import materialize

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3
SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# A window's place takes the low bits of a long, and its hash the others.
PLACE_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """The limits by which lines are removed and documents rejected.

    Attributes:
        min_words: The fewest words that a text needs.
        max_repeated_percent: How many of its words may lie in three-word runs that it repeats.
        max_line_documents: In how many documents of one host a line may stand.
        max_line_percent, min_line_documents: A small host's line also goes if it stands in more
            than that share of the host's documents, and in at least that many.
        max_removed_percent: How many of its words a document may lose before it is depleted.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_line_documents: int = 6
    max_line_percent: int = 50
    min_line_documents: int = 3
    max_removed_percent: int = 50

    def __post_init__(self) -> None:
        if self.max_line_documents < 1 or self.min_line_documents < 2:
            raise ValueError(f"a line of a single document is not repeated: {self}")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Per row its `doc_id`, the signals of its whole text, and the verdicts.

    Words are cut at ASCII white space and lines at line feeds. `n_words`, `word_chars` and
    `n_symbols` count what they say. `n_dup_lines` are the lines with a word that equal an earlier
    one, and `n_repeat_words` the words in any three-word run that occurs twice. `base_failed`
    rests on these alone. `removed_lines` numbers, from 0, the lines that are too frequent on the
    host, which hold `n_removed_words`. A document is `kept` unless it failed or `is_depleted`.

    Lines are compared in lower case, with any run of digits or of white space alike, and those
    without a word always stay. Copies under other ids are documents of their own, so deduplicate
    first to save one of them. A repeated row counts once and is returned each time. A null text
    has no words, null hosts form one host, and null ids are passed on. No rows give none, and
    other columns are ignored. A text of any length is judged whole, as one row.
    """
    return (
        _apply_quality_rules(docs, rules, host)
        .select("document.doc_id", "*")
        .drop("document")
    )


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """The rows that `judge_documents` keeps, with all their columns but without the removed lines.

    `n_chars`, if there is one, follows a changed text.
    """
    affected = _apply_quality_rules(docs, rules, host).filter(
        "NOT kept OR n_removed_words > 0"
    )
    fates = affected.select("document", "kept", "removed_lines").distinct()
    rows = docs.select(_document_key(host), struct("*").alias("row"))
    kept = lookup_join(rows, fates, ["document"], "left").filter("kept IS NOT FALSE")

    def without_removed(lines: Column) -> Column:
        staying = array_except(
            transform(lines, lambda _, number: number), "removed_lines"
        )
        return array_join(transform(staying, lambda number: lines[number]), "\n")

    text = evaluate_once(split(make_valid_utf8("row.text"), "\n"), without_removed)
    changed = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withField("n_chars", n_chars)
    row = when(isnull("text"), col("row")).otherwise(changed).alias("row")
    return (
        kept.select("row", when(col("kept"), text).alias("text"))
        .select(row)
        .select("row.*")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    profiles = materialize(_profile_documents(docs, host))
    lines = profiles.select("document", "document.host", inline("lines"))
    frequent = lookup_join(
        lines, _find_frequent_lines(profiles, rules), ["host", "line"], "left_semi"
    )
    losses = frequent.groupBy("document").agg(
        sort_array(collect_set(struct("number", "n_words"))).alias("lost")
    )
    judged = split_join(profiles.drop("lines"), losses, ["document"], "left")

    n_words = col("n_words")
    nothing = lit(0).cast("long")
    n_removed = zeroifnull(
        aggregate("lost.n_words", nothing, lambda total, n: total + n)
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_depleted = 100 * n_removed > rules.max_removed_percent * n_words
    return judged.select(
        "document",
        *SIGNAL_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("is_depleted"),
        n_removed.alias("n_removed_words"),
        coalesce("lost.number", array().cast("array<int>")).alias("removed_lines"),
    )


def _find_frequent_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Each `host` and `line` above a limit. Tasks count before they shuffle, so none is hot."""
    documents = profiles.select(
        "document", array_distinct("lines.line").alias("held")
    ).distinct()
    held = documents.select("document.host", explode("held").alias("line"))
    n_holders = col("count")
    lowest_limit = min(rules.min_line_documents, rules.max_line_documents + 1)
    shared = held.groupBy("host", "line").count().filter(n_holders >= lowest_limit)
    hosts = profiles.groupBy("document.host").agg(
        count_distinct("document").alias("n_documents")
    )
    is_pervasive = 100 * n_holders > rules.max_line_percent * col("n_documents")
    counted = lookup_join(materialize(shared), hosts, ["host"])
    return counted.filter((n_holders > rules.max_line_documents) | is_pervasive)[
        "host", "line"
    ]


def _document_key(host: str) -> Column:
    """What names a document. In a struct a null id can be compared and joined on."""
    return struct("doc_id", xxhash64(host).alias("host"), text_hash()).alias("document")


def _profile_documents(docs: DataFrame, host: str) -> DataFrame:
    """Per row its `document`, its signals, and the hash and size of its `lines` with a word."""

    def described(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"),
            xxhash64(line).alias("line"),
            when(line != "", _count_spaces(line) + 1).otherwise(0).alias("n_words"),
        )

    texts = docs.select(_document_key(host), document_text().alias("text"))
    # Single spaces, which are nearly all, need no replacing.
    spaced = regexp_replace("text", r"[ \t\x0B-\r]{2,}|[\t\x0B-\r]", " ")
    pieces = split(replace("spaced", lit("\n"), lit(" ")), " ")
    parted = texts.withColumn("spaced", spaced).withColumns(
        {
            "words": array_remove(pieces, ""),
            "filled": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_CHARACTER)
            ),
        }
    )
    normalised = split(regexp_replace(lower("spaced"), "[0-9]+", "0"), "\n")
    lines = transform(transform(normalised, lambda line: trim(line)), described)
    signals = (
        size("words"),
        length(array_join("words", "")),
        regexp_count("text", lit(SYMBOL)),
        size("filled") - size(array_distinct("filled")),
        _count_covered_words(col("repeats")),
    )
    return _with_repeated_windows(parted).select(
        "document",
        *(
            signal.cast("long").alias(name)
            for name, signal in zip(SIGNAL_COLUMNS, signals)
        ),
        F.filter(lines, lambda line: line["n_words"] > 0).alias("lines"),
    )


def _with_repeated_windows(texts: DataFrame) -> DataFrame:
    """Add the ascending places of the `repeats`, the windows of `words` that occur more than once.

    Sorting plain longs brings windows with equal hashes together. Only those are then sorted by
    their words, which makes the result exact.
    """

    def window(place: Column) -> list[Column]:
        return [col("words")[place + skip] for skip in range(WINDOW_WORDS)]

    def hashed(place: Column) -> Column:
        return shiftleft(xxhash64(*window(place)), PLACE_BITS).bitwiseOR(
            place.cast("long")
        )

    def spelt(entry: Column) -> Column:
        place = entry.bitwiseAND(2**PLACE_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *window(place)).alias("window"), place.alias("place")
        )

    last = size("words") - WINDOW_WORDS
    places = when(last >= 0, sequence(lit(0), last)).otherwise(
        array().cast("array<int>")
    )
    suspects = _filter_to_duplicates(
        col("by_hash"), lambda entry: shiftright(entry, PLACE_BITS)
    )
    repeats = _filter_to_duplicates(col("by_words"), lambda entry: entry["window"])
    return (
        texts.withColumn("by_hash", sort_array(transform(places, hashed)))
        .withColumn("by_words", sort_array(transform(suspects, spelt)))
        .withColumn("repeats", sort_array(repeats["place"]))
    )


def _filter_to_duplicates(ordered: Column, key: Callable[[Column], Column]) -> Column:
    def has_twin(entry: Column, index: Column) -> Column:
        return key(entry).isin(
            key(get(ordered, index - 1)), key(get(ordered, index + 1))
        )

    return F.filter(ordered, has_twin)


def _count_covered_words(places: Column) -> Column:
    """How many words the windows at these ascending places cover together."""
    gains = transform(
        places,
        lambda place, index: least(place - get(places, index - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(gains, lit(0), lambda total, gain: total + gain)


def _count_spaces(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(" ")))
