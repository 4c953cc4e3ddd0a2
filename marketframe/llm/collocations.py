"""Mine the top collocations per language using best-first branch and bound.

A phrase with count `a` in a corpus of `n` words scores `1000 a n / (l r)` at its lowest-scoring
split, where `l` and `r` are the counts of the left and right parts. Each part is at least as
frequent as the whole phrase, so `a <= r`. Any phrase starting with a given prefix therefore scores
at most `1000 n / l`, where `l` is the count of any prefix of that prefix.

The frontier is seeded with the frequent words. Each iteration selects the frontier phrases with
the highest upper bounds, and a single corpus scan counts everything needed to evaluate them: their
suffixes and their one-word extensions on either side. Right extensions are added to the frontier.
Once a language has `n_best` results, phrases whose bound is below the lowest of those scores are
pruned. Phrases whose bound equals that score are kept, because they could win the tie-break.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    call_function,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    floor,
    isnull,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from marketframe.llm.phrase_counts import (
    SLOTS_PER_FLAG,
    PhraseFlag,
    count_marked,
    count_words,
)
from marketframe.llm.texts import document_text
from marketframe.operators.joins import lookup_join, split_join
from marketframe.scratch import materialize, create_literal_df

UNDETERMINED_LANG = "und"
SCORE_SCALE = 1000
SCORED_SCHEMA = "lang string, phrase string, a long, l long, r long, n long, score long"
# The first iteration expands phrases covering this fraction of all words. The budget then grows
# geometrically, which keeps the number of corpus scans low even if nothing is pruned.
INITIAL_BUDGET_FRACTION = 1 / 16
BUDGET_GROWTH_FACTOR = 4
BANDS_PER_DOUBLING = 64
RANKING_BUCKETS = 256
WORDS_PER_TASK = 10_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Candidate filters and result limits for collocation mining.

    Attributes:
        n_best: The number of top phrases to return per language.
        min_count: The minimum number of occurrences of a phrase within its language.
        max_words: The maximum phrase length in words. The minimum is always two.
        absorbed_percent: A phrase is dropped as subsumed if a longer candidate containing it has
            at least this percentage of its count.
        max_table_bytes: The size limit of the lookup table that tells tasks which phrases to
            count. Setting it too low increases counting and shuffling but does not affect results.
    """

    n_best: int = 2000
    min_count: int = 100
    max_words: int = 5
    absorbed_percent: int = 100
    max_table_bytes: int = 1 << 26

    def __post_init__(self) -> None:
        if (
            min(self.n_best, self.min_count, self.max_words - 1, self.max_table_bytes)
            < 1
        ):
            raise ValueError(f"impossible search: {self}")


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top-scoring phrases for each language.

    The output has `lang`, a one-based `rank`, `phrase`, the counts `a`, `l`, `r`, `n`, and `score`.

    ASCII letters are lowercased and words are split on spaces and tabs. Phrases never span a line
    break or any of `.,;:!?`. Overlapping occurrences are all counted. Scores use exact arithmetic
    and are rounded down. If several splits share the lowest score, the first determines `l` and
    `r`. Ranking ties are broken by count, then by the phrase's byte order.

    A null `lang` becomes `und`, null text is treated as empty, and duplicate rows are each counted.
    Long texts are processed in blocks without truncation. Empty input yields empty output, and
    extra columns are ignored.
    """
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNDETERMINED_LANG))
    texts = docs.select(lang.alias("lang"), document_text().alias("text"))
    is_total = col("phrase") == ""
    word_counts = materialize(
        count_words(texts).filter(is_total | (col("count") >= config.min_count))
    )
    words = word_counts.filter(~is_total)
    totals = word_counts.filter(is_total)
    n_words = totals.agg(F.sum("count")).first()[0] or 0

    def checkpoint(df: DataFrame) -> DataFrame:
        """Coalesce by corpus size and materialize, as each iteration writes several tables."""
        return materialize(df.coalesce(1 + n_words // WORDS_PER_TASK))

    words = checkpoint(words)
    seeds = lookup_join(
        words, checkpoint(totals).selectExpr("lang", "count AS n"), ["lang"]
    )
    # `prefixes` holds the count of every prefix of a phrase, from its first word to the full phrase.
    frontier = checkpoint(
        seeds.select("lang", "phrase", "n", array("count").alias("prefixes"))
    )
    bigrams = words.limit(0)
    top_phrases = create_literal_df(docs.sparkSession, [], SCORED_SCHEMA)
    budget_factor = 1
    while (
        last_band := _last_band_within_budget(frontier, budget_factor, n_words, config)
    ) is not None:
        selected = frontier.filter(_score_band() <= last_band)
        deferred = frontier.filter(_score_band() > last_band)
        flags = _build_phrase_flags(selected, frontier, words.union(bigrams))
        limits = config.max_words, config.min_count, config.max_table_bytes
        counts = checkpoint(count_marked(texts, flags, *limits))
        scored = _score_candidates(
            checkpoint(_drop_subsumed_phrases(selected, counts, config)),
            counts.union(words),
        )
        top_phrases = checkpoint(
            _rank_top_phrases(top_phrases.union(scored), config.n_best).drop("rank")
        )
        thresholds = checkpoint(_get_score_thresholds(top_phrases, config.n_best))
        frontier = checkpoint(
            _prune_frontier(
                deferred.union(_extend_phrases(selected, counts)), thresholds
            )
        )
        bigrams = bigrams.union(counts.filter(_n_words() == 2))
        budget_factor = budget_factor * BUDGET_GROWTH_FACTOR
    return _rank_top_phrases(top_phrases, config.n_best).select(
        "lang", "rank", *top_phrases.columns[1:]
    )


def score_upper_bound() -> Column:
    """Return an upper bound on the score of a frontier phrase and any phrase starting with it."""
    return _scaled_ratio([col("n")], [array_max("prefixes")])


def _score_band() -> Column:
    """Bucket phrases into at most a few thousand bands, lower for higher bounds in a language."""
    return floor(log2(array_max("prefixes")) * BANDS_PER_DOUBLING)


def _last_band_within_budget(
    frontier: DataFrame, budget_factor: int, n_words: int, config: CollocationConfig
) -> int | None:
    """Return the last band this iteration's budget covers, or None if the frontier is empty."""
    aggregations = count("*"), F.sum(element_at("prefixes", -1))
    histogram = sorted(frontier.groupBy(_score_band()).agg(*aggregations).collect())
    if not histogram:
        return None
    bands, n_phrases, n_occurrences = zip(*histogram)
    bands_within_budget = (
        band
        for band, cum_phrases, cum_occurrences in zip(
            bands, *map(accumulate, (n_phrases, n_occurrences))
        )
        if cum_phrases * SLOTS_PER_FLAG <= budget_factor * config.max_table_bytes
        and cum_occurrences <= budget_factor * INITIAL_BUDGET_FRACTION * n_words
    )
    return max(bands_within_budget, default=bands[0])


def _build_phrase_flags(
    selected: DataFrame, frontier: DataFrame, frequent: DataFrame
) -> DataFrame:
    suffixes = (
        _explode_splits(selected)
        .filter(_n_words() - col("cut") > 1)
        .selectExpr("lang", "tail AS phrase")
    )
    phrases_by_flag = {
        PhraseFlag.FREQUENT: frequent,
        PhraseFlag.UNEXPLORED: frontier.filter(_n_words() == 1),
        PhraseFlag.WANTED: suffixes,
        PhraseFlag.GROWING: selected,
    }
    flagged_dfs = (
        df.select("lang", "phrase", lit(int(flag)).alias("mark"))
        for flag, df in phrases_by_flag.items()
    )
    return reduce(DataFrame.union, flagged_dfs)


def _drop_subsumed_phrases(
    selected: DataFrame, counts: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Drop phrases subsumed by a longer phrase.

    Counts never increase as a phrase is extended, so checking one-word extensions is sufficient.
    """
    subphrase = explode(array(_phrase_prefix(), _phrase_suffix(lit(1)))).alias("phrase")
    max_counts = (
        counts.select("lang", subphrase, "count").groupBy("lang", "phrase").max("count")
    )
    extension_counts = max_counts.toDF("lang", "phrase", "rival").hint("merge")
    joined = selected.join(extension_counts, ["lang", "phrase"], "left")
    phrase_count = element_at("prefixes", -1)
    is_subsumed = 100 * col("rival") >= config.absorbed_percent * phrase_count
    return joined.filter(isnull("rival") | ~is_subsumed).drop("rival")


def _score_candidates(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    suffix_counts = counts.toDF("lang", "tail", "r")
    splits = split_join(_explode_splits(candidates), suffix_counts, ["lang", "tail"])
    splits = splits.withColumns(
        {"a": element_at("prefixes", -1), "l": element_at("prefixes", col("cut"))}
    )
    score = _scaled_ratio([col("a"), col("n")], [col("l"), col("r")]).alias("score")
    min_score_split = F.min(struct(score, "cut", "l", "r")).alias("weakest")
    scored = splits.groupBy("lang", "phrase", "a", "n").agg(min_score_split)
    return scored.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def _extend_phrases(selected: DataFrame, counts: DataFrame) -> DataFrame:
    extensions = counts.select(
        "lang", _phrase_prefix().alias("head"), "phrase", "count"
    )
    parents = selected.withColumnRenamed("phrase", "head").hint("merge")
    prefixes = array_append("prefixes", col("count")).alias("prefixes")
    return extensions.join(parents, ["lang", "head"]).select(
        "lang", "phrase", "n", prefixes
    )


def _get_score_thresholds(top_phrases: DataFrame, n_best: int) -> DataFrame:
    """Return the minimum qualifying score (`to_reach`) for each language with `n_best` results."""
    lang_stats = top_phrases.groupBy("lang").agg(
        F.min("score").alias("to_reach"), count("*").alias("size")
    )
    return lang_stats.filter(col("size") == n_best).drop("size")


def _prune_frontier(frontier: DataFrame, thresholds: DataFrame) -> DataFrame:
    with_thresholds = lookup_join(frontier, thresholds, ["lang"], "left")
    return with_thresholds.filter(score_upper_bound() >= zeroifnull("to_reach")).select(
        frontier.columns
    )


def _rank_top_phrases(scored: DataFrame, n_best: int) -> DataFrame:
    """Return the top `n_best` phrases per language with their `rank`.

    Phrases are first ranked within hash buckets, so only each bucket's top rows reach the single
    task that ranks a language.
    """

    def top_n_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = df.withColumn("rank", row_number().over(window).cast("long"))
        return ranked.filter(col("rank") <= n_best)

    bucket = pmod(xxhash64("phrase"), lit(RANKING_BUCKETS))
    return top_n_per_group(top_n_per_group(scored, "lang", bucket), "lang")


def _explode_splits(phrases: DataFrame) -> DataFrame:
    """Return one row per split, with the prefix length in words (`cut`) and the suffix (`tail`)."""
    split_pos = explode(sequence(lit(1), _n_words() - 1)).alias("cut")
    return (
        phrases.filter(_n_words() > 1)
        .select("*", split_pos)
        .withColumn("tail", _phrase_suffix(col("cut")))
    )


def _scaled_ratio(numerators: list[Column], denominators: list[Column]) -> Column:
    """Return the scaled ratio of two products, rounded down.

    The 38-digit decimal precision supports counts of up to 10^17.
    """

    def product(factors: list[Column]) -> Column:
        return reduce(
            lambda left, right: left * right, (f.cast("decimal(19)") for f in factors)
        )

    return call_function(
        "div", product([lit(SCORE_SCALE), *numerators]), product(denominators)
    )


def _n_words() -> Column:
    return size(split("phrase", " "))


def _phrase_prefix() -> Column:
    return call_function("substring_index", col("phrase"), lit(" "), _n_words() - 1)


def _phrase_suffix(split_pos: Column) -> Column:
    return call_function(
        "substring_index", col("phrase"), lit(" "), split_pos - _n_words()
    )
