"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams in descending order of frequency. A document is
assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    percentile,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from marketframe.llm.texts import BLOCK_CHARS, document_text, map_document_text
from marketframe.scratch import materialize

UNDETERMINED_LANG = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 1000
# A text below this score has almost no overlap with the profile, e.g. it uses another script.
MIN_SCORE = 0.1
HOLDOUT_MODULUS = 5
MIN_HOLDOUT_DOCS = 20
# Texts in a given language rarely score below this fraction of that language's lower quartile.
QUARTILE_THRESHOLD_RATIO = 0.6
# Three 21-bit code points fit in a long, so n-grams are encoded exactly rather than hashed.
CODE_POINT_BITS = 21
SPACE_CODE_POINT = ord(" ")

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles, stored as a single inverted index sorted by n-gram.

    Attributes:
        languages: Language names in ascending order.
        size: Maximum profile length, also the penalty for an n-gram missing from a profile.
        grams, owners, ranks: Parallel arrays of n-gram, language index and rank in that profile.
        min_scores: Minimum score required to accept a text, per language.
    """

    languages: tuple[str, ...]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    min_scores: Mapping[str, float] = field(default_factory=dict)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, `1 - distance / max_distance`."""
        ngrams, counts = count_grams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED_LANG, 0.0
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        starts = np.searchsorted(self.grams, doc_profile, "left")
        n_matches = np.searchsorted(self.grams, doc_profile, "right") - starts
        doc_ranks = np.repeat(np.arange(len(doc_profile)), n_matches)
        match_idx = (
            np.arange(len(doc_ranks))
            + (starts + n_matches - n_matches.cumsum())[doc_ranks]
        )
        similarity = self.size - np.abs(self.ranks[match_idx] - doc_ranks)
        max_distance = self.size * len(doc_profile)
        distances = max_distance - np.bincount(
            self.owners[match_idx], similarity, len(self.languages)
        )
        best_idx = distances.argmin()
        return self.languages[best_idx], float(1 - distances[best_idx] / max_distance)

    def accept(self, text: str) -> str | None:
        """Return the predicted language if its score meets the threshold, otherwise None."""
        lang, score = self.predict(text)
        return lang if score >= self.min_scores.get(lang, MIN_SCORE) else None


def fit_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Fit one profile per `lang` from the full `text` of every labelled row.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram length (shortest first), then alphabetically.

    All profiles are sent to every task, so more than `max_languages * size` entries in total
    raise a ValueError.
    """
    return _build_profiles(_count_ngrams(docs), size, max_languages)


def fit_calibrated_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Fit the same profiles as `fit_profiles`, plus per-language rejection thresholds.

    20% of the labelled texts are held out, keeping duplicates in the same split, and scored with
    profiles fitted on the rest. Each language's threshold is a fraction of its lower-quartile
    score. Languages with too few holdout scores fall back to the lowest calibrated threshold. If
    no language can be calibrated, only texts in other scripts are rejected.
    """
    is_held_out = pmod(xxhash64(document_text()), lit(HOLDOUT_MODULUS)) == 0
    held_out = docs.filter(is_held_out & isnotnull("lang"))
    train_counts = materialize(_count_ngrams(docs.filter(~is_held_out)))
    predictions = held_out.select(
        _predict_language(_build_profiles(train_counts, size, max_languages)).alias(
            "trial"
        )
    )
    quartiles = predictions.groupBy("trial.lang_pred").agg(
        percentile(F.round("trial.score", 3), 0.25), count("*")
    )
    thresholds = {
        lang: max(MIN_SCORE, QUARTILE_THRESHOLD_RATIO * quartile)
        for lang, quartile, n_texts in quartiles.collect()
        if lang != UNDETERMINED_LANG and n_texts >= MIN_HOLDOUT_DOCS
    }
    profiles = _build_profiles(
        train_counts.union(_count_ngrams(held_out)), size, max_languages
    )
    fallback = min(thresholds.values(), default=MIN_SCORE)
    return replace(
        profiles, min_scores=dict.fromkeys(profiles.languages, fallback) | thresholds
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred` and `score` (0 to 1), based only on its full text.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the profiles
    are empty. Ties between languages are broken alphabetically. Duplicate rows and null ids are
    preserved, empty input gives empty output, and other columns are ignored.
    """
    predictions = docs.select("doc_id", _predict_language(profiles).alias("prediction"))
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame, profiles: LanguageProfiles, languages: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows that the profiles accept as one of `languages` (default: any fitted language).

    A null `lang` is filled with the prediction; all other values are unchanged. Texts that are
    null or have no letters are always dropped. If no languages were fitted or requested, all other
    rows are kept. Duplicate rows are evaluated independently, and no shuffle is required.
    """
    if not (languages or profiles.languages):
        return docs.filter(document_text().rlike(r"\p{L}"))
    allowed_langs = [
        lang for lang in languages or profiles.languages if lang != UNDETERMINED_LANG
    ]
    accepted_lang = map_document_text(profiles.accept, "string").alias("accepted")
    row = col("row")
    classified = docs.select(struct("*").alias("row"), accepted_lang)
    if ("lang", "string") in docs.dtypes:
        row = row.withField("lang", coalesce("row.lang", "accepted"))
    return (
        classified.filter(col("accepted").isin(allowed_langs))
        .select(row.alias("row"))
        .select("row.*")
    )


def count_grams(text: str) -> NgramCounts:
    """Return the distinct n-grams of 1-3 characters in ascending order, with their counts.

    Words are runs of letters, lowercased and padded with spaces. N-grams never span two words.
    """
    padded = f" {text.lower()} "
    starts = range(0, len(padded), BLOCK_CHARS)
    return _merge_counts(
        _count_block_ngrams(padded[start : start + BLOCK_CHARS + 2]) for start in starts
    )


def _count_ngrams(docs: DataFrame) -> DataFrame:
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), document_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram long, n long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _build_profiles(
    counts: DataFrame, size: int, max_languages: int
) -> LanguageProfiles:
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    top_ngrams = totals.withColumn("place", rank).filter(col("place") <= size)
    entries = (
        top_ngrams.orderBy("gram", "lang").limit(max_languages * size + 1).toArrow()
    )
    if entries.num_rows > max_languages * size:
        raise ValueError(
            f"`lang` holds more than max_languages={max_languages} languages"
        )
    languages, lang_idx = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    ranks = entries["place"].to_numpy() - 1
    return LanguageProfiles(
        tuple(languages), size, entries["gram"].to_numpy(), lang_idx, ranks
    )


def _count_block_ngrams(block: str) -> NgramCounts:
    """Count the n-grams that start in the first `BLOCK_CHARS` characters."""
    characters = np.frombuffer(block.encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    unigrams = np.where(is_letter, characters.view("<u4"), SPACE_CODE_POINT).astype(
        np.int64
    )
    bigrams = unigrams[:-1] << CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << CODE_POINT_BITS | unigrams[2:]
    in_word_ngrams = (
        unigrams[:BLOCK_CHARS][is_letter[:BLOCK_CHARS]],
        bigrams[:BLOCK_CHARS][(is_letter[:-1] | is_letter[1:])[:BLOCK_CHARS]],
        trigrams[is_letter[1:-1]],
    )
    return np.unique(np.concatenate(in_word_ngrams), return_counts=True)


def _merge_counts(partial_counts: Iterator[NgramCounts]) -> NgramCounts:
    ngrams, counts = next(partial_counts)
    for next_ngrams, next_counts in partial_counts:
        ngrams, inverse_idx = np.unique(
            np.concatenate((ngrams, next_ngrams)), return_inverse=True
        )
        counts = np.bincount(inverse_idx, np.concatenate((counts, next_counts))).astype(
            np.int64
        )
    return ngrams, counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            ngrams, counts = _merge_counts(map(count_grams, _concat_into_blocks(texts)))
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _concat_into_blocks(texts: Iterable[pa.StringScalar]) -> Iterator[str]:
    """Concatenate texts into blocks, which are cheaper to process than many short texts."""
    block, n_chars = [], 0
    for text in texts:
        block.append(text.as_py())
        n_chars += len(block[-1])
        if n_chars >= BLOCK_CHARS // 2:
            yield " ".join(block)
            block, n_chars = [], 0
    yield " ".join(block)


def _predict_language(profiles: LanguageProfiles) -> Column:
    return map_document_text(
        profiles.predict, "struct<lang_pred: string, score: double>"
    )
