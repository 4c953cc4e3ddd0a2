"""Test language profiles and distances against a Python reference, and held-out accuracy."""

import base64
import random
import re
import string
import zlib
from collections import Counter

import pytest

from marketframe.llm import jobs, language
from tests.llm.corpus import documents, table, collect_sorted

SAMPLES = {
    "de": "Der Hund schläft, und die Katze läuft über die Straße zu den Kindern.",
    "en": "The dog sleeps, and the cat runs over the street to the children.",
}


def reference_ngram_counts(text):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    grams = (
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return Counter(gram for gram in grams if gram != " ")


def reference_profile(text, size):
    counts = reference_ngram_counts(text)
    return sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(i, text, lang, None) for i, (lang, text) in enumerate(SAMPLES.items())]
    rows += [
        (2, SAMPLES["en"], "zz", None),
        (3, "12", "none", None),
        (4, "qqq", None, None),
    ]
    return language.fit_profiles(
        table(spark, [*rows, (None, None, "en", None)]), size=60
    )


@pytest.mark.parametrize("block_chars", [1, 5, 1000])
def test_ngram_counts_are_independent_of_block_size(monkeypatch, block_chars):
    monkeypatch.setattr(language, "BLOCK_CHARS", block_chars)
    text = f"  {SAMPLES['de']} a 𐐀語 1x_y"
    expected = {
        sum(
            ord(letter) << 21 * position for position, letter in enumerate(gram[::-1])
        ): count
        for gram, count in reference_ngram_counts(text).items()
    }
    assert dict(zip(*language.count_grams(text))) == expected


@pytest.mark.parametrize("text", ["the children run", "die Kinder schlafen", "x"])
def test_prediction_minimizes_out_of_place_distance(profiles, text):
    doc_profile = reference_profile(text, 60)
    distances = []
    for lang, sample in SAMPLES.items():
        lang_profile = reference_profile(sample, 60)
        rank_diffs = [
            abs(lang_profile.index(gram) - i) if gram in lang_profile else 60
            for i, gram in enumerate(doc_profile)
        ]
        distances.append((sum(rank_diffs), lang))
    distance, lang = min(distances)
    assert profiles.languages == ("de", "en", "zz")
    assert profiles.predict(text) == (
        lang,
        pytest.approx(1 - distance / (60 * len(doc_profile))),
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, profiles):
    mostly_german = SAMPLES["en"] * 1000 + SAMPLES["de"] * 20_000
    docs = documents(
        spark, [None, "", "12 ... 😀", "совсем другой язык", "the dog", mostly_german]
    )
    predicted = collect_sorted(language.identify_languages(docs, profiles))
    assert [row[1] for row in predicted] == ["und", "und", "und", "de", "en", "de"]
    assert [row[2] for row in predicted[:4]] == [0.0] * 4
    assert (
        collect_sorted(language.filter_by_language(docs, profiles))
        == collect_sorted(docs)[4:]
    )
    assert (
        collect_sorted(language.filter_by_language(docs, profiles, ["en"]))
        == collect_sorted(docs)[4:5]
    )


def test_predicts_undetermined_without_labels(spark):
    assert language.fit_profiles(documents(spark, [])).predict("words") == ("und", 0.0)


def test_without_labels_rejects_only_texts_without_letters(spark):
    docs = table(
        spark, [(i, text, None, None) for i, text in enumerate(["語", "12", None])]
    )
    assert (
        collect_sorted(language.filter_by_language(docs, language.fit_profiles(docs)))
        == collect_sorted(docs)[:1]
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(
        jobs.read_table(spark, medium_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = jobs.document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.97 * len(is_correct)
    assert min(row.score for row in rows) > language.MIN_SCORE


def test_job_predictions_match_reference_profiles(spark, small_dir):
    docs = jobs.read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    rows = jobs.document_languages(spark, small_dir).orderBy("doc_id").collect()
    ranks_by_lang = {}
    for lang in sorted({doc.lang for doc in docs}):
        train_texts = (
            doc.text
            for doc, row in zip(docs, rows)
            if doc.lang == lang and not row.held_out
        )
        ranks_by_lang[lang] = {
            gram: i
            for i, gram in enumerate(reference_profile(" ".join(train_texts), 400))
        }
    for doc, row in zip(docs, rows):
        doc_profile = reference_profile(doc.text, 400)
        distance, lang = min(
            (
                sum(
                    abs(ranks.get(gram, i + 400) - i)
                    for i, gram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ranks in ranks_by_lang.items()
        )
        assert row[2:] == (lang, pytest.approx(1 - distance / (400 * len(doc_profile))))


def test_calibrated_profiles_reject_noise_and_unknown_languages_but_keep_clean_text(
    spark, medium_dir
):
    rng = random.Random(1)
    outlier_texts = [
        base64.b64encode(rng.randbytes(900)).decode(),
        rng.randbytes(400).hex(" "),
        "".join(rng.choices(string.ascii_lowercase + "    ", k=900)),
        "Kesällä päivät ovat pitkiä ja yöt valoisia, mutta talvella aurinko näkyy vain hetken.",
        "Siamo andati al mercato per comprare frutta e verdura, poi abbiamo pranzato in piazza.",
    ]
    clean_df = jobs.read_table(spark, medium_dir, "documents")
    rows = [(-i, text, "en", None) for i, text in enumerate(outlier_texts, 2)]
    rows.append((-1, clean_df.filter("lang = 'fr'").first().text, None, None))
    docs = clean_df.union(table(spark, rows).select(clean_df.columns))
    actual = collect_sorted(
        language.filter_by_language(docs, language.fit_calibrated_profiles(docs))
    )
    assert actual[1:] == collect_sorted(clean_df) and actual[0][:3] == (
        -1,
        rows[-1][1],
        "fr",
    )


def test_raises_when_max_languages_is_exceeded(spark):
    docs = table(
        spark, [(i, text, lang, None) for i, (lang, text) in enumerate(SAMPLES.items())]
    )
    with pytest.raises(ValueError, match="max_languages=1"):
        language.fit_profiles(docs, size=10, max_languages=1)
