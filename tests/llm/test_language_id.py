from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fieldtrace.llm.language_id import (
    drop_unidentified,
    fit_language_profiles,
    with_language,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)

COLUMNS = "doc_id long, text string, lang string"
PROFILE_LENGTH = 60
ENGLISH_TEXT = "The weather in the north was rather wet, and the others went home with their things."
LABELLED_ROWS = [
    (1, ENGLISH_TEXT, "en"),
    (2, "What is the thing that they want?", "en"),
    (
        3,
        "Die schönen Geschichten über die Bücher sind nicht einfach zu schreiben.",
        "de",
    ),
    (4, "Ничего не известно", None),
    (5, None, "fr"),
    (6, "1234 !!", "xx"),
]
UNSEEN_ROWS = [
    (1, "THE other weather"),
    (1, "THE other weather"),
    (None, "schöne Bücher"),
    (2, "the " * 100 + "schreiben sie die geschichte " * 30_000),
    (3, "Ничего"),
    (4, "a"),
    (5, None),
    (6, ""),
    (7, "12 + 3 = 15 ²"),
]


def build_ngram_profile(texts: list[str]) -> list[str]:
    counts = Counter()
    for text in texts:
        for is_word, letters in groupby(text.lower(), str.isalpha):
            padded = f" {''.join(letters)} " * is_word
            for n in (1, 2, 3):
                counts.update(padded[i : i + n] for i in range(len(padded) - n + 1))
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_LENGTH
    ]


def brute_force_language_id(text: str | None) -> tuple[str, float]:
    doc_profile = build_ngram_profile([text or ""])
    distances = []
    for language in ("de", "en"):
        lang_profile = build_ngram_profile(
            [text for _, text, label in LABELLED_ROWS if label == language]
        )
        rank_diffs = (
            abs(lang_profile.index(g) - rank) if g in lang_profile else PROFILE_LENGTH
            for rank, g in enumerate(doc_profile)
        )
        distances.append((sum(rank_diffs), language))
    distance, language = min(distances)
    return (
        (language, 1 - distance / PROFILE_LENGTH / len(doc_profile))
        if doc_profile
        else ("und", 0)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(
        make_documents(spark, LABELLED_ROWS, COLUMNS), PROFILE_LENGTH
    )


def test_edge_cases_match_brute_force(spark, profiles):
    assert profiles.languages == ("de", "en")
    docs = with_clashing_columns(make_documents(spark, UNSEEN_ROWS)).withColumn(
        "score", F.lit("old")
    )
    actual = with_language(docs, profiles).collect()
    assert [row.lang_pred for row in actual][:4] == ["en", "en", "de", "de"]
    for row, (_, text) in zip(actual, UNSEEN_ROWS, strict=True):
        assert (row.lang_pred, row.score) == pytest.approx(
            brute_force_language_id(text)
        )
    assert_clashing_columns_preserved(actual)


def test_drops_texts_without_letters_or_in_unknown_script(spark, profiles):
    docs = with_clashing_columns(make_documents(spark, UNSEEN_ROWS))
    filtered = drop_unidentified(docs, profiles)
    assert filtered.columns == docs.columns
    assert [row.doc_id for row in filtered.collect()] == [1, 1, None, 2, 4]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, [(*row, None) for row in UNSEEN_ROWS], COLUMNS)
    filtered = drop_unidentified(docs, fit_language_profiles(docs))
    assert [row.doc_id for row in filtered.collect()] == [1, 1, None, 2, 3, 4]


@pytest.mark.parametrize("pending_counts", [50, 1500])
def test_profiles_are_independent_of_partial_aggregation_threshold(
    spark, profiles, monkeypatch, pending_counts
):
    monkeypatch.setattr("fieldtrace.llm.language_id.PENDING_COUNTS", pending_counts)
    monkeypatch.setattr("fieldtrace.llm.words.CHUNK_BYTES", 1000)
    refitted = fit_language_profiles(
        make_documents(spark, LABELLED_ROWS * 60, COLUMNS), PROFILE_LENGTH
    )
    assert (refitted.grams == profiles.grams).all() and (
        refitted.ranks == profiles.ranks
    ).all()


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_documents(
        spark, [(1, ENGLISH_TEXT, "uk"), (2, ENGLISH_TEXT, "gb")], COLUMNS
    )
    actual = with_language(docs, fit_language_profiles(docs)).select(
        "lang_pred", "score"
    )
    assert actual.collect() == [("gb", 1.0)] * 2


def test_fit_and_predict_handle_empty_table(spark, profiles):
    empty_docs = make_documents(spark, [], COLUMNS)
    assert with_language(empty_docs, profiles).collect() == []
    actual = with_language(
        make_documents(spark, [(1, ENGLISH_TEXT)]), fit_language_profiles(empty_docs)
    )
    assert actual.select("lang_pred", "score").collect() == [("und", 0.0)]
