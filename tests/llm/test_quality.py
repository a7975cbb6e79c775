import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldtrace.llm import quality
from fieldtrace.llm.quality import fit_quality_model, term_weights, with_quality_score
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    generate_words,
    with_clashing_columns,
)

LABEL_COLUMNS = "doc_id long, label int"


def text_of(doc_id: int) -> str:
    """Return clean text for even IDs and deliberately degraded text for odd IDs."""
    words = generate_words(doc_id, 30 + doc_id % 50, vocabulary=300)
    if doc_id % 4 == 1:
        return "!! ".join(words).upper()
    return " ".join(word for word in words for _ in range(1 if doc_id % 2 == 0 else 4))


@pytest.fixture(scope="module")
def voters(spark):
    docs = [(i, text_of(i)) for i in (*range(100), 0)] + [
        (100, None),
        (None, "nameless"),
    ]
    labels = [(i, 1 - i % 2) for i in (*range(101), 0, 555)] + [(2, None), (None, 1)]
    return fit_quality_model(
        with_clashing_columns(make_documents(spark, docs)).withColumn(
            "label", F.lit("other")
        ),
        make_documents(spark, labels, LABEL_COLUMNS),
        max_labelled=90,
        n_dimensions=12,
    )


def test_scores_unseen_and_edge_case_texts(spark, voters):
    assert voters.vectors.shape == (90, 12)
    long_degraded_text = text_of(200) + " " + text_of(201) * 5000
    edge_cases = [
        (None, text_of(200)),
        (1, None),
        (3, " "),
        (3, " "),
        (5, long_degraded_text),
    ]
    docs = make_documents(
        spark, [(i, text_of(i)) for i in range(200, 260)] + edge_cases
    )
    docs = with_clashing_columns(docs).withColumn("score", F.lit("old"))
    rows = with_quality_score(docs, voters).collect()
    assert [row.score >= 0.5 for row in rows[:60]] == [
        i % 2 == 0 for i in range(200, 260)
    ]
    assert [row.score for row in rows[60:]] == pytest.approx(
        [rows[0].score, 0, 0, 0, 0]
    )
    assert_clashing_columns_preserved(rows)


def test_blockwise_knn_scores_match_brute_force(voters, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_PRODUCTS", 300)
    terms = term_weights(
        [(text_of(i) + text_of(i + 1)).encode() for i in range(300, 320)]
    )
    expected = []
    for vector in terms @ voters.projection:
        cosines = voters.vectors @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-cosines)[:50]
        expected.append(
            np.average(voters.labels[nearest], weights=cosines[nearest].clip(0))
        )
    assert 0 < np.median(expected) < 1
    np.testing.assert_allclose(voters.scores(terms, 50), expected)


def test_score_includes_all_tied_neighbours(spark):
    docs = make_documents(spark, [(i, "one and the same") for i in range(4)])
    labels = make_documents(spark, [(0, 1), (1, 1), (2, 1), (3, 0)], LABEL_COLUMNS)
    scored = with_quality_score(docs, fit_quality_model(docs, labels), n_neighbours=1)
    assert [row.score for row in scored.collect()] == pytest.approx([0.75] * 4)


def test_empty_tables(spark, voters):
    assert with_quality_score(make_documents(spark, []), voters).collect() == []
    docs = make_documents(spark, [(1, "some words"), (2, "")])
    unlabelled = with_quality_score(
        docs, fit_quality_model(docs, make_documents(spark, [], LABEL_COLUMNS))
    )
    assert [row.score for row in unlabelled.collect()] == [0.5, 0.0]
