import hashlib

import pytest
from pyspark.sql import functions as F

from fieldtrace.llm import exact_dedup
from fieldtrace.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from tests.llm.corpus import (
    sort_rows,
    assert_clashing_columns_preserved,
    make_documents,
    lower_ascii,
    with_clashing_columns,
)

LONG_TEXT = "long " * 400_000
EDGE_CASE_ROWS = [
    (1, "Same text"),
    (7, "sAME TEXT"),
    (None, "same text"),
    (2, "same text "),
    (3, "É"),
    (4, "é"),
    (5, None),
    (6, ""),
    (8, "twice"),
    (8, "twice"),
    (9, LONG_TEXT + "a"),
    (10, LONG_TEXT + "b"),
    (-1, LONG_TEXT + "B"),
    (None, "nameless"),
]


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(lower_ascii(text), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        canonical_id = max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        ]
    return sort_rows(expected)


def test_edge_cases_match_brute_force(spark):
    actual = duplicate_groups(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    )
    assert sort_rows(actual.collect()) == brute_force_exact_dedup(EDGE_CASE_ROWS)


def test_saturated_bloom_filter_does_not_affect_results(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i % 29_000}") for i in range(30_000)]
    actual = duplicate_groups(make_documents(spark, rows), max_filter_bytes=1)
    assert sort_rows(actual.collect()) == brute_force_exact_dedup(rows)


def test_bloom_filter_has_low_false_positive_rate(spark):
    # The duplicates of the first 100 rows are in a different partition.
    ids = spark.range(0, 20_100, numPartitions=3).withColumnRenamed("id", "doc_id")
    digests = ids.withColumn("text_sha256", (F.col("doc_id") % 20_000).cast("string"))
    _, groups = exact_dedup._find_duplicate_candidates(
        digests, exact_dedup.MAX_BLOOM_FILTER_BYTES
    )
    counts_by_size = dict(groups.groupBy("group_size").count().collect())
    assert counts_by_size[2] == 100 and counts_by_size.get(1, 0) < 100


def test_dedup_keeps_one_complete_row_per_text(spark):
    deduped = drop_exact_duplicates(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert sort_rows(row[:1] for row in deduped) == sort_rows(
        [doc_id] for doc_id in (7, 2, 3, 4, 6, 8, 9, 10, None)
    )
    assert_clashing_columns_preserved(deduped)


@pytest.mark.parametrize("operator", [duplicate_groups, drop_exact_duplicates])
def test_empty_table(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []
