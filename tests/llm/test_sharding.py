from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldtrace.llm.numbering import with_global_row_number
from fieldtrace.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)

ROWS = [(i * i, f"text {i}") for i in range(500)] + [
    (4, "text 2"),
    (4, "another text"),
    (None, None),
    (None, ""),
    (-5, "long " * 300_000),
]


def places(spark, n_rows: int, seed: int) -> list[int]:
    indices = spark.range(0, n_rows, numPartitions=1)
    return [
        index
        for index, in indices.select(permute_index(F.col("id"), n_rows, seed)).collect()
    ]


@pytest.mark.parametrize("n_rows", [1, 2, 3, 17, 100, 101, 9802])
def test_permute_index_produces_a_permutation(spark, n_rows):
    assert sorted(places(spark, n_rows, seed=1)) == list(range(n_rows))


def test_permutation_is_pseudorandom_and_depends_on_seed(spark):
    first = places(spark, 5000, seed=1)
    second = places(spark, 5000, seed=2)
    correlations = np.corrcoef([range(5000), first, np.roll(first, 1), second])[
        np.triu_indices(4, 1)
    ]
    assert np.abs(correlations).max() < 0.06


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(spark):
    docs = with_clashing_columns(make_documents(spark, ROWS))
    rows = assign_shards(docs, n_shards=7).collect()
    assert sorted(row.slot * 7 + row.shard for row in rows) == list(range(len(ROWS)))
    assert Counter(row[:2] for row in rows) == Counter(ROWS)
    assert_clashing_columns_preserved(rows)
    (first,) = (row for row in rows if row.doc_id == -5)
    assert first.slot * 7 + first.shard == places(spark, len(ROWS), seed=42)[0]

    repartitioned = assign_shards(docs.repartition(5), n_shards=7).collect()
    assert {row[-2:]: row for row in repartitioned} == {row[-2:]: row for row in rows}


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(spark, ROWS[:50]), 2), str(tmp_path / "out"), 10
    )
    for part, slots in enumerate([range(10), range(10, 20), range(20, 25)]):
        (file,) = (tmp_path / "out/shard=1" / f"part={part}").glob("*.parquet")
        assert pq.ParquetFile(file).read()["slot"].to_pylist() == list(slots)


def test_shards_are_smaller_than_default_parquet(spark, tmp_path):
    # Generate synthetic documents from random words.
    words = np.random.default_rng(5).integers(0, 3000, (200, 1000))
    docs = make_documents(
        spark, [(i, " ".join(map(hex, text))) for i, text in enumerate(words)]
    )
    docs.write.parquet(str(tmp_path / "plain"))
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    plain_bytes, shard_bytes = (
        sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))
        for name in ("plain", "shards")
    )
    assert shard_bytes < 0.8 * plain_bytes


@pytest.mark.parametrize("hot_key", ["500", "null"])
def test_row_numbering_distributes_hot_key_and_preserves_order(spark, hot_key):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    no_aqe_session.conf.set("spark.sql.shuffle.partitions", "40")
    df = no_aqe_session.range(6000).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) as key", "id"
    )
    numbered, n_rows = with_global_row_number(df, "key", F.xxhash64("id"), "number")
    result = (
        numbered.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("number")
    )
    assert result.number.tolist() == list(range(n_rows))
    assert result.key.fillna(np.inf).is_monotonic_increasing
    assert result.task.value_counts().max() < 0.2 * n_rows


@pytest.mark.parametrize("hot_id", ["500", "null"])
def test_duplicate_rows_are_sharded_deterministically_without_skew(spark, hot_id):
    def collect_sharded_rows(n_partitions: int) -> list:
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        docs = session.range(6000).selectExpr(
            f"if(id % 2 = 0, {hot_id}, id) as doc_id",
            "if(id % 100 = 0, string(id), 'copy') as text",
        )
        return assign_shards(docs).withColumn("task", F.spark_partition_id()).collect()

    multi_partition = collect_sharded_rows(40)
    single_partition = collect_sharded_rows(1)
    assert max(Counter(row.task for row in multi_partition).values()) < 0.2 * len(
        multi_partition
    )
    assert sorted(row.slot * 16 + row.shard for row in multi_partition) == list(
        range(6000)
    )
    assert {row[:-1] for row in multi_partition} == {
        row[:-1] for row in single_partition
    }


def test_sharding_is_deterministic_for_rows_differing_only_in_arrays_or_nulls(spark):
    schema = "doc_id long, text string, title string, tags array<int>"
    rows = [(1, *words, [i]) for i in range(5) for words in (("a", None), (None, "a"))]
    forward, backward = (
        assign_shards(make_documents(spark, ordered, schema))
        .orderBy("slot", "shard")
        .collect()
        for ordered in (rows, rows[::-1])
    )
    assert forward == backward


def test_empty_table(spark):
    assert assign_shards(make_documents(spark, [])).collect() == []
