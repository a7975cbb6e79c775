import pytest
from pyspark.sql import functions as F

from fieldtrace.operators import lookup
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.plans import (
    blocks,
    blocks_sql,
    imagery,
    imagery_sql,
    register,
    register_sql,
)
from tests.comparison import assert_same_rows, run_duckdb_query


@pytest.fixture(autouse=True)
def too_large_to_broadcast(monkeypatch):
    """Scale the broadcast and salting thresholds down to the size of the test tables."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 200)
    monkeypatch.setattr(lookup, "N_HOT_KEYS", 2)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 2)


def skewed_df(spark):
    """Return a skewed DataFrame and a lookup table with 50 keys.

    Half the rows have join key 0; the rest have matching, unmatched or null keys.
    """
    df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 101, 7)) as key", "id"
    )
    return df, spark.range(50).selectExpr("id as key", "-id as value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df, lookup_df = skewed_df(spark)
    assert_same_rows(
        LookupTable(lookup_df, "key").join(df, how), df.join(lookup_df, "key", how)
    )


def test_hot_key_is_spread_across_partitions(spark):
    spark_no_aqe = spark.newSession()
    spark_no_aqe.conf.set("spark.sql.adaptive.enabled", "false")
    df, lookup_df = skewed_df(spark_no_aqe)
    partition_sizes = (
        LookupTable(lookup_df, "key")
        .join(df)
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()
    )
    assert partition_sizes["count"].max() < 0.2 * partition_sizes["count"].sum()


def test_duplicate_rows_are_spread_across_partitions(spark):
    spark_no_aqe = spark.newSession()
    spark_no_aqe.conf.set("spark.sql.adaptive.enabled", "false")
    _, lookup_df = skewed_df(spark_no_aqe)
    duplicates_df = spark_no_aqe.range(0, 20_000, numPartitions=40).selectExpr(
        "0L as key", "'same' as note"
    )
    partition_sizes = (
        LookupTable(lookup_df, "key")
        .join(duplicates_df)
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()
    )
    assert partition_sizes["count"].sum() == 20_000
    assert partition_sizes["count"].max() < 6000


@pytest.mark.parametrize(
    "value", ["repeat('x', 300)", "array(struct(repeat('x', 300)))"]
)
def test_single_oversized_value_prevents_broadcast(spark, value):
    assert LookupTable(spark.range(1).selectExpr("id", "'x'"), "id").is_small
    assert not LookupTable(
        spark.range(1).selectExpr("id", f"{value} as value"), "id"
    ).is_small


@pytest.mark.parametrize(
    "query, sql",
    [
        (imagery.composite_nearest_date, imagery_sql.NEAREST_COMPOSITE),
        (blocks.fold_neighbour_leakage, blocks_sql.NEAREST_IN_OTHER_FOLD),
        (register.zone_parcel_scan, register_sql.PARCELS_NEAR_ZONES),
    ],
    ids=["pixels", "neighbours", "boxes"],
)
def test_queries_match_reference_sql_without_broadcast(spark, sample_dir, query, sql):
    assert_same_rows(query(spark, sample_dir), run_duckdb_query(sample_dir, sql))
