"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

import json
import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrace.functions.common import unique_column_name
from fieldtrace.operators.lookup import LookupTable


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def row_key(id_column: str = "doc_id", content: str | Column = "text") -> Column:
    """Build a compact join key that distinguishes rows even with duplicate or null ids.

    Spark compares structs field by field and treats two null fields as equal.
    """
    return F.struct(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(content).alias("content")
    )


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array that is a single query plan node, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def filter_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose `key` is in the materialized one-column table `keys`; 'left_anti' inverts."""
    key_name = unique_column_name(df, "key")
    return (
        LookupTable(keys.toDF(key_name), key_name)
        .join(df.withColumn(key_name, key), how)
        .drop(key_name)
    )


def with_lookup(df: DataFrame, key: Column, table: DataFrame, name: str) -> DataFrame:
    """Add a struct column `name` with the row of the materialized `table` that matches `key`.

    The table's first column is the join key. The struct is null for unmatched rows.
    """
    key_name = unique_column_name(df, f"{name}_key")
    key_column, *value_columns = table.columns
    entries = table.select(
        F.col(key_column).alias(key_name), F.struct(*value_columns).alias(name)
    )
    return (
        LookupTable(entries, key_name)
        .join(df.withColumn(key_name, key), "left")
        .drop(key_name)
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)
