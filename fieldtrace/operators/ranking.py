"""Row numbering in a specified or random order, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A three-digit hexadecimal hash prefix splits a group into 4,096 evenly sized buckets.
HASH_BUCKET_DIGITS = 3


def random_sort_key(seed: int, *id_cols: str) -> Column:
    """Return a uniform pseudorandom sort key that depends only on `seed` and `id_cols`."""
    parts = (F.col(name).cast("string") for name in id_cols)
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *parts))


def with_position(
    df: DataFrame, sort_key: Column, bucket: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based `position` in its group and the `group_size`.

    `sort_key` must be unique within a group, and `bucket` must be non-decreasing in `sort_key`.
    Rows are numbered within each bucket, then offset by the total size of the preceding buckets.
    """
    keys = [*within, "bucket"]
    group_window = Window.partitionBy(*within)
    size = F.col("count")
    bucket_window = Window.partitionBy(*keys).orderBy(sort_key)
    bucketed = df.withColumn("bucket", bucket)
    offsets = (
        bucketed.groupBy(*keys)
        .count()
        .select(
            *keys,
            (F.sum(size).over(group_window.orderBy("bucket")) - size).alias(
                "bucket_start"
            ),
            F.sum(size).over(group_window).alias("group_size"),
        )
    )
    return (
        bucketed.withColumn("position", F.row_number().over(bucket_window))
        .join(offsets, keys)
        .withColumn("position", F.col("bucket_start") + F.col("position") - 1)
        .drop("bucket", "bucket_start")
    )


def with_random_position(
    df: DataFrame, seed: int, id_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Apply `with_position` in a seeded random order that is independent for each group."""
    sort_key = random_sort_key(seed, *within, id_col)
    return with_position(
        df, sort_key, F.substring(sort_key, 1, HASH_BUCKET_DIGITS), within
    )
