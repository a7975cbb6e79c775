"""Global row numbering in key order, with one shuffle and no single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrace.functions.common import unique_column_name
from fieldtrace.llm.rows import array_literal
from fieldtrace.session import checkpoint_to_parquet

SAMPLED_KEYS_PER_RANGE = 40


def with_global_row_number(
    df: DataFrame, key: str, tiebreaker: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based row number in `output_col`, along with the total row count.

    Rows are ordered by `key` (string or integer, nulls last), then by the 64-bit hash `tiebreaker`.
    They are range-partitioned on sampled boundaries, numbered within each range, and offset by the
    sizes of the preceding ranges. Sampling only balances the load and never affects the numbering.

    A hot key that spans several ranges is split by `tiebreaker`. If duplicate rows still span
    several, the input is checkpointed with unique ids so they are split the same way on every retry.

    The key is scanned three times before the full rows are read, so checkpoint costly inputs first.
    """
    n_rows = df.count()
    id_col, range_col = (
        unique_column_name(df, f"{output_col}_{suffix}")
        for suffix in ("serial", "range")
    )
    sort_keys = (F.col(key).isNull(), F.col(key))
    partitioner = _RangePartitioner(df, n_rows, *sort_keys)
    if partitioner.has_hot_value:
        partitioner = _RangePartitioner(df, n_rows, *sort_keys, tiebreaker)
    if partitioner.has_hot_value:
        df = checkpoint_to_parquet(
            df.withColumn(id_col, F.monotonically_increasing_id())
        )
        partitioner = _RangePartitioner(
            df, n_rows, *sort_keys, tiebreaker, F.col(id_col)
        )

    with_range = df.withColumn(range_col, partitioner.number())
    range_sizes = dict(with_range.groupBy(range_col).count().collect())
    offsets = [0]
    for range_id in range(len(partitioner.cuts)):
        offsets.append(offsets[-1] + range_sizes.get(range_id, 0))

    offset = F.get(array_literal(offsets, "bigint"), range_col)
    local_index = (
        F.row_number().over(
            Window.partitionBy(range_col).orderBy(*sort_keys, tiebreaker)
        )
        - 1
    )
    return (
        with_range.withColumn(output_col, offset + local_index).drop(range_col, id_col),
        n_rows,
    )


class _RangePartitioner:
    """Splits `df` by `order` into one range per shuffle partition, at sampled boundaries (`cuts`)."""

    def __init__(self, df: DataFrame, n_rows: int, *order: Column):
        self.position = F.struct(
            *(column.alias(f"part_{i}") for i, column in enumerate(order))
        )
        keys_df = df.select(self.position)
        self.position_type = keys_df.schema[0].dataType.simpleString()

        n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        fraction = min(1.0, n_ranges * SAMPLED_KEYS_PER_RANGE / max(n_rows, 1))
        sampled_keys = sorted(
            row[0] for row in keys_df.sample(fraction, seed=0).collect()
        )
        self.cuts = sampled_keys[SAMPLED_KEYS_PER_RANGE::SAMPLED_KEYS_PER_RANGE]
        self.has_hot_value = len(set(self.cuts)) < len(self.cuts)

    def number(self) -> Column:
        """Return each row's range id (the number of boundaries below it), using binary search."""
        n_bounds = len(self.cuts)
        bounds = array_literal(
            [bound.asDict() for bound in self.cuts], self.position_type
        )
        steps = [1 << bit for bit in reversed(range(n_bounds.bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            can_advance = (index + step <= n_bounds) & (
                F.get(bounds, index + step - 1) < self.position
            )
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(array_literal(steps, "int"), F.lit(0), advance)
