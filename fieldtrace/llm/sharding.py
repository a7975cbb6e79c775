"""Shuffle rows into shards reproducibly with a Feistel permutation, using only Spark built-ins."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.common import unique_column_name
from fieldtrace.llm.numbering import with_global_row_number

N_SHARDS = 16
N_ROUNDS = 6
ROWS_PER_FILE = 100_000


def assign_shards(
    docs: DataFrame, n_shards: int = N_SHARDS, seed: int = 42
) -> DataFrame:
    """Add each row's `shard` and its `slot` within the shard, both zero-based and contiguous.

    Rows are numbered by `doc_id`, nulls last, and row i moves to position `permute_index(i)`.
    Positions are assigned to shards round-robin, so shard sizes differ by at most one. Rows with
    the same id are ordered by a hash of all columns, and each duplicate row gets its own position.
    Texts pass through unchanged, whether null or of any length. The result is independent of file
    layout and cluster size.

    Hot ids and heavily duplicated rows are spread over many tasks to avoid skew.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    position_column = unique_column_name(docs, "place")
    numbered, n_rows = with_global_row_number(
        docs, "doc_id", _row_hash(docs), position_column
    )
    permuted = numbered.withColumn(
        position_column, permute_index(F.col(position_column), n_rows, seed)
    )
    shard = (F.col(position_column) % n_shards).cast("int")
    return permuted.withColumns(
        {"shard": shard, "slot": _div(F.col(position_column), n_shards)}
    ).drop(position_column)


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as `shard=S/part=P`.

    Part P is a single file sorted by slot, starting at slot P * `rows_per_file`. This lets multiple
    tasks write each shard, and lets a loader compute which file holds a slot. Files are compressed
    with Zstandard, which stores text in about two thirds of the space that Snappy needs.
    """
    part_column = unique_column_name(sharded, "part")
    with_part = sharded.withColumn(part_column, _div(F.col("slot"), rows_per_file))
    sorted_parts = with_part.repartition("shard", part_column).sortWithinPartitions(
        "shard", part_column, "slot"
    )
    sorted_parts.write.partitionBy("shard", part_column).parquet(
        path, compression="zstd"
    )


def permute_index(index: Column, n_rows: int, seed: int) -> Column:
    """Map `index` through a seeded permutation of [0, `n_rows`).

    The Feistel network's domain size is the smallest perfect square that covers all indices.
    Out-of-range results are cycle-walked back into range. A walk visits each out-of-range value at
    most once, so their count bounds its length, and all walks together take under 4n steps.
    """
    radix = math.isqrt(max(n_rows - 1, 0)) + 1
    n_out_of_range = radix * radix - n_rows

    def apply_feistel_round(value: Column, round_no: Column) -> Column:
        left, right = _div(value, radix), value % radix
        round_hash = F.pmod(F.xxhash64(F.lit(seed), round_no, right), F.lit(radix))
        return right * radix + (left + round_hash) % radix

    def permute(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(N_ROUNDS)), value, apply_feistel_round
        )

    def cycle_walk(value: Column, _: Column) -> Column:
        return F.when(value < n_rows, value).otherwise(permute(value))

    permuted = permute(index.cast("long"))
    cycle_walked = F.aggregate(
        F.array_repeat(F.lit(0), n_out_of_range), permuted, cycle_walk
    )
    return F.when(permuted < n_rows, permuted).otherwise(cycle_walked)


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns as strings with null flags, since Spark cannot hash maps and skips nulls."""
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
    return F.xxhash64(
        *(F.struct(column.isNull(), column.cast("string")) for column in columns)
    )


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
