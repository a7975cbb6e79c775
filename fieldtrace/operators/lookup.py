"""Join a large DataFrame to a lookup table when the join keys may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fieldtrace.functions.common import scalar_columns, unique_column_name, sum_columns
from fieldtrace.session import checkpoint

MAX_BROADCAST_BYTES = 32 << 20
# Hash table overhead per row, excluding its values.
ROW_BYTES = 48
# No key outside the top 1,000 can account for more than 0.1% of the rows.
N_HOT_KEYS = 1000
# Target rows per salt bucket of a hot key. The cap on buckets exceeds the number of tasks.
ROWS_PER_SALT = 200_000
MAX_SALTS = 20_000
# Rows sampled per salt bucket to detect hot keys. Sampling does not affect the join result.
SAMPLED_PER_SALT = 100


class LookupTable:
    """A table with one or a few rows per key, such as a zone or block. Its size is estimated once.

    A small table is broadcast. A large one uses a shuffle join, with hot keys salted across many
    tasks. Spark's own skew join optimization is not enough: it skips joins that are preceded or
    followed by an aggregation on the same key.

    The table is read more than once, so checkpoint it if it is expensive to compute. `allowance`
    multiplies the broadcast threshold.
    """

    def __init__(self, table: DataFrame, *keys: str, allowance: int = 1):
        self.table, self.keys = table, list(keys)
        field_sizes = (
            _estimate_size_bytes(table[field.name], field.dataType)
            for field in table.schema
        )
        n_bytes = table.agg(F.sum(ROW_BYTES + sum_columns(field_sizes))).first()[0] or 0
        self.is_small = n_bytes <= allowance * MAX_BROADCAST_BYTES

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table. `how` must be 'inner' or one of the left join types."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)

        salt_col = unique_column_name(df, "salt")
        hot_keys = F.broadcast(self._hot_keys(df).toDF(*self.keys, salt_col))
        n_salts = F.coalesce(salt_col, F.lit(1))
        # The partition id spreads exact duplicates. Unlike a row counter, it is stable on retry.
        row_salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *scalar_columns(df)), n_salts
        )
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        salted = df.join(hot_keys, self.keys, "left").withColumn(salt_col, row_salt)
        replicated = self.table.join(hot_keys, self.keys, "left").withColumn(
            salt_col, all_salts
        )
        return salted.join(replicated.hint("merge"), [*self.keys, salt_col], how).drop(
            salt_col
        )

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Estimate the most frequent keys and the number of salt buckets each needs."""
        fraction = min(1.0, SAMPLED_PER_SALT / ROWS_PER_SALT)
        counts = (
            df.select(self.keys).sample(fraction, seed=0).groupBy(self.keys).count()
        )
        n_salts = F.least(
            F.ceil(F.col("count") / fraction / ROWS_PER_SALT), F.lit(MAX_SALTS)
        )
        top_keys = counts.orderBy(F.desc("count")).limit(N_HOT_KEYS)
        return checkpoint(top_keys.select(*self.keys, n_salts))


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(kind, StructType):
        payload_bytes = sum_columns(
            _estimate_size_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
    elif isinstance(kind, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    else:
        return F.lit(8)
    return 8 + F.coalesce(payload_bytes, F.lit(0))
