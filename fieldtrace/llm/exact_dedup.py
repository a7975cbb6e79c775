"""Exact deduplication with a two-pass Bloom filter.

The first pass finds the filter bits that are set more than once. In the second, any row with a bit
set only once is unique, since no other row can share its hash. Only the remaining rows are grouped.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.common import unique_column_name
from fieldtrace.llm.rows import text_bytes, with_lookup
from fieldtrace.llm.words import GOLDEN_RATIO_64, mix64
from fieldtrace.session import checkpoint_to_parquet

BITS_PER_ROW = 16
MAX_PROBES = 5
MAX_BLOOM_FILTER_BYTES = 64 << 20
# Per-task filters are shuffled in segments so that they can be merged in parallel.
SEGMENT_BYTES = 4096
SEGMENT_SCHEMA = "segment int, seen binary, seen_again binary"


def duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_BLOOM_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts of any length are duplicates if they match after lowercasing A-Z; null counts as empty.
    The largest ID in each group is kept, and a null ID only if the group has no other. Identical
    rows each count towards `group_size` and get the same `kept` value.

    Only the Bloom filter is collected to the driver, and it is capped at `max_filter_bytes`. Below
    two bytes per row it yields more false positives, which is slower but gives the same result.
    """
    digests = checkpoint_to_parquet(
        docs.select("doc_id", _digest().alias("text_sha256"))
    )
    is_candidate, groups = _find_duplicate_candidates(digests, max_filter_bytes)
    digest = F.col("text_sha256")
    singleton = F.struct(
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    unique_df = digests.filter(~is_candidate(digest)).withColumn("group", singleton)
    candidates_df = with_lookup(
        digests.filter(is_candidate(digest)), digest, groups, "group"
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("group.keep_id"))
    return unique_df.unionByName(candidates_df).select(
        "doc_id", "group.*", is_kept.alias("kept"), digest
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_BLOOM_FILTER_BYTES
) -> DataFrame:
    """Return the rows `duplicate_groups` keeps, with all columns; identical rows appear once."""
    digests = checkpoint_to_parquet(
        docs.select("doc_id", _digest().alias("text_sha256"))
    )
    is_candidate, groups = _find_duplicate_candidates(digests, max_filter_bytes)
    digest_col = unique_column_name(docs, "digest")
    group_col = unique_column_name(docs, "group")
    hashed_df = docs.withColumn(digest_col, _digest())
    candidate_filter = is_candidate(F.col(digest_col))
    deduplicated_df = (
        with_lookup(
            hashed_df.filter(candidate_filter), F.col(digest_col), groups, group_col
        )
        .filter(F.col("doc_id").eqNullSafe(F.col(group_col).keep_id))
        .drop(group_col)
        .dropDuplicates([digest_col])
    )
    return (
        hashed_df.filter(~candidate_filter)
        .unionByName(deduplicated_df)
        .drop(digest_col)
    )


def _digest() -> Column:
    def lower_case_sha256(texts: pa.Array) -> pa.Array:
        digests = [hashlib.sha256(text.as_py().lower()).hexdigest() for text in texts]
        return pa.array(digests, pa.string())

    return F.arrow_udf(lower_case_sha256, "string")(text_bytes())


def _filter_key(digest: Column) -> Column:
    return F.xxhash64(digest)


def _find_duplicate_candidates(
    digests: DataFrame, max_filter_bytes: int
) -> tuple[Callable[[Column], Column], DataFrame]:
    """Return a predicate for candidate duplicate digests, and the groups of those candidates."""
    spec = _BloomFilterSpec.fitting(digests.count(), max_filter_bytes)
    segments = (
        digests.select(_filter_key(F.col("text_sha256")))
        .mapInArrow(spec.mark, SEGMENT_SCHEMA)
        .repartition("segment")
        .mapInArrow(_merge_segments, SEGMENT_SCHEMA)
    )
    seen_again = np.zeros((spec.n_segments, SEGMENT_BYTES), np.uint8)
    for segment_id, bits in segments.select("segment", "seen_again").collect():
        seen_again[segment_id] = np.frombuffer(bits, np.uint8)
    seen_again_bc = digests.sparkSession.sparkContext.broadcast(seen_again.ravel())

    def all_bits_repeated(keys: pa.Array) -> pa.Array:
        offset, mask = _byte_offsets_and_masks(spec.probes(keys))
        return pa.array((seen_again_bc.value[offset] & mask).all(axis=1))

    def is_candidate(digest: Column) -> Column:
        return F.arrow_udf(all_bits_repeated, "boolean")(_filter_key(digest))

    groups = (
        digests.filter(is_candidate(F.col("text_sha256")))
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return is_candidate, checkpoint_to_parquet(groups)


@dataclass(frozen=True)
class _BloomFilterSpec:
    n_segments: int
    n_probes: int

    @classmethod
    def fitting(cls, n_rows: int, max_bytes: int) -> _BloomFilterSpec:
        n_segments = max(
            1, math.ceil(min(n_rows * BITS_PER_ROW / 8, max_bytes) / SEGMENT_BYTES)
        )
        optimal_probes = round(
            math.log(2) * n_segments * SEGMENT_BYTES * 8 / max(n_rows, 1)
        )
        return cls(n_segments, min(max(optimal_probes, 1), MAX_PROBES))

    def probes(self, keys: pa.Array) -> np.ndarray:
        """Return the bit positions to probe, with one row per key."""
        steps = np.arange(self.n_probes, dtype=np.uint64) * GOLDEN_RATIO_64
        hashes = mix64(keys.to_numpy().view(np.uint64)[:, None] + steps)
        return hashes % np.uint64(self.n_segments * SEGMENT_BYTES * 8)

    def mark(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's filter segments: the bits set at least once and more than once."""
        seen, seen_again = np.zeros((2, self.n_segments * SEGMENT_BYTES), np.uint8)
        for batch in batches:
            bits, counts = np.unique(self.probes(batch.column(0)), return_counts=True)
            offset, mask = _byte_offsets_and_masks(bits)
            np.bitwise_or.at(
                seen_again, offset, np.where(counts > 1, mask, seen[offset] & mask)
            )
            np.bitwise_or.at(seen, offset, mask)
        segments = zip(
            seen.reshape(-1, SEGMENT_BYTES), seen_again.reshape(-1, SEGMENT_BYTES)
        )
        for segment_id, (set_bits, repeated_bits) in enumerate(segments):
            if set_bits.any():
                yield _segment_row(segment_id, set_bits, repeated_bits)


def _byte_offsets_and_masks(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bits >> 3, (1 << (bits & 7)).astype(np.uint8)


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge filter segments. A bit is `seen_again` if one task flagged it or two tasks set it."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for segment_id, *bitmaps in zip(*batch.to_pydict().values()):
            set_bits, repeated_bits = (
                np.frombuffer(bitmap, np.uint8) for bitmap in bitmaps
            )
            seen, seen_again = merged.get(segment_id, (0, 0))
            merged[segment_id] = seen | set_bits, seen_again | repeated_bits | (
                seen & set_bits
            )
    for segment_id, bitmaps in merged.items():
        yield _segment_row(segment_id, *bitmaps)


def _segment_row(
    segment_id: int, seen: np.ndarray, seen_again: np.ndarray
) -> pa.RecordBatch:
    columns = [
        pa.array([segment_id], pa.int32()),
        [seen.tobytes()],
        [seen_again.tobytes()],
    ]
    return pa.record_batch(columns, ["segment", "seen", "seen_again"])
