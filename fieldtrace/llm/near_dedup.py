"""Near-duplicate detection using LSH on HyperMinHash sketches, verified on the full shingle sets.

Every pair of sets that shares an LSH bucket is covered without enumerating the bucket's pairs:

1. Collapse identical sets into one node, so exact duplicates add no further cost.
2. Use each bucket's first node as its pivot. Estimate each node's similarity to its most frequent
   pivot, then verify it. This connects most of a near-duplicate group at linear cost.
3. Skip buckets whose nodes are now all connected. In the rest, prune nodes with too few shingles
   in other components. This eliminates candidate groups that only share a passage.
4. Compare the remaining nodes in tiles (pairs of blocks) of bounded size, only across components.
   Each tile emits only the links that merge components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.llm.hyperminhash import HyperMinHash
from fieldtrace.llm.rows import filter_by_keys, row_key, text_bytes
from fieldtrace.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    split_batches,
    build_lowercase_table,
    hash_shingles,
)
from fieldtrace.operators.components import connected_components
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.session import target_partition_count, checkpoint_to_parquet

BYTE_TABLE = build_lowercase_table(WHITE_SPACE)
SKETCH_SCHEMA = (
    "row struct<id: long, content: long>, size long, set_id binary, registers binary"
)
SHINGLE_SET_SCHEMA = "node long, pivot long, is_pivot boolean, size long, registers binary, shingles array<long>"
# Fixed per-node overhead, measured in shingles, used when sizing tiles.
NODE_WEIGHT = 1000
MIN_BLOCK_WEIGHT = 32 * NODE_WEIGHT
LINKS_PER_TASK = 200_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents are linked if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `min_percent`. See `HyperMinHash` for `band_registers` and `miss_rate`.
    A tile holds two blocks of up to about `block_shingles` shingles each.
    """

    min_percent: int = 80
    shingle_words: int = 5
    band_registers: int = 5
    miss_rate: float = 1e-6
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "min_percent lies in 1 to 100, and a shingle has at least one word"
            )

    def sketcher(self) -> HyperMinHash:
        return HyperMinHash(self.min_percent / 100, self.band_registers, self.miss_rate)

    def is_reached(self, n_common, size_a, size_b):
        """Return whether the overlap meets the Jaccard threshold. Accepts columns or arrays."""
        return 100 * n_common >= self.min_percent * (size_a + size_b - n_common)


def near_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row, including duplicates.

    The full text is lowercased (ASCII only) and split on whitespace. A text shorter than the
    shingle width forms a single shingle. Null or blank texts have no shingles and are never linked.
    `component_id` is the smallest `doc_id` in the connected component, and that row is kept. A row
    with a null id is kept only if its component has no non-null id.
    """
    groups = _assign_components(docs, settings).withColumn("doc_id", F.col("row.id"))
    return groups.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one unchanged copy of each row that `near_duplicate_groups` marks as `kept`."""
    keep_counts = (
        _assign_components(docs, settings)
        .groupBy("row")
        .agg(F.count_if("kept").alias("times"))
    )
    duplicate_keys = checkpoint_to_parquet(keep_counts.filter("times != 1"))
    unique_docs = filter_by_keys(
        docs, row_key(), duplicate_keys.select("row"), "left_anti"
    )
    exact_duplicate_keys = duplicate_keys.filter("times > 1").select("row")
    if exact_duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, row_key(), exact_duplicate_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_components(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    texts = docs.select(row_key().alias("row"), text_bytes().alias("text"))
    sketches = checkpoint_to_parquet(_compute_sketches(texts, settings))
    nodes = checkpoint_to_parquet(_distinct_sets(sketches))
    members = checkpoint_to_parquet(_shared_buckets(nodes, settings.sketcher()))
    sets = checkpoint_to_parquet(
        _recompute_shingle_sets(
            texts, checkpoint_to_parquet(_find_candidates(nodes, members)), settings
        )
    )

    labels = _find_roots(_verify_pivot_links(sets, settings))
    candidates = checkpoint_to_parquet(
        _prune_candidates(
            _unresolved_bucket_members(members, labels), labels, sets, settings
        )
    )
    links = _tile_links(candidates, sets, settings)
    label_components = checkpoint_to_parquet(
        connected_components(links, finish_below=LINKS_PER_TASK)
    )

    label_lookup = LookupTable(label_components.toDF("label", "component"), "label")
    assignments = label_lookup.join(
        _with_label(nodes.drop("row", "registers"), labels), "left"
    )
    assignments = assignments.withColumn("component", F.coalesce("component", "label"))
    components = assignments.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("n_rows").alias("n_rows")
    )
    duplicate_groups = LookupTable(
        checkpoint_to_parquet(components.filter("n_rows > 1").drop("n_rows")),
        "component",
    )
    set_lookup = LookupTable(
        checkpoint_to_parquet(
            duplicate_groups.join(assignments).select("set_id", "component_id")
        ),
        "set_id",
    )
    return (
        set_lookup.join(sketches.drop("registers"), "left")
        .withColumn("component_id", F.coalesce("component_id", "row.id"))
        .withColumn("kept", F.col("row.id").eqNullSafe(F.col("component_id")))
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = TokenizedTexts(texts.to_pylist(), BYTE_TABLE)
    shingles = hash_shingles(words.codes, width)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            sets.append(hash_shingles(words.codes[start:end], max(end - start, 1)))
        else:
            sorted_hashes = np.sort(shingles[start : end - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


def _sketch_columns(
    sets: list[np.ndarray], sketcher: HyperMinHash
) -> tuple[pa.Array, pa.Array]:
    """Return the set sizes and sketch registers as Arrow arrays."""
    registers = [
        sketcher.sketch(hashes).tobytes() if len(hashes) else b"" for hashes in sets
    ]
    return pa.array(map(len, sets), pa.int64()), pa.array(registers, pa.binary())


def _register_matrix(
    registers: pa.Array | pa.ChunkedArray, sketcher: HyperMinHash
) -> np.ndarray:
    buffer = b"".join(registers.to_pylist())
    return np.frombuffer(buffer, np.uint16).reshape(-1, sketcher.n_registers)


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    sketcher = settings.sketcher()

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = _shingle_sets(chunk["text"], settings.shingle_words)
            sizes, registers = _sketch_columns(sets, sketcher)
            set_ids = [
                hashlib.blake2b(hashes, digest_size=16).digest() for hashes in sets
            ]
            columns = [chunk["row"], sizes, set_ids, registers]
            yield pa.record_batch(columns, ["row", "size", "set_id", "registers"])

    return texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Assign a `node` id per distinct set. Ids only guide the search; checkpoint to stabilize them."""
    return (
        sketches.filter("size > 0")
        .groupBy("set_id", "registers")
        .agg(
            F.min("row").alias("row"),
            F.min("row.id").alias("first_id"),
            F.count("*").alias("n_rows"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _shared_buckets(nodes: DataFrame, sketcher: HyperMinHash) -> DataFrame:
    """Return every `node` of each multi-node `bucket`, with its smallest node id as `pivot`."""
    band_bytes = 2 * sketcher.band_registers
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(sketcher.n_bands)
    )
    members = nodes.select("node", F.explode(F.array(*band_hashes)).alias("bucket"))
    bounds = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    return LookupTable(
        checkpoint_to_parquet(bounds.filter("pivot != last").drop("last")), "bucket"
    ).join(members)


def _find_candidates(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, each with a representative `row`, `pivot` and `is_pivot`."""
    node_pivots = members.groupBy("node").agg(
        F.mode(F.nullif("pivot", "node"), deterministic=True).alias("pivot"),
        F.bool_or(F.col("pivot") == F.col("node")).alias("is_pivot"),
    )
    return nodes.select("node", "row").join(node_pivots, "node")


def _recompute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Recompute `shingles`, `size` and `registers` from one text per candidate node."""
    sketcher = settings.sketcher()

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = _shingle_sets(chunk["text"], settings.shingle_words)
            shingles = pa.array(
                [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
            )
            node_pivots = chunk.drop_columns("text")
            columns = [*node_pivots.columns, *_sketch_columns(sets, sketcher), shingles]
            yield pa.record_batch(
                columns, [*node_pivots.schema.names, "size", "registers", "shingles"]
            )

    candidate_texts = (
        LookupTable(candidates, "row")
        .join(texts)
        .select("node", "pivot", "is_pivot", "text")
    )
    return candidate_texts.dropDuplicates(["node"]).mapInArrow(
        shingle_batches, SHINGLE_SET_SCHEMA
    )


def _verify_pivot_links(sets: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return the (`node`, `pivot`) pairs that pass both the estimated and exact Jaccard checks."""
    sketcher = settings.sketcher()

    def estimate_jaccard(
        a: pa.Array, b: pa.Array, sizes_a: pa.Array, sizes_b: pa.Array
    ) -> pa.Array:
        matches = (_register_matrix(a, sketcher) == _register_matrix(b, sketcher)).sum(
            axis=1
        )
        return pa.array(
            sketcher.jaccard(matches, sizes_a.to_numpy(), sizes_b.to_numpy())
        )

    # Salt the join to avoid skew: spread a large group across tasks and replicate its pivot.
    salt = F.pmod(F.xxhash64("node"), F.lit(target_partition_count(sets.sparkSession)))
    salted_nodes = sets.filter("pivot is not null").withColumn("part", salt)
    pivots = sets.filter("is_pivot").select("node", "size", "registers", "shingles")
    salted_pivots = LookupTable(
        salted_nodes.select("pivot", "part").distinct(), "pivot"
    ).join(pivots.toDF("pivot", "pivot_size", "pivot_registers", "pivot_shingles"))
    estimate = F.arrow_udf(estimate_jaccard, "double")(
        "registers", "pivot_registers", "size", "pivot_size"
    )
    n_common = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    meets_threshold = settings.is_reached(n_common, F.col("size"), F.col("pivot_size"))
    is_linked = F.when(estimate >= sketcher.min_estimate, meets_threshold)
    return (
        salted_nodes.join(salted_pivots, ["pivot", "part"])
        .filter(is_linked)
        .select("node", "pivot")
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Return each `node` of a forest with its root as `label`, using pointer jumping."""
    labels = checkpoint_to_parquet(parents.toDF("node", "label"))
    while True:
        ancestors = LookupTable(labels.toDF("label", "further"), "label").join(
            labels, "left"
        )
        if ancestors.filter("further is not null").count() == 0:
            return labels
        labels = checkpoint_to_parquet(
            ancestors.select("node", F.coalesce("further", "label").alias("label"))
        )


def _with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = LookupTable(labels, "node").join(df, "left")
    return labelled.withColumn("label", F.coalesce("label", "node"))


def _unresolved_bucket_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `node` and `label` of every member of a bucket that spans multiple components.

    Buckets with the same largest component form one candidate group, with that component's label
    in `crowd`, so that nodes which collide in many bands are compared only once.
    """
    labelled = _with_label(members, labels)
    buckets = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("crowd"),
            F.count("*").alias("n"),
        )
    )
    unresolved = LookupTable(
        checkpoint_to_parquet(buckets.filter("n > 1").drop("n")), "bucket"
    )
    return checkpoint_to_parquet(
        unresolved.join(labelled).select("crowd", "node", "label").distinct()
    )


def _prune_candidates(
    candidates: DataFrame,
    labels: DataFrame,
    sets: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Keep the candidates that could link to another component, adding `size` and `n_open`.

    `n_open` counts a node's shingles that occur in other components, an upper bound on any overlap.
    """
    candidate_lookup = LookupTable(candidates, "node")
    shingles = _with_label(candidate_lookup.join(sets, "left_semi"), labels).select(
        "node", "label", "size", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("is_open")
    )
    shared_shingles = checkpoint_to_parquet(
        shingle_flags.filter("is_open").select("shingle")
    )
    shared_counts = (
        filter_by_keys(shingles.drop("label"), F.col("shingle"), shared_shingles)
        .groupBy("node", "size")
        .agg(F.count("*").alias("n_open"))
    )
    can_meet_threshold = settings.is_reached(
        F.col("n_open"), F.col("size"), F.col("n_open")
    )
    return candidate_lookup.join(shared_counts.filter(can_meet_threshold))


def _tile_links(
    candidates: DataFrame, sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return enough links (`a`, `b`) between labels to connect all matches in each candidate group.

    A group's dominant component gets its own blocks, which are never compared with each other, so
    a huge component with a few other nodes needs only linearly many tiles. Blocks shrink to the
    average load per task, so that even a single group is processed in parallel.
    """
    is_dominant = F.col("label") == F.col("crowd")
    weight = F.col("size") + NODE_WEIGHT
    weight_per_task = (
        candidates.agg(F.sum(weight)).first()[0] or 0
    ) / target_partition_count(sets.sparkSession)
    block_weight = min(max(weight_per_task, MIN_BLOCK_WEIGHT), settings.block_shingles)

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_weight)

    block_counts = candidates.groupBy("crowd").agg(
        count_blocks(~is_dominant).alias("n_outer"),
        count_blocks(is_dominant).alias("n_inner"),
        (F.min("label") != F.max("label")).alias("is_mixed"),
    )
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    node_hash = F.xxhash64("node")
    block = F.when(is_dominant, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_paired_blocks = F.when(is_dominant, n_outer).otherwise(n_outer + n_inner)
    block_assignments = (
        LookupTable(checkpoint_to_parquet(block_counts.filter("is_mixed")), "crowd")
        .join(candidates)
        .select(
            "crowd",
            "node",
            "label",
            "n_open",
            block.alias("block"),
            n_paired_blocks.alias("n"),
        )
    )
    tiles = (
        LookupTable(checkpoint_to_parquet(block_assignments), "node")
        .join(sets)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    sketcher = settings.sketcher()

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, sketcher, settings)

    return tiles.groupBy("crowd", "low", "high").applyInArrow(
        find_links, "a long, b long"
    )


def _link_tile(
    tile: pa.Table, sketcher: HyperMinHash, settings: SimilaritySettings
) -> pa.Table:
    """Compare a tile's two blocks, filtering pairs by overlap bound, estimate, then exact Jaccard."""
    label, size, n_open, block = (
        tile[name].to_numpy().copy() for name in ("label", "size", "n_open", "block")
    )
    registers = _register_matrix(tile["registers"], sketcher)
    shingles = [hashes.view(np.uint64) for hashes in tile["shingles"].to_numpy()]
    second_block = np.flatnonzero(block == tile["high"][0].as_py())
    links = []
    for node in np.flatnonzero(block == tile["low"][0].as_py()):
        candidates = second_block[label[second_block] != label[node]]
        candidates = candidates[
            (candidates > node) | (block[candidates] != block[node])
        ]
        max_overlap = np.minimum(n_open[node], n_open[candidates])
        candidates = candidates[
            settings.is_reached(max_overlap, size[node], size[candidates])
        ]
        matches = (registers[candidates] == registers[node]).sum(axis=1)
        estimates = sketcher.jaccard(matches, size[node], size[candidates])
        n_to_verify = np.count_nonzero(estimates >= sketcher.min_estimate)
        for other in candidates[np.argsort(-estimates)[:n_to_verify]]:
            if label[other] == label[node]:
                continue
            nearest = shingles[node].take(
                shingles[node].searchsorted(shingles[other]), mode="clip"
            )
            n_common = np.count_nonzero(nearest == shingles[other])
            if settings.is_reached(n_common, size[node], size[other]):
                links.append((label[node], label[other]))
                label[label == label[other]] = label[node]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])
