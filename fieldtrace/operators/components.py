"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.session import checkpoint_to_parquet


def connected_components(edges: DataFrame, finish_below: int = 0) -> DataFrame:
    """Return `node` and `component` for every node with an edge (`a`, `b`) to another node.

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbours. This removes a constant fraction of the nodes, so even long chains converge in a few
    iterations, each smaller than the last. If `finish_below` is set, a single task runs union-find
    once at most that many edges remain, skipping the last iterations without changing components.
    """
    mappings = []
    edges = checkpoint_to_parquet(edges.filter("a != b").select("a", "b"))
    while edges.count() > finish_below:
        adjacency = edges.selectExpr("stack(2, a, b, b, a) as (node, neighbour)")
        candidates = [
            F.struct(
                F.xxhash64(F.lit(len(mappings)), endpoint).alias("lot"),
                F.col(endpoint).alias("name"),
            )
            for endpoint in ("node", "neighbour")
        ]
        mapping = checkpoint_to_parquet(
            adjacency.groupBy("node").agg(
                F.min(F.least(*candidates))["name"].alias("component")
            )
        )
        mappings.append(mapping)
        edges = checkpoint_to_parquet(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) as a", "greatest(new_a, new_b) as b")
            .distinct()
        )

    components = edges.toDF("node", "component")
    if finish_below:
        components = edges.coalesce(1).mapInArrow(
            _union_find_partition, components.schema
        )
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(*batch.to_pydict().values()):
            parent[find_root(a)] = find_root(b)
    if parent:
        columns = [
            pa.array(list(nodes), batch["a"].type)
            for nodes in (parent, map(find_root, parent))
        ]
        yield pa.record_batch(columns, ["node", "component"])
