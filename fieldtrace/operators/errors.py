"""Spatial analysis of prediction errors, by block and by connected cluster."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.grid import centroid_block_id
from fieldtrace.operators.components import connected_components
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.metrics import is_correct
from fieldtrace.operators.nearest import nearest_sites
from fieldtrace.operators.splits import with_block
from fieldtrace.session import checkpoint, checkpoint_to_parquet
from fieldtrace.settings import Settings

# At 0.7, a bin's diagonal is just under the link distance and links reach at most two bins away.
BIN_SIZE_LINK_RATIO = 0.7
# Edges are undirected, so only one of each pair of opposite offsets is needed.
FORWARD_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=2) if offset > (0, 0)
]


def block_errors(
    predictions: DataFrame, group_cols: Sequence[str], settings: Settings
) -> DataFrame:
    """Compute the error rate, misclassified hectares and most frequent confusion per block."""
    n, is_error = F.col("n"), ~is_correct()
    return (
        with_block(predictions, settings)
        .groupBy(*group_cols, "block", "code_cultu", "predicted")
        .agg(F.count("*").alias("n"), F.sum("surf_parc").alias("ha"))
        .groupBy(*group_cols, "block")
        .agg(
            F.sum(n).alias("n_parcels"),
            F.zeroifnull(F.sum(F.when(is_error, n))).alias("n_errors"),
            F.zeroifnull(F.sum(F.when(is_error, F.col("ha")))).alias("error_ha"),
            F.min(F.when(is_error, F.struct(-n, "code_cultu", "predicted"))).alias(
                "top"
            ),
        )
        .select(
            *group_cols,
            "block",
            "n_parcels",
            "n_errors",
            (F.col("n_errors") / F.col("n_parcels")).alias("error_rate"),
            "error_ha",
            F.col("top.code_cultu").alias("top_true"),
            F.col("top.predicted").alias("top_predicted"),
        )
    )


def cluster_errors(
    predictions: DataFrame, group_cols: Sequence[str], link_m: float
) -> DataFrame:
    """Assign each error to a single-linkage cluster with a maximum link distance of `link_m`.

    Errors are grouped into grid bins small enough that all errors in a bin are linked. The bins
    are the graph's nodes, so there are at most twelve edges per bin regardless of error density.
    """
    bin_size_m = link_m * BIN_SIZE_LINK_RATIO

    def bin_key(east: Column | int = 0, north: Column | int = 0) -> Column:
        return F.concat_ws("|", *group_cols, centroid_block_id(bin_size_m, east, north))

    errors = checkpoint_to_parquet(
        predictions.filter(~is_correct()).withColumn("node", bin_key())
    )
    x = F.col("x_centroid").alias("x")
    y = F.col("y_centroid").alias("y")
    offsets_sql = ", ".join(
        f"struct({east}, {north})" for east, north in FORWARD_NEIGHBOUR_OFFSETS
    )
    probes = (
        errors.selectExpr("*", f"inline(array({offsets_sql})) as (east, north)")
        .withColumn("area", bin_key(F.col("east"), F.col("north")))
        .select(
            "id_parcel",
            F.col("node").alias("a"),
            F.col("area").alias("b"),
            "area",
            x,
            y,
        )
    )
    sites = errors.select(
        F.col("node").alias("area"), F.col("id_parcel").alias("site_id"), x, y
    )
    matches = nearest_sites(probes, ["id_parcel", "a", "b"], sites, link_m)
    edges = matches.select("a", "b").distinct()

    members = checkpoint_to_parquet(
        errors.join(connected_components(edges), "node", "left").select(
            *group_cols,
            "id_parcel",
            "surf_parc",
            F.coalesce("component", "node").alias("component"),
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("id_parcel").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.zeroifnull(F.sum("surf_parc")).alias("cluster_ha"),
    )
    return (
        LookupTable(checkpoint(clusters), "component")
        .join(members)
        .drop("component", "surf_parc")
    )
