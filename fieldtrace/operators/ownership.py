"""Assign grid cells to parcels and compute per-parcel statistics from the data cube."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrace.operators.classes import rank_classes
from fieldtrace.operators.erosion import ParcelCores
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.pixels import ZONE_CELL
from fieldtrace.operators.register import ZONE_PARCEL
from fieldtrace.session import checkpoint, target_partition_count
from fieldtrace.settings import Settings

# Cells are joined to their owners in tiles of 2^3 x 2^3 cells, so a tile's bitmask fits in a long.
TILE_BITS = 3
ZONE_TILE = ("tile", "zone_id")


def select_target_classes(eroded_parcels: DataFrame, settings: Settings) -> DataFrame:
    """Select and rank the most frequent crop codes with enough distinct parcels after erosion."""
    labelled = eroded_parcels.filter(F.col("code_cultu").isNotNull())
    counts = labelled.groupBy("code_cultu").agg(
        F.count_distinct("id_parcel").alias("n_parcels")
    )
    frequent = counts.filter(F.col("n_parcels") >= settings.min_parcels_per_class)
    top_classes = frequent.orderBy(F.desc("n_parcels"), "code_cultu").limit(
        settings.max_classes
    )
    return rank_classes(top_classes)


def filter_target_classes(cores: ParcelCores, settings: Settings) -> ParcelCores:
    """Filter parcel cores to the classes returned by `select_target_classes`."""
    codes = [
        row.code_cultu
        for row in select_target_classes(cores.parcels, settings).collect()
    ]
    is_target = F.col("code_cultu").isin(codes)
    return ParcelCores(cores.parcels.filter(is_target), cores.runs.filter(is_target))


def cell_owners(runs: DataFrame) -> DataFrame:
    """Return one row per covered cell with its owner `id_parcel` and overlap count `n_claims`.

    Overlaps resolve to the last parcel in the source file (highest `fid`, then highest id). Only
    runs are shuffled, after identical ones are merged; they are exploded into cells in the task
    that resolves their grid row. The data is range-partitioned by zone and grid row.
    """
    merged = runs.groupBy("zone_id", "cell_y", "first_x", "last_x").agg(
        F.max(F.struct("fid", "id_parcel")).alias("claimant"),
        F.count("*").alias("n_claims"),
    )
    file_order_window = Window.partitionBy("zone_id", "cell_y").orderBy("claimant")
    return (
        merged.repartitionByRange(
            target_partition_count(runs.sparkSession), "zone_id", "cell_y"
        )
        .withColumn("priority", F.row_number().over(file_order_window))
        .withColumn("cell_x", F.explode(F.sequence("first_x", "last_x")))
        .groupBy(*ZONE_CELL)
        .agg(
            F.max_by("claimant.id_parcel", "priority").alias("id_parcel"),
            F.sum("n_claims").cast("int").alias("n_claims"),
        )
    )


def owned_cell_counts(owners: DataFrame) -> DataFrame:
    return owners.groupBy(*ZONE_PARCEL).agg(F.count("*").alias("n_cells"))


def parcels_without_cells(cores: ParcelCores, owners: DataFrame) -> DataFrame:
    """Return eroded parcels with no cells: 'too_thin' for a cell centre, or 'covered' by others."""
    cell_counts = cores.runs.groupBy(*ZONE_PARCEL).agg(
        F.sum(F.col("last_x") - F.col("first_x") + 1).alias("n_claimed")
    )
    reason = F.when(F.col("n_claimed") == 0, "too_thin").otherwise("covered")
    return (
        cores.parcels.join(
            owners.select(*ZONE_PARCEL).distinct(), list(ZONE_PARCEL), "left_anti"
        )
        .join(cell_counts, list(ZONE_PARCEL), "left")
        .fillna(0, ["n_claimed"])
        .select(
            *ZONE_PARCEL, "code_cultu", "surf_parc", reason.alias("reason"), "n_claimed"
        )
    )


def filter_to_cell_zones(cells: DataFrame, df: DataFrame) -> DataFrame:
    """Filter `df` to the zones present in `cells`, which are often a small subset."""
    return LookupTable(checkpoint(cells.select("zone_id").distinct()), "zone_id").join(
        df, "left_semi"
    )


def with_owner(
    cells: DataFrame, owners: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Return the rows of owned cells with their `id_parcel`, partitioned by zone and `tile`.

    Neighbouring cells are colocated, so partial aggregation per parcel reduces later shuffles.
    """
    entries = F.collect_list(F.struct(_index_in_tile(), "id_parcel"))
    tiles = (
        _with_tile(owners)
        .groupBy(*ZONE_TILE)
        .agg(F.map_from_entries(entries).alias("owners"))
    )
    tiled_cells = (
        _with_tile(cells).repartition(n_partitions, *ZONE_TILE)
        if n_partitions
        else _with_tile(cells)
    )
    # Force a sort-merge join: owners compress so well that Spark might otherwise broadcast them.
    return (
        tiled_cells.join(tiles.hint("merge"), list(ZONE_TILE))
        .filter(F.map_contains_key("owners", _index_in_tile()))
        .withColumn("id_parcel", F.col("owners")[_index_in_tile()])
        .drop("owners")
    )


def observed_parcel_counts(cube: DataFrame, owners: DataFrame) -> DataFrame:
    """Count the parcels that own at least one observed cell, per zone and period.

    Cells are packed into per-tile bitmasks, so only one bit per cell is shuffled.
    """
    mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _index_in_tile())
    )
    observed_masks = (
        _with_tile(cube).groupBy(*ZONE_TILE, "period_start").agg(mask.alias("valued"))
    )
    parcel_masks = (
        _with_tile(owners).groupBy(*ZONE_TILE, "id_parcel").agg(mask.alias("owned"))
    )
    return (
        observed_masks.join(parcel_masks.hint("merge"), list(ZONE_TILE))
        .filter(F.col("valued").bitwiseAND(F.col("owned")) != 0)
        .groupBy("zone_id", "period_start")
        .agg(F.count_distinct("id_parcel").alias("n_parcels"))
    )


def zonal_statistics(cube: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute count, mean, min, max and sample stddev of composite NDVI per parcel and period."""
    return (
        with_owner(cube, owners)
        .groupBy(*ZONE_PARCEL, "period_start")
        .agg(
            F.count("*").alias("n_valid"),
            F.avg("ndvi").alias("mean_ndvi"),
            F.min("ndvi").alias("min_ndvi"),
            F.max("ndvi").alias("max_ndvi"),
            F.stddev_samp("ndvi").alias("std_ndvi"),
        )
    )


def count_per_zone(zones: DataFrame, stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per zone with a row-count column for each stage."""
    tagged = (
        df.select("zone_id", F.lit(name).alias("stage")) for name, df in stages.items()
    )
    all_zones = zones.select("zone_id", F.lit(None).cast("string").alias("stage"))
    return (
        reduce(DataFrame.unionByName, tagged, all_zones)
        .groupBy("zone_id")
        .agg(*(F.count_if(F.col("stage") == name).alias(name) for name in stages))
    )


def _with_tile(cells: DataFrame) -> DataFrame:
    row, column = (
        F.shiftright(name, TILE_BITS).cast("long") for name in ("cell_y", "cell_x")
    )
    return cells.withColumn("tile", F.shiftleft(row, 32) + column)


def _index_in_tile() -> Column:
    row, column = (
        F.col(name).bitwiseAND(2**TILE_BITS - 1) for name in ("cell_y", "cell_x")
    )
    return (F.shiftleft(row, TILE_BITS) + column).cast("int")
