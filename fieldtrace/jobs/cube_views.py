"""Raster exports, parcel statistics and summaries of a cube, using its own calendar and grids."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.jobs.cube import GRID_PROPERTIES, Cube
from fieldtrace.jobs.signatures import stage_counts
from fieldtrace.operators import ownership
from fieldtrace.operators.composites import (
    ZONE_PERIOD,
    zones_with_data,
    nearest_periods,
    valid_fractions,
)
from fieldtrace.operators.erosion import ParcelCores, erosion_candidates, find_cores
from fieldtrace.operators.register import ZONE_PARCEL
from fieldtrace.session import checkpoint, checkpoint_to_parquet
from fieldtrace.settings import Settings
from fieldtrace.sources import netcdf
from fieldtrace.sources.store import Workspace

# Winter cereals reach peak greenness around this date.
SHOWCASE_DATE = date(2024, 4, 29)


def export_rasters(workspace: Workspace, cube: Cube) -> DataFrame:
    """Export the cube as NetCDF rasters that GIS tools can open, and return the file listing."""
    write = partial(netcdf.write_cube, cube.rows, cube.zones, season=cube.season)
    return workspace.export("cube_rasters", write, **GRID_PROPERTIES)


def parcel_statistics(cube: Cube, parcels: DataFrame, settings: Settings) -> DataFrame:
    """Compute NDVI mean, min, max and standard deviation over each parcel's cells, per period."""
    cell_owners = _imaged_parcel_cells(cube, parcels, settings)
    stats = ownership.zonal_statistics(cube.rows, cell_owners)
    metric_cols = (
        "n_cells",
        "n_valid",
        "mean_ndvi",
        "min_ndvi",
        "max_ndvi",
        "std_ndvi",
    )
    stats_with_counts = stats.join(
        ownership.owned_cell_counts(cell_owners), list(ZONE_PARCEL)
    )
    return stats_with_counts.select(*ZONE_PARCEL, "period_start", *metric_cols)


def extraction_funnel(cube: Cube, parcels: DataFrame, settings: Settings) -> DataFrame:
    """Count the parcels remaining after each signature extraction stage, per zone."""
    cores = _find_parcel_cores(cube, parcels, settings)
    targets = ownership.filter_target_classes(cores, settings)
    cell_owners = checkpoint_to_parquet(ownership.cell_owners(targets.runs))
    cell_values = ownership.with_owner(
        cube.rows, ownership.filter_to_cell_zones(cube.rows, cell_owners)
    )
    return stage_counts(
        cube.zones, parcels, cores, targets, cell_owners, cell_values, settings
    )


def cube_inventory(
    cube: Cube, parcels: DataFrame, settings: Settings, target: date
) -> DataFrame:
    """Summarise valid cells, mean NDVI and observed parcels per period for each zone with imagery.

    `is_nearest` flags the zone's non-empty period nearest to `target`. Only the parcel-related
    settings are used.
    """
    keys = list(ZONE_PERIOD)
    means = checkpoint(cube.rows.groupBy(keys).agg(F.avg("ndvi").alias("mean_ndvi")))
    parcel_counts = ownership.observed_parcel_counts(
        cube.rows, _imaged_parcel_cells(cube, parcels, settings)
    )
    return (
        valid_fractions(cube.rows, zones_with_data(means, cube.zones), cube.season)
        .join(means, keys, "left")
        .join(parcel_counts, keys, "left")
        .join(nearest_periods(means, target).toDF("zone_id", "nearest"), "zone_id")
        .select(
            F.lit(cube.season.period_days).alias("period_days"),
            *keys,
            "n_valid",
            "valid_fraction",
            "mean_ndvi",
            F.zeroifnull("n_parcels").alias("n_parcels"),
            (F.col("period_start") == F.col("nearest")).alias("is_nearest"),
        )
    )


def _find_parcel_cores(
    cube: Cube, parcels: DataFrame, settings: Settings
) -> ParcelCores:
    return find_cores(
        checkpoint(erosion_candidates(parcels, cube.zones, settings)), settings
    )


def _imaged_parcel_cells(
    cube: Cube, parcels: DataFrame, settings: Settings
) -> DataFrame:
    """Map cells to parcels in zones with imagery; target classes are selected across all zones."""
    targets = ownership.filter_target_classes(
        _find_parcel_cores(cube, parcels, settings), settings
    )
    return checkpoint_to_parquet(
        ownership.cell_owners(ownership.filter_to_cell_zones(cube.rows, targets.runs))
    )
