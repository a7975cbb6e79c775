"""Views of the cube in `out_dir` that require neither its source imagery nor its build settings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldtrace.jobs import cube_views
from fieldtrace.jobs.cube import open_cube
from fieldtrace.jobs.cube_views import SHOWCASE_DATE
from fieldtrace.operators.composites import (
    zones_with_data,
    nearest_composite,
    valid_fractions,
)
from fieldtrace.settings import DEFAULTS, Settings
from fieldtrace.sources.store import Workspace
from fieldtrace.sources.tables import read_table


def describe_stored_cube(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    settings: Settings | None = None,
    target: date = SHOWCASE_DATE,
) -> DataFrame:
    """Summarise the stored cube by zone and period, using the cube's own calendar."""
    cube = open_cube(Workspace(spark, out_dir), settings)
    parcels = read_table(spark, data_dir, "parcels")
    return cube_views.cube_inventory(cube, parcels, settings or DEFAULTS, target)


def stored_valid_fractions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Compute the stored cube's fraction of valid cells per period for each zone with data."""
    cube = open_cube(Workspace(spark, out_dir))
    return valid_fractions(
        cube.rows, zones_with_data(cube.rows, cube.zones), cube.season
    )


def stored_nearest_image(
    spark: SparkSession, out_dir: str, target: date = SHOWCASE_DATE
) -> DataFrame:
    """Return each zone's stored composite nearest to the `target` date."""
    cube = open_cube(Workspace(spark, out_dir))
    return nearest_composite(cube.rows, cube.zones, target)


def export_stored_cube(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write the stored cube as NetCDF rasters and list the output files."""
    workspace = Workspace(spark, out_dir)
    return cube_views.export_rasters(workspace, open_cube(workspace))


def stored_zonal_stats(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compute the stored cube's zonal statistics (mean, range, spread) per parcel and period."""
    cube = open_cube(Workspace(spark, out_dir), settings)
    parcels = read_table(spark, data_dir, "parcels")
    return cube_views.parcel_statistics(cube, parcels, settings or DEFAULTS)


def stored_funnel(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Count the parcels remaining after each signature extraction stage, per stored cube zone."""
    cube = open_cube(Workspace(spark, out_dir), settings)
    return cube_views.extraction_funnel(
        cube, read_table(spark, data_dir, "parcels"), settings or DEFAULTS
    )
