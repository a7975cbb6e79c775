"""Imagery queries: pixel loading, regridding and the NDVI composite cube."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldtrace.jobs.cube import build_cube, build_native_cube
from fieldtrace.jobs.cube_views import SHOWCASE_DATE, export_rasters
from fieldtrace.jobs.deliveries import apply_quarterly_deliveries
from fieldtrace.operators import pixels as pixel_ops
from fieldtrace.operators.composites import (
    zones_with_data,
    median_composites,
    nearest_composite,
    valid_fractions,
)
from fieldtrace.operators.regrid import regrid, skipped_chips
from fieldtrace.plans import inputs
from fieldtrace.session import ensure_parallelism
from fieldtrace.settings import DEFAULTS, Settings
from fieldtrace.sources.store import Workspace
from fieldtrace.sources.tables import read_table


def zone_pixel_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the three bands of each zone's usable scenes, clipped to the zone's grid."""
    return pixel_ops.distinct_pixels_with_centres(
        inputs.load_selected_pixels(spark, data_dir, settings)
    )


def solar_day_mosaic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mosaic overlapping and reissued scenes into one image per zone and solar day."""
    return pixel_ops.daily_mosaic(
        inputs.load_selected_pixels(spark, data_dir, settings)
    )


def masked_ndvi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute NDVI for every input pixel; null for cloud, shadow, water or missing data."""
    return pixel_ops.pixel_ndvi(read_table(spark, data_dir, "pixels"), settings)


def mask_reason_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count pixels by mask reason per zone and scene, and include the catalogue's cloud cover."""
    pixels = read_table(spark, data_dir, "pixels")
    scenes = read_table(spark, data_dir, "scenes")
    return pixel_ops.count_mask_reasons(pixels, scenes, settings)


def approx_zone_ndvi_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the 10/50/90% NDVI quantiles per zone and period, without building the cube."""
    return pixel_ops.ndvi_quantiles(
        inputs.load_selected_pixels(spark, data_dir, settings), settings
    )


def approx_clear_cell_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each zone's count of cells with a clear observation, per period and season to date."""
    return pixel_ops.clear_cell_counts(
        inputs.load_selected_pixels(spark, data_dir, settings), settings
    )


def build_ndvi_cube(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build and write the cube of cloud-masked median NDVI per zone, cell and period."""
    tables = inputs.load_imagery(spark, data_dir, settings)
    return build_cube(Workspace(spark, out_dir), *tables, settings)


def incremental_cube_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert unprocessed quarterly deliveries into the stored cube."""
    tables = inputs.load_imagery(spark, data_dir, settings)
    return apply_quarterly_deliveries(Workspace(spark, out_dir), *tables, settings)


def valid_pixel_fraction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fraction of grid cells with a composite per period, for zones with imagery."""
    zones, scenes, pixels = inputs.load_imagery(spark, data_dir, settings)
    cube = median_composites(
        pixel_ops.select_pixels(pixels, zones, scenes, settings), settings
    )
    return valid_fractions(cube, zones_with_data(pixels, zones), settings.season)


def composite_nearest_date(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: date = SHOWCASE_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each zone's composite nearest to `target`; build the cube in `out_dir` if missing."""
    cube = inputs.get_or_build_cube(Workspace(spark, out_dir), data_dir, settings)
    return nearest_composite(cube.rows, cube.zones, target)


def cube_raster_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the cube in `out_dir` (built if missing) as NetCDF rasters and list the files."""
    workspace = Workspace(spark, out_dir)
    return export_rasters(
        workspace, inputs.get_or_build_cube(workspace, data_dir, settings)
    )


def regrid_native_chips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regrid scene rasters from their UTM grids to the 10 m grid and report corrupt chips."""
    chips = read_table(spark, data_dir, "native_chips")
    Workspace(spark, out_dir).report("skipped_chips", skipped_chips(chips))
    return regrid(ensure_parallelism(chips))


def native_ndvi_cube(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Build and write composites directly from UTM rasters, without zones."""
    scenes = read_table(spark, data_dir, "scenes")
    chips = read_table(spark, data_dir, "native_chips")
    return build_native_cube(
        Workspace(spark, out_dir), scenes, ensure_parallelism(chips), settings
    )
