"""Parcel register queries, from raw geometries to cell ownership and NDVI signatures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrace.functions.display import label_or_code
from fieldtrace.functions.grid import GRID_CRS
from fieldtrace.functions.outlines import geometry_columns
from fieldtrace.jobs import cube_views
from fieldtrace.jobs.cube import Cube
from fieldtrace.jobs.landing import REGISTER_COLUMNS, ingest_register
from fieldtrace.jobs.signatures import extract_signatures, write_cell_owners
from fieldtrace.operators import ownership, register
from fieldtrace.operators.classes import with_label
from fieldtrace.operators.composites import median_composites
from fieldtrace.operators.erosion import ParcelCores, core_shapes, erosion_candidates
from fieldtrace.operators.register import ZONE_PARCEL
from fieldtrace.operators.signatures import explode_periods
from fieldtrace.plans import inputs
from fieldtrace.session import checkpoint_to_parquet, ensure_parallelism
from fieldtrace.settings import DEFAULTS, Settings
from fieldtrace.sources import geopackage
from fieldtrace.sources.geopackage_export import write_parcels
from fieldtrace.sources.store import Workspace
from fieldtrace.sources.tables import read_table, read_zones
from fieldtrace.sources.wkb import outline_wkb


def register_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the register, ordered by area. Idempotent: reruns reuse the existing table."""
    workspace = Workspace(spark, out_dir)
    ingested = ingest_register(
        workspace, partial(read_table, spark, data_dir, "parcels")
    )
    return ingested.drop(*geometry_columns(ingested))


def register_geometry_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate geometries, compare computed and declared areas, and quarantine invalid parcels."""
    parcels = read_table(spark, data_dir, "parcels")
    report_columns = ("id_parcel", "status", "drawn_ha", "declared_ratio")
    is_invalid = F.col("status") != "ok"
    # Only the few invalid parcels need their geometry in the checkpoint.
    original = F.when(is_invalid, F.struct(*REGISTER_COLUMNS)).alias("original")
    report = checkpoint_to_parquet(
        register.geometry_report(ensure_parallelism(parcels)).select(
            *report_columns, original
        )
    )
    invalid_parcels = report.filter(is_invalid).select("original.*", "status")
    Workspace(spark, out_dir).table("quarantine/parcels").publish(
        invalid_parcels, crs=GRID_CRS
    )
    return report.select(*report_columns)


def parcel_outlines_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every parcel vertex to longitude and latitude."""
    return register.outline_points_in_degrees(read_table(spark, data_dir, "parcels"))


def parcel_filter(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Filter to crop parcels that meet the minimum area and report row counts before and after."""
    parcels = read_table(spark, data_dir, "parcels")
    is_crop = register.is_crop(settings)
    counts = parcels.agg(
        F.count("*").alias("n_before"), F.count_if(is_crop).alias("n_after")
    )
    Workspace(spark, out_dir).report("parcel_filter", counts)
    return parcels.filter(is_crop).select("id_parcel", "code_cultu", "surf_parc")


def zone_parcel_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the parcels in or near each zone."""
    parcels = read_table(spark, data_dir, "parcels")
    zones = read_zones(spark, data_dir, settings)
    return register.parcels_near_zones(parcels, zones, settings)


def parcel_clip(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each parcel's overlap with each zone's grid."""
    parcels = read_table(spark, data_dir, "parcels")
    zones = read_zones(spark, data_dir, settings)
    return register.clip_to_zones(ensure_parallelism(parcels), zones)


def parcel_erosion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the area and centroid of each crop parcel after erosion (a negative buffer)."""
    parcels = read_table(spark, data_dir, "parcels")
    zones = read_zones(spark, data_dir, settings)
    return core_shapes(erosion_candidates(parcels, zones, settings), settings)


def target_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the classes to model: the most frequent crops among parcels left after erosion."""
    eroded_parcels = inputs.load_parcel_cores(spark, data_dir, settings).parcels
    selected_classes = ownership.select_target_classes(eroded_parcels, settings)
    return with_label(
        selected_classes, read_table(spark, data_dir, "crop_codes")
    ).select("code_cultu", "class_rank", "n_parcels", label_or_code().alias("label"))


def parcel_pixels(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the mapping from cells to eroded parcels, so each date needs only an equi-join."""
    return write_cell_owners(
        Workspace(spark, out_dir), _load_target_cores(spark, data_dir, settings)
    )


def parcels_without_pixels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the target parcels that remain after erosion but own no cells, with the reason."""
    target_cores = _load_target_cores(spark, data_dir, settings)
    return ownership.parcels_without_cells(
        target_cores, ownership.cell_owners(target_cores.runs)
    )


def parcel_zonal_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute zonal NDVI statistics (mean, min, max, standard deviation) per parcel and period."""
    parcels = read_table(spark, data_dir, "parcels")
    return cube_views.parcel_statistics(
        _build_temp_cube(spark, data_dir, settings), parcels, settings
    )


def parcel_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the parcels remaining after each stage of signature extraction, per zone."""
    parcels = read_table(spark, data_dir, "parcels")
    return cube_views.extraction_funnel(
        _build_temp_cube(spark, data_dir, settings), parcels, settings
    )


def extract_parcel_signatures(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract and write each crop parcel's raw and gap-filled series from the cube in `out_dir`.

    Builds the cube if it is missing, and raises an error if it was built with different settings.
    """
    workspace = Workspace(spark, out_dir)
    inputs.get_or_build_cube(workspace, data_dir, settings)
    parcels, crop_codes = (
        read_table(spark, data_dir, name) for name in ("parcels", "crop_codes")
    )
    return explode_periods(
        *extract_signatures(workspace, parcels, crop_codes, settings)
    ).select(
        *ZONE_PARCEL,
        "period_start",
        "code_cultu",
        "culture_label",
        "surf_parc",
        "ndvi_raw",
        "ndvi",
    )


def kept_outlines_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the geometries of the observed archive parcels as well-known binary (WKB)."""
    parcels = _load_observed_parcels(spark, data_dir, settings)
    encoded = parcels.select("id_parcel", outline_wkb(parcels).alias("outline_wkb"))
    return (
        Workspace(spark, out_dir).table("outlines_wkb").publish(encoded, crs=GRID_CRS)
    )


def kept_outlines_geopackage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Export observed archive parcels as GeoPackage layers, then read back and summarise them."""
    writer = partial(write_parcels, _load_observed_parcels(spark, data_dir, settings))
    files = Workspace(spark, out_dir).export("outline_layers", writer, crs=GRID_CRS)
    features = geopackage.read_features(geopackage.find_layers(files))
    return register.with_bounds(features.select(*REGISTER_COLUMNS)).drop("rings")


def _build_temp_cube(spark: SparkSession, data_dir: str, settings: Settings) -> Cube:
    composites = median_composites(
        inputs.load_selected_pixels(spark, data_dir, settings), settings
    )
    return Cube(
        checkpoint_to_parquet(composites),
        read_zones(spark, data_dir, settings),
        settings.season,
    )


def _load_target_cores(
    spark: SparkSession, data_dir: str, settings: Settings
) -> ParcelCores:
    return ownership.filter_target_classes(
        inputs.load_parcel_cores(spark, data_dir, settings), settings
    )


def _load_observed_parcels(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    observed = inputs.load_archive_signatures(spark, data_dir, settings).rows
    return read_table(spark, data_dir, "parcels").join(
        observed, "id_parcel", "left_semi"
    )
