"""Input loaders shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrace.jobs.cube import Cube, build_cube, cube_table, open_cube
from fieldtrace.jobs.signatures import write_signatures
from fieldtrace.operators.classes import with_label
from fieldtrace.operators.erosion import ParcelCores, erosion_candidates, find_cores
from fieldtrace.operators.metrics import filter_scorable
from fieldtrace.operators.pixels import select_pixels
from fieldtrace.operators.signatures import (
    pivot_series,
    filter_labelled,
    with_gap_filled_series,
)
from fieldtrace.operators.splits import with_block
from fieldtrace.session import checkpoint
from fieldtrace.settings import Settings
from fieldtrace.sources.store import Workspace
from fieldtrace.sources.tables import read_table, read_zones
from fieldtrace.sources.wide import Signatures, from_wide


def load_imagery(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the zones, scenes and pixels tables."""
    zones = read_zones(spark, data_dir, settings)
    return (
        zones,
        read_table(spark, data_dir, "scenes"),
        read_table(spark, data_dir, "pixels"),
    )


def load_selected_pixels(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    zones, scenes, pixels = load_imagery(spark, data_dir, settings)
    return select_pixels(pixels, zones, scenes, settings)


def get_or_build_cube(workspace: Workspace, data_dir: str, settings: Settings) -> Cube:
    """Open the workspace's cube, building it if missing. An existing cube must match `settings`."""
    if not cube_table(workspace).exists():
        build_cube(
            workspace, *load_imagery(workspace.spark, data_dir, settings), settings
        )
    return open_cube(workspace, settings)


def load_parcel_cores(
    spark: SparkSession, data_dir: str, settings: Settings
) -> ParcelCores:
    parcels = read_table(spark, data_dir, "parcels")
    zones = read_zones(spark, data_dir, settings)
    return find_cores(
        checkpoint(erosion_candidates(parcels, zones, settings)), settings
    )


def archive_series(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return pivot_series(read_table(spark, data_dir, "archive_series"), settings.season)


def load_archive_signatures(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Signatures:
    """Load the `raw` and `filled` series of archive parcels with at least one observation."""
    parcels = read_table(spark, data_dir, "archive_parcels")
    observed = archive_series(spark, data_dir, settings).join(parcels, "id_parcel")
    return Signatures(with_gap_filled_series(observed), settings.season.period_starts)


def build_archive_workspace(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    out_dir: str | None,
    include_labels: bool = True,
) -> Workspace:
    """Create a workspace and write the archive signatures to it, optionally with crop labels."""
    workspace = Workspace(spark, out_dir)
    signatures, dates = load_archive_signatures(spark, data_dir, settings)
    if include_labels:
        signatures = with_label(signatures, read_table(spark, data_dir, "crop_codes"))
    write_signatures(workspace, checkpoint(signatures), dates)
    return workspace


def load_parcels_with_blocks(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the labelled archive parcels with their spatial `block` column."""
    return with_block(
        filter_labelled(load_archive_signatures(spark, data_dir, settings).rows),
        settings,
    )


def prior_season(spark: SparkSession, data_dir: str) -> Signatures:
    """Load the `raw` and `filled` series of prior-season parcels with at least one observation."""
    signatures, dates = from_wide(read_table(spark, data_dir, "prior_season"), "raw")
    return Signatures(
        with_gap_filled_series(signatures.filter("array_max(raw) is not null")), dates
    )


def load_logged_predictions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load and deduplicate the scorable logged predictions, including `extra_columns`."""
    predictions = filter_scorable(read_table(spark, data_dir, "past_predictions"))
    return predictions.select(
        "model_name", "id_parcel", "code_cultu", "predicted", *extra_columns
    ).distinct()
