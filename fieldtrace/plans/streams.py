"""Streaming queries over available files; reruns in the same `out_dir` process only new files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldtrace.jobs import training
from fieldtrace.jobs.cube import read_cube
from fieldtrace.jobs.deliveries import PARCEL_READINGS
from fieldtrace.jobs.signatures import CELL_OWNERS, write_cell_owners
from fieldtrace.operators.ownership import filter_target_classes
from fieldtrace.plans import inputs
from fieldtrace.settings import DEFAULTS, Settings
from fieldtrace.sources.store import Workspace
from fieldtrace.sources.tables import read_table, read_zones, stream_table
from fieldtrace.streaming import catalog, imagery, series


def stream_scene_catalog(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest the catalogue feed and return each product's latest version with a `usable` flag."""
    workspace = Workspace(spark, out_dir)
    items = stream_table(spark, data_dir, "scene_items")
    catalog.start_catalog_stream(workspace, items, settings).awaitTermination()
    products = catalog.products_table(workspace).read()
    return products.select(
        "product_name",
        "item_id",
        "acq_ts",
        "published_ts",
        "cloud_cover",
        "n_items",
        "usable",
    )


def stream_ndvi_composites(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the cube's composites as pixel files arrive."""
    workspace = Workspace(spark, out_dir)
    pixels = stream_table(spark, data_dir, "pixels")
    load_lookups = partial(_load_zones_and_scenes, spark, data_dir, settings)
    imagery.start_composites_stream(
        workspace, pixels, load_lookups, settings
    ).awaitTermination()
    return read_cube(workspace)


def stream_parcel_scene_ndvi(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute each parcel's mean NDVI per new scene, using the cell-to-parcel mapping in `out_dir`.

    The mapping is built first if it does not exist.
    """
    workspace = Workspace(spark, out_dir)
    pixels = stream_table(spark, data_dir, "pixels")
    load_lookups = partial(_load_zones_and_scenes, spark, data_dir, settings)
    if not workspace.table(CELL_OWNERS).exists():
        parcel_cores = inputs.load_parcel_cores(spark, data_dir, settings)
        write_cell_owners(workspace, filter_target_classes(parcel_cores, settings))
    owners = workspace.table(CELL_OWNERS).read()
    query = imagery.start_parcel_readings_stream(
        workspace, pixels, load_lookups, owners, settings
    )
    query.awaitTermination()
    return workspace.table(PARCEL_READINGS).read()


def stream_parcel_season_state(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Update each parcel's season-to-date state as readings arrive."""
    workspace = Workspace(spark, out_dir)
    readings = stream_table(spark, data_dir, "archive_series")
    series.start_parcel_states_stream(workspace, readings, settings).awaitTermination()
    return series.states_table(workspace).read()


def stream_crop_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Update each parcel's crop prediction as readings arrive, using the model in `out_dir`.

    If no saved model exists, one is first trained on the prior season.
    """
    workspace = Workspace(spark, out_dir)
    readings = stream_table(spark, data_dir, "archive_series")
    if not workspace.folder(training.MODEL).exists():
        prior_season = inputs.prior_season(spark, data_dir)
        training.save_model(workspace, training.fit_on_all(prior_season, settings))
    series.start_crop_predictions_stream(
        workspace, readings, settings
    ).awaitTermination()
    return series.predictions_table(workspace).read()


def _load_zones_and_scenes(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    return read_zones(spark, data_dir, settings), read_table(spark, data_dir, "scenes")
