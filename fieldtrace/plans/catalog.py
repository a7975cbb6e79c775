"""Queries for zones and the scene catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrace.jobs.catalog import (
    ingest_items,
    merge_items,
    search_and_report,
    search_catalogue,
)
from fieldtrace.operators.catalog import SCENE_FIELDS, accepted_items, parse_items
from fieldtrace.operators.scenes import FOOTPRINT, scene_coverage, search_scenes
from fieldtrace.operators.zones import SEARCH_BOX, n_grid_cells, zone_boxes
from fieldtrace.settings import DEFAULTS, Settings
from fieldtrace.sources.store import Workspace
from fieldtrace.sources.tables import read_input_table, read_table, read_zones


def scene_item_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw catalogue records, store the valid ones and quarantine the rest."""
    items = read_input_table(spark, data_dir, "scene_items")
    parsed = ingest_items(Workspace(spark, out_dir), items)
    return parsed.select("item_id", "status", "product_name", *SCENE_FIELDS)


def scene_catalog_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched records into the stored catalogue, keeping each product's latest version."""
    accepted = accepted_items(
        parse_items(read_input_table(spark, data_dir, "scene_items"))
    )
    return merge_items(
        Workspace(spark, out_dir), read_table(spark, data_dir, "scenes"), accepted
    )


def zone_bbox_lonlat(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each zone's search box in degrees and the bounds and cell count of its 10 m grid."""
    boxes = zone_boxes(read_zones(spark, data_dir, settings)).withColumn(
        "n_cells", n_grid_cells()
    )
    return boxes.withColumnsRenamed(dict(zip(SEARCH_BOX, FOOTPRINT)))


def scene_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Find the season's usable scenes per zone. Report zones with none; raise if no zone has any."""
    zones = read_zones(spark, data_dir, settings)
    scenes = read_table(spark, data_dir, "scenes")
    return search_and_report(Workspace(spark, out_dir), zones, scenes, settings)


def current_catalog_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the feed into the catalogue, then find each zone's products and their band files."""
    workspace = Workspace(spark, out_dir)
    scene_catalog_merge(spark, data_dir, workspace.path)
    return search_stored_catalog(spark, data_dir, workspace.path, settings)


def search_stored_catalog(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each zone's products and their band files in the stored catalogue."""
    zones = read_zones(spark, data_dir, settings)
    return search_catalogue(Workspace(spark, out_dir), zones, settings)


def zone_scene_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return usable scene coverage per zone and period, without loading any pixel data."""
    zones = read_zones(spark, data_dir, settings)
    zone_scenes = search_scenes(zones, read_table(spark, data_dir, "scenes"), settings)
    return scene_coverage(zones, zone_scenes, settings)
