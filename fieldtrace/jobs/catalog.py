"""Jobs that sync the stored scene catalogue with the provider's feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.operators import catalog
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.scenes import is_usable, require_scenes, search_scenes
from fieldtrace.session import checkpoint
from fieldtrace.settings import Settings
from fieldtrace.sources.store import Workspace

ACCEPTED = "accepted_scenes"
QUARANTINE = "quarantine/scene_items"
CATALOGUE = "scene_catalog"


def ingest_items(workspace: Workspace, items: DataFrame) -> DataFrame:
    """Parse raw records, store accepted scenes, quarantine the rest, and return all parsed rows."""
    parsed = checkpoint(catalog.parse_items(items))
    workspace.publish_all(
        {
            ACCEPTED: catalog.accepted_items(parsed),
            QUARANTINE: catalog.rejected_items(parsed),
        }
    )
    return parsed


def merge_items(
    workspace: Workspace, scenes: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Upsert accepted items into the stored catalogue, which is initialised from `scenes`.

    Only products referenced by the items are written, and the update is atomic.
    """
    table = workspace.table(CATALOGUE, keys=["product_name"])
    entries = table.publish_once(lambda: catalog.to_catalogue_entries(scenes))
    table.upsert(catalog.catalogue_changes(entries, checkpoint(accepted)))
    outcome = catalog.merge_outcome().alias("outcome")
    return table.read().select("product_name", outcome, *catalog.SCENE_FIELDS)


def read_current_scenes(workspace: Workspace, settings: Settings) -> DataFrame:
    """Read the stored catalogue's usable products as a scene table with band file paths."""
    entries = workspace.table(CATALOGUE).read()
    return checkpoint(catalog.entries_to_scenes(entries.filter(is_usable(settings))))


def search_and_report(
    workspace: Workspace, zones: DataFrame, scenes: DataFrame, settings: Settings
) -> DataFrame:
    """Return the `search_scenes` result and report unmatched zones; raise if no zone matches."""
    matches = checkpoint(search_scenes(zones, scenes, settings))
    require_scenes(matches, settings)
    unmatched_zones = zones.join(
        matches.select("zone_id").distinct(), "zone_id", "left_anti"
    )
    workspace.report("zones_without_scenes", unmatched_zones)
    return matches


def search_catalogue(
    workspace: Workspace, zones: DataFrame, settings: Settings
) -> DataFrame:
    """Return each zone's usable products from the stored catalogue, with their band file hrefs."""
    scenes = read_current_scenes(workspace, settings)
    matches = search_and_report(workspace, zones, scenes, settings)
    paths = LookupTable(
        scenes.select("scene_id", "product_name", *catalog.BAND_PATHS), "scene_id"
    )
    hrefs = (
        F.col(name).alias(name.replace("path", "href")) for name in catalog.BAND_PATHS
    )
    metadata_cols = ("zone_id", "product_name", "acq_ts", "solar_day", "cloud_cover")
    return paths.join(matches).select(*metadata_cols, *hrefs)
