"""Cube job: build and store median composites from the catalogue and raw bands."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from fieldtrace.functions.grid import CELL_M, GRID_CRS
from fieldtrace.operators.composites import (
    ZONE_PERIOD,
    median_composites,
    valid_fractions,
)
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.pixels import select_pixels
from fieldtrace.operators.regrid import regrid
from fieldtrace.operators.scenes import require_scenes, search_scenes, usable_scenes
from fieldtrace.settings import IMAGERY_SETTINGS, Season, Settings
from fieldtrace.sources.store import VERSION, StoredTable, Workspace

CUBE = "cube"
CUBE_ZONES = "cube_zones"
NATIVE_CUBE = "native_cube"
GRID_PROPERTIES = {"crs": GRID_CRS, "cell_m": CELL_M}
BY_PERIOD = ("period_start",)
BY_LINE = ("cell_y", "cell_x")
SPATIAL_SORT_KEYS = ("zone_id", *BY_LINE)


class Cube(NamedTuple):
    """Stored composites, with the zones and season they were built for."""

    rows: DataFrame
    zones: DataFrame
    season: Season


def cube_table(workspace: Workspace) -> StoredTable:
    """Return the cube table, partitioned by period, with a separate range of grid rows per file."""
    return workspace.table(
        CUBE, keys=ZONE_PERIOD, partition_by=BY_PERIOD, sort_by=SPATIAL_SORT_KEYS
    )


def prepare_cube_metadata(
    workspace: Workspace, zones: DataFrame, settings: Settings
) -> dict:
    """Publish the zones and return the table properties for the next cube version."""
    table = workspace.table(CUBE_ZONES)
    table.publish(zones.select("zone_id", "center_x", "center_y", "half_width_m"))
    season = settings.season
    return {
        **GRID_PROPERTIES,
        "season": [str(season.start), str(season.end), season.period_days],
        "rules": settings.describe(IMAGERY_SETTINGS),
        "zones_version": table.properties()[VERSION],
    }


def open_cube(workspace: Workspace, settings: Settings | None = None) -> Cube:
    """Load the stored cube. If given, `settings` must match the imagery settings that built it."""
    table = cube_table(workspace)
    properties = table.properties()
    grid = {name: properties.get(name) for name in GRID_PROPERTIES}
    if grid != GRID_PROPERTIES:
        raise ValueError(
            f"the cube at {table.path} has the grid {grid}, not {GRID_PROPERTIES}"
        )
    if "season" not in properties:
        raise ValueError(
            f"the cube at {table.path} does not state its calendar; build it again"
        )
    for name, expected in (
        settings.describe(IMAGERY_SETTINGS) if settings else {}
    ).items():
        if expected != (actual := properties["rules"][name]):
            raise ValueError(
                f"the cube at {table.path} was made with {name} {actual}, not {expected}"
            )

    start, end, period_days = properties["season"]
    return Cube(
        table.read().filter("n_days > 0"),
        workspace.table(CUBE_ZONES).read_versions(properties["zones_version"]),
        Season(date.fromisoformat(start), date.fromisoformat(end), period_days),
    )


def read_cube(workspace: Workspace) -> DataFrame:
    """Read only the composites of the stored cube."""
    return open_cube(workspace).rows


def build_cube(
    workspace: Workspace,
    zones: DataFrame,
    scenes: DataFrame,
    pixels: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Overwrite the stored cube, report its valid fraction per zone and period, and return it.

    Raises `NoSceneError` if no zone has a scene within the season and cloud cover limit.
    """
    require_scenes(search_scenes(zones, scenes, settings), settings)
    composites = median_composites(
        select_pixels(pixels, zones, scenes, settings), settings
    )
    cube = cube_table(workspace).publish(
        composites, **prepare_cube_metadata(workspace, zones, settings)
    )
    workspace.report("valid_fraction", valid_fractions(cube, zones, settings.season))
    return cube


def build_native_cube(
    workspace: Workspace, scenes: DataFrame, chips: DataFrame, settings: Settings
) -> DataFrame:
    """Publish and return composites built directly from UTM chips, without filtering by zone."""
    scene_lookup = LookupTable(usable_scenes(scenes, settings), "scene_id")
    cells = scene_lookup.join(regrid(scene_lookup.join(chips, "left_semi")))
    composites = median_composites(cells, settings, cell=["cell_x", "cell_y"])
    table = workspace.table(NATIVE_CUBE, partition_by=BY_PERIOD, sort_by=BY_LINE)
    return table.publish(composites, **GRID_PROPERTIES)
