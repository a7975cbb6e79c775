"""Convert catalogue records and scene files to pixel rows, for imagery not yet in a table."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.projection import Position
from fieldtrace.jobs.catalog import read_current_scenes, search_and_report
from fieldtrace.jobs.cube import build_cube
from fieldtrace.operators.catalog import BAND_PATHS
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.regrid import PIXEL_M, regrid
from fieldtrace.operators.zones import GRID_BOX, zone_grids
from fieldtrace.session import checkpoint_to_parquet
from fieldtrace.settings import Settings
from fieldtrace.sources.geotiff import WINDOW, inspect_rasters, read_chips
from fieldtrace.sources.store import Workspace


def build_cube_from_files(
    workspace: Workspace, zones: DataFrame, folder: str, settings: Settings
) -> DataFrame:
    """Rebuild the stored cube from the stored catalogue's GeoTIFF files, and return it.

    Relative hrefs are resolved against `folder`. Products with a missing or corrupt band file
    are skipped and reported with the reason.
    """

    def resolve_path(path: Column) -> Column:
        is_absolute = path.rlike("^(/|[a-z0-9]+:)")
        return F.when(is_absolute, path).otherwise(F.concat(F.lit(f"{folder}/"), path))

    scenes = read_current_scenes(workspace, settings)
    zone_scenes = search_and_report(workspace, zones, scenes, settings).select(
        "zone_id", "scene_id"
    )
    matched_scenes = scenes.join(
        zone_scenes.select("scene_id").distinct(), "scene_id", "left_semi"
    )
    paths = (resolve_path(F.col(name)).alias(name) for name in BAND_PATHS)
    rasters = checkpoint_to_parquet(
        inspect_rasters(matched_scenes.select("scene_id", "product_name", *paths))
    )
    is_valid = F.col("problem").isNull()
    workspace.report(
        "skipped_products", rasters.filter(~is_valid).select("product_name", "problem")
    )

    valid_rasters = LookupTable(
        rasters.filter(is_valid).drop("product_name"), "scene_id"
    )
    windows = _with_window(
        valid_rasters.join(zone_scenes).join(zone_grids(zones), "zone_id")
    )
    chips = checkpoint_to_parquet(read_chips(windows, trim=True))
    pixels = regrid(chips, scene=["zone_id", "scene_id"], disjoint=True)
    return build_cube(workspace, zones, scenes, pixels, settings)


def _with_window(requests: DataFrame) -> DataFrame:
    """Replace a zone's `GRID_BOX` with the enclosing `WINDOW`, in metres in the file's `epsg`."""
    xmin, ymin, xmax, ymax = GRID_BOX.columns()
    corners = F.array(
        *(
            F.struct(x.alias("x"), y.alias("y"))
            for x, y in product((xmin, xmax), (ymin, ymax))
        )
    )
    easting, northing = Position.from_grid(F.col("x"), F.col("y")).to_utm(F.col("epsg"))
    # Pad for the neighbours used in resampling and the slight curvature of the reprojected edges.
    margin = 2 * PIXEL_M + (xmax - xmin) / 200
    bounds = (
        F.min(easting - margin),
        F.min(northing - margin),
        F.max(easting + margin),
        F.max(northing + margin),
    )
    group_cols = [name for name in requests.columns if name not in GRID_BOX]
    grouped_corners = requests.select("*", F.inline(corners)).groupBy(group_cols)
    return grouped_corners.agg(
        *(bound.alias(name) for bound, name in zip(bounds, WINDOW))
    )
