"""Bounding boxes for study zones: the grid box in metres and the search box in degrees."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.common import explode_range
from fieldtrace.functions.grid import CELL_M
from fieldtrace.functions.projection import Position
from fieldtrace.operators.box_join import Box
from fieldtrace.operators.lookup import LookupTable

GRID_BOX = Box("grid_xmin", "grid_ymin", "grid_xmax", "grid_ymax")
SEARCH_BOX = Box("search_west", "search_south", "search_east", "search_north")
MASK_SQUARES = 512


def zone_bounds(margin_m: int = 0) -> list[Column]:
    """Return a zone's west, south, east and north bounds: centre +/- (half width + margin)."""
    x, y = F.col("center_x"), F.col("center_y")
    half_extent = F.col("half_width_m").cast("long") + margin_m
    return [x - half_extent, y - half_extent, x + half_extent, y + half_extent]


def grid_box() -> list[Column]:
    """Return the `GRID_BOX` columns: a zone's bounds snapped outward to cell boundaries."""
    round_fns = (F.floor, F.floor, F.ceil, F.ceil)
    return [
        (round_fn(bound / CELL_M) * CELL_M).alias(name)
        for round_fn, bound, name in zip(round_fns, zone_bounds(), GRID_BOX)
    ]


def search_box() -> list[Column]:
    """Return the `SEARCH_BOX` columns: a zone's south-west and north-east corners in degrees."""
    west, south, east, north = zone_bounds()
    lower_left = Position.from_grid(west, south)
    upper_right = Position.from_grid(east, north)
    bounds_deg = (*lower_left.to_degrees(), *upper_right.to_degrees())
    return [value.alias(name) for value, name in zip(bounds_deg, SEARCH_BOX)]


def n_grid_cells() -> Column:
    xmin, ymin, xmax, ymax = GRID_BOX.columns()
    return ((xmax - xmin) / CELL_M).cast("long") * ((ymax - ymin) / CELL_M).cast("long")


def zone_grids(zones: DataFrame) -> DataFrame:
    """Return `zone_id` and the `GRID_BOX` columns for each zone."""
    return zones.select("zone_id", *grid_box())


def zone_boxes(zones: DataFrame) -> DataFrame:
    """Return `zone_id` and the `SEARCH_BOX` and `GRID_BOX` columns for each zone."""
    return zones.select("zone_id", *search_box(), *grid_box())


def with_image_position(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `GRID_BOX` and the `image_col` and `image_row` offsets from its north-west corner."""
    cells_with_bounds = LookupTable(zone_grids(zones), "zone_id").join(cells)
    return cells_with_bounds.withColumns(
        {
            "image_col": (F.col("cell_x") - F.col("grid_xmin") / CELL_M).cast("int"),
            "image_row": (F.col("grid_ymax") / CELL_M - 1 - F.col("cell_y")).cast(
                "int"
            ),
        }
    )


class ZoneMask:
    """A coarse, fixed-size bitmap of the area within `margin_m` of any zone."""

    def __init__(self, zones: DataFrame, margin_m: int):
        bounds = zone_bounds(margin_m)
        bound_aggs = zip((F.min, F.min, F.max, F.max), bounds)
        extent = zones.agg(
            *(F.zeroifnull(agg_fn(bound)) for agg_fn, bound in bound_aggs)
        ).first()
        self.west, self.south, self.east, self.north = extent
        self.side = (
            max(self.east - self.west, self.north - self.south) // MASK_SQUARES + 1
        )
        origins = (self.west, self.south) * 2
        left, bottom, right, top = (
            F.floor((b - o) / self.side) for b, o in zip(bounds, origins)
        )
        covered = zones.withColumn("column", explode_range(left, right))
        covered = (
            covered.select("column", explode_range(bottom, top)).distinct().toArrow()
        )
        self.squares = np.zeros((MASK_SQUARES, MASK_SQUARES), bool)
        self.squares[tuple(axis.to_numpy() for axis in covered)] = True

    def may_meet(self, west: float, south: float, east: float, north: float) -> bool:
        """Check whether a box may intersect a zone. Allows false positives, never false negatives."""
        if (
            east < self.west
            or north < self.south
            or west > self.east
            or south > self.north
        ):
            return False
        offsets = [
            west - self.west,
            south - self.south,
            east - self.west,
            north - self.south,
        ]
        left, bottom, right, top = (np.nan_to_num(offsets) // self.side).clip(
            0, MASK_SQUARES
        )
        return bool(
            self.squares[int(left) : int(right) + 1, int(bottom) : int(top) + 1].any()
        )
