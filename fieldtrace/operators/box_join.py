"""Spatial join on intersecting bounding boxes, implemented as an equi-join on grid squares."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.operators.lookup import LookupTable

# Square size per grid level, relative to the finest. The last level is a single unbounded square.
LEVEL_FACTORS = (1.0, 16.0, 256.0, math.inf)


class Box(NamedTuple):
    """The names of the four columns that define a bounding box."""

    xmin: str
    ymin: str
    xmax: str
    ymax: str

    def columns(self) -> list[Column]:
        return [F.col(name) for name in self]

    def meets(self, other: Box) -> Column:
        """Return whether the two boxes overlap or touch."""
        (xmin, ymin, xmax, ymax), (west, south, east, north) = (
            self.columns(),
            other.columns(),
        )
        return (xmin <= east) & (xmax >= west) & (ymin <= north) & (ymax >= south)

    def lies_within(self, other: Box) -> Column:
        (xmin, ymin, xmax, ymax), (west, south, east, north) = (
            self.columns(),
            other.columns(),
        )
        return (xmin >= west) & (xmax <= east) & (ymin >= south) & (ymax <= north)

    def shared_with(self, other: Box) -> list[Column]:
        """Return the four bounds of the intersection, assuming the boxes intersect."""
        funcs = (F.greatest, F.greatest, F.least, F.least)
        return [
            func(bound, other_bound)
            for func, bound, other_bound in zip(funcs, self, other)
        ]


def box_join(
    items: DataFrame, item_box: Box, areas: DataFrame, area_box: Box, square: float
) -> DataFrame:
    """Return one row per item and area whose boxes intersect. Rows with a null bound never match.

    Areas, the smaller side, are indexed by grid square at every level. Each item is indexed only
    at the finest level where it covers a few squares, so an outlier coordinate cannot cause a row
    explosion, and a large area's items spread over many join keys. A pair is kept only in the
    square containing the lower-left corner of its intersection, avoiding a deduplication shuffle.
    """
    sizes = [square * factor for factor in LEVEL_FACTORS]
    size = F.get(F.lit(sizes), "level")
    join_keys = ["level", "square_x", "square_y"]

    def explode_squares(df: DataFrame, box: Box, level: Column) -> DataFrame:
        west, south, east, north = (F.floor(bound / size) for bound in box.columns())
        return (
            df.withColumn("level", level)
            .withColumn("square_x", F.explode(F.sequence(west, east)))
            .withColumn("square_y", F.explode(F.sequence(south, north)))
        )

    xmin, ymin, xmax, ymax = item_box.columns()
    extent = F.greatest(F.abs(xmax - xmin), F.abs(ymax - ymin))
    item_level = F.coalesce(
        *(F.when(extent <= 2 * side, i) for i, side in enumerate(sizes))
    )
    all_levels = F.explode(F.lit(list(range(len(sizes)))))

    corner_x, corner_y, _, _ = item_box.shared_with(area_box)
    return (
        LookupTable(explode_squares(areas, area_box, all_levels), *join_keys)
        .join(explode_squares(items, item_box, item_level))
        .filter(
            item_box.meets(area_box)
            & (F.floor(corner_x / size) == F.col("square_x"))
            & (F.floor(corner_y / size) == F.col("square_y"))
        )
        .drop(*join_keys)
    )
