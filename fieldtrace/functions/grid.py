"""The common 10 m grid and the square blocks used for spatial validation splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRID_EPSG = 2154
GRID_CRS = f"EPSG:{GRID_EPSG}"
CELL_M = 10
SQUARE_M_PER_HA = 10_000


def cell_centre(index: Column) -> Column:
    """Return the centre coordinate, in metres, of a grid column or row."""
    return index.cast("long") * CELL_M + CELL_M // 2


def first_cell_from(coord_m: Column) -> Column:
    """Return the lowest cell index whose centre is >= `coord_m`."""
    return F.ceil((coord_m - CELL_M // 2) / CELL_M).cast("int")


def last_cell_to(coord_m: Column) -> Column:
    """Return the highest cell index whose centre is <= `coord_m`."""
    return F.floor((coord_m - CELL_M // 2) / CELL_M).cast("int")


def square_index(coord_m: Column, side_m: float) -> Column:
    """Return a grid square's column or row index; a point on a boundary gets the higher index."""
    return F.floor(coord_m / side_m)


def centroid_block_id(
    side_m: float, east: Column | int = 0, north: Column | int = 0
) -> Column:
    """Return the id, such as '308_3389', of the block containing the row's centroid.

    `east` and `north` offset the result by that many blocks.
    """
    block_x = square_index(F.col("x_centroid"), side_m) + east
    block_y = square_index(F.col("y_centroid"), side_m) + north
    return F.concat_ws("_", block_x.cast("string"), block_y.cast("string"))
