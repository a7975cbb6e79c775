"""Parcel geometries stored as `array<array<struct<x, y>>>`: an exterior ring, then its holes.

A multipart parcel stores the rings of its parts consecutively, and `part_starts` lists the index
of each part's first ring. If that column is null or absent, the parcel has a single part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.common import clamp

RINGS_TYPE = "array<array<struct<x: double, y: double>>>"
PART_STARTS = "part_starts"
MIN_RING_POINTS = 4


def part_starts(parcels: DataFrame) -> Column:
    """Return the index of each part's exterior ring."""
    single_part = F.array(F.lit(0))
    return (
        F.coalesce(PART_STARTS, single_part)
        if PART_STARTS in parcels.columns
        else single_part
    )


def geometry_columns(parcels: DataFrame) -> list[str]:
    """Return the names of the geometry columns present in `parcels`."""
    return [name for name in ("rings", PART_STARTS) if name in parcels.columns]


def parts(parcels: DataFrame) -> Column:
    """Split the geometry into an array of parts, each an exterior ring and its holes."""
    starts = part_starts(parcels)

    def slice_part(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.array_size("rings"))
        return F.slice("rings", start + 1, end - start)

    return F.transform(starts, slice_part)


def array_size_or_zero(items: Column) -> Column:
    """Return the array length, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def points(rings: Column) -> Column:
    """Flatten the points of all non-null rings into one array."""
    return F.flatten(F.array_compact(rings))


def is_well_formed(rings: Column) -> Column:
    """Check that `rings` is non-empty and each ring is closed, with enough points and no nulls."""

    def is_valid_ring(ring: Column) -> Column:
        has_no_nulls = F.forall(
            ring, lambda point: point.x.isNotNull() & point.y.isNotNull()
        )
        is_closed = F.get(ring, 0) == F.try_element_at(ring, F.lit(-1))
        return (F.array_size(ring) >= MIN_RING_POINTS) & has_no_nulls & is_closed

    return F.coalesce(
        (F.array_size(rings) > 0) & F.forall(rings, is_valid_ring), F.lit(False)
    )


def ring_edges(ring: Column) -> Column:
    """Return the edges (x1, y1, x2, y2) of a well-formed ring."""
    n_edges = F.array_size(ring) - 1
    return F.zip_with(
        F.slice(ring, 1, n_edges),
        F.slice(ring, 2, n_edges),
        lambda a, b: F.struct(
            a.x.alias("x1"), a.y.alias("y1"), b.x.alias("x2"), b.y.alias("y2")
        ),
    )


def edges(rings: Column) -> Column:
    """Return the edges of all rings of a well-formed geometry."""
    return F.flatten(F.transform(rings, ring_edges))


def edges_cross(edge_a: Column, edge_b: Column) -> Column:
    """Check whether two edges intersect at a single point interior to both."""

    def straddles(edge: Column, line: Column) -> Column:
        dx, dy = line.x2 - line.x1, line.y2 - line.y1
        start_side = dx * (edge.y1 - line.y1) - dy * (edge.x1 - line.x1)
        end_side = dx * (edge.y2 - line.y1) - dy * (edge.x2 - line.x1)
        return start_side * end_side < 0

    return straddles(edge_a, edge_b) & straddles(edge_b, edge_a)


def signed_area(ring: Column) -> Column:
    """Return a ring's signed area in square metres, positive if it is anticlockwise."""
    origin = ring[0].x
    return _sum_over_edges(
        ring, lambda e: ((e.x1 - origin) + (e.x2 - origin)) / 2 * (e.y2 - e.y1)
    )


def area(rings: Column) -> Column:
    """Return the area of the exterior ring minus its holes, in square metres."""
    return _subtract_holes(F.transform(rings, signed_area))


def box_intersection_area(
    rings: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column
) -> Column:
    """Return the intersection area of a well-formed polygon and a box, in square metres.

    By Green's theorem, each edge contributes the area of the box west of it, signed by its
    direction. This also handles disconnected intersections and never builds the clipped geometry.
    """
    width = xmax - xmin

    def signed_area_west_of(edge: Column) -> Column:
        y_from = clamp(edge.y1, ymin, ymax)
        y_to = clamp(edge.y2, ymin, ymax)
        slope = (edge.x2 - edge.x1) / (edge.y2 - edge.y1)
        x_offsets = [edge.x1 - xmin + (y - edge.y1) * slope for y in (y_from, y_to)]
        west = F.least(*x_offsets)
        east = F.greatest(*x_offsets)
        x_entry = clamp(west, 0.0, width)
        x_exit = clamp(east, 0.0, width)
        integral = (x_exit - x_entry) * (x_exit + x_entry) / 2 + width * (east - x_exit)
        mean_width = F.when(x_entry == x_exit, x_entry).otherwise(
            integral / (east - west)
        )
        return F.when(y_from == y_to, 0.0).otherwise(mean_width * (y_to - y_from))

    return _subtract_holes(
        F.transform(rings, lambda ring: _sum_over_edges(ring, signed_area_west_of))
    )


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _sum_over_edges(ring: Column, term: Callable[[Column], Column]) -> Column:
    return array_sum(F.transform(ring_edges(ring), term))


def _subtract_holes(ring_areas: Column) -> Column:
    def apply_ring_sign(ring_area: Column, ring_index: Column) -> Column:
        return F.abs(ring_area) * F.when(ring_index == 0, 1).otherwise(-1)

    return array_sum(F.transform(ring_areas, apply_ring_sign))
