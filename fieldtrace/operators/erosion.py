"""Erode parcels to their core to exclude mixed pixels along field boundaries.

A parcel's core in a zone is the region inside its outline (even-odd rule), at least the erosion
distance from every edge, and that far inside the zone's grid box. It is computed with horizontal
scanlines instead of polygon offsetting: on a scanline, each edge's buffer excludes one open
interval, and the core consists of the remaining gaps with an odd number of edge crossings to their
west. The result is exact along each scanline, and the cost scales with perimeter rather than area.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrace.functions import outlines
from fieldtrace.functions.common import explode_range
from fieldtrace.functions.grid import (
    CELL_M,
    SQUARE_M_PER_HA,
    first_cell_from,
    last_cell_to,
)
from fieldtrace.operators.box_join import Box
from fieldtrace.operators.register import BOUNDS, ZONE_PARCEL, is_crop, join_zone_grids
from fieldtrace.operators.zones import GRID_BOX
from fieldtrace.session import checkpoint, repartition_by_keys
from fieldtrace.settings import Settings

# Outer bounds of a core: the intersection of the parcel bounds and grid box, inset by the margin.
CORE_LIMITS = Box("limit_west", "limit_south", "limit_east", "limit_north")
DECLARATION = ("fid", "code_cultu", "surf_parc")


class ParcelCores(NamedTuple):
    """Zone-parcel pairs that remain after erosion (`parcels`) and their core cells (`runs`)."""

    parcels: DataFrame
    runs: DataFrame


def erosion_candidates(
    parcels: DataFrame, zones: DataFrame, settings: Settings
) -> DataFrame:
    """Return well-formed crop parcels, one row per zone where their `CORE_LIMITS` are non-empty."""
    margin = settings.erosion_m
    insets = (margin, margin, -margin, -margin)
    limits = zip(BOUNDS.shared_with(GRID_BOX), insets, CORE_LIMITS)
    west, south, east, north = CORE_LIMITS.columns()
    crops = parcels.filter(is_crop(settings) & outlines.is_well_formed(F.col("rings")))
    return (
        join_zone_grids(crops, zones)
        .select(
            *ZONE_PARCEL,
            *DECLARATION,
            *outlines.geometry_columns(parcels),
            *((bound + inset).alias(name) for bound, inset, name in limits),
        )
        .filter((west <= east) & (south <= north))
    )


def core_shapes(candidates: DataFrame, settings: Settings) -> DataFrame:
    """Compute the area and centroid of each core containing a point with whole-metre coordinates.

    Scanlines are 1 m apart, so the area is bounded by the exact areas for a margin of +/- 0.5 m.
    """
    x_from = F.col("x_from")
    x_to = F.col("x_to")
    y = F.col("y")
    length = x_to - x_from
    midpoint = (x_from + x_to) / 2

    def centroid(coordinate: Column) -> Column:
        weighted_mean = F.try_divide(F.sum(coordinate * length), F.sum(length))
        # A degenerate core (a line or point) has zero area, so fall back to the unweighted mean.
        return F.coalesce(weighted_mean, F.avg(coordinate))

    return (
        _core_scanline_intervals(
            candidates, settings.erosion_m, spacing_m=1, carried=["code_cultu"]
        )
        .groupBy(*ZONE_PARCEL, "code_cultu")
        .agg(
            (F.sum(length) / SQUARE_M_PER_HA).alias("core_ha"),
            centroid(midpoint).alias("x_centroid"),
            centroid(y).alias("y_centroid"),
            F.bool_or(_contains_integer_x()).alias("survives"),
        )
        .filter("survives")
        .drop("survives")
    )


def find_cores(candidates: DataFrame, settings: Settings) -> ParcelCores:
    """Return the same pairs as `core_shapes`, plus cell runs `first_x` to `last_x` per `cell_y`.

    Scanlines through the cell centres resolve nearly every parcel. Only the slivers they miss are
    rescanned at 1 m spacing. `candidates` is read twice, so it should be checkpointed.
    """
    margin = settings.erosion_m
    parcel_cols = [*ZONE_PARCEL, *DECLARATION]
    coarse = _core_scanline_intervals(candidates, margin, CELL_M, DECLARATION).filter(
        _contains_integer_x()
    )
    coarse = checkpoint(coarse)
    resolved = coarse.select(parcel_cols).distinct()

    unresolved = candidates.join(resolved, list(ZONE_PARCEL), "left_anti")
    slivers = _core_scanline_intervals(unresolved, margin, 1, DECLARATION).filter(
        _contains_integer_x()
    )
    runs = coarse.select(
        *parcel_cols,
        last_cell_to(F.col("y")).alias("cell_y"),
        first_cell_from(F.col("x_from")).alias("first_x"),
        last_cell_to(F.col("x_to")).alias("last_x"),
    )
    return ParcelCores(
        parcels=checkpoint(
            resolved.unionByName(slivers.select(parcel_cols).distinct())
        ),
        runs=runs.filter(F.col("first_x") <= F.col("last_x")),
    )


def _contains_integer_x() -> Column:
    return F.ceil("x_from") <= F.col("x_to")


def _core_scanline_intervals(
    candidates: DataFrame, margin: float, spacing_m: int, carried: Sequence[str]
) -> DataFrame:
    """Return each core's closed intervals `x_from` to `x_to` on evenly spaced scanlines `y`."""
    y, y1, y2 = F.col("y"), F.col("y1"), F.col("y2")
    west, south, east, north = CORE_LIMITS.columns()
    offset = spacing_m // 2

    def scanline_index(y_coord: Column) -> Column:
        return (y_coord - offset) / spacing_m

    # An edge only affects scanlines whose distance from it is strictly less than the margin.
    first = F.greatest(
        F.floor(scanline_index(F.least(y1, y2) - margin)) + 1,
        F.ceil(scanline_index(south)),
    )
    last = F.least(
        F.ceil(scanline_index(F.greatest(y1, y2) + margin)) - 1,
        F.floor(scanline_index(north)),
    )
    scanlines = explode_range(
        first * spacing_m + offset, last * spacing_m + offset, spacing_m
    )
    blocked_from, blocked_to = _edge_buffer_interval(margin)
    blocked_intervals = (
        repartition_by_keys(candidates, *ZONE_PARCEL)
        .select(
            *ZONE_PARCEL,
            *carried,
            *CORE_LIMITS,
            F.inline(outlines.edges(F.col("rings"))),
        )
        .withColumn("y", scanlines)
        .select(
            *ZONE_PARCEL,
            *carried,
            y,
            F.least(blocked_from, east).alias("blocked_from"),
            F.greatest(blocked_to, west).alias("blocked_to"),
            ((y1 > y) != (y2 > y)).cast("int").alias("crossings"),
        )
    )
    preceding_window = (
        Window.partitionBy("id_parcel", "y", "zone_id")
        .orderBy("blocked_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = blocked_intervals.select(
        *ZONE_PARCEL,
        *carried,
        y,
        F.max("blocked_to").over(preceding_window).alias("x_from"),
        F.col("blocked_from").alias("x_to"),
        (F.sum("crossings").over(preceding_window) % 2 == 1).alias("inside"),
    )
    return gaps.filter(F.col("inside") & (F.col("x_from") <= F.col("x_to"))).drop(
        "inside"
    )


def _edge_buffer_interval(margin: float) -> tuple[Column, Column]:
    """Return the x coordinates where scanline `y` enters and leaves an edge's `margin` buffer.

    The buffer is bounded by a circle around each endpoint and a parallel segment on each side.
    Parts that the scanline does not intersect yield null, which `least` and `greatest` skip.
    """
    y, x1, y1, x2, y2 = map(F.col, ("y", "x1", "y1", "x2", "y2"))
    dx, dy = x2 - x1, y2 - y1
    length = F.sqrt(dx * dx + dy * dy)
    intersections = []
    for side in (-1, 1):
        for end_x, end_y in ((x1, y1), (x2, y2)):
            half_chord_squared = margin**2 - (y - end_y) * (y - end_y)
            intersections.append(
                F.when(
                    half_chord_squared >= 0, end_x + side * F.sqrt(half_chord_squared)
                )
            )
        projected_y = y + F.try_divide(side * margin * dx, length)
        on_segment = (dy != 0) & projected_y.between(
            F.least(y1, y2), F.greatest(y1, y2)
        )
        intersections.append(
            F.when(on_segment, x1 + ((y - y1) * dx + side * margin * length) / dy)
        )
    return F.least(*intersections), F.greatest(*intersections)
