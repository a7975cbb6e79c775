"""Parcel register operators: bounding boxes, geometry validation, crop filtering and zone joins."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions import outlines
from fieldtrace.functions.common import clamp, computed_once, explode_range
from fieldtrace.functions.grid import SQUARE_M_PER_HA
from fieldtrace.functions.projection import Position
from fieldtrace.operators.box_join import Box, box_join
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.zones import GRID_BOX, grid_box, zone_bounds, zone_grids
from fieldtrace.session import checkpoint, checkpoint_to_parquet, repartition_by_keys
from fieldtrace.settings import Settings

BOUNDS = Box("xmin", "ymin", "xmax", "ymax")
PADDED_BOX = Box("padded_xmin", "padded_ymin", "padded_xmax", "padded_ymax")
ZONE_PARCEL = ("zone_id", "id_parcel")

JOIN_BIN_SIZE_M = 2000.0
MIN_EDGE_BIN_SIZE_M = 0.01
# Outlines with up to this many points are checked for self-intersections without a shuffle.
SMALL_OUTLINE_POINTS = 40
# Fraction of a large outline's coordinates trimmed from each tail so outliers don't enlarge bins.
OUTLIER_FRACTION = 0.05


def with_bounds(parcels: DataFrame) -> DataFrame:
    """Add `n_rings`, `n_points` and the `BOUNDS` of the non-null coordinates.

    An ingested register already has these columns, so filters on them are pushed down to Parquet.
    """
    if {"n_rings", "n_points", *BOUNDS} <= set(parcels.columns):
        return parcels
    points = F.col("points")
    return computed_once(
        parcels.withColumn("points", outlines.points(F.col("rings"))),
        n_rings=outlines.array_size_or_zero(F.col("rings")),
        n_points=outlines.array_size_or_zero(points),
        xmin=F.array_min(points.x),
        ymin=F.array_min(points.y),
        xmax=F.array_max(points.x),
        ymax=F.array_max(points.y),
    ).drop("points")


def outline_points_in_degrees(parcels: DataFrame) -> DataFrame:
    """Explode outlines to one row per point, with its ring and point indices, `lon` and `lat`."""
    lon, lat = Position.from_grid(F.col("point.x"), F.col("point.y")).to_degrees()
    return (
        parcels.select("id_parcel", F.posexplode("rings").alias("ring_no", "ring"))
        .select("id_parcel", "ring_no", F.posexplode("ring").alias("point_no", "point"))
        .select("id_parcel", "ring_no", "point_no", lon.alias("lon"), lat.alias("lat"))
    )


def is_crop(settings: Settings) -> Column:
    """Check whether a parcel meets the minimum area and is not declared as non-crop land."""
    code = F.col("code_cultu")
    is_cropland = code.isNull() | ~code.isin(*settings.non_crop_codes)
    return is_cropland & (F.col("surf_parc") >= settings.min_area_ha)


def join_zones_within_margin(
    parcels: DataFrame, zones: DataFrame, settings: Settings
) -> DataFrame:
    """Join parcels to every zone within the scan margin, adding `zone_id` and `GRID_BOX`."""
    padded = zip(zone_bounds(settings.scan_margin_m), PADDED_BOX)
    boxes = zones.select(
        "zone_id", *grid_box(), *(bound.alias(name) for bound, name in padded)
    )
    return box_join(with_bounds(parcels), BOUNDS, boxes, PADDED_BOX, JOIN_BIN_SIZE_M)


def parcels_near_zones(
    parcels: DataFrame, zones: DataFrame, settings: Settings
) -> DataFrame:
    """Return zone-parcel pairs whose boxes intersect once the zone is padded by the scan margin."""
    nearby = join_zones_within_margin(parcels, zones, settings)
    is_contained = BOUNDS.lies_within(GRID_BOX).alias("wholly_inside")
    return nearby.select(*ZONE_PARCEL, "code_cultu", "surf_parc", is_contained)


def join_zone_grids(parcels: DataFrame, zones: DataFrame) -> DataFrame:
    """Join parcels to every zone grid their bounds intersect, adding `zone_id` and `GRID_BOX`."""
    return box_join(
        with_bounds(parcels), BOUNDS, zone_grids(zones), GRID_BOX, JOIN_BIN_SIZE_M
    )


def with_outline_status(parcels: DataFrame, key: str = "id_parcel") -> DataFrame:
    """Add `status`: 'missing', 'malformed', 'crossing' or 'ok'. `key` must identify one outline.

    Nearly all outlines are small and are validated without a shuffle. Only large ones are
    exploded into edges and shuffled.
    """
    rings = F.col("rings")
    is_small = outlines.array_size_or_zero(F.flatten(rings)) <= SMALL_OUTLINE_POINTS
    large = checkpoint_to_parquet(
        parcels.filter(~is_small).select(key, "rings").dropDuplicates([key])
    )
    self_intersecting = LookupTable(
        checkpoint(_find_self_intersections(large, key)), key
    )
    status = (
        F.when(outlines.array_size_or_zero(rings) == 0, "missing")
        .when(F.col("edges").isNull(), "malformed")
        .when(
            F.col("crosses") | (is_small & _any_edges_cross(F.col("edges"))), "crossing"
        )
        .otherwise("ok")
    )
    return (
        self_intersecting.join(parcels, "left")
        .withColumn(
            "edges", F.when(outlines.is_well_formed(rings), outlines.edges(rings))
        )
        .transform(computed_once, status=status)
        .select(*parcels.columns, "status")
    )


def geometry_report(parcels: DataFrame) -> DataFrame:
    """Add `status` and, for valid outlines, `drawn_ha` and the declared-to-drawn area ratio."""
    drawn_ha = F.when(F.col("status") == "ok", _area(parcels) / SQUARE_M_PER_HA)
    ratio = F.when(F.col("drawn_ha") > 0, F.col("surf_parc") / F.col("drawn_ha"))
    validated = with_outline_status(parcels)
    return validated.withColumn("drawn_ha", drawn_ha).withColumn(
        "declared_ratio", ratio
    )


def clip_to_zones(parcels: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the hectares and fraction of each valid parcel inside each zone's grid box."""
    overlap = outlines.array_sum(F.col("areas_inside"))
    return (
        _with_clipped_areas(join_zone_grids(parcels, zones), "id_parcel")
        .filter(overlap > MIN_EDGE_BIN_SIZE_M)
        .select(
            *ZONE_PARCEL,
            "surf_parc",
            (overlap / SQUARE_M_PER_HA).alias("clipped_ha"),
            F.try_divide(overlap, _area(parcels)).alias("inside_share"),
        )
    )


def clip_parts(zone_parcels: DataFrame, key: str) -> DataFrame:
    """Add `n_parts_inside` and `clipped_ha` for each parcel's intersection with its `GRID_BOX`.

    Both are null unless the outline is valid.
    """
    areas = F.col("areas_inside")
    overlap = outlines.array_sum(areas)
    measures = {
        "n_parts_inside": F.array_size(
            F.filter(areas, lambda area: area > MIN_EDGE_BIN_SIZE_M)
        ),
        "clipped_ha": F.when(overlap <= MIN_EDGE_BIN_SIZE_M, 0).otherwise(
            overlap / SQUARE_M_PER_HA
        ),
    }
    return (
        _with_clipped_areas(zone_parcels, key)
        .withColumns(measures)
        .drop("areas_inside")
    )


def _area(parcels: DataFrame) -> Column:
    return outlines.array_sum(F.transform(outlines.parts(parcels), outlines.area))


def _with_clipped_areas(zone_parcels: DataFrame, key: str) -> DataFrame:
    def clipped_area(part: Column) -> Column:
        overlap = outlines.box_intersection_area(part, *BOUNDS.shared_with(GRID_BOX))
        return F.when(BOUNDS.lies_within(GRID_BOX), outlines.area(part)).otherwise(
            overlap
        )

    areas = F.when(
        F.col("status") == "ok", F.transform(outlines.parts(zone_parcels), clipped_area)
    )
    return computed_once(with_outline_status(zone_parcels, key), areas_inside=areas)


def _any_edges_cross(edges: Column) -> Column:
    def crosses_later_edge(edge: Column, i: Column) -> Column:
        later_edges = F.slice(edges, i + 2, SMALL_OUTLINE_POINTS)
        return F.exists(later_edges, lambda other: outlines.edges_cross(edge, other))

    return F.array_contains(F.transform(edges, crosses_later_edge), True)


def _find_self_intersections(parcels: DataFrame, key: str) -> DataFrame:
    """Return `key` and a true `crosses` flag for each well-formed outline that self-intersects."""
    binned_edges = checkpoint(bin_edges(parcels, key)).hint("merge")
    other_edges = binned_edges.withColumnsRenamed(
        {"edge_no": "other_no", "edge": "other"}
    )
    crosses = outlines.edges_cross(F.col("edge"), F.col("other"))
    return (
        binned_edges.join(other_edges, [key, "column", "row"])
        .filter((F.col("edge_no") < F.col("other_no")) & crosses)
        .select(key, F.lit(True).alias("crosses"))
        .distinct()
    )


def bin_edges(parcels: DataFrame, key: str = "id_parcel") -> DataFrame:
    """Assign each `edge` of a well-formed outline to every bin (`column`, `row`) it passes through.

    The square bins cover most of the outline and are about twice the median edge length. The
    outermost bins are unbounded, so an outlier changes neither the bin size nor the bin count.
    """
    rings, edge, bin_size, column = map(F.col, ("rings", "edge", "side", "column"))
    west = F.least(edge.x1, edge.x2)
    east = F.greatest(edge.x1, edge.x2)

    def quantile(values: Column, q: float) -> Column:
        return F.get(
            F.array_sort(values), F.round((F.size(values) - 1) * q).cast("int")
        )

    lengths = F.transform(
        outlines.edges(rings), lambda e: F.hypot(e.x2 - e.x1, e.y2 - e.y1)
    )
    trimmed_bounds = {
        f"{axis}_{end}": quantile(F.array_distinct(F.flatten(rings)[axis]), q)
        for axis in "xy"
        for end, q in (("low", OUTLIER_FRACTION), ("high", 1 - OUTLIER_FRACTION))
    }
    extent = F.greatest(
        F.col("x_high") - F.col("x_low"), F.col("y_high") - F.col("y_low")
    )
    n_points = F.size(F.flatten(rings))
    median_length = quantile(F.array_remove(lengths, 0.0), 0.5)
    target_bin_size = F.least(extent / F.sqrt(n_points) / 2, 2 * median_length)
    origin_x, origin_y = (F.col(low) - extent / 2 for low in ("x_low", "y_low"))
    last_bin = F.ceil(2 * extent / bin_size)

    def explode_bins(low: Column, high: Column, origin: Column) -> Column:
        # The tolerance keeps an edge that touches a boundary in both bins despite rounding error.
        tolerance = 1e-3
        ends = (low - origin) / bin_size - tolerance, (
            high - origin
        ) / bin_size + tolerance
        return explode_range(*(F.floor(clamp(end, 0, last_bin)) for end in ends))

    def interpolate_y(border: Column, y_if_vertical: Column) -> Column:
        border_x = origin_x + border * bin_size
        x = (
            F.when(border == 0, -math.inf)
            .when(border > last_bin, math.inf)
            .otherwise(border_x)
        )
        slope = F.try_divide(edge.y2 - edge.y1, edge.x2 - edge.x1)
        return F.coalesce(
            edge.y1 + (clamp(x, west, east) - edge.x1) * slope, y_if_vertical
        )

    entry_y = interpolate_y(column, edge.y1)
    exit_y = interpolate_y(column + 1, edge.y2)
    return (
        repartition_by_keys(parcels, key)
        .filter(outlines.is_well_formed(rings))
        .transform(computed_once, **trimmed_bounds)
        .transform(computed_once, side=F.greatest(target_bin_size, extent / n_points))
        .filter(bin_size > 0)
        .select("*", F.posexplode(outlines.edges(rings)).alias("edge_no", "edge"))
        .filter((edge.x1 != edge.x2) | (edge.y1 != edge.y2))
        .withColumn("column", explode_bins(west, east, origin_x))
        .withColumns(
            {"low": F.least(entry_y, exit_y), "high": F.greatest(entry_y, exit_y)}
        )
        .withColumn("row", explode_bins(F.col("low"), F.col("high"), origin_y))
        .select(key, "column", "row", "edge_no", "edge")
    )
