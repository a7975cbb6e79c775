"""Exact nearest-neighbour search that stays efficient for densely clustered points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrace.functions.common import clamp, computed_once
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.session import checkpoint, checkpoint_to_parquet, repartition_by_keys

# Areas with more sites than this are split into SPLIT_FACTOR^2 subareas instead of being scanned.
MAX_LEAF_SITES = 128
SPLIT_FACTOR = 4


def nearest_sites(
    queries: DataFrame, keys: Sequence[str], sites: DataFrame, radius: float
) -> DataFrame:
    """Return `keys`, `site_id` and `distance` of each query's nearest site within `radius`, if any.

    `sites` has `area`, `site_id`, `x` and `y`. `queries` has `keys`, `x`, `y` and one row for each
    `area` to search. Ties are broken by the lowest `site_id`.

    This is a quadtree-style search, one level per iteration. Each query prunes the areas that are
    farther away than a known site, scans the remaining leaf areas, and descends into the subareas
    of the dense ones. Uniformly distributed points need a single iteration.
    """
    sites = sites.groupBy(
        "area", F.col("x").alias("site_x"), F.col("y").alias("site_y")
    ).agg(F.min("site_id").alias("site_id"))
    queries = queries.withColumn("bound", F.lit(float(radius) ** 2))
    is_dense = F.col("n_sites") > MAX_LEAF_SITES
    matches = []
    while True:
        sites = checkpoint_to_parquet(sites)
        areas = checkpoint_to_parquet(_summarize_areas(sites))
        if areas.filter(is_dense).isEmpty():
            matches.append(_search_leaf_areas(queries, keys, sites))
            break
        dense_areas = LookupTable(areas.filter(is_dense), "area")
        candidates = checkpoint_to_parquet(
            _prune_candidate_areas(LookupTable(areas, "area").join(queries), keys)
        )
        matches.append(
            _search_leaf_areas(
                candidates.filter(~is_dense), keys, dense_areas.join(sites, "left_anti")
            )
        )
        sites = _subdivide_areas(dense_areas.join(sites))
        queries = (
            candidates.filter(is_dense)
            .withColumn(
                "part", F.explode(F.sequence(F.lit(0), F.lit(SPLIT_FACTOR**2 - 1)))
            )
            .select(*keys, "x", "y", "bound", _subarea_key(F.col("part")))
        )
    nearest = (
        reduce(DataFrame.unionByName, matches)
        .groupBy(*keys)
        .agg(F.min("hit").alias("hit"))
    )
    return nearest.select(*keys, "hit.site_id", F.sqrt("hit.squared").alias("distance"))


def _squared_distance(to_x: Column, to_y: Column) -> Column:
    return F.pow(F.col("x") - to_x, 2.0) + F.pow(F.col("y") - to_y, 2.0)


def _summarize_areas(sites: DataFrame, *extra_aggs: Column) -> DataFrame:
    return sites.groupBy("area").agg(
        F.count("*").alias("n_sites"),
        F.min("site_x").alias("west"),
        F.max("site_x").alias("east"),
        F.min("site_y").alias("south"),
        F.max("site_y").alias("north"),
        *extra_aggs,
    )


def _is_within_bound() -> Column:
    """Check whether an area's bounding box is close enough to contain a query's nearest site."""
    x, y, west, east, south, north = map(
        F.col, ("x", "y", "west", "east", "south", "north")
    )
    return _squared_distance(clamp(x, west, east), clamp(y, south, north)) <= F.col(
        "bound"
    )


def _prune_candidate_areas(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tighten each query's squared-distance `bound` and drop the areas entirely beyond it.

    Every edge of an area's bounding box touches a site, so the distance to the farther endpoint of
    any edge is an upper bound on the distance to the nearest site.
    """
    west, east, south, north = map(F.col, ("west", "east", "south", "north"))
    corners = [(west, south), (east, south), (east, north), (west, north)]
    sq_dists = [_squared_distance(*corner) for corner in corners]
    upper_bound = F.least(
        "bound", *(F.greatest(sq_dists[i - 1], sq_dists[i]) for i in range(4))
    )
    return (
        repartition_by_keys(candidates.filter(_is_within_bound()), *keys)
        .withColumn("bound", F.min(upper_bound).over(Window.partitionBy(*keys)))
        .filter(_is_within_bound())
        .select(*keys, "x", "y", "bound", "area", "n_sites")
    )


def _search_leaf_areas(
    queries: DataFrame, keys: Sequence[str], sites: DataFrame
) -> DataFrame:
    """Return each query's nearest site per area as `hit`. `sites` must contain only leaf areas."""
    sorted_sites = F.sort_array(F.collect_list(F.struct("site_id", "site_x", "site_y")))
    sq_dists = F.transform(
        "sites", lambda site: _squared_distance(site.site_x, site.site_y)
    )
    min_sq_dist = F.array_min("squares")
    nearest_site = F.get(
        "sites", F.array_position("squares", min_sq_dist).cast("int") - 1
    )
    sites_by_area = checkpoint(_summarize_areas(sites, sorted_sites.alias("sites")))
    return (
        LookupTable(sites_by_area, "area")
        .join(
            repartition_by_keys(queries.select(*keys, "x", "y", "bound", "area"), *keys)
        )
        .filter(_is_within_bound())
        .transform(computed_once, squares=sq_dists)
        .filter(min_sq_dist <= F.col("bound"))
        .select(
            *keys,
            F.struct(min_sq_dist.alias("squared"), nearest_site.site_id).alias("hit"),
        )
    )


def _subdivide_areas(sites: DataFrame) -> DataFrame:
    def bin_index(coord_col: str, min_col: str, max_col: str) -> Column:
        fraction = F.try_divide(
            F.col(coord_col) - F.col(min_col), F.col(max_col) - F.col(min_col)
        )
        return F.least(F.floor(fraction * SPLIT_FACTOR), F.lit(SPLIT_FACTOR - 1))

    index = bin_index("site_x", "west", "east") * SPLIT_FACTOR + bin_index(
        "site_y", "south", "north"
    )
    return sites.select(_subarea_key(index), "site_x", "site_y", "site_id")


def _subarea_key(index: Column) -> Column:
    return F.concat_ws("/", "area", index.cast("string")).alias("area")
