"""Split parcels by spatial block for model validation.

Neighbouring fields share soil, weather and often a farmer. Splitting them between the training and
test sets would inflate scores through spatial leakage, so whole blocks are assigned instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtrace.functions.grid import centroid_block_id, square_index
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.nearest import nearest_sites
from fieldtrace.operators.ranking import with_position, with_random_position
from fieldtrace.session import checkpoint, create_local_dataframe
from fieldtrace.settings import Settings

TRAIN, TEST = "train", "test"


class TooFewBlocksError(ValueError):
    """Raised when the parcels span too few blocks for the requested validation."""


def with_block(parcels: DataFrame, settings: Settings) -> DataFrame:
    return parcels.withColumn("block", centroid_block_id(settings.block_m))


def require_blocks(df: DataFrame, minimum: int) -> None:
    n_blocks = df.select("block").distinct().limit(minimum).count()
    if n_blocks < minimum:
        raise TooFewBlocksError(
            f"validation needs {minimum} blocks, but parcels lie in {n_blocks}"
        )


def assign_holdout_blocks(parcels: DataFrame, settings: Settings) -> DataFrame:
    """Randomly assign each `block` a `split`: 'test' for the test share, rounded up, else 'train'."""
    ranked = with_random_position(
        parcels.select("block").distinct(), settings.seed, "block"
    )
    # Cast to decimal so floating-point error cannot add a block: 10% of 30 must be exactly 3.
    n_test = F.ceil(
        F.col("group_size") * F.lit(settings.test_share).cast("decimal(10,9)")
    )
    split = F.when(F.col("position") < n_test, TEST).otherwise(TRAIN)
    block_splits = checkpoint(ranked.select("block", split.alias("split")))
    require_blocks(block_splits, 2)
    return block_splits


def with_holdout(parcels: DataFrame, settings: Settings) -> DataFrame:
    return LookupTable(assign_holdout_blocks(parcels, settings), "block").join(parcels)


def side(parcels: DataFrame, split_name: str) -> DataFrame:
    return parcels.filter(F.col("split") == split_name)


def find_leaking_blocks(parcels: DataFrame, split_col: str) -> DataFrame:
    """Return the blocks whose parcels have more than one value in `split_col`."""
    flagged = parcels.groupBy("block").agg(
        (F.min(split_col) != F.max(split_col)).alias("divided")
    )
    return flagged.filter("divided").select("block")


def with_folds(parcels: DataFrame, settings: Settings) -> DataFrame:
    """Add `fold_no`, greedily assigning blocks, largest first, to the fold with the fewest parcels.

    Ties are broken by block name and lowest fold number. The algorithm is sequential, but it needs
    only a histogram of block sizes, which has at most sqrt(2n) entries for n parcels. The blocks
    stay distributed, and each one's fold is looked up by its rank among blocks of equal size.
    """
    blocks = checkpoint(parcels.groupBy("block").agg(F.count("*").alias("size")))
    histogram = sorted(blocks.groupBy("size").count().collect(), reverse=True)
    assignments = create_local_dataframe(
        parcels.sparkSession,
        assign_blocks_to_folds(histogram, settings.n_folds),
        "size bigint, first bigint, last bigint, rotation array<int>",
    )
    block_prefix = F.concat(F.substring_index("block", "_", 1), F.lit("_"))
    position = F.col("position")
    first = F.col("first")
    fold_no = F.get(
        "rotation", ((position - first) % F.array_size("rotation")).cast("int")
    )
    block_folds = (
        with_position(blocks, F.col("block"), block_prefix, within=["size"])
        .join(assignments, "size")
        .filter(position.between(first, F.col("last")))
        .select("block", fold_no.alias("fold_no"))
    )
    return LookupTable(checkpoint(block_folds), "block").join(parcels)


def assign_blocks_to_folds(
    histogram: Iterable[tuple[int, int]], n_folds: int
) -> Iterator[tuple[int, int, int, list[int]]]:
    """Yield fold assignments as (size, first position, last position, folds).

    `histogram` holds (size, number of blocks) pairs, largest size first. Blocks of equal size are
    assigned round-robin to the folds with the lowest `load // size`. That set changes only when
    these folds reach the level of another fold, so each size takes few iterations.
    """
    loads = [0] * n_folds
    for size, n_blocks in histogram:
        n_assigned = 0
        while n_assigned < n_blocks:
            levels = sorted({load // size for load in loads})
            folds_by_load = sorted(range(n_folds), key=loads.__getitem__)
            target_folds = [
                fold for fold in folds_by_load if loads[fold] // size == levels[0]
            ]
            batch_size = n_blocks - n_assigned
            if len(levels) > 1:
                batch_size = min(
                    batch_size, (levels[1] - levels[0]) * len(target_folds)
                )
            yield size, n_assigned, n_assigned + batch_size - 1, target_folds
            for offset, fold in enumerate(target_folds):
                loads[fold] += size * len(range(offset, batch_size, len(target_folds)))
            n_assigned += batch_size


def with_random_folds(parcels: DataFrame, settings: Settings) -> DataFrame:
    """Add a random `fold_no` per parcel, as a baseline for spatial block cross-validation."""
    ranked = with_random_position(parcels, settings.seed, "id_parcel")
    fold_no = (F.col("position") % settings.n_folds).cast("int")
    return ranked.withColumn("fold_no", fold_no).drop("position", "group_size")


def with_regional_split(parcels: DataFrame, settings: Settings) -> DataFrame:
    """Add `split`: 'test' east of the block column containing the median parcel, else 'train'."""
    block_x = square_index(F.col("x_centroid"), settings.block_m)
    n_parcels = F.col("count")
    (boundary_x,) = (
        parcels.groupBy(block_x.alias("column"))
        .count()
        .withColumn("so_far", F.sum(n_parcels).over(Window.orderBy("column")))
        .withColumn("in_all", F.sum(n_parcels).over(Window.partitionBy()))
        .filter("2 * so_far >= in_all")
        .agg(F.min("column"))
        .first()
    )
    return parcels.withColumn(
        "split", F.when(block_x > F.lit(boundary_x), TEST).otherwise(TRAIN)
    )


def nearest_in_other_fold(parcels: DataFrame, settings: Settings) -> DataFrame:
    """Find each parcel's nearest neighbour in another fold within one block width, if any."""
    x = F.col("x_centroid").alias("x")
    y = F.col("y_centroid").alias("y")
    offsets = F.lit([-1, 0, 1])
    block_folds = parcels.select(
        F.col("block").alias("area"), F.col("fold_no").alias("area_fold")
    )
    adjacent_blocks = (
        parcels.withColumn("east", F.explode(offsets))
        .withColumn("north", F.explode(offsets))
        .filter("east != 0 or north != 0")
        .withColumn(
            "area", centroid_block_id(settings.block_m, F.col("east"), F.col("north"))
        )
    )
    candidates = LookupTable(checkpoint(block_folds.distinct()), "area").join(
        adjacent_blocks
    )
    query_points = candidates.filter("area_fold != fold_no").select(
        "id_parcel", "area", x, y
    )
    sites = parcels.select(
        F.col("block").alias("area"), F.col("id_parcel").alias("site_id"), x, y
    )
    crops = parcels.selectExpr("id_parcel as site_id", "code_cultu as site_code")
    nearest = nearest_sites(query_points, ["id_parcel"], sites, settings.block_m).join(
        crops, "site_id"
    )
    return parcels.join(nearest, "id_parcel", "left").select(
        "id_parcel",
        "fold_no",
        F.col("site_id").alias("neighbour_id"),
        F.col("distance").alias("distance_m"),
        (F.col("site_code") == F.col("code_cultu")).alias("same_crop"),
    )
