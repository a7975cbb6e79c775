"""Queries for spatial blocks, holdout splits and cross-validation folds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrace.functions.display import CLASS_COLORS
from fieldtrace.jobs.training import report_split
from fieldtrace.learning.validation import class_weights
from fieldtrace.operators import splits
from fieldtrace.plans import inputs
from fieldtrace.session import checkpoint
from fieldtrace.settings import DEFAULTS, Settings
from fieldtrace.sources.geojson import write_features
from fieldtrace.sources.store import Workspace
from fieldtrace.sources.tables import read_table


def spatial_blocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the labelled parcel count, class count and area in hectares for each block."""
    return (
        inputs.load_parcels_with_blocks(spark, data_dir, settings)
        .groupBy("block")
        .agg(
            F.count("*").alias("n_parcels"),
            F.count_distinct("code_cultu").alias("n_classes"),
            F.sum("surf_parc").alias("surf_ha"),
        )
    )


def spatial_holdout_split(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Assign each labelled parcel to the 'train' or 'test' split by sampling whole blocks."""
    parcels = checkpoint(
        splits.with_holdout(_load_parcel_locations(spark, data_dir, settings), settings)
    )
    report_split(Workspace(spark, out_dir), parcels)
    return parcels.select("id_parcel", "block", "split")


def holdout_split_map(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the labelled parcels as a GeoJSON layer coloured by split, for visual inspection."""
    parcels = splits.with_holdout(
        _load_parcel_locations(spark, data_dir, settings), settings
    )
    color = F.when(F.col("split") == splits.TRAIN, CLASS_COLORS[0]).otherwise(
        CLASS_COLORS[1]
    )
    geometries = read_table(spark, data_dir, "parcels").select("id_parcel", "rings")
    colored = parcels.select("id_parcel", "block", "split", color.alias("color"))
    layer = checkpoint(colored.join(geometries, "id_parcel"))
    Workspace(spark, out_dir).folder("split_layer").commit(
        partial(write_features, layer)
    )
    return layer.drop("rings")


def spatial_group_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign labelled parcels to cross-validation folds of nearly equal size, grouped by block."""
    parcels = splits.with_folds(
        _load_parcel_locations(spark, data_dir, settings), settings
    )
    return parcels.select("id_parcel", "block", "fold_no")


def fold_class_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return train and test parcel counts and the balanced class weight per fold and crop."""
    return class_weights(
        splits.with_folds(_load_parcel_locations(spark, data_dir, settings), settings)
    )


def fold_neighbour_leakage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distance from each held-out parcel to the nearest training parcel for its fold."""
    parcels = checkpoint(
        splits.with_folds(_load_parcel_locations(spark, data_dir, settings), settings)
    )
    return splits.nearest_in_other_fold(parcels, settings)


def _load_parcel_locations(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return checkpoint(
        inputs.load_parcels_with_blocks(spark, data_dir, settings).drop("raw", "filled")
    )
