"""Parcel time series: gap filling, feature extraction, wide tables and NDVI curve analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrace.functions.series import DERIVED_FEATURES
from fieldtrace.jobs.signatures import SIGNATURES
from fieldtrace.learning.clustering import cluster_signatures
from fieldtrace.learning.features import with_features
from fieldtrace.operators import phenology, splits
from fieldtrace.operators.signatures import (
    explode_cutoffs,
    explode_periods,
    coverage_by_period,
    cutoff_medians,
)
from fieldtrace.plans import inputs
from fieldtrace.session import checkpoint, repartition_by_keys
from fieldtrace.settings import DEFAULTS, Settings
from fieldtrace.sources.store import Workspace
from fieldtrace.sources.tables import read_table
from fieldtrace.sources.wide import from_wide

N_CLUSTERS = 7


def gap_fill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Interpolate cloud gaps in each observed parcel's series and report dropped parcel counts."""
    signatures, dates = inputs.load_archive_signatures(spark, data_dir, settings)
    signatures = checkpoint(signatures.select("id_parcel", "raw", "filled"))
    parcels = read_table(spark, data_dir, "archive_parcels")
    counts = (
        parcels.select(F.lit(False).alias("kept"))
        .unionByName(signatures.select(F.lit(True).alias("kept")))
        .selectExpr("count_if(not kept) as n_parcels", "count_if(kept) as n_kept")
        .withColumn("n_dropped", F.col("n_parcels") - F.col("n_kept"))
    )
    Workspace(spark, out_dir).report("unobserved_parcels", counts)
    is_filled = F.col("ndvi_raw").isNull().alias("is_filled")
    return explode_periods(signatures, dates).select(
        "id_parcel", "period_start", "ndvi", is_filled
    )


def asof_gap_fill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Gap-fill each series as of every cutoff date, without using later observations."""
    signatures, dates = inputs.load_archive_signatures(spark, data_dir, settings)
    return explode_cutoffs(
        repartition_by_keys(signatures, "id_parcel"), dates, "id_parcel"
    )


def asof_train_median_impute(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing values in labelled parcels' as-of series with training-set medians."""
    dates = settings.season.period_starts
    join_keys = ["cutoff", "period_start"]
    parcels = inputs.load_parcels_with_blocks(spark, data_dir, settings).select(
        "id_parcel", "block", "raw"
    )
    split_df = checkpoint(
        repartition_by_keys(
            splits.with_holdout(checkpoint(parcels), settings), "id_parcel"
        )
    )
    # Small enough to broadcast: at most one row per (cutoff, period) pair.
    medians = F.broadcast(
        checkpoint(cutoff_medians(splits.side(split_df, splits.TRAIN), dates))
    )
    return (
        explode_cutoffs(split_df, dates, "id_parcel", "split")
        .join(medians, join_keys, "left")
        .select(
            "id_parcel",
            *join_keys,
            "split",
            F.col("ndvi").isNull().alias("was_missing"),
            F.coalesce("ndvi", "median").alias("ndvi"),
        )
    )


def season_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each parcel's NDVI maximum, minimum, amplitude, peak day and spring slope."""
    features = with_features(
        *inputs.load_archive_signatures(spark, data_dir, settings), settings
    )
    return features.select("id_parcel", *DERIVED_FEATURES)


def signatures_wide_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the archive's filled and raw signatures in wide format, one column per date."""
    return (
        inputs.build_archive_workspace(spark, data_dir, settings, out_dir)
        .table(SIGNATURES)
        .read()
    )


def wide_signatures_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the prior season's wide table to one row per parcel and period, keeping nulls."""
    long_df = explode_periods(
        *from_wide(read_table(spark, data_dir, "prior_season"), "raw")
    )
    ndvi = F.col("ndvi_raw").alias("ndvi")
    return long_df.select("id_parcel", "period_start", "period_no", "code_cultu", ndvi)


def period_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the parcels observed in each period and those with no observations to date."""
    parcels = read_table(spark, data_dir, "archive_parcels")
    observations = inputs.archive_series(spark, data_dir, settings)
    return coverage_by_period(parcels, observations, settings.season.period_starts)


def harvest_date_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each parcel's harvest date from the steepest NDVI drop after its peak."""
    return phenology.harvest_dates(
        *inputs.load_archive_signatures(spark, data_dir, settings)
    )


def interannual_ndvi_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute NDVI change from the prior season per block and period, as a drought indicator."""
    current = inputs.load_archive_signatures(spark, data_dir, settings)
    prior = inputs.prior_season(spark, data_dir)
    return phenology.change_between_seasons(current.rows, prior.rows, settings)


def signature_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    n_clusters: int = N_CLUSTERS,
) -> DataFrame:
    """Cluster parcels using only their seasonal NDVI curves."""
    signatures, dates = inputs.load_archive_signatures(spark, data_dir, settings)
    return cluster_signatures(signatures, len(dates), n_clusters, settings.seed)
