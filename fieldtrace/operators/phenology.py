"""Phenology from raw time series: harvest dates, season-to-date stats and year-over-year change."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions import series
from fieldtrace.functions.grid import centroid_block_id
from fieldtrace.functions.periods import date_array
from fieldtrace.settings import Settings

# Decline rates within this tolerance of the maximum are treated as ties.
RATE_TOLERANCE = 1e-12


def harvest_dates(signatures: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Find each parcel's peak and the steepest later decline between consecutive observations."""
    raw = F.col("raw")
    peak_idx = F.col("peak_no")
    period_dates = date_array(dates)
    declines = F.col("falls")
    max_rate = F.col("steepest")
    harvest = F.col("chosen")

    def compute_decline(pair: Column) -> Column:
        start_date = period_dates[pair.earlier]
        end_date = period_dates[pair.later]
        rate = (raw[pair.earlier] - raw[pair.later]) / F.datediff(end_date, start_date)
        return F.struct(
            start_date.alias("green"), end_date.alias("bare"), rate.alias("rate")
        )

    indices_from_peak = F.filter(series.observed_indices(raw), lambda i: i >= peak_idx)
    candidates = F.filter(
        declines, lambda d: (d.rate > 0) & (d.rate >= max_rate - RATE_TOLERANCE)
    )
    return (
        signatures.withColumn("peak_no", series.peak_period_no(raw))
        .withColumn("observed", indices_from_peak)
        .withColumn(
            "falls",
            F.transform(series.consecutive_pairs(F.col("observed")), compute_decline),
        )
        .withColumn("steepest", F.array_max(declines.rate))
        .withColumn("chosen", F.get(candidates, 0))
        .select(
            "id_parcel",
            period_dates[peak_idx].alias("peak_period"),
            harvest.green.alias("last_green_period"),
            harvest.bare.alias("harvest_period"),
            harvest.rate.alias("fall_per_day"),
        )
    )


def with_season_to_date_stats(
    signatures: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add each parcel's observation count, latest and peak NDVI, and longest interior gap."""
    raw = F.col("raw")
    observed = F.col("observed")
    period_dates = date_array(dates)
    pairs = series.consecutive_pairs(observed)
    gaps = F.transform(pairs, lambda pair: pair.later - pair.earlier - 1)
    latest_idx = F.array_max(observed)
    summary = {
        "n_observed": F.array_size(observed),
        "last_period": period_dates[latest_idx],
        "last_ndvi": raw[latest_idx],
        "ndvi_max": F.array_max(raw),
        "peak_period": period_dates[series.peak_period_no(raw)],
        "longest_gap": F.coalesce(F.array_max(gaps), F.lit(0)),
    }
    with_indices = signatures.withColumn(
        "observed", F.array_compact(series.observed_indices(raw))
    )
    return with_indices.withColumns(summary).drop("observed")


def change_between_seasons(
    current: DataFrame, prior: DataFrame, settings: Settings
) -> DataFrame:
    """Compare mean observed NDVI between two seasons per block and period number."""

    def explode_observations(signatures: DataFrame, season: str) -> DataFrame:
        block = centroid_block_id(settings.block_m).alias("block")
        values = signatures.select(block, "raw").select(
            "block", F.posexplode("raw").alias("period_no", season)
        )
        return values.filter(F.col(season).isNotNull())

    return (
        explode_observations(current, "current")
        .unionByName(explode_observations(prior, "prior"), allowMissingColumns=True)
        .groupBy("block", "period_no")
        .agg(
            F.count("current").alias("n_current"),
            F.count("prior").alias("n_prior"),
            F.avg("current").alias("mean_current"),
            F.avg("prior").alias("mean_prior"),
        )
        .withColumn("ndvi_change", F.col("mean_current") - F.col("mean_prior"))
    )
