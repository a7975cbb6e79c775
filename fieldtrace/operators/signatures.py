"""Build signatures: one row per parcel with its NDVI time series for the season.

`raw` is the observed series, with nulls for cloud gaps; `filled` is the gap-filled series.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions import periods, series
from fieldtrace.functions.display import format_date_label
from fieldtrace.operators.quantiles import exact_medians
from fieldtrace.settings import Season

NDVI_BIN_WIDTH = 1 / 256


def pivot_series(
    readings: DataFrame,
    season: Season,
    keys: Sequence[str] = ("id_parcel",),
    value_col: str = "ndvi",
) -> DataFrame:
    """Pivot readings into a `raw` array for each key observed in at least one season period.

    Null and NaN are treated as missing. Each period is aggregated with `max`, so duplicate readings
    have no effect, the state per parcel has a fixed size, and the same plan works for streaming.
    """
    starts = season.period_starts
    is_observed = F.col(value_col).isNotNull() & ~F.isnan(value_col)
    in_period = F.array_contains(periods.date_array(starts), F.col("period_start"))
    aggs = ", ".join(
        f"max(if(period_start = DATE '{day}', {value_col}, null))" for day in starts
    )
    observations = readings.filter(is_observed & in_period)
    return observations.groupBy(*keys).agg(F.expr(f"array({aggs})").alias("raw"))


def with_gap_filled_series(signatures: DataFrame) -> DataFrame:
    """Add `filled`, interpolating linearly by period number and back/forward filling the ends."""
    raw = F.col("raw")
    indexed = signatures.withColumn("slots", series.observed_indices(raw))
    return indexed.withColumn("filled", series.fill_gaps(raw, F.col("slots"))).drop(
        "slots"
    )


def filter_labelled(signatures: DataFrame) -> DataFrame:
    return signatures.filter(F.col("code_cultu").isNotNull())


def signatures_as_of(signatures: DataFrame, cutoff_no: int) -> DataFrame:
    """Truncate signatures after period `cutoff_no`, then fill gaps, to avoid leaking future data.

    A parcel with no observations by the cutoff has only nulls in `filled`.
    """
    return with_gap_filled_series(
        signatures.withColumn("raw", F.slice("raw", 1, cutoff_no + 1))
    )


def explode_periods(signatures: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Explode signatures to one row per signature and period.

    Adds `period_no` and `period_start`; `raw` becomes `ndvi_raw` and `filled` becomes `ndvi`.
    """
    aliases = {"raw": "ndvi_raw", "filled": "ndvi"}
    cols = signatures.columns
    exploded_periods = F.posexplode(periods.date_array(dates)).alias(
        "period_no", "period_start"
    )
    return signatures.select("*", exploded_periods).select(
        *(name for name in cols if name not in aliases),
        "period_no",
        "period_start",
        *(
            F.get(name, "period_no").alias(alias)
            for name, alias in aliases.items()
            if name in cols
        ),
    )


def explode_cutoffs(
    signatures: DataFrame, dates: Sequence[date], *passthrough_cols: str
) -> DataFrame:
    """Return the point-in-time `ndvi` for each `cutoff` and each `period_start` up to it.

    A period's previous and next observations are looked up once; the cutoff only determines whether
    the next one is available yet.
    """
    raw, indices, period_no, cutoff_no = map(
        F.col, ("raw", "slots", "period_no", "cutoff_no")
    )
    period_starts = periods.date_array(dates)
    next_available_index = F.when(F.col("after") <= cutoff_no, F.col("after"))
    return (
        signatures.withColumn("slots", series.observed_indices(raw))
        .select("*", F.posexplode(period_starts).alias("period_no", "period_start"))
        .withColumns(
            {
                "before": series.previous_observed_index(indices, period_no),
                "after": series.next_observed_index(indices, period_no),
            }
        )
        .withColumn(
            "cutoff_no", F.explode(F.sequence(period_no, F.lit(len(dates) - 1)))
        )
        .select(
            *passthrough_cols,
            period_starts[cutoff_no].alias("cutoff"),
            "period_start",
            series.interpolate(
                raw, period_no, F.col("before"), next_available_index
            ).alias("ndvi"),
        )
    )


def cutoff_medians(training: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the `median` point-in-time NDVI, at most one row per `cutoff` and `period_start`."""
    values = explode_cutoffs(training, dates)
    return exact_medians(values, ["cutoff", "period_start"], "ndvi", NDVI_BIN_WIDTH)


def coverage_by_period(
    parcels: DataFrame, signatures: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Count the `parcels` observed in each period and those with no observations to date."""
    first_seen = F.array_min(series.observed_indices(F.col("raw")))
    joined = parcels.join(signatures, "id_parcel", "left").withColumn(
        "first_seen", first_seen
    )
    count_exprs = ", ".join(
        f"struct(DATE '{day}' as period_start, count(raw[{period_no}]) as n_observed, "
        f"count_if(first_seen <= {period_no}) as n_seen)"
        for period_no, day in enumerate(dates)
    )
    totals = joined.agg(
        F.count("*").alias("n_parcels"),
        F.expr(f"array({count_exprs})").alias("tallies"),
    )
    return totals.select("n_parcels", F.inline("tallies")).select(
        "period_start",
        format_date_label(F.col("period_start")).alias("date_label"),
        "n_parcels",
        "n_observed",
        F.try_divide("n_observed", "n_parcels").alias("observed_share"),
        (F.col("n_parcels") - F.col("n_seen")).alias("n_unseen"),
    )
