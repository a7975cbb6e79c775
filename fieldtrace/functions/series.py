"""Parcel time series, stored as arrays with one element per period and null for missing values.

Each array spans the whole season, so all operations along the time axis are per-row expressions
that need no window, sort or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtrace.functions.periods import date_array, nearest_period_index
from fieldtrace.settings import Settings

# NDVI maximum, minimum, amplitude, peak day of year, and increase over spring.
DERIVED_FEATURES = (
    "ndvi_max",
    "ndvi_min",
    "ndvi_amplitude",
    "doy_pic",
    "pente_printemps",
)


def observed_indices(series: Column) -> Column:
    """Replace each observed value with its period index, leaving gaps null."""
    return F.transform(series, lambda value, index: F.when(value.isNotNull(), index))


def previous_observed_index(indices: Column, index: Column) -> Column:
    """Return the last observed period index at or before `index`."""
    return F.array_max(F.slice(indices, 1, index + 1))


def next_observed_index(indices: Column, index: Column) -> Column:
    """Return the first observed period index at or after `index`."""
    return F.array_min(F.slice(indices, index + 1, F.array_size(indices)))


def interpolate(series: Column, index: Column, left: Column, right: Column) -> Column:
    """Linearly interpolate the value at `index` between the observed indices `left` and `right`.

    If only one is present, return its value. If neither is, return null.
    """
    y_left = F.get(series, left)
    y_right = F.get(series, right)
    interpolated = y_left + F.try_divide(
        (y_right - y_left) * (index - left), right - left
    )
    return F.coalesce(interpolated, y_left, y_right)


def fill_gaps(series: Column, indices: Column) -> Column:
    """Fill gaps in the series by interpolation, given its `observed_indices`."""

    def find_gap_bounds(value: Column, index: Column) -> Column:
        left = previous_observed_index(indices, index)
        right = next_observed_index(indices, index)
        return F.when(value.isNull(), F.array(left, right))

    def fill_value(gap_bounds: Column, index: Column) -> Column:
        return F.coalesce(
            series[index], interpolate(series, index, gap_bounds[0], gap_bounds[1])
        )

    return F.transform(F.transform(series, find_gap_bounds), fill_value)


def n_observed(series: Column) -> Column:
    return F.array_size(F.array_compact(series))


def peak_period_no(series: Column) -> Column:
    """Return the index of the first period with the maximum value."""
    return (F.array_position(series, F.array_max(series)) - 1).cast("int")


def consecutive_pairs(items: Column) -> Column:
    """Pair adjacent elements of a non-empty array as (earlier, later) structs."""
    n_pairs = F.array_size(items) - 1
    return F.zip_with(
        F.slice(items, 1, n_pairs),
        F.slice(items, 2, n_pairs),
        lambda earlier, later: F.struct(earlier.alias("earlier"), later.alias("later")),
    )


def distance(series_a: Column, series_b: Column) -> Column:
    """Compute the Euclidean distance between two series without gaps."""
    squared_diffs = F.zip_with(series_a, series_b, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def derived_features(series: Column, dates: Sequence[date], settings: Settings) -> dict:
    """Compute `DERIVED_FEATURES` for a gap-filled series whose periods start on `dates`."""
    slope_start = nearest_period_index(dates, date(dates[0].year, *settings.slope_from))
    slope_end = nearest_period_index(dates, date(dates[-1].year, *settings.slope_to))
    ndvi_max = F.array_max(series)
    ndvi_min = F.array_min(series)
    peak_doy = F.dayofyear(date_array(dates)[peak_period_no(series)])
    values = (
        ndvi_max,
        ndvi_min,
        ndvi_max - ndvi_min,
        peak_doy,
        series[slope_end] - series[slope_start],
    )
    return dict(zip(DERIVED_FEATURES, values))
