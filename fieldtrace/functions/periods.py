"""Timestamp, solar day and season period helpers, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtrace.settings import Season

SOLAR_SECONDS_PER_DEGREE = 240

# Capture groups: date, time to the microsecond, and the UTC offset's sign, hours and minutes.
RFC_3339 = (
    r"\A(\d{4}-\d\d-\d\d)[Tt]((?:[01]\d|2[0-3]):[0-5]\d:(?:[0-5]\d|60)(?:\.\d{1,6}|(?!\d)))\d*"
    r"(?:[Zz]|([+-])([01]\d|2[0-3]):([0-5]\d))\z"
)


def midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def is_in_season(acq_ts: Column, season: Season) -> Column:
    """Check whether a timestamp falls within the season, including its start and end dates."""
    return (acq_ts >= midnight(season.start)) & (
        acq_ts < midnight(season.end + timedelta(1))
    )


def solar_day(acq_ts: Column, lon_min: Column, lon_max: Column) -> Column:
    """Return the local solar date at a footprint's central longitude."""
    offset_secs = (lon_min + lon_max) / 2 * SOLAR_SECONDS_PER_DEGREE
    return (acq_ts + F.make_dt_interval(secs=offset_secs.cast("decimal(18,6)"))).cast(
        "date"
    )


def day_of_season(day: Column, season: Season) -> Column:
    return F.datediff(day, F.lit(season.start))


def is_in_any_period(day: Column, season: Season) -> Column:
    return day.between(season.start, season.last_period_end)


def period_no(day: Column, season: Season) -> Column:
    """Return the 0-based index of the period containing `day`."""
    return F.floor(day_of_season(day, season) / season.period_days).cast("int")


def period_start(day: Column, season: Season) -> Column:
    """Return the start date of the period containing `day`."""
    return F.date_add(F.lit(season.start), period_no(day, season) * season.period_days)


def date_array(dates: Sequence[date]) -> Column:
    return F.expr("array({})".format(", ".join(f"DATE '{day}'" for day in dates)))


def explode_periods(season: Season) -> Column:
    """Generate one row per period, with its start date as `period_start`."""
    return F.explode(date_array(season.period_starts)).alias("period_start")


def nearest_period_index(dates: Sequence[date], target: date) -> int:
    """Return the index of the date nearest to `target`, breaking ties by the earlier date."""
    return min(range(len(dates)), key=lambda i: (abs(dates[i] - target), dates[i]))


def rfc3339_to_utc(text: Column) -> Column:
    """Parse an RFC 3339 string as a UTC `timestamp_ntz`; null if malformed or not a valid date.

    Leap seconds are valid only at the end of June or December UTC, and map to the previous second.
    """
    day, time, sign, hours, minutes = (
        F.regexp_extract(text, RFC_3339, i) for i in range(1, 6)
    )
    non_leap_time = F.replace(time, F.lit(":60"), F.lit(":59"))
    local = F.concat_ws(" ", day, non_leap_time).try_cast("timestamp_ntz")
    # Prepend a zero so that the empty capture groups of a 'Z' offset cast to 0.
    hours, minutes = (
        F.concat(sign, F.lit("0"), part).cast("int") for part in (hours, minutes)
    )
    utc = local - F.make_dt_interval(hours=hours, mins=minutes)
    return F.when(
        ~time.contains(":60") | utc.cast("string").rlike("(06-30|12-31) 23:59:59"), utc
    )
