"""Build and query the data cube of cloud-masked median NDVI per cell and period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions import periods, radiometry
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.pixels import ZONE_CELL, range_partition_pixels
from fieldtrace.operators.zones import n_grid_cells, with_image_position, zone_grids
from fieldtrace.session import checkpoint
from fieldtrace.settings import Season, Settings

ZONE_PERIOD = ("zone_id", "period_start")
BAND_LEVELS = 2**16


def median_composites(
    pixels: DataFrame,
    settings: Settings,
    cell: Sequence[str] = ZONE_CELL,
    keep_overcast: bool = False,
    n_partitions: int | None = None,
) -> DataFrame:
    """Compute the exact median `ndvi` over valid days, and their count `n_days`, per cell and period.

    A day's value comes from the first scene with data for the cell, even if the cell is cloudy.
    Each day of the period has its own aggregate expression, so deduplication, merging same-day
    scenes and collecting the values share a single shuffle with fixed-size state.
    `keep_overcast` also returns cells that had data but no valid day, with `n_days` 0.

    If `n_partitions` is set, the input and output are range-partitioned by period and grid row.
    This bounds memory per task, but is only suitable when pixels are not heavily duplicated.
    """
    season, day = settings.season, F.col("solar_day")
    readings = pixels.filter(
        radiometry.has_band_data() & periods.is_in_any_period(day, season)
    ).select(
        *cell,
        periods.period_start(day, season).alias("period_start"),
        (periods.day_of_season(day, season) % season.period_days).alias("day_no"),
        _packed_reading(settings).alias("reading"),
    )
    if n_partitions:
        range_keys = ["period_start", *(name for name in cell if name != "cell_x")]
        readings = range_partition_pixels(
            readings, n_partitions, range_keys, {"reading": 32, "cell_x": 16}
        )
    daily_aggs_sql = ", ".join(
        f"coalesce(min(if(day_no = {i}, reading, null)) % {BAND_LEVELS**2}, 0)"
        for i in range(season.period_days)
    )
    # Reverse the keys: a task that spills sorts by the first key, and zone has low cardinality.
    groups = readings.groupBy(*reversed(cell), "period_start")
    aggregated = groups.agg(
        F.expr(f"array_remove(array({daily_aggs_sql}), 0) as valid")
    )

    def decode_ndvi(bands: Column) -> Column:
        return radiometry.ndvi(
            F.floor(bands / BAND_LEVELS), bands % BAND_LEVELS, settings
        )

    n_days = F.array_size("valid")
    lower, upper = (
        F.get("ordered", F.floor(i / 2).cast("int")) for i in (n_days - 1, n_days)
    )
    # After cloud masking most cells have only one or two days, so their median needs no sort.
    first, last = (
        F.when(n_days > 0, decode_ndvi(F.get("valid", i))) for i in (0, n_days - 1)
    )
    median = F.when(n_days > 2, lower + upper).otherwise(first + last) / 2
    return (
        (aggregated if keep_overcast else aggregated.filter(n_days > 0))
        .withColumn(
            "ordered",
            F.when(n_days > 2, F.sort_array(F.transform("valid", decode_ndvi))),
        )
        .select(*cell, "period_start", median.alias("ndvi"), n_days.alias("n_days"))
    )


def _packed_reading(settings: Settings) -> Column:
    """Pack precedence, red and near-infrared into one integer, encoding masked bands as 0.

    `min` then selects a day's top-priority scene together with its bands. This uses half the state
    of `min_by`, which matters when a task sees only one scene and partial aggregation cannot help.
    """
    red = F.col("b04").cast("long")
    infrared = F.col("b08")
    in_range = red.between(0, BAND_LEVELS - 1) & infrared.between(0, BAND_LEVELS - 1)
    range_error = F.raise_error(f"a band value lies outside 0 to {BAND_LEVELS - 1}")
    bands = F.when(in_range, red * BAND_LEVELS + infrared).otherwise(range_error)
    masked = F.when(radiometry.is_valid(settings), bands).otherwise(0)
    return F.col("precedence") * BAND_LEVELS**2 + masked


def valid_fractions(cube: DataFrame, zones: DataFrame, season: Season) -> DataFrame:
    """Compute the fraction of all grid cells that have a composite, for every zone and period."""
    counts = cube.groupBy(*ZONE_PERIOD).agg(F.count("*").alias("n_valid"))
    return (
        zone_grids(zones)
        .select(
            "zone_id", periods.explode_periods(season), n_grid_cells().alias("n_cells")
        )
        .join(counts, list(ZONE_PERIOD), "left")
        .fillna(0, ["n_valid"])
        .withColumn("valid_fraction", F.col("n_valid") / F.col("n_cells"))
    )


def zones_with_data(cube: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zones that have at least one row in the cube."""
    return zones.join(cube.select("zone_id").distinct(), "zone_id", "left_semi")


def nearest_periods(cube: DataFrame, target: date) -> DataFrame:
    """Return each zone's non-empty period starting nearest to `target`; the earlier one on a tie."""
    distance_days = F.abs(F.datediff("period_start", F.lit(target)))
    nearest = F.min_by("period_start", F.struct(distance_days, "period_start")).alias(
        "period_start"
    )
    return cube.select(*ZONE_PERIOD).distinct().groupBy("zone_id").agg(nearest)


def nearest_composite(cube: DataFrame, zones: DataFrame, target: date) -> DataFrame:
    """Return each zone's image for `nearest_periods`, scanning only those periods of a stored cube."""
    nearest = checkpoint(nearest_periods(cube, target))
    (starts,) = nearest.agg(F.collect_set("period_start")).first()
    cells = LookupTable(nearest, *ZONE_PERIOD).join(
        cube.filter(F.col("period_start").isin(starts))
    )
    image = with_image_position(cells, zones)
    return image.select(*ZONE_CELL, "image_col", "image_row", "period_start", "ndvi")
