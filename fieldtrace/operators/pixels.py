"""Band values on the 10 m grid: loading, masking and same-day mosaics.

Rows with the same `PIXEL_KEY` are duplicates from retried deliveries. Every operator deduplicates
within an aggregation, so any number of duplicates is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtrace.functions import periods, radiometry
from fieldtrace.functions.common import computed_once, sum_columns
from fieldtrace.functions.grid import cell_centre
from fieldtrace.operators.lookup import LookupTable
from fieldtrace.operators.quantiles import quantile_band
from fieldtrace.operators.scenes import FOOTPRINT, usable_scenes
from fieldtrace.operators.zones import GRID_BOX, SEARCH_BOX, zone_boxes
from fieldtrace.session import checkpoint
from fieldtrace.settings import Settings

PIXEL_KEY = ("zone_id", "scene_id", "cell_x", "cell_y")
ZONE_CELL = ("zone_id", "cell_x", "cell_y")
BANDS = ("b04", "b08", "scl")

# A mosaic is merged in strips of 2^6 cells.
STRIP_BITS = 6
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14
# Each zone or scene joins to thousands of pixels, so a larger broadcast costs less than a shuffle.
BROADCAST_LIMIT_FACTOR = 4


class PixelSelector:
    """Filters pixels to each zone's grid box and the scenes that match its search.

    Zones and scenes are joined separately, since each table is far smaller than the table of
    zone-scene pairs. Set `reused` to checkpoint both when the selector is used repeatedly.
    """

    def __init__(
        self,
        zones: DataFrame,
        scenes: DataFrame,
        settings: Settings,
        reused: bool = False,
    ):
        boxes = zone_boxes(zones)
        usable = usable_scenes(scenes, settings)
        if reused:
            boxes = checkpoint(boxes)
            usable = checkpoint(usable)
        self.zones = LookupTable(boxes, "zone_id", allowance=BROADCAST_LIMIT_FACTOR)
        self.scenes = LookupTable(usable, "scene_id", allowance=BROADCAST_LIMIT_FACTOR)

    def select(self, pixels: DataFrame) -> DataFrame:
        """Return matching rows with scene `solar_day` and `precedence`. Duplicates may remain."""
        xmin, ymin, xmax, ymax = GRID_BOX.columns()
        is_selected = (
            FOOTPRINT.meets(SEARCH_BOX)
            & cell_centre(F.col("cell_x")).between(xmin, xmax)
            & cell_centre(F.col("cell_y")).between(ymin, ymax)
        )
        if not (self.zones.is_small and self.scenes.is_small):
            # The joins will shuffle, so deduplicate first to reduce shuffle volume.
            pixels = deduplicate_pixels(pixels.select(*PIXEL_KEY, *BANDS))
        joined = self.zones.join(self.scenes.join(pixels))
        return joined.filter(is_selected).select(
            *PIXEL_KEY, "solar_day", "precedence", *BANDS
        )


def select_pixels(
    pixels: DataFrame, zones: DataFrame, scenes: DataFrame, settings: Settings
) -> DataFrame:
    return PixelSelector(zones, scenes, settings).select(pixels)


def deduplicate_pixels(pixels: DataFrame) -> DataFrame:
    """Drop duplicate rows. `cell_y` comes first because spills sort mainly by the leading key."""
    other_cols = [name for name in pixels.columns if name != "cell_y"]
    return pixels.select("cell_y", *other_cols).distinct().select(pixels.columns)


def range_partition_pixels(
    pixels: DataFrame,
    n_partitions: int,
    keys: Sequence[str],
    varying_bits: Mapping[str, int],
) -> DataFrame:
    """Range-partition pixels by `keys`, using bit packing to improve shuffle compression.

    `varying_bits` maps integer columns to the number of low bits that vary between pixels, at most
    63 in total. These bits are packed into one long, so the rest of each row is highly repetitive.
    """
    dtypes, shift = dict(pixels.dtypes), 0
    low_parts, high_parts, restored = [], {}, {}
    for name, n_bits in varying_bits.items():
        mask = 2**n_bits - 1
        low_parts.append(
            F.shiftleft(F.zeroifnull(F.col(name)).cast("long").bitwiseAND(mask), shift)
        )
        high_parts[name] = F.shiftright(name, n_bits)
        unpacked_bits = F.shiftright("low_bits", shift).bitwiseAND(mask)
        restored[name] = (F.shiftleft(name, n_bits) + unpacked_bits).cast(dtypes[name])
        shift += n_bits
    packed = pixels.withColumn("low_bits", sum_columns(low_parts)).withColumns(
        high_parts
    )
    return (
        packed.repartitionByRange(n_partitions, *keys)
        .withColumns(restored)
        .drop("low_bits")
    )


def distinct_pixels_with_centres(selected: DataFrame) -> DataFrame:
    """Deduplicate the selected pixels and add their cell centre coordinates."""
    deduplicated = deduplicate_pixels(selected.drop("precedence"))
    x = cell_centre(F.col("cell_x"))
    y = cell_centre(F.col("cell_y"))
    return deduplicated.select(
        *PIXEL_KEY, x.alias("x"), y.alias("y"), "solar_day", *BANDS
    )


def pixel_ndvi(pixels: DataFrame, settings: Settings) -> DataFrame:
    """Return deduplicated pixels with their NDVI, which is null for masked pixels."""
    return deduplicate_pixels(
        pixels.select(*PIXEL_KEY, radiometry.masked_ndvi(settings).alias("ndvi"))
    )


def daily_mosaic(selected: DataFrame) -> DataFrame:
    """Select the first scene with data per cell and solar day, by precedence, even if cloudy.

    Pixels are shuffled once, as a set per strip of a grid row, then resolved within each partition.
    """
    row_keys = ["cell_y", "zone_id", "solar_day"]
    value_cols = ["scene_id", *BANDS]
    pixels = F.sort_array(F.collect_set(F.struct("cell_x", "precedence", *value_cols)))
    strips = (
        selected.filter(radiometry.has_band_data())
        .groupBy(*row_keys, F.shiftright("cell_x", STRIP_BITS))
        .agg(pixels.alias("pixels"))
        .select(*row_keys, "pixels")
    )
    # A cell's pixels are contiguous in the sorted strip, with the preferred scene first.
    cell_xs = F.col("pixels.cell_x")
    pos = F.col("place")
    cell_x = F.col("pixel.cell_x")
    last_pos = F.size("eastward") - F.array_position("westward", cell_x)
    return (
        computed_once(strips, eastward=cell_xs, westward=F.reverse(cell_xs))
        .select(
            *row_keys,
            "eastward",
            "westward",
            F.posexplode("pixels").alias("place", "pixel"),
        )
        .filter(~F.get("eastward", pos - 1).eqNullSafe(cell_x))
        .select(
            *row_keys, "pixel.*", (last_pos - pos + 1).cast("int").alias("n_scenes")
        )
        .select(*ZONE_CELL, "solar_day", *value_cols, "n_scenes")
    )


def count_mask_reasons(
    pixels: DataFrame, scenes: DataFrame, settings: Settings
) -> DataFrame:
    """Count valid cells and cells that fail each mask check, per zone and scene."""
    no_data, masked, dark, clipped, unclipped = range(5)
    below_zero = F.least("b04", "b08") < settings.reflectance_offset
    mask_status = (
        F.when(
            radiometry.is_valid(settings),
            F.when(below_zero, clipped).otherwise(unclipped),
        )
        .when(radiometry.has_band_data() & radiometry.is_clear(settings), dark)
        .when(radiometry.has_band_data(), masked)
        .otherwise(no_data)
    )
    categories = {
        "n_nodata": [no_data],
        "n_masked": [masked],
        "n_dark": [dark],
        "n_valid": [clipped, unclipped],
        "n_clipped": [clipped],
    }
    counts = (
        deduplicate_pixels(pixels.select(*PIXEL_KEY, mask_status.alias("verdict")))
        .groupBy("zone_id", "scene_id")
        .agg(
            F.count("*").alias("n_cells"),
            *(
                F.count_if(F.col("verdict").isin(v)).alias(name)
                for name, v in categories.items()
            ),
        )
    )
    valid_share = (F.col("n_valid") / F.col("n_cells")).alias("valid_share")
    cloud_cover = scenes.select("scene_id", "cloud_cover")
    return counts.join(cloud_cover, "scene_id", "left").select(
        "zone_id", "scene_id", "cloud_cover", "n_cells", *categories, valid_share
    )


def ndvi_quantiles(selected: DataFrame, settings: Settings) -> DataFrame:
    """Compute approximate NDVI quantiles of valid pixels per zone and period."""
    values = deduplicate_pixels(_valid_ndvi_by_period(selected, settings))
    return quantile_band(values, ["zone_id", "period_start"], "ndvi")


def clear_cell_counts(selected: DataFrame, settings: Settings) -> DataFrame:
    """Estimate distinct clear cells per zone, for each period and cumulatively over the season.

    HyperLogLog sketches ignore duplicates and are mergeable, so no pixel rows are shuffled.
    """
    cell_key = F.shiftleft(F.col("cell_x").cast("long"), 32).bitwiseXOR(
        F.col("cell_y") + 2**31
    )
    per_period = (
        _valid_ndvi_by_period(selected, settings)
        .groupBy("zone_id", "period_start", "scene_id")
        .agg(F.hll_sketch_agg(cell_key, SKETCH_PRECISION).alias("cells"))
        .groupBy("zone_id", "period_start")
        .agg(F.count("*").alias("n_scenes"), F.hll_union_agg("cells").alias("cells"))
    )
    cumulative = F.hll_union_agg("cells").over(
        Window.partitionBy("zone_id").orderBy("period_start")
    )
    return per_period.select(
        "zone_id",
        "period_start",
        "n_scenes",
        F.hll_sketch_estimate("cells").alias("clear_cells"),
        F.hll_sketch_estimate(cumulative).alias("clear_cells_so_far"),
    )


def _valid_ndvi_by_period(selected: DataFrame, settings: Settings) -> DataFrame:
    day, season = F.col("solar_day"), settings.season
    valid = selected.filter(
        radiometry.is_valid(settings) & periods.is_in_any_period(day, season)
    )
    return valid.select(
        *PIXEL_KEY,
        periods.period_start(day, season).alias("period_start"),
        radiometry.ndvi(F.col("b04"), F.col("b08"), settings).alias("ndvi"),
    )
