"""Search the scene catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrace.functions import periods
from fieldtrace.operators.box_join import Box, box_join
from fieldtrace.operators.zones import SEARCH_BOX, search_box
from fieldtrace.session import repartition_by_keys
from fieldtrace.settings import Settings

FOOTPRINT = Box("lon_min", "lat_min", "lon_max", "lat_max")
JOIN_BIN_SIZE_DEGREES = 1.0


class NoSceneError(RuntimeError):
    """Raised when no scene matches any zone, indicating misconfigured zones, season or cloud limit."""


def is_usable(settings: Settings) -> Column:
    """Check that a scene is in the configured collection and season, and below the cloud limit."""
    return (
        (F.col("collection_id") == settings.collection)
        & periods.is_in_season(F.col("acq_ts"), settings.season)
        & (F.col("cloud_cover") < settings.max_cloud_cover)
    )


def usable_scenes(scenes: DataFrame, settings: Settings) -> DataFrame:
    """Return usable scenes with their `solar_day` and their `precedence` rank within that day.

    Scenes are ranked by `acq_ts`, then `scene_id`. The lowest rank takes priority in a mosaic.
    """
    day = periods.solar_day(F.col("acq_ts"), F.col("lon_min"), F.col("lon_max"))
    day_window = Window.partitionBy("solar_day").orderBy("acq_ts", "scene_id")
    return (
        scenes.filter(is_usable(settings))
        .select("scene_id", "acq_ts", day.alias("solar_day"), "cloud_cover", *FOOTPRINT)
        .withColumn("precedence", F.row_number().over(day_window))
    )


def search_scenes(zones: DataFrame, scenes: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per zone and usable scene whose footprint intersects the zone's search box."""
    search_boxes = zones.select("zone_id", *search_box())
    # Repartition first, since the catalogue is small relative to the join output.
    usable = usable_scenes(repartition_by_keys(scenes, "scene_id"), settings)
    zone_scenes = box_join(
        usable, FOOTPRINT, search_boxes, SEARCH_BOX, JOIN_BIN_SIZE_DEGREES
    )
    return zone_scenes.select(
        "zone_id", "scene_id", "acq_ts", "solar_day", "cloud_cover"
    )


def require_scenes(zone_scenes: DataFrame, settings: Settings) -> None:
    if zone_scenes.isEmpty():
        raise NoSceneError(
            f"no {settings.collection} scene with under {settings.max_cloud_cover:g}% cloud covers "
            f"any zone between {settings.season.start} and {settings.season.end}"
        )


def scene_coverage(
    zones: DataFrame, zone_scenes: DataFrame, settings: Settings
) -> DataFrame:
    """Return scene and day counts and the least cloudy scene per zone and period, even if empty."""
    day, season = F.col("solar_day"), settings.season
    coverage = (
        zone_scenes.filter(periods.is_in_any_period(day, season))
        .groupBy("zone_id", periods.period_start(day, season).alias("period_start"))
        .agg(
            F.count("*").alias("n_scenes"),
            F.size(F.collect_set(day)).cast("long").alias("n_days"),
            F.min(F.struct("cloud_cover", "scene_id")).alias("best"),
        )
    )
    return (
        zones.select("zone_id", periods.explode_periods(season))
        .join(coverage, ["zone_id", "period_start"], "left")
        .fillna(0, ["n_scenes", "n_days"])
        .select(
            "zone_id",
            "period_start",
            "n_scenes",
            "n_days",
            F.col("best.scene_id").alias("best_scene_id"),
            F.col("best.cloud_cover").alias("min_cloud_cover"),
        )
    )
