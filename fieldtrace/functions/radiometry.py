"""NDVI and its validity mask, from the columns `b04` (red), `b08` (near infrared) and `scl`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldtrace.functions.common import clamp
from fieldtrace.settings import Settings

NO_DATA = 0


def has_band_data() -> Column:
    """Check that both bands have data. A null band yields null, which filters treat as false."""
    return (F.col("b04") != NO_DATA) & (F.col("b08") != NO_DATA)


def is_clear(settings: Settings) -> Column:
    """Check that the scene class is potential cropland rather than cloud, shadow or water."""
    return F.col("scl").isin(*settings.clear_scene_classes)


def has_positive_reflectance(settings: Settings) -> Column:
    """Check that the reflectance sum (the NDVI denominator) is positive, so the ratio is valid."""
    return F.col("b04") + F.col("b08") > 2 * settings.reflectance_offset


def is_valid(settings: Settings) -> Column:
    return has_band_data() & is_clear(settings) & has_positive_reflectance(settings)


def ndvi(b04: Column, b08: Column, settings: Settings) -> Column:
    """Compute the offset-corrected NDVI of a valid pixel, clamped to [-1, 1]."""
    return clamp((b08 - b04) / (b08 + b04 - 2 * settings.reflectance_offset), -1.0, 1.0)


def masked_ndvi(settings: Settings) -> Column:
    """Return NDVI for valid pixels and null otherwise."""
    return F.when(is_valid(settings), ndvi(F.col("b04"), F.col("b08"), settings))
