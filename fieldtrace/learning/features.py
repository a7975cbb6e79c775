"""Model features for a parcel: its gap-filled time series and five derived values.

Period features are named by index rather than date, so a model can be reused across seasons.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.series import DERIVED_FEATURES, derived_features
from fieldtrace.settings import Settings


def period_features(n_periods: int) -> list[str]:
    return [f"period_{i:02d}" for i in range(n_periods)]


def all_features(n_periods: int) -> list[str]:
    return [*period_features(n_periods), *DERIVED_FEATURES]


def with_period_features(signatures: DataFrame, n_periods: int) -> DataFrame:
    """Replace `filled` with one column per period."""
    period_exprs = (
        f"filled[{i}] as {name}" for i, name in enumerate(period_features(n_periods))
    )
    return signatures.selectExpr("*", *period_exprs).drop("filled")


def with_features(
    signatures: DataFrame, dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Replace `filled` with the columns listed by `all_features`."""
    derived = signatures.withColumns(derived_features(F.col("filled"), dates, settings))
    return with_period_features(derived, len(dates))
