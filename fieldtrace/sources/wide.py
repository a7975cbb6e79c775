"""Wide format for storing and sharing signatures, with one `ndvi_YYYYMMDD` column per date."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrace.functions.common import nan_to_null

DATE_COLUMN_PATTERN = re.compile(r"ndvi_([0-9]{8})")


class Signatures(NamedTuple):
    """A DataFrame of time series arrays, and the period start date for each array index."""

    rows: DataFrame
    dates: list[date]


def to_wide(signatures: DataFrame, series_col: str, dates: Sequence[date]) -> DataFrame:
    """Replace the array column `series_col` with one column per date."""
    date_exprs = (
        f"{series_col}[{i}] as ndvi_{day:%Y%m%d}" for i, day in enumerate(dates)
    )
    return signatures.selectExpr("*", *date_exprs).drop(series_col)


def from_wide(wide_df: DataFrame, series_col: str) -> Signatures:
    """Replace the date columns, from any season, with one array `series_col` in date order."""
    matches = filter(None, map(DATE_COLUMN_PATTERN.fullmatch, wide_df.columns))
    date_col_pairs = sorted(
        (date.fromisoformat(match[1]), match[0]) for match in matches
    )
    if not date_col_pairs:
        raise ValueError("the signature table has no column named like ndvi_YYYYMMDD")
    date_cols = [name for _, name in date_col_pairs]
    df = wide_df.withColumn(
        series_col, F.transform(F.array(*date_cols), nan_to_null)
    ).drop(*date_cols)
    return Signatures(df, [day for day, _ in date_col_pairs])
