"""General-purpose column and DataFrame helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to [low, high]. A null becomes a bound, so callers must handle nulls."""
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, the library's missing value, as aggregates skip nulls but not NaN."""
    return F.nanvl(value, F.lit(None).cast("double"))


def explode_range(first: Column, last: Column, step: Column | int = 1) -> Column:
    """Generate one row per integer from `first` to `last` inclusive; none if `last` < `first`."""
    return F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step))))


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a pushdown barrier so later filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expression at each
    reference. It cannot do so through a generator, and this one yields exactly one row.
    """
    return rows.withColumns(columns).select(
        *rows.columns, F.inline(F.array(F.struct(*columns)))
    )


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any in `rows`, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def scalar_columns(rows: DataFrame) -> list[Column]:
    """Return the columns with atomic types, excluding arrays, maps and structs."""
    names = (
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]
