"""Helpers for comparing Spark and DuckDB results over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldtrace.sources.tables import SCHEMAS, table_path


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and tiny floating-point errors."""
    actual, expected = (_sort_rows(data) for data in (actual, expected))
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls of {name} differ"
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-9, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def assert_quantiles_close(
    estimates: DataFrame, values: pa.Table, keys: list[str]
) -> None:
    """Assert that counts are exact and `ndvi` quantiles have a rank error of at most 1%."""
    groups = dict(list(values.to_pandas().groupby(keys).ndvi))
    rows = estimates.collect()
    assert len(rows) == len(groups)
    for row in rows:
        sorted_values = np.sort(groups[tuple(row[key] for key in keys)])
        n = len(sorted_values)
        assert row.n_values == n
        for estimate, q in ((row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)):
            low, high = np.clip(
                [np.floor((q - 0.01) * n), np.ceil((q + 0.01) * n) + 1], 1, n
            )
            assert (
                sorted_values[int(low) - 1] <= estimate <= sorted_values[int(high) - 1]
            )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
