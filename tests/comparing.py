"""Helpers for comparing results against expected rows and reference SQL queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, registering each Parquet table in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Only sums and means get a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            tol = 1e-9 if name in ("running_sum", "mean_temperature", "smoothed") else 0
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tol, atol=tol * 1e3, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            mismatch = next(pair for pair in pairs if pair[0][name] != pair[1][name])
            raise AssertionError(
                f"{name} differs: found {mismatch[0]}, expected {mismatch[1]}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
