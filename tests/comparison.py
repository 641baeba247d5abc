"""Helpers for comparing Spark results with expected values or with DuckDB results on the same input."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import RAW_SCHEMAS


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars for a single column, sorted ascending with nulls last."""
    table = df.select(*columns or df.columns).toArrow()
    sorted_values = (
        table.sort_by([(name, "ascending") for name in table.column_names])
        .to_pydict()
        .values()
    )
    return (
        list(*sorted_values)
        if len(sorted_values) == 1
        else list(zip(*sorted_values, strict=True))
    )


def run_sql(query: str, input_dir: str) -> pa.Table:
    """Run a query in DuckDB with the raw tables in ``input_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual_df: DataFrame, expected_data: DataFrame | pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring order. Floats are compared within ``tolerance``."""
    actual = actual_df.toArrow()
    expected = (
        expected_data.toArrow()
        if isinstance(expected_data, DataFrame)
        else expected_data
    )
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual[name], expected[name], tolerance, tolerance, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name}: {actual_row} instead of {expected_row}")
