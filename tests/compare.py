"""Helpers for running SQL in DuckDB and comparing tables regardless of row order."""

from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadrhythm.sql_checks import build_check_sql


def run_sql(
    folder: str, sql: str, filters: Mapping[str, str] | None = None
) -> pa.Table:
    """Run ``sql`` over the folder's Parquet tables, applying each table's ``filters`` predicate."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            condition = (filters or {}).get(path.stem, "true")
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{files}' WHERE {condition}"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(
    folder: str, name: str, filters: Mapping[str, str] | None = None
) -> pd.DataFrame:
    """Run one of the library's SQL files and return the result as a pandas DataFrame."""
    return run_sql(folder, build_check_sql(name), filters).to_pandas()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) of a small DataFrame as sorted tuples, nulls first."""
    collected = map(tuple, rows.select(*columns or rows.columns).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Floats are compared within a tolerance. ``expected`` may also be a list of row tuples.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    if isinstance(expected, list):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_nested(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"{name}: {actual.type} != {expected.type}"
    if pa.types.is_floating(actual.type):
        assert actual.null_count == expected.null_count, name
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=name)
    elif not actual.equals(expected):
        pairs = zip(actual.to_pylist(), expected.to_pylist())
        raise AssertionError(
            f"{name}: {[pair for pair in pairs if pair[0] != pair[1]][:5]}"
        )
