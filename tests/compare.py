"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.inputs import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return pa.table(connection.sql(statement))


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(_normalize_schema(table)).to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    rows = records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_null_safe_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(records(table), key=_row_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        for name, value in expected_row.items():
            # Volatility is based on price differences, so its rounding error scales with the price.
            scale = (
                abs(expected_row.get("avg_price") or 1)
                if name == "price_volatility"
                else 1
            )
            assert _is_close(
                row[name], value, 1e-11 * scale
            ), f"{name}: {row} != {expected_row}"


def _normalize_schema(table: pa.Table) -> pa.Schema:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype

    return pa.schema(
        [(field.name, normalize_type(field.type)) for field in table.schema]
    )


def _is_close(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return actual == expected


def _null_safe_sort_key(values) -> list:
    return [(value is None, 0 if value is None else value) for value in values]


def _row_sort_key(row: dict) -> list:
    """Build a sort key with non-float values first, so rounding error can only affect ties."""
    exact = [None if isinstance(v, float) else v for v in row.values()]
    rounded = [float(f"{v:.7g}") if isinstance(v, float) else v for v in row.values()]
    return _null_safe_sort_key([*exact, *rounded])
