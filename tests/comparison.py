"""Helpers for comparing Spark results against DuckDB reference results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB over the tables in ``data_dir``, each a Parquet file or a directory of them."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        return conn.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert _field_types(actual) == _field_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _field_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_list(f.type)
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_keys])
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in sorted_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _values_match(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-7, abs_tol=1e-7)
    return mine == theirs
