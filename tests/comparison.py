"""Compare a DataFrame with a DuckDB query result, ignoring row order and floating-point noise."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from crashcast.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def collect_rows(df: DataFrame | pa.Table) -> list[tuple]:
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert df.schema.names == columns
    assert_same_rows(
        _normalize_json(collect_rows(df), columns), _normalize_json(expected, columns)
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"


def _normalize_json(rows: list[tuple], columns: list[str]) -> list[tuple]:
    """Reserialize the JSON in the record column to ignore differences in whitespace and escaping."""
    if "record" not in columns:
        return rows
    index = columns.index("record")
    return [
        (*row[:index], json.dumps(json.loads(row[index])), *row[index + 1 :])
        for row in rows
    ]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    null_mask = [value is None for value in row]
    return (
        exact_values,
        null_mask,
        [(math.isnan(value), value) for value in row if isinstance(value, float)],
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
