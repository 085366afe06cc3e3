"""Helpers for building test DataFrames and comparing results with expected rows or DuckDB."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom.schemas import TABLE_SCHEMAS

# JSON string columns, compared by parsed value because their formatting may vary.
_JSON_COLUMNS = (
    "item_json",
    "array_json",
    "entity_json",
    "request_json",
    "tags",
    "tags_json",
)


def _normalize_rows(rows: Iterable[Sequence], columns: Sequence[str]) -> list[tuple]:
    def normalize_value(name: str, value):
        if name in _JSON_COLUMNS and isinstance(value, str):
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        return value

    def sort_key(row: tuple):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        (tuple(map(normalize_value, columns, row)) for row in rows), key=sort_key
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-11)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``result`` has exactly the expected rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        _normalize_rows(rows, result.columns) for rows in (result.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), (actual_row, expected_row)
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert result.columns == columns, (result.columns, columns)
    assert_same_rows(result, rows)
