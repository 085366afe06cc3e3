"""Test the import of legacy CSV exports against Python's built-in CSV reader."""

import csv
import io
import math
import re
from fractions import Fraction

import pytest
from meterloom.plans import exports, exports_sql
from meterloom.schemas import METADATA_COLUMNS
from meterloom.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql

csv.field_size_limit(10_000_000)


def has_valid_quoting(text: str) -> bool:
    state = "start"
    for char in text.replace("\r\n", "\n"):
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
        elif char in ",\n":
            state = "start"
        elif char == '"' and state != "bare":
            state = "quoted"
        elif char != '"' and state != "closed":
            state = "bare"
        else:
            return False
    return state != "quoted"


def parse_value(text: str | None, column_type: str):
    if not text or column_type == "string":
        return text or None
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    if column_type == "double":
        return float(text) if math.isfinite(float(text)) else None
    value = Fraction(text)
    return int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None


def expected_rows(data_dir: str, columns: list[tuple[str, str]]):
    for export_id, text in run_sql("FROM csv_exports", data_dir)[1]:
        if not text or not has_valid_quoting(text):
            continue
        # Mask lone carriage returns while parsing; Python treats them as record terminators.
        masked = io.StringIO(re.sub(r"\r(?!\n)", "\ue000", text), newline="")
        rows = [
            [field.replace("\ue000", "\r") for field in row]
            for row in csv.reader(masked)
        ]
        header, *records = [row for row in rows if row] or [[]]
        if set(METADATA_COLUMNS) - set(header) or any(
            len(r) != len(header) for r in records
        ):
            continue
        for record_no, record in enumerate(records):
            fields = dict(zip(reversed(header), reversed(record)))
            fields |= {"export_id": str(export_id), "record_no": str(record_no)}
            yield [
                parse_value(fields.get(name), column_type)
                for name, column_type in columns
            ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_import_matches_python_csv_reader(spark, request, data):
    data_dir = request.getfixturevalue(data)
    imported_df = exports.csv_exports_import(spark, data_dir)
    assert_same_rows(imported_df, expected_rows(data_dir, imported_df.dtypes))


def test_imported_records_have_metadata_columns_first(spark, awkward_dir):
    ordered_df = exports.order_metadata_first(spark, awkward_dir)
    assert ordered_df.columns[:7] == [*METADATA_COLUMNS, "export_id", "record_no"]
    assert_same_rows(ordered_df, expected_rows(awkward_dir, ordered_df.dtypes))


def test_schema_alignment_preserves_rows_and_null_fills_missing_columns(
    spark, awkward_dir
):
    aligned_df = exports.align_sparse_records(spark, awkward_dir)
    imported_df = aligned_df.filter("export_id IS NOT NULL AND tags IS NULL").drop(
        "tags"
    )
    assert_same_rows(imported_df, expected_rows(awkward_dir, imported_df.dtypes))
    columns, response_rows = run_sql(exports_sql.SINK_TABLE_APPEND, awkward_dir)
    assert_same_rows(
        aligned_df.filter("response_id IS NOT NULL").select(columns), response_rows
    )
    _, history_rows = run_sql(
        f"SELECT {', '.join(columns)} FROM snapshot_history", awkward_dir
    )
    history_df = aligned_df.filter("response_id IS NULL AND export_id IS NULL")
    assert_same_rows(history_df.select(columns), history_rows)
