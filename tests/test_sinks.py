import csv
import json
import math
import re
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterloom.plans.exports import entity_json_export
from meterloom.schemas import PERIOD_START
from meterloom.sinks import change_log
from meterloom.sinks.period_table import PeriodTable
from meterloom.storage import Folder
from tests.awkward import PERIOD_BOUNDARIES, ms
from tests.compare import assert_same_rows, frame, run_sql

AMOUNTS = f"{PERIOD_START} bigint, amount bigint"
JAN, FEB, MAR, APR = map(ms, PERIOD_BOUNDARIES[1:])


def generate_edge_case_texts(count: int = 3000) -> list[str]:
    """Generate random strings from characters that text formats often fail to preserve."""
    rng, alphabet = Random(1), "a ,\"'\\\n\r\t#\0é😀\ufeff\u2028\x85"
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(count)]


def test_json_export_matches_source_records(spark, awkward_dir):
    def to_json_value(value):
        if isinstance(value, dict):
            return {key: to_json_value(child) for key, child in value.items()}
        if isinstance(value, list):
            return list(map(to_json_value, value))
        if isinstance(value, float):
            return round(value, 10) if math.isfinite(value) else None
        return (
            value.replace(tzinfo=UTC).isoformat()
            if isinstance(value, datetime)
            else value
        )

    columns, records = run_sql("FROM entity_records ORDER BY entity_id", awkward_dir)
    exported = entity_json_export(spark, awkward_dir).orderBy("entity_id").collect()
    for row, record in zip(exported, records, strict=True):
        expected = to_json_value(dict(zip(columns, record)))
        profile = expected["profile"] or {}
        assert json.loads(row.document) == expected and "\\u" not in row.document
        assert (row.created_at, row.title) == (
            expected["created_at"],
            profile.get("title"),
        )
        assert row.success_rate == (profile.get("metrics") or {}).get("success_rate")


def test_change_log_preserves_rows_across_retries_and_compactions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(change_log, "MAX_FOLDERS", 2)
    log = change_log.ChangeLog(spark, str(folder))
    schema = f"{AMOUNTS}, key bigint"
    rows = [(JAN, 0, key) for key in range(20_000)]
    log.upsert(frame(spark, rows, schema), ["key"], 0)
    base_files = set(log.read().inputFiles())
    for batch_id in (1, 2, 2, 3, 4):
        old_df = frame(spark, [(JAN, batch_id - 1, 0), rows[batch_id]], schema)
        log.revise(
            old_df, frame(spark, [(JAN, batch_id, 0)], schema), ["key"], batch_id
        )

    assert_same_rows(log.read().filter("key < 7"), [(JAN, 4, 0), *rows[5:7]])
    assert log.superseded_folders() and base_files < set(log.read().inputFiles())


@pytest.fixture
def by_period(spark, folder) -> PeriodTable:
    table = PeriodTable(spark, str(folder))
    table.replace(frame(spark, [(JAN, 10), (FEB, 20), (MAR, 30)], AMOUNTS))
    return table


def test_replace_overwrites_or_clears_only_specified_periods(spark, by_period):
    previous_df = by_period.read()
    by_period.replace(frame(spark, [(FEB, 21)], AMOUNTS), periods=[202402, 202403])
    assert_same_rows(by_period.read(), [(JAN, 10), (FEB, 21)])
    assert_same_rows(by_period.read([202402, 202409]), [(FEB, 21)])
    assert_same_rows(previous_df, [(JAN, 10), (FEB, 20), (MAR, 30)])
    assert_same_rows(
        spark.read.parquet(*by_period.superseded_folders()), [(FEB, 20), (MAR, 30)]
    )


def test_failed_or_out_of_period_write_leaves_table_unchanged(spark, by_period):
    failing_df = by_period.read().withColumn(
        "amount", F.raise_error("made-up failure").cast("bigint")
    )
    with pytest.raises(PySparkException):
        by_period.replace(failing_df)
    with pytest.raises(ValueError, match="also cover"):
        by_period.replace(frame(spark, [(JAN, 0)], AMOUNTS), periods=[202402])
    assert_same_rows(by_period.read(), [(JAN, 10), (FEB, 20), (MAR, 30)])


def test_merge_is_idempotent_per_load_id(spark, by_period):
    def sum_by_period(df):
        return df.groupBy(PERIOD_START).agg(F.sum("amount").alias("amount"))

    increments_df = frame(spark, [(MAR, 1), (APR, 2)], AMOUNTS)
    for _ in range(2):
        assert by_period.merge(increments_df, sum_by_period, load=0) == [202403, 202404]
    assert_same_rows(by_period.read(), [(JAN, 10), (FEB, 20), (MAR, 31), (APR, 2)])


def test_out_of_order_load_ids_are_tracked_across_versions(by_period):
    applied_ids = []
    for load_id in (5, 0, 1, 3, 2, 9, 4):
        by_period.replace(by_period.read([]), periods=[], load=load_id)
        applied_ids.append(load_id)
        assert [i for i in range(11) if by_period.has_applied(i)] == sorted(applied_ids)


def test_invalid_period_bounds_do_not_create_excess_partitions(spark, by_period):
    rows = [(start, 0) for start in (*range(JAN, JAN + 500), -(2**63), 2**63 - 1)]
    by_period.replace(frame(spark, rows, AMOUNTS))
    assert by_period.periods() == [197001, 202401, 999912]
    assert_same_rows(by_period.read(), rows)


def test_control_file_is_never_overwritten(spark, folder):
    directory = Folder(spark, str(folder))
    directory.create("a", "é")
    with pytest.raises(FileExistsError):
        directory.create("a", "other")
    assert (directory.names(), directory.read("a")) == (["a"], "é")
