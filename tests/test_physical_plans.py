"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from meterloom import ENTITY_SCHEMA, read_table, responses_to_rows
from meterloom.jobs.top_lists import top_entities_snapshot
from meterloom.operators import copies
from meterloom.plans import RUN_TIME
from meterloom.reports.fetching import fetch_outages
from meterloom.reports.replies import (
    envelope_census,
    leaf_cells,
    mistyped_values,
    name_collisions,
)
from meterloom.storage import spread
from tests.compare import assert_same_rows, frame


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def test_flattening_parses_once_without_shuffle_or_python_udf(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        responses_to_rows(read_table(spark, sample_dir, "responses"), ENTITY_SCHEMA)
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("parseJson") == 1


def test_leaf_cells_parses_once_without_python_udf(spark, sample_dir, plan_of):
    plan = plan_of(leaf_cells(read_table(spark, sample_dir, "responses")))
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_top_entities_prunes_columns_and_pushes_down_filters_and_limit(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        top_entities_snapshot(read_table(spark, sample_dir, "usage_facts"), RUN_TIME)
    )
    assert "EqualTo(entity_table,workflow)" in plan
    assert (
        "GreaterThanOrEqual(ts,2024-01-22T00:00), LessThan(ts,2024-02-22T00:00)" in plan
    )
    assert "received_at" not in plan and "actor_id" not in plan
    assert "row_number(), 500, Partial" in plan


@pytest.mark.parametrize(
    ("report", "table"),
    [
        (envelope_census, "responses"),
        (name_collisions, "responses"),
        (mistyped_values, "responses"),
        (fetch_outages, "api_replies"),
    ],
)
def test_reports_do_not_shuffle_body_column(
    spark, sample_dir, folder, plan_of, report, table
):
    read_table(spark, sample_dir, table).repartition(8).write.parquet(
        f"{folder}/{table}.parquet"
    )
    shuffled = shuffled_columns(plan_of(report(read_table(spark, str(folder), table))))
    assert shuffled and "body" not in shuffled


def count_shuffled_rows(column: str, node) -> int:
    """Count the rows written by an executed plan's exchanges whose child references ``column``."""
    if "Adaptive" in node.nodeName():
        return count_shuffled_rows(column, node.executedPlan())
    if "QueryStage" in node.nodeName():
        return count_shuffled_rows(column, node.plan())
    children = [node.children().apply(i) for i in range(node.children().size())]
    shuffles_column = node.nodeName() == "Exchange" and column in children[
        0
    ].simpleString(25)
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return rows_written + sum(count_shuffled_rows(column, child) for child in children)


@pytest.mark.parametrize(
    ("blocks", "most_shuffled"), [(copies.FILTER_BLOCKS, 40), (1, 1020)]
)
def test_deduplication_shuffles_only_duplicate_bodies(
    spark, monkeypatch, blocks, most_shuffled
):
    monkeypatch.setattr(copies, "FILTER_BLOCKS", blocks)
    rows = [(i, f"text {i}") for i in range(1000)]
    deduped_df = copies.deduplicate_by_key(
        frame(spark, rows + rows[:20], "id bigint, body string"), "id"
    )
    assert_same_rows(deduped_df, [(*row, 2 if row[0] < 20 else 1) for row in rows])
    executed_plan = deduped_df._jdf.queryExecution().executedPlan()
    assert 20 <= count_shuffled_rows("body", executed_plan) <= most_shuffled


def test_spread_repartitions_only_tables_with_few_files(spark, folder, plan_of):
    for num_files, is_shuffled in ((1, True), (8, False)):
        path = f"{folder}/with {num_files} 100% of files"
        spark.range(0, 100, 1, num_files).write.parquet(path)
        assert ("Exchange" in plan_of(spread(spark.read.parquet(path)))) == is_shuffled
