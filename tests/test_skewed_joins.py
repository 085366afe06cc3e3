"""Check that joins stay balanced across tasks when one workspace holds most of the facts."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterloom.jobs import facts as fact_jobs
from meterloom.operators import joins
from meterloom.operators.usage import fact_period
from meterloom.reports import audits
from meterloom.schemas import TABLE_SCHEMAS
from meterloom.streaming import alerts
from tests.awkward import PERIOD_BOUNDARIES, ms
from tests.compare import assert_same_rows, frame

NOON = datetime(2024, 1, 25, 12)
SPACES = ["busy", *(f"s{i}" for i in range(40))]


@pytest.fixture(autouse=True)
def no_help_from_spark(settings, monkeypatch):
    monkeypatch.setattr(joins, "LANE_ROWS", 100)
    settings(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.enabled": False,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def facts(spark):
    rows = [
        (i, SPACES[0 if i % 10 else i % 41], "workflow", i, 1, NOON, NOON, 1)
        for i in range(10_000)
    ]
    return frame(spark, rows, TABLE_SCHEMAS["usage_facts"])


@pytest.fixture
def workspaces(spark):
    return frame(
        spark,
        [(s, None, 22, Decimal(9), 1) for s in SPACES],
        TABLE_SCHEMAS["workspaces"],
    )


def assert_balanced_partitions(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 3


@pytest.fixture
def assert_busy_space_is_split(monkeypatch):
    """Check that a job's broadcast and salted joins agree and that the salted join is balanced."""

    def check(module, job):
        expected, joined_dfs = job().collect(), []

        def capture_join(*args):
            joined_dfs.append(joins.join_evenly(*args))
            return joined_dfs[-1]

        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(module, "join_evenly", capture_join)
        assert sorted(map(repr, job().collect())) == sorted(map(repr, expected))
        assert_balanced_partitions(*joined_dfs)

    return check


def test_fact_validation_join_handles_skew(
    facts, workspaces, assert_busy_space_is_split
):
    assert_busy_space_is_split(
        fact_jobs, lambda: fact_jobs.with_validation_verdict(facts, workspaces)
    )


def test_credit_limit_join_handles_skew(facts, workspaces, assert_busy_space_is_split):
    usage_df = facts.select(
        "*", fact_period(), F.col("amount").alias("used"), alerts.null_alerts_column()
    )
    assert_busy_space_is_split(
        alerts, lambda: alerts.update_balances(usage_df, workspaces, [80], 0)
    )


def test_reported_vs_metered_join_handles_skew(
    spark, facts, assert_busy_space_is_split
):
    bounds = ms(PERIOD_BOUNDARIES[1]), ms(PERIOD_BOUNDARIES[2])
    rows = [
        ("2024-01-26T00:00:00+00:00", space, *bounds, 0, 1, *[None] * 8)
        for space in SPACES
    ]
    history_df = frame(spark, rows, TABLE_SCHEMAS["snapshot_history"])
    assert_busy_space_is_split(
        audits, lambda: audits.reported_vs_metered(history_df, facts)
    )


@pytest.mark.parametrize(
    "busy, how", [("a", "inner"), ("unknown", "left"), (None, "left")]
)
def test_salted_join_matches_plain_join(spark, monkeypatch, busy, how):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
    other_rows = [("a", None), ("b", 1), ("b", 1), ("c", 2), (None, 3)]
    skewed_df = frame(
        spark, [*((busy, n) for n in range(3000)), *other_rows], "key string, id long"
    )
    lookup_df = frame(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, value long"
    )
    joined_df = joins.join_evenly(skewed_df, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())
    assert_balanced_partitions(joined_df)
