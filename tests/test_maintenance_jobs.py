"""Tests for the data that load and repair jobs write, in addition to the results they return."""

from pyspark.sql import functions as F

from meterloom.jobs.current_usage import (
    read_current_usage,
    seed_current_usage,
    upsert_responses,
)
from meterloom.jobs.facts import FactStore
from meterloom.jobs.history import (
    compact_history,
    find_mislabelled_runs,
    recover_fallbacks,
    repair_period_labels,
)
from meterloom.jobs.top_lists import top_entities_as_of_runs, top_entities_snapshot
from meterloom.plans import RUN_TIME, history_sql, usage_sql
from meterloom.schemas import PERIOD_END, PERIOD_START
from meterloom.sinks.period_table import PeriodTable
from meterloom.sources.requests import ListRequest
from meterloom.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows


def test_in_place_compaction_is_idempotent(spark, awkward_dir, folder):
    history = read_table(spark, awkward_dir, "snapshot_history")
    table = PeriodTable(spark, str(folder))
    compact_history(history, table, RUN_TIME)
    compacted = table.read()
    assert (
        compacted.columns == history.columns and compacted.subtract(history).isEmpty()
    )
    compact_history(compacted, table, RUN_TIME)
    assert_same_rows(table.read(), compacted.collect())


def test_recovered_rows_replace_only_their_fallback_rows(spark, awkward_dir, folder):
    history = read_table(spark, awkward_dir, "snapshot_history")
    recovered = (
        recover_fallbacks(history, f"{folder}/repaired").drop("found_at").collect()
    )
    recovered_keys = {row[:3] for row in recovered}
    unchanged = [row for row in history.collect() if row[:3] not in recovered_keys]
    assert recovered_keys
    expected = unchanged + [(*row, None, None) for row in recovered]
    assert_same_rows(spark.read.parquet(f"{folder}/repaired"), expected)


def test_period_label_repair_changes_only_bounds_and_preserves_rows(
    spark, awkward_dir, folder
):
    history = read_table(spark, awkward_dir, "snapshot_history")
    repair_period_labels(history, f"{folder}/repaired", f"{folder}/quarantine")
    repaired, quarantined = (
        spark.read.parquet(f"{folder}/{n}") for n in ("repaired", "quarantine")
    )
    assert find_mislabelled_runs(repaired).isEmpty()
    assert_same_rows(
        find_mislabelled_runs(quarantined).select("fault").distinct(),
        [("unreadable_time",)],
    )
    bounds = (PERIOD_START, PERIOD_END)
    assert_same_rows(
        repaired.union(quarantined).drop(*bounds), history.drop(*bounds).collect()
    )


def test_upsert_handles_late_and_duplicate_responses(spark, awkward_dir, folder):
    table = PeriodTable(spark, str(folder))
    responses = read_table(spark, awkward_dir, "responses")
    seed_current_usage(read_table(spark, awkward_dir, "snapshot_history"), table)
    upsert_responses(responses.filter(F.month("ingested_at") == 3), table)
    upsert_responses(responses, table)
    assert_matches_sql(
        read_current_usage(table), history_sql.CURRENT_USAGE_UPSERT, awkward_dir
    )


def test_overlapping_fact_loads_are_deduplicated(spark, awkward_dir, folder):
    facts, spaces = (
        read_table(spark, awkward_dir, name) for name in ("usage_facts", "workspaces")
    )
    store = FactStore(spark, str(folder))
    for batch in (facts.filter(F.month("ts") == 3), facts, facts):
        store.load(batch, spaces)
    assert_matches_sql(store.summary(), usage_sql.USAGE_FACTS_LOAD, awkward_dir)
    assert store.quarantine().filter("verdict = 'loaded'").isEmpty()
    stored = (
        store.table()
        .select(facts.columns)
        .union(store.quarantine().select(facts.columns))
    )
    assert_same_rows(stored, facts.distinct().collect())


def test_snapshot_applies_request_parameters(spark, awkward_dir):
    facts = read_table(spark, awkward_dir, "usage_facts")
    snapshot = top_entities_snapshot(
        facts, RUN_TIME, ListRequest("connector", 3, "asc"), "busy"
    )
    sql = f"""
        SELECT entity_index, entity_id, usage_total FROM ({usage_sql.LEAST_USED_ENTITIES})
        WHERE space_id = 'busy' AND entity_table = 'connector' AND entity_index < 3
    """
    actual = snapshot.select("entity_index", "entity_id", "usage_total")
    assert_matches_sql(actual, sql, awkward_dir)


def test_point_in_time_ranking_with_lower_limit_returns_prefix(spark, awkward_dir):
    runs = read_table(spark, awkward_dir, "scheduled_runs")
    facts = read_table(spark, awkward_dir, "usage_facts")
    sql = f"SELECT * FROM ({usage_sql.TOP_ENTITIES_AS_OF_RUNS}) WHERE entity_index < 2"
    assert_matches_sql(
        top_entities_as_of_runs(runs, facts, ListRequest(limit=2)), sql, awkward_dir
    )
