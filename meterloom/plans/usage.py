"""Aggregations, top-N rankings and billing reports over the metered usage facts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.times import utc_literal
from meterloom.jobs import top_lists
from meterloom.jobs.facts import FactStore, merge_usage_totals
from meterloom.operators import usage
from meterloom.plans import NEXT_PERIOD, RUN_TIME
from meterloom.reports import billing, entities
from meterloom.sinks.period_table import PeriodTable
from meterloom.sources.tables import read_table
from meterloom.storage import unique_name, work_folder


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_facts")


def filter_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw usage facts to workflows, across all spaces."""
    return usage.filter_scope(_read_facts(spark, data_dir))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw usage facts to the current billing period."""
    return usage.filter_period(_read_facts(spark, data_dir), RUN_TIME)


def usage_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by space, billing period, entity table and entity."""
    return usage.usage_by_entity(_read_facts(spark, data_dir))


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 workflows by usage for each space and billing period."""
    return top_lists.all_top_lists(usage.filter_scope(_read_facts(spark, data_dir)))


def top_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a snapshot of each space's top 500 workflows this period, and return the table."""
    table_name = unique_name("top_entities")
    location = work_folder(spark, "top_entities")
    facts = _read_facts(spark, data_dir)
    return top_lists.top_entities_job(
        facts, table_name, RUN_TIME, table_location=location
    )


def top_entities_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill top lists for all periods and entity tables, then rebuild the current period."""
    facts = _read_facts(spark, data_dir)
    table = PeriodTable(spark, work_folder(spark, "top_lists"))
    top_lists.backfill_top_lists(facts, table)
    top_lists.backfill_top_lists(facts, table, as_of=[RUN_TIME])
    return table.read()


def least_used_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten least used entities per space and entity table in the current period."""
    facts = usage.filter_period(_read_facts(spark, data_dir), RUN_TIME)
    ranked = top_lists.all_top_lists(facts, limit=10, direction="asc")
    return ranked.select(
        "space_id", "entity_table", "entity_index", "entity_id", "usage_total"
    )


def top_entities_as_of_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled run's point-in-time top list, using facts known when it started."""
    runs = read_table(spark, data_dir, "scheduled_runs")
    return top_lists.top_entities_as_of_runs(runs, _read_facts(spark, data_dir))


def usage_facts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usage facts by period, quarantine invalid rows, and return counts for both."""
    store = FactStore(spark, work_folder(spark, "facts"))
    store.load(_read_facts(spark, data_dir), read_table(spark, data_dir, "workspaces"))
    return store.summary()


def usage_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three monthly batches into the stored entity totals, replaying one of the batches."""
    facts = _read_facts(spark, data_dir)
    table = PeriodTable(spark, work_folder(spark, "totals"))
    received_at = F.col("received_at")
    feb_start, mar_start = (utc_literal(datetime(2024, month, 1)) for month in (2, 3))
    batch_filters = {
        1: received_at < feb_start,
        2: (received_at >= feb_start) & (received_at < mar_start),
        3: received_at >= mar_start,
    }
    for batch_id in (1, 2, 2, 3):
        merge_usage_totals(facts.filter(batch_filters[batch_id]), table, batch_id)
    return usage.with_double_total(table.read())


def usage_by_own_anchor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by each space's own billing period and quarantine invalid anchor days."""
    workspaces = read_table(spark, data_dir, "workspaces")
    billing.invalid_anchor_days(workspaces).write.parquet(
        work_folder(spark, "refused_anchors")
    )
    return billing.usage_by_own_anchor_day(_read_facts(spark, data_dir), workspaces)


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up usage by period, space and entity table, with subtotals and a grand total."""
    return billing.usage_rollup(_read_facts(spark, data_dir))


def credit_burn_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each space's period-to-date usage with its credit limit for each day."""
    workspaces = read_table(spark, data_dir, "workspaces")
    return billing.credit_burn_down(_read_facts(spark, data_dir), workspaces)


def late_usage_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate billed totals with late-arriving facts received after their period closed."""
    return billing.late_usage_restatement(_read_facts(spark, data_dir))


def top_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each space's usage concentration and the usage excluded by the 500-entity limit."""
    return entities.top_list_coverage(_read_facts(spark, data_dir))


def idle_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enabled workflows with no usage in the period starting 2024-02-22."""
    records = read_table(spark, data_dir, "entity_records")
    return entities.idle_entities(records, _read_facts(spark, data_dir), NEXT_PERIOD)


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a space's usage far exceeds its trailing two-week baseline."""
    return entities.usage_spikes(_read_facts(spark, data_dir))


def usage_by_root_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each entity's usage to the root entity that triggers it."""
    records = read_table(spark, data_dir, "entity_records")
    return entities.usage_by_root_entity(records, _read_facts(spark, data_dir))
