"""Queries that read, audit and maintain the snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.jobs import current_usage
from meterloom.jobs import history as upkeep
from meterloom.jobs.purge import TablePurger
from meterloom.models import trend
from meterloom.operators import snapshots
from meterloom.operators.flatten import Field, align_sparse_records, get_schema_fields
from meterloom.operators.rows import responses_to_rows
from meterloom.plans import RUN_TIME
from meterloom.reports import audits, changes, reported
from meterloom.schemas import ENTITY_SCHEMA, METADATA_COLUMNS
from meterloom.sinks.period_table import PeriodTable
from meterloom.sinks.tables import sink_table_append, widen_table
from meterloom.sources.tables import read_table
from meterloom.storage import materialize, spread, unique_name, work_folder

# Fields added by the upstream service after the history table was created.
_ADDED_FIELDS = (
    Field("model_tier", "string", (("model.tier",), ("model", "tier"))),
    Field.at(("enabled",), "boolean"),
    Field.at(("usage", "detail", "tokens", "in"), "bigint"),
)


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_history")


def _read_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workspaces")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "responses"))


def history_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add three columns to the history table and append landed responses using the new schema."""
    table_name = unique_name("history")
    location = work_folder(spark, "history")
    sink_table_append(_read_history(spark, data_dir), table_name, location=location)
    fields = [*get_schema_fields(ENTITY_SCHEMA), *_ADDED_FIELDS]
    incoming_df = responses_to_rows(_read_responses(spark, data_dir), fields)
    widen_table(spark, table_name, incoming_df.schema, location=location)
    sink_table_append(incoming_df, table_name)
    added_cols = (field.name for field in _ADDED_FIELDS)
    return spark.table(table_name).select(
        *METADATA_COLUMNS, "id", "usage_amount", *added_cols
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history and report its size before and after, per space and period."""
    history = _read_history(spark, data_dir)
    table = PeriodTable(spark, work_folder(spark, "compacted"))
    upkeep.compact_history(history, table, RUN_TIME)
    return upkeep.compaction_report(history, table.read(), RUN_TIME)


def closed_space_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy three tables, purge closed spaces, and count each space's rows before and after."""
    output_dir = work_folder(spark, "purged")
    workspaces = _read_workspaces(spark, data_dir)
    count_dfs = []
    count_cols = ["rows_before", "rows_after"]
    for table_name in ("snapshot_history", "responses", "usage_facts"):
        source_df = read_table(spark, data_dir, table_name)
        purger = TablePurger(
            spark, table_name, f"{output_dir}/{table_name}", f"{output_dir}/ledger"
        )
        source_df.write.parquet(purger.path)
        # The purge is idempotent, so the second run removes nothing.
        purger.run(workspaces)
        purger.run(workspaces)
        for count_col, df in zip(
            count_cols, (source_df, spark.read.parquet(purger.path))
        ):
            grouped_by_space = df.groupBy(
                F.lit(table_name).alias("table_name"), "space_id"
            )
            count_dfs.append(grouped_by_space.agg(F.count("*").alias(count_col)))
    return (
        align_sparse_records(*count_dfs)
        .fillna(0, count_cols)
        .groupBy("table_name", "space_id")
        .agg(*(F.sum(count_col).alias(count_col) for count_col in count_cols))
        .join(
            workspaces.select("space_id", F.lit(False).alias("closed")),
            "space_id",
            "left",
        )
        .fillna(True, "closed")
        .select("table_name", "space_id", "closed", *count_cols)
    )


def fallback_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the history from responses stored in fallback rows and return the recovered rows."""
    return upkeep.recover_fallbacks(
        _read_history(spark, data_dir), work_folder(spark, "recovered")
    )


def period_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign mislabeled runs to the correct billing period and return the affected runs."""
    output_dir = work_folder(spark, "relabelled")
    history = _read_history(spark, data_dir)
    return upkeep.repair_period_labels(
        history, f"{output_dir}/table", f"{output_dir}/quarantine"
    )


def current_usage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the current usage table from the history and upsert the landed responses."""
    table = PeriodTable(spark, work_folder(spark, "current_usage"))
    current_usage.seed_current_usage(_read_history(spark, data_dir), table)
    current_usage.upsert_responses(_read_responses(spark, data_dir), table)
    return current_usage.read_current_usage(table)


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each space and billing period."""
    return snapshots.latest_snapshots(_read_history(spark, data_dir).drop("tags"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per run, space and period."""
    return snapshots.run_summary(_read_history(spark, data_dir))


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots with duplicate or missing rows, invalid IDs or ranks, or missing amounts."""
    return audits.snapshot_audit(_read_history(spark, data_dir))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a space's scheduled snapshot was overdue."""
    return audits.collection_gaps(
        _read_history(spark, data_dir), _read_workspaces(spark, data_dir)
    )


def closing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build requests to backfill final usage for periods last collected before they ended."""
    return audits.closing_requests(_read_history(spark, data_dir), RUN_TIME)


def reported_vs_metered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each workflow's latest reported usage with its metered facts."""
    facts = read_table(spark, data_dir, "usage_facts")
    return audits.reported_vs_metered(_read_history(spark, data_dir), facts)


def usage_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's usage delta between consecutive runs."""
    return changes.usage_increments(_read_history(spark, data_dir))


def top_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that entered, left or changed rank in a top list between consecutive runs."""
    return changes.top_list_changes(_read_history(spark, data_dir))


def entity_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 dimension of entity titles, kinds and teams, and read it back."""
    versions = changes.entity_versions(_read_history(spark, data_dir))
    return materialize(versions, work_folder(spark, "entity_versions"))


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's latest reported usage with that of the previous period."""
    return changes.period_over_period(_read_history(spark, data_dir))


def daily_reported_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each space's period-to-date usage as a gap-filled daily time series."""
    return reported.daily_reported_usage(_read_history(spark, data_dir))


def team_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each space's reported usage to its teams for each billing period."""
    return reported.team_chargeback(
        _read_history(spark, data_dir), _read_workspaces(spark, data_dir)
    )


def global_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 500 entities across all spaces for each billing period."""
    return reported.global_top_entities(
        _read_history(spark, data_dir), _read_workspaces(spark, data_dir)
    )


def entity_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's daily usage rate per period and project its end-of-period usage."""
    return trend.entity_usage_trend(_read_history(spark, data_dir))
