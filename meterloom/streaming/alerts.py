"""Alerts when a space reaches a percentage of its credit limit in a billing period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.functions.numbers import coalesce_zero
from meterloom.operators.joins import join_evenly
from meterloom.operators.scans import GroupScan, agg_preceding
from meterloom.operators.usage import fact_period
from meterloom.schemas import SPACE_PERIOD
from meterloom.sinks.change_log import ChangeLog
from meterloom.sinks.period_table import collect_period_keys
from meterloom.storage import Folder, cached
from meterloom.streaming.runner import for_each_batch, read_landed
from meterloom.streaming.usage import RUNNING_TOTAL, deduplicate_fact_stream

THRESHOLDS = (80, 100)

_ALERT = "struct<batch bigint, received_at timestamp_ntz, fact_id bigint, usage_at_alert double>"
_OUTPUT_SCHEMA = """
    space_id string, service_period_start_ms bigint, threshold_pct int, fact_id bigint,
    received_at timestamp_ntz, usage_at_alert double
"""


def null_alerts_column() -> Column:
    return F.lit(None).cast(f"map<int, {_ALERT}>").alias("alerts")


def update_balances(
    rows: DataFrame, limits: DataFrame, thresholds: Sequence[int], batch_id: int
) -> DataFrame:
    """Aggregate stored balances and new facts into one balance per space and period.

    A stored balance has a null ``received_at``, so it sorts before the facts and seeds the running
    total. Each balance records the first fact to reach each threshold; later refunds do not clear
    these alerts.
    """
    with_prior_usage = GroupScan.sized_on(rows, SPACE_PERIOD).apply(
        join_evenly(rows, limits, ["space_id"], "fact_id", "left"),
        ["received_at", "fact_id"],
        earlier=agg_preceding(F.sum, "used"),
    )
    running_total = coalesce_zero("earlier") + F.col("used")
    alert = F.struct(F.lit(batch_id), "received_at", "fact_id", running_total).cast(
        _ALERT
    )

    def get_first_alert(threshold_pct: int) -> Column:
        new_alert = F.when(
            running_total * 100 >= F.col("credit_limit") * threshold_pct, alert
        )
        return F.min(F.coalesce(F.col("alerts")[threshold_pct], new_alert))

    alerts = F.map_from_arrays(
        F.lit(list(thresholds)), F.array(*map(get_first_alert, thresholds))
    )
    total_usage = F.sum("used").cast(RUNNING_TOTAL).alias("used")
    return with_prior_usage.groupBy(*SPACE_PERIOD).agg(
        total_usage, alerts.alias("alerts")
    )


def _get_batch_alerts(balances: DataFrame, batch_id: int) -> DataFrame:
    alerts = balances.select(
        *SPACE_PERIOD, F.explode("alerts").alias("threshold_pct", "alert")
    )
    return alerts.filter(F.col("alert.batch") == batch_id).select(
        *SPACE_PERIOD,
        "threshold_pct",
        "alert.fact_id",
        "alert.received_at",
        "alert.usage_at_alert",
    )


def raise_credit_alerts(
    landing_path: str,
    workspaces: DataFrame,
    balances: ChangeLog,
    alerts_path: str,
    checkpoint: str,
    thresholds: Sequence[int] = THRESHOLDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per space, period and threshold, identifying the first fact to reach it.

    Facts are accumulated in ``received_at`` order, so deliveries must land under ``landing_path``
    atomically and in that order. Files within a delivery are unordered, so this stream creates its
    own reader with no micro-batch size limit. Balances are also tracked for spaces without a credit
    limit, so that a limit set mid-period applies to all usage in that period.
    """
    limits = workspaces.filter(F.col("credit_limit") > 0).select(
        "space_id", "credit_limit"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_retry = balances.has_applied(batch_id)
        with cached(batch_df.select("*", null_alerts_column())) as usage:
            stored_balances = balances.read_touched(
                usage, SPACE_PERIOD, collect_period_keys(usage)
            )
            balances_and_usage = stored_balances.unionByName(
                usage, allowMissingColumns=True
            )
            updated_balances = update_balances(
                balances_and_usage, limits, thresholds, batch_id
            )
            balances.upsert(updated_balances, SPACE_PERIOD, batch_id)
        new_alerts = _get_batch_alerts(balances.last_changes()[1], batch_id)
        if is_retry and Folder(balances.spark, alerts_path).has_data():
            new_alerts = new_alerts.subtract(
                read_credit_alerts(balances.spark, alerts_path)
            )
        new_alerts.write.mode("append").parquet(alerts_path)

    amount = coalesce_zero("amount").alias("used")
    facts = read_landed(balances.spark, landing_path, "usage_facts", batch_bytes=None)
    usage_stream = deduplicate_fact_stream(
        facts, "space_id", fact_period(), "received_at", amount
    )
    return for_each_batch(usage_stream, process_batch, checkpoint, interval)


def read_credit_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.schema(_OUTPUT_SCHEMA).parquet(alerts_path)
