"""Reports on the health of usage service requests and which ones need a retry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.numbers import coalesce_zero
from meterloom.functions.times import micros_between, utc_day
from meterloom.operators.scans import GroupScan, agg_following, agg_preceding, agg_group
from meterloom.schemas import PERIOD_END, SPACE_PERIOD
from meterloom.sources.replies import (
    HTTP_ERROR,
    INVALID_JSON,
    TRANSPORT_ERROR,
    is_accepted,
    with_outcome,
)
from meterloom.sources.requests import resolve_valid_runs
from meterloom.storage import spread

# HTTP status codes the service returns when it rejects a credential.
AUTH_STATUSES = (401, 403)


def _classify_replies(replies: DataFrame, *columns: str) -> DataFrame:
    """Classify replies, then deduplicate by run. Classifying first avoids shuffling the bodies."""
    classified = with_outcome(spread(replies))
    return classified.select("run_id", "outcome", *columns).dropDuplicates(["run_id"])


def refetch_plan(runs: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the spaces and periods whose latest request failed. The load itself never retries."""
    requests = resolve_valid_runs(runs)
    classified = requests.join(_classify_replies(replies), "run_id", "left").fillna(
        TRANSPORT_ERROR, "outcome"
    )
    run = F.struct("started_at", "run_id", "outcome")
    scanned = GroupScan.sized_on(requests, SPACE_PERIOD).apply(
        classified,
        ["started_at", "run_id"],
        last_success=agg_group(F.max, F.when(is_accepted(), run)),
    )
    return (
        scanned.filter(F.col("last_success").isNull() | (run > F.col("last_success")))
        .groupBy(*SPACE_PERIOD, PERIOD_END)
        .agg(
            F.max(run)["run_id"].alias("last_run_id"),
            F.max(run)["outcome"].alias("last_outcome"),
            F.count("*").alias("failures"),
            F.max("last_success.started_at").alias("last_success_at"),
        )
    )


def fetch_health_daily(runs: DataFrame, replies: DataFrame) -> DataFrame:
    """Count each day's runs by outcome and compute their exact p50 and p95 latency."""
    latency = micros_between("started_at", "finished_at")
    dated_runs = runs.withColumn("run_day", utc_day("started_at"))
    run_latencies = dated_runs.join(
        _classify_replies(replies, "finished_at"), "run_id", "left"
    ).select(
        "run_day", "run_id", "outcome", F.when(latency >= 0, latency).alias("latency")
    )
    has_latency = F.col("latency").isNotNull().cast("int")
    ranked = GroupScan.sized_on(dated_runs, ["run_day"]).apply(
        run_latencies,
        ["latency", "run_id"],
        faster=agg_preceding(F.sum, has_latency),
        timed=agg_group(F.sum, has_latency),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (coalesce_zero("faster") + 1) * 100 >= F.col(
            "timed"
        ) * percent
        return F.min(F.when(reaches_percentile, F.col("latency"))).alias(
            f"p{percent}_us"
        )

    outcome = F.col("outcome")
    return ranked.groupBy("run_day").agg(
        F.count("*").alias("run_count"),
        F.count_if(outcome.isNull()).alias("no_reply"),
        F.count_if(outcome == TRANSPORT_ERROR).alias("transport_errors"),
        F.count_if(outcome == HTTP_ERROR).alias("http_errors"),
        F.count_if(outcome == INVALID_JSON).alias("invalid_json"),
        F.count_if(is_accepted()).alias("accepted"),
        percentile(50),
        percentile(95),
    )


def fetch_outages(replies: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failed replies per space, e.g. from an expired credential.

    Failures are grouped into one outage by the next successful reply that follows them.
    """
    reply_key = F.struct("finished_at", "run_id")
    scanned = GroupScan.sized_on(replies, ["space_id"]).apply(
        _classify_replies(replies, "space_id", "finished_at", "http_status"),
        ["finished_at", "run_id"],
        recovery=agg_following(F.min, F.when(is_accepted(), reply_key)),
    )
    return (
        scanned.filter(~is_accepted())
        .groupBy("space_id", "recovery")
        .agg(
            F.min(reply_key)["run_id"].alias("first_run_id"),
            F.min("finished_at").alias("first_failed_at"),
            F.max("finished_at").alias("last_failed_at"),
            F.count("*").alias("failures"),
            F.count_if(F.col("http_status").isin(*AUTH_STATUSES)).alias(
                "auth_failures"
            ),
            F.col("recovery.finished_at").alias("recovered_at"),
        )
        .filter(F.col("failures") >= min_failures)
        .drop("recovery")
    )
