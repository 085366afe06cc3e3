"""Table-level queries for timestamp conversion and billing periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import periods, times
from meterloom.operators import metadata
from meterloom.schemas import PERIOD_END, PERIOD_START, RUN_COLUMNS
from meterloom.sources.requests import resolve_valid_runs
from meterloom.sources.tables import read_table


def to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each run's timezone-aware or naive ``as_of`` string to a UTC timestamp."""
    return times.to_utc(read_table(spark, data_dir, "scheduled_runs"), "as_of")


def service_period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing period bounds for each raw usage fact."""
    facts = read_table(spark, data_dir, "usage_facts")
    facts_with_period = facts.withColumn("period", periods.service_period_bounds("ts"))
    return facts_with_period.select("fact_id", "ts", "period.*")


def to_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw usage fact's UTC date and the start of that day in epoch milliseconds."""
    usage_day = times.utc_day("ts")
    return read_table(spark, data_dir, "usage_facts").select(
        "fact_id",
        usage_day.alias("usage_day"),
        periods.to_epoch_ms(usage_day).alias("day_start_ms"),
    )


def period_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and label of the billing period recorded on each landed response."""
    responses = read_table(spark, data_dir, "responses")
    with_dates = responses.withColumn(
        "days", periods.period_dates(PERIOD_START, PERIOD_END)
    )
    return with_dates.select("response_id", "days.*")


def iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the completion time of each logged API call as an ISO-8601 string."""
    replies = read_table(spark, data_dir, "api_replies")
    return replies.select(
        "run_id", times.iso_timestamp("finished_at").alias("finished_at")
    )


def stamp_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata columns that each valid run adds to its output rows."""
    runs = resolve_valid_runs(read_table(spark, data_dir, "scheduled_runs"))
    metadata_cols = map(F.col, ("space_id", PERIOD_START, PERIOD_END, "started_at"))
    return metadata.stamp_run_metadata(runs, *metadata_cols).select(
        "run_id", *RUN_COLUMNS
    )
