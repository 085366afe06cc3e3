"""Sketches and models over the metered usage facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterloom.models import anomalies, clusters, forecast
from meterloom.plans import NEXT_PERIOD
from meterloom.reports import sketches
from meterloom.sources.tables import read_table
from meterloom.storage import work_folder


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_facts")


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate period-to-date distinct counts of active spaces, entities and members per day."""
    return sketches.active_counts(_read_facts(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of cost per use, by entity table and period."""
    return sketches.amount_quantiles(_read_facts(spark, data_dir))


def approx_heavy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: entities with a large share of each period's metering traffic."""
    return sketches.heavy_entities(_read_facts(spark, data_dir))


def period_usage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each space's day-10 forecast and actual total for the period starting 2024-02-22."""
    model_path = work_folder(spark, "forecast_model")
    return forecast.train_and_forecast(
        _read_facts(spark, data_dir), NEXT_PERIOD, model_path
    )


def space_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spaces into four clusters by their hour-of-day usage profile."""
    return clusters.space_usage_clusters(_read_facts(spark, data_dir))


def usage_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage anomaly scores against a baseline for each entity and weekday."""
    return anomalies.score_entity_days(_read_facts(spark, data_dir))
