"""Forecast each space's total usage for a period from the first days of that period.

The remaining days are projected with a weighted average of two daily rates: the rate over the
observed days, which is recent but noisy, and the space's long-run rate. The weight is chosen to
minimize the absolute error over all earlier periods of all spaces.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.functions.numbers import coalesce_zero
from meterloom.functions.periods import period_bounds_utc, period_start_date
from meterloom.functions.times import utc_day, utc_literal
from meterloom.operators.usage import deduplicate_facts
from meterloom.storage import Folder, checkpoint

OBSERVED_DAYS = 10

_CANDIDATE_WEIGHTS = [step / 20 for step in range(21)]
# Average over at least a week, so that a single early event does not inflate the long-run rate.
_MIN_HISTORY_DAYS = 7


def period_features(facts: DataFrame, as_of: datetime, observed_days: int) -> DataFrame:
    """Build one feature row per space and period, from first usage to the period of ``as_of``.

    Only ``total`` depends on facts after a period's observed days. Periods without usage are
    included.
    """
    target_start, target_end = period_bounds_utc(utc_literal(as_of))
    deduplicated = deduplicate_facts(
        facts.filter(F.col("ts") < target_end),
        "space_id",
        utc_day("ts").alias("day"),
        "amount",
    )
    cutoff = F.date_add("period", observed_days)
    amount = coalesce_zero("amount")
    period_usage = (
        deduplicated.withColumn("period", period_start_date("day"))
        .groupBy("space_id", "period")
        .agg(
            F.sum(F.when(F.col("day") < cutoff, amount).otherwise(0)).alias("observed"),
            F.sum(amount).alias("total"),
            F.min("day").alias("first_day"),
        )
    )

    space_window = Window.partitionBy("space_id").orderBy("period")
    next_active_period = F.coalesce(
        F.lead("period").over(space_window), utc_day(target_end)
    )
    gap_filled = period_usage.withColumns(
        {
            "first_day": F.min("first_day").over(space_window),
            "to_date": F.sum("total").over(space_window),
            "months": F.months_between(next_active_period, "period").cast("int"),
        }
    ).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))

    def zero_if_gap(name: str) -> Column:
        return F.when(F.col("step") == 0, F.col(name)).otherwise(0)

    period = F.add_months("period", F.col("step"))
    return gap_filled.select(
        "space_id",
        period.alias("period"),
        (period == utc_day(target_start)).alias("is_target"),
        "first_day",
        (F.col("to_date") - zero_if_gap("total")).cast("double").alias("earlier"),
        zero_if_gap("observed").cast("double").alias("observed"),
        zero_if_gap("total").cast("double").alias("total"),
    ).filter(F.col("first_day") < cutoff)


def _forecast(long_run_weight: float | Column, observed_days: int) -> Column:
    history_days = F.datediff("period", "first_day")
    recent_rate = F.col("observed") / observed_days
    long_run_rate = F.col("earlier") / F.greatest(
        history_days, F.lit(_MIN_HISTORY_DAYS)
    )
    rate = F.when(
        history_days > 0, recent_rate + long_run_weight * (long_run_rate - recent_rate)
    ).otherwise(recent_rate)
    days_left = F.datediff(F.add_months("period", 1), "period") - observed_days
    return F.col("observed") + F.greatest(rate * days_left, F.lit(0.0))


@dataclass(frozen=True)
class PaceModel:
    """Run-rate model that forecasts a period's total after its first ``observed_days``.

    ``long_run_weight``, from 0 to 1, is the weight given to the long-run daily rate.
    """

    long_run_weight: float
    observed_days: int = OBSERVED_DAYS

    @classmethod
    def fit(cls, features: DataFrame, observed_days: int = OBSERVED_DAYS) -> PaceModel:
        """Fit on complete periods. With none, the model extrapolates the observed days linearly."""
        abs_error = F.abs(_forecast(F.col("weight"), observed_days) - F.col("total"))
        best = (
            features.withColumn("weight", F.explode(F.lit(_CANDIDATE_WEIGHTS)))
            .groupBy("weight")
            .agg(F.sum(abs_error.cast("decimal(38,4)")).alias("error"))
            .orderBy("error", "weight")
            .first()
        )
        return cls(best.weight if best else 0.0, observed_days)

    def predict(self, features: DataFrame) -> DataFrame:
        """Return the forecast for the target period, along with the actual total known so far."""
        return features.filter("is_target").select(
            "space_id",
            F.col("observed").alias("usage_so_far"),
            _forecast(self.long_run_weight, self.observed_days).alias("forecast_total"),
            F.col("total").alias("actual_total"),
        )

    def score(self, facts: DataFrame, as_of: datetime) -> DataFrame:
        return self.predict(period_features(facts, as_of, self.observed_days))

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).create("model.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PaceModel:
        return cls(**json.loads(Folder(spark, path).read("model.json")))


def train_and_forecast(
    facts: DataFrame,
    as_of: datetime,
    model_path: str,
    observed_days: int = OBSERVED_DAYS,
) -> DataFrame:
    """Train on earlier periods, save the model and forecast the period containing ``as_of``."""
    features = checkpoint(period_features(facts, as_of, observed_days))
    model = PaceModel.fit(features.filter("NOT is_target"), observed_days)
    model.save(facts.sparkSession, model_path)
    return model.predict(features)
