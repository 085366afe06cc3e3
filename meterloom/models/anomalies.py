"""Score each entity's daily usage by how far it exceeds the entity's baseline.

Daily spend is skewed, so days are compared on a log scale. An entity's mean and variance start from
a peer prior, computed from earlier days in the same entity table, and shift towards its own history
with each active day. The mean is then adjusted for weekday seasonality. Anomalous days are clipped
and down-weighted in baseline updates, so runaway usage stays flagged while a lasting level shift is
eventually absorbed. Only earlier days are used, so a day can be scored as soon as it ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.columns import let
from meterloom.functions.numbers import REPORT_DIGITS, exact_sum, coalesce_zero
from meterloom.functions.times import utc_day
from meterloom.operators.usage import filter_attributed_facts, deduplicate_facts
from meterloom.storage import materialize

_ENTITY = ("space_id", "entity_id")

# Prior weight, in days, used to smooth an entity's variance and each weekday's mean.
_PRIOR_DAYS = 4
# Prior weight, in days, and log-scale prior variances used to smooth the peer statistics.
_PEER_PRIOR_DAYS = 20
_DAILY_VARIANCE = 0.25
_TOTAL_VARIANCE = 4.0
# Day-to-day changes are clipped to this value when estimating the peer variance.
_MAX_STEP = 3.0
_FLAGGED_WEIGHT = 0.05


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _compute_peer_stats(daily_usage: DataFrame) -> DataFrame:
    """Compute the mean level and within-entity variance of earlier days, per entity table and day.

    ``peer_days`` is the prior weight of that mean, measured in days of an entity's own history.
    """
    step = F.col("level") - F.lag("level").over(
        Window.partitionBy(*_ENTITY).orderBy("usage_day")
    )
    moments = {
        "days": F.count("*"),
        "levels": F.sum("level"),
        "squares": F.sum(F.col("level") ** 2),
        "steps": F.count("step"),
        "spread": F.sum(F.least(coalesce_zero("step") ** 2, F.lit(_MAX_STEP**2)) / 2),
    }
    grouped = daily_usage.withColumn("step", step).groupBy("entity_table", "usage_day")
    by_day = Window.partitionBy("entity_table").orderBy("usage_day")
    preceding = by_day.rowsBetween(Window.unboundedPreceding, -1)
    count, level_sum, sum_squares, step_count, variance_sum = (
        coalesce_zero(F.sum(name).over(preceding)) for name in moments
    )

    def shrink_to_prior(total: Column, n: Column, prior: float) -> Column:
        return (total + _PEER_PRIOR_DAYS * prior) / (n + _PEER_PRIOR_DAYS)

    mean = F.try_divide(level_sum, count)
    within_var = F.greatest(
        shrink_to_prior(variance_sum, step_count, _DAILY_VARIANCE),
        F.lit(_DAILY_VARIANCE),
    )
    between_var = (
        shrink_to_prior(sum_squares - level_sum * mean, count, _TOTAL_VARIANCE)
        - within_var
    )
    return grouped.agg(*(total.alias(name) for name, total in moments.items())).select(
        "entity_table",
        "usage_day",
        mean.alias("peer_level"),
        within_var.alias("peer_variance"),
        F.when(count > 0, within_var / F.greatest(between_var, within_var / 4))
        .otherwise(0)
        .alias("peer_days"),
    )


def _estimate_baseline(state: Column, day: Column) -> Column:
    """Estimate a day's expected level (``usual``) and standard deviation (``spread``).

    Both are null if there is no entity or peer history.
    """
    effective_days = state.days + day.peer_days
    weekday = state.weekdays[F.weekday(day.usage_day)]
    mean = F.try_divide(
        state.days * state.level + day.peer_days * coalesce_zero(day.peer_level),
        effective_days,
    )
    dof = F.greatest(state.days - 1, F.lit(0)) + _PRIOR_DAYS
    variance = (state.squares + _PRIOR_DAYS * day.peer_variance) / dof
    return _named_struct(
        usual=(weekday.levels + _PRIOR_DAYS * mean) / (weekday.days + _PRIOR_DAYS),
        spread=F.sqrt(variance * (1 + F.try_divide(F.lit(1), effective_days))),
    )


def _score_days(days: Column, memory_days: int, threshold: float) -> Column:
    """Score an entity's days in order, updating the baseline after each day is scored."""
    decay = 1 - 1 / memory_days

    def update_state(state: Column, day: Column, baseline: Column) -> Column:
        score = (day.level - baseline.usual) / baseline.spread
        level = F.least(day.level, baseline.usual + threshold * baseline.spread)
        weight = F.when(score >= threshold, _FLAGGED_WEIGHT).otherwise(1.0)
        decayed_days = decay * state.days
        residual = level - state.level
        alpha = weight / (decayed_days + weight)

        def update_weekday(old: Column, weekday: Column) -> Column:
            new = _named_struct(
                days=decay**7 * old.days + weight,
                levels=decay**7 * old.levels + weight * level,
            )
            return F.when(weekday == F.weekday(day.usage_day), new).otherwise(old)

        return _named_struct(
            days=decayed_days + weight,
            level=state.level + alpha * residual,
            squares=decay * state.squares + decayed_days * alpha * residual**2,
            weekdays=F.transform(state.weekdays, update_weekday),
            scores=F.concat(state.scores, F.array(baseline.usual, score)),
        )

    zero = F.lit(0.0)
    initial_state = _named_struct(
        days=zero,
        level=zero,
        squares=zero,
        weekdays=F.array_repeat(_named_struct(days=zero, levels=zero), 7),
        scores=F.array().cast("array<double>"),
    )

    def process_day(state: Column, day: Column) -> Column:
        return let(
            _estimate_baseline(state, day),
            lambda baseline: update_state(state, day, baseline),
        )

    def attach_scores(state: Column) -> Column:
        def build_scored_day(day: Column, i: Column) -> Column:
            expected = state.scores[2 * i]
            score = state.scores[2 * i + 1]
            return _named_struct(day=day, at=i, usual=expected, score=score)

        return F.transform(days, build_scored_day)

    return F.aggregate(days, initial_state, process_day, attach_scores)


def score_entity_days(
    facts: DataFrame, memory_days: int = 56, threshold: float = 3.5
) -> DataFrame:
    """Return actual usage, baseline usage and an ``anomaly_score`` per entity and active day.

    The score is the number of standard deviations above the baseline. It is null only on an entity
    table's first day. Baselines decay over ``memory_days`` active days, so inactivity does not
    affect them.
    """
    day = utc_day("ts").alias("usage_day")
    daily_usage = materialize(
        deduplicate_facts(
            filter_attributed_facts(facts), *_ENTITY, "entity_table", day, "amount"
        )
        .groupBy(*_ENTITY, "usage_day")
        .agg(
            F.coalesce(F.min(F.lower(F.trim("entity_table"))), F.lit("")).alias(
                "entity_table"
            ),
            F.count("*").alias("fact_count"),
            exact_sum(coalesce_zero("amount")).alias("day_usage"),
        )
        .withColumn("level", F.log1p(F.greatest("day_usage", F.lit(0.0))))
    )
    enriched = daily_usage.join(
        _compute_peer_stats(daily_usage), ["usage_day", "entity_table"]
    ).drop("entity_table")
    # An entity has at most one row per calendar day, so the collected array stays small.
    sorted_days = F.sort_array(
        F.collect_list(F.struct(*enriched.drop(*_ENTITY).columns))
    )
    histories = enriched.groupBy(*_ENTITY).agg(sorted_days.alias("days"))
    scored = F.inline(_score_days(F.col("days"), memory_days, threshold))
    return histories.select(*_ENTITY, scored).select(
        *_ENTITY,
        "day.usage_day",
        "day.fact_count",
        "day.day_usage",
        F.col("at").cast("bigint").alias("active_days"),
        F.round(F.expm1("usual"), REPORT_DIGITS).alias("usual_usage"),
        F.round("score", REPORT_DIGITS).alias("anomaly_score"),
        F.coalesce(F.col("score") >= threshold, F.lit(False)).alias("is_anomaly"),
    )
