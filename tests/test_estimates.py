"""Test sketches against exact counts and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.functions.times import utc_literal
from meterloom.models.anomalies import score_entity_days
from meterloom.models.clusters import (
    hourly_profiles,
    refine_clusters,
    space_usage_clusters,
)
from meterloom.models.forecast import PaceModel, train_and_forecast
from meterloom.plans import NEXT_PERIOD, estimates
from meterloom.plans.shared_sql import FACTS, start_ms
from meterloom.reports.sketches import active_counts, heavy_entities
from meterloom.schemas import TABLE_SCHEMAS
from meterloom.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, frame, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_facts_df(spark, events):
    """Build a usage facts DataFrame from ``(space_id, entity_id, ts, amount)`` tuples."""
    rows = [
        (
            fact_id,
            space_id,
            "workflow",
            entity_id,
            None,
            ts,
            ts,
            round(Decimal(amount), 2),
        )
        for fact_id, (space_id, entity_id, ts, amount) in enumerate(events)
    ]
    return frame(spark, rows, TABLE_SCHEMAS["usage_facts"])


def test_active_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT usage_day, service_period_start_ms, count(DISTINCT space_id),
               count(DISTINCT entity_id), count(DISTINCT actor_id)
        FROM (SELECT DISTINCT ts::DATE AS usage_day, service_period_start_ms FROM {FACTS})
        JOIN {FACTS} USING (service_period_start_ms) WHERE ts::DATE <= usage_day GROUP BY ALL
    """
    estimated = sorted(estimates.approx_active_counts(spark, data_dir).collect())
    for actual, expected in zip(
        estimated, sorted(run_sql(sql, data_dir)[1]), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = f"""
        SELECT {start_ms("ts")}, entity_table, list(amount::VARCHAR::DOUBLE ORDER BY amount)
        FROM usage_facts WHERE amount IS NOT NULL AND entity_table IS NOT NULL GROUP BY ALL
    """
    estimated = sorted(estimates.approx_amount_quantiles(spark, data_dir).collect())
    for actual, (*key, amounts) in zip(
        estimated, sorted(run_sql(sql, data_dir)[1]), strict=True
    ):
        count = len(amounts)
        assert actual[:5] == (*key, count, amounts[0], amounts[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), actual[5:]):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_reports_all_heavy_hitters_and_no_infrequent_entities(spark, data_dir):
    sql = f"""
        SELECT period, entity_id, count(*), sum(count(*)) OVER (PARTITION BY period)
        FROM (SELECT *, {start_ms("ts")} AS period FROM usage_facts)
        WHERE entity_id IS NOT NULL GROUP BY period, entity_id
    """
    heavy_hitters_df = estimates.approx_heavy_entities(spark, data_dir)
    reported = {row[:2]: row[2:] for row in heavy_hitters_df.collect()}
    for period, entity_id, entity_rows, period_rows in run_sql(sql, data_dir)[1]:
        if (period, entity_id) in reported:
            estimate, reported_period_rows = reported.pop((period, entity_id))
            assert reported_period_rows == period_rows
            assert abs(estimate - entity_rows) <= 0.001 * period_rows <= entity_rows
        else:
            assert entity_rows < 0.002 * period_rows
    assert not reported


@pytest.fixture
def crowd(spark):
    """Two days of facts exceeding sketch capacity. Entity 7 has 0.25% of rows, entity 9 0.08%."""
    return spark.range(300_000).selectExpr(
        "timestampadd(DAY, id % 2, TIMESTAMP_NTZ '2024-01-25') AS ts",
        "string(id) AS space_id",
        "CASE WHEN id % 400 = 0 THEN 7 WHEN id % 1250 = 1 THEN 9 ELSE id + 10 END AS entity_id",
        "CAST(NULL AS BIGINT) AS actor_id",
    )


def test_high_cardinality_counts_are_within_tolerance_and_ignore_duplicates(crowd):
    estimated = sorted(active_counts(crowd).collect())
    assert [row.active_spaces for row in estimated] == pytest.approx(
        [150_000, 300_000], rel=0.05
    )
    assert [row.active_actors for row in estimated] == [0, 0]
    assert_same_rows(active_counts(crowd.union(crowd).repartition(3)), estimated)


def test_detects_heavy_hitter_in_high_cardinality_data(crowd):
    (heavy_hitter,) = heavy_entities(crowd).collect()
    assert (heavy_hitter.entity_id, heavy_hitter.estimated_rows) == (
        7,
        pytest.approx(750, abs=300),
    )


def test_forecast_beats_linear_baseline_without_data_leakage(spark, sample_dir, folder):
    facts_df = read_table(spark, sample_dir, "usage_facts")
    forecast_df = train_and_forecast(facts_df, NEXT_PERIOD, f"{folder}/model")
    sql = f"""
        SELECT space_id,
               coalesce(sum(amount) FILTER (ts >= '2024-02-22' AND ts < '2024-03-03'), 0)::DOUBLE
                   AS usage_so_far,
               coalesce(sum(amount) FILTER (ts >= '2024-02-22' AND ts < '2024-03-22'), 0)::DOUBLE
                   AS actual_total
        FROM {FACTS} GROUP BY ALL HAVING min(ts) < '2024-03-03'
    """
    assert_matches_sql(forecast_df.drop("forecast_total"), sql, sample_dir)
    usage_to_date, predicted, actual = np.array(
        forecast_df.drop("space_id").collect()
    ).T
    assert (predicted >= usage_to_date).all()
    assert np.abs(predicted - actual).sum() < np.abs(2.9 * usage_to_date - actual).sum()

    loaded_model = PaceModel.load(spark, f"{folder}/model")
    assert_same_rows(loaded_model.score(facts_df, NEXT_PERIOD), forecast_df.collect())
    pre_cutoff_df = facts_df.filter(F.col("ts") < utc_literal(datetime(2024, 3, 3)))
    cutoff_forecast_df = train_and_forecast(
        pre_cutoff_df, NEXT_PERIOD, f"{folder}/blind"
    )
    assert_same_rows(
        cutoff_forecast_df.drop("actual_total"),
        forecast_df.drop("actual_total").collect(),
    )


def test_forecast_without_history_is_linear_and_non_decreasing(spark, folder):
    facts_df = make_facts_df(
        spark, [("new", 1, NEXT_PERIOD, 10), ("refunded", 1, NEXT_PERIOD, -10)]
    )
    assert_same_rows(
        train_and_forecast(facts_df, NEXT_PERIOD, str(folder)),
        [("new", 10.0, 29.0, 10.0), ("refunded", -10.0, -10.0, -10.0)],
    )


def test_hourly_profile_clustering_converges(spark, data_dir):
    sql = f"SELECT space_id, list(hour(ts)) FROM {FACTS} GROUP BY ALL"
    spaces, hours = zip(*sorted(run_sql(sql, data_dir)[1]))
    counts = np.array([np.bincount(space_hours, minlength=24) for space_hours in hours])
    profiles = counts / counts.sum(axis=1, keepdims=True)

    rows = sorted(estimates.space_usage_clusters(spark, data_dir).collect())
    assert [row[:3] for row in rows] == list(
        zip(spaces, counts.sum(1), counts.argmax(1))
    )
    labels = np.array([row.cluster_no for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[range(len(rows)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98


def make_single_use_facts(spark, hours):
    events = [
        (f"s{i}", 1, datetime(2024, 1, 1, hour), 1) for i, hour in enumerate(hours)
    ]
    return make_facts_df(spark, events)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    clusters_df = space_usage_clusters(make_single_use_facts(spark, [9, 3, 9])).select(
        "space_id", "cluster_no"
    )
    assert_same_rows(clusters_df, [("s0", 0), ("s1", 1), ("s2", 0)])


def test_empty_clusters_are_reseeded(spark):
    profiles_df = hourly_profiles(make_single_use_facts(spark, [1, 2, 2, 3]))
    refined_df = refine_clusters(profiles_df, [[0.0] * 24, [9.0] * 24], clusters=3)
    assert_same_rows(refined_df.select("cluster_no"), [(0,), (1,), (1,), (2,)])


def test_flags_injected_spikes_but_not_weekly_seasonality(spark):
    rng = Random(4)
    first_day = datetime(2024, 1, 1)
    events = []
    injected = set()
    for entity_id in range(40):
        baseline = rng.choice([2, 20, 200])
        spike_day = rng.randrange(35, 84)
        for day in range(84):
            ts = first_day + timedelta(days=day)
            weekly_factor = 4 if entity_id % 2 and ts.weekday() == 0 else 1
            amount = baseline * weekly_factor * rng.lognormvariate(0, 0.2)
            events.append(
                ("s", entity_id, ts, amount * (25 if day == spike_day else 1))
            )
        injected.add((entity_id, (first_day + timedelta(days=spike_day)).date()))

    scored_df = score_entity_days(make_facts_df(spark, events))
    flagged = {
        tuple(row)
        for row in scored_df.filter("is_anomaly")["entity_id", "usage_day"].collect()
    }
    assert injected <= flagged and len(flagged - injected) <= 0.002 * len(events)

    january_df = score_entity_days(
        make_facts_df(spark, [event for event in events if event[2].month == 1])
    )
    assert_same_rows(january_df, scored_df.filter(F.month("usage_day") == 1).collect())


def flagged_days(spark, daily_usage):
    """Return anomalous ``(entity_id, day)`` pairs from ``(entity_id, day, amount)``; days are 0-based."""
    start = datetime(2024, 1, 1)
    events = [
        ("s", entity_id, start + timedelta(days=day), amount)
        for entity_id, day, amount in daily_usage
    ]
    flagged = (
        score_entity_days(make_facts_df(spark, events)).filter("is_anomaly").collect()
    )
    return {(row.entity_id, (row.usage_day - start.date()).days) for row in flagged}


def test_flags_each_day_of_early_spike_without_peers(spark):
    daily_usage = [
        (1, day, amount) for day, amount in enumerate([2, 2, *[100_000] * 4, 2])
    ]
    assert flagged_days(spark, daily_usage) == {(1, day) for day in (2, 3, 4, 5)}


def test_flags_new_and_dormant_entity_spikes_and_adapts_to_level_shift(spark):
    peers = [
        (entity_id, day, entity_id) for entity_id in range(10, 30) for day in range(150)
    ]
    new = [(1, 40, 100_000), (1, 41, 100_000), (2, 40, 20)]
    dormant = [*((3, day, 3) for day in range(10)), (3, 140, 300)]
    level_shift = [(4, day, 10 if day < 20 else 300) for day in range(150)]
    flagged = flagged_days(spark, peers + new + dormant + level_shift)
    assert {entity_day for entity_day in flagged if entity_day[0] != 4} == {
        (1, 40),
        (1, 41),
        (3, 140),
    }
    assert (4, 26) in flagged and (4, 90) not in flagged


def test_every_entity_day_has_finite_or_null_score(spark, awkward_dir):
    scored_df = estimates.usage_anomaly_model(spark, awkward_dir)
    sql = f"""
        SELECT space_id, entity_id, ts::DATE AS usage_day, count(*) AS fact_count,
               coalesce(sum(amount), 0)::DOUBLE AS day_usage
        FROM {FACTS} WHERE entity_id IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(scored_df.select(scored_df.columns[:5]), sql, awkward_dir)
    assert np.isfinite(scored_df.select("anomaly_score").dropna().collect()).all()
