"""Test operators that split large groups across tasks against plain Python reference results."""

from random import Random

import pytest
from pyspark.sql import functions as F

from meterloom.operators.hierarchy import resolve_roots
from meterloom.operators.ranking import top_k, top_k_per_slot
from meterloom.operators.scans import (
    GROUP_LIMIT_SETTING,
    GroupScan,
    agg_following,
    agg_preceding,
    agg_group,
)
from meterloom.operators.usage import top_entities
from tests.compare import assert_same_rows, frame

MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": 13,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.mark.parametrize("group_limit", [0, 1000])
def test_group_scan_matches_reference_with_and_without_splitting(
    spark, settings, group_limit
):
    settings({GROUP_LIMIT_SETTING: group_limit, **MANY_PARTITIONS})
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None] * 3 + list("abc")),
            pos,
            rng.choice([None, pos % 17]),
        )
        for pos in range(300)
    ]
    rows += [("empty", pos, None) for pos in range(60)]
    df = frame(spark, rows, "key string, at int, value int")
    result_df = GroupScan.sized_on(df, ["key"]).apply(
        df,
        ["at"],
        earlier=agg_preceding(F.sum, "value"),
        later=agg_following(F.min, "value"),
        most=agg_preceding(F.max, "value"),
        whole=agg_group(F.sum, "value"),
    )

    def aggregate(agg_func, key, positions):
        values = [
            v for k, pos, v in rows if k == key and pos in positions and v is not None
        ]
        return agg_func(values) if values else None

    expected = [
        (
            *(key, pos, value),
            *(
                aggregate(sum, key, range(pos)),
                aggregate(min, key, range(pos + 1, 300)),
            ),
            *(aggregate(max, key, range(pos)), aggregate(sum, key, range(300))),
        )
        for key, pos, value in rows
    ]
    assert_same_rows(result_df, expected)


def test_group_scan_splits_large_group_across_partitions(spark, settings):
    settings({GROUP_LIMIT_SETTING: 1000, **MANY_PARTITIONS})
    df = spark.range(26_000).withColumn("key", F.lit("hot"))
    result_df = GroupScan.sized_on(df, ["key"]).apply(
        df, ["id"], sum=agg_preceding(F.sum, "id")
    )
    partition_counts = (
        result_df.groupBy(F.spark_partition_id()).agg(F.count("sum")).collect()
    )
    assert max(row_count for _, row_count in partition_counts) < 26_000 / 3


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_k_below_and_above_the_pushdown_threshold(spark, limit):
    df = spark.range(20_000).withColumn("key", F.col("id") % 2)
    ranked_df = top_k(df, ["key"], [F.desc("id")], limit, "place")
    expected = [
        (19_998 + key - 2 * rank, key, rank) for key in (0, 1) for rank in range(limit)
    ]
    assert_same_rows(ranked_df, expected)


@pytest.mark.parametrize(
    ("direction", "expected"), [("desc", [2, 3, 4, 1]), ("asc", [4, 2, 3, 1])]
)
def test_top_entities_breaks_ties_by_lowest_id_and_sorts_nulls_last(
    spark, direction, expected
):
    totals = [("s", 1, None), ("s", 3, 5.0), ("s", 2, 5.0), ("s", 4, -1.0)]
    df = frame(spark, totals, "space_id string, entity_id bigint, usage_total double")
    ranked_df = top_entities(df, 4, direction, ["space_id"]).select(
        "entity_index", "entity_id"
    )
    assert_same_rows(ranked_df, enumerate(expected))


@pytest.mark.parametrize("most_slots", [1, 300])
def test_top_k_per_slot_matches_brute_force_ranking(spark, most_slots):
    rng = Random(5)
    intervals = [
        (
            rng.choice("ab"),
            name,
            rng.randint(0, 30),
            *sorted(rng.choices(range(301), k=2)),
        )
        for name in range(200)
    ]
    schema = "key string, name int, score int, from_slot int, to_slot int"
    ranked_df = top_k_per_slot(
        frame(spark, intervals, schema),
        ["key"],
        ["score", "name"],
        4,
        "place",
        most_slots,
    )
    expected = []
    for key in "ab":
        for slot in range(300):
            active = sorted(
                (s, name)
                for k, name, s, lo, hi in intervals
                if k == key and lo <= slot < hi
            )
            expected += [
                (key, slot, rank, name) for rank, (_, name) in enumerate(active[:4])
            ]
    assert_same_rows(ranked_df.select("key", "slot", "place", "name"), expected)


def test_resolve_roots_handles_long_chains_orphans_and_cycles(spark):
    chain = [(0, None), *((entity, entity - 1) for entity in range(1, 70))]
    orphans = [(100, 999), (101, 100)]
    cycles = [(200, 200), (201, 202), (202, 201), (203, 201)]
    roots_df = resolve_roots(
        frame(spark, chain + orphans + cycles, "entity_id bigint, parent_id bigint")
    )
    expected = [(entity, 0, entity) for entity, _ in chain] + [
        (100, 100, 0),
        (101, 100, 1),
    ]
    assert_same_rows(
        roots_df, expected + [(entity, None, None) for entity, _ in cycles]
    )


@pytest.mark.parametrize("length", [0, 1, 4])
def test_resolve_roots_handles_chains_ending_at_iteration_boundary(spark, length):
    chain_df = spark.range(length).selectExpr("id AS entity_id", "id - 1 AS parent_id")
    assert_same_rows(
        resolve_roots(chain_df), [(entity, 0, entity) for entity in range(length)]
    )
