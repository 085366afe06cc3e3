from collections import Counter, defaultdict
from itertools import cycle
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.llm.mixing import mix_report, apply_mix, plan_mix
from meterloom.llm.queries import source_mix, plan_standard_mix
from meterloom.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.compare import frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

WEIGHTS = "source string, weight double"


def table(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, "doc_id long, text string, source string")
    )


def reference_targets(sizes):
    """Allocate 150% of the total size across sources, cycling through the weights 5, 2, 1.

    Each source is capped at twice its size, and any excess is redistributed to the others.
    """
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def check_report(report, rows):
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    totals = Counter()
    for _, size, source in doc_sizes:
        totals[source] += size
    actual = report.collect()
    targets = reference_targets(totals)
    assert Counter((*row[:3], round(row.target, 3)) for row in actual) == Counter(
        (doc_id, size, totals[source], round(targets[source], 3))
        for doc_id, size, source in doc_sizes
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)
    by_source = defaultdict(list)
    for row in actual:
        by_source[row.source_size, row.target].append(row)
    for (_, target), source_rows in by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.mark.parametrize(
    "population, marked, draws", [(20, 7, 10), (9, 9, 4), (900, 500, 450)]
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    arguments = (F.lit(value).cast("long") for value in (population, marked, draws))
    samples = (
        spark.range(4000)
        .select(sample_hypergeometric(*arguments, F.col("id")))
        .collect()
    )
    observed_pmf = np.bincount([row[0] for row in samples], minlength=draws + 1) / 4000
    combinations = [
        comb(marked, k) * comb(population - marked, draws - k) for k in range(draws + 1)
    ]
    expected_pmf = [count / comb(population, draws) for count in combinations]
    assert np.abs(np.cumsum(observed_pmf - expected_pmf)).max() < 0.03


def test_blocks_are_assigned_once_to_balanced_well_mixed_shards(spark):
    quotas = [3000, 0, 1, 700, 1500]
    assignments = assign_blocks_to_shards(
        frame(spark, enumerate(quotas), "source_index int, blocks long"), 5, 9, 0
    )
    rows = assignments.collect()
    assert sorted(row[:2] for row in rows) == [
        (n, b) for n in range(5) for b in range(quotas[n])
    ]
    shard_sizes = Counter(row.shard for row in rows)
    assert len(shard_sizes) == 512 and set(shard_sizes.values()) == {10, 11}
    largest_source_counts = np.bincount(
        [row.shard for row in rows if row.source_index == 0], minlength=512
    )
    assert largest_source_counts.var() == pytest.approx(
        3000 / 512 * (1 - 3000 / sum(quotas)), rel=0.25
    )


def test_sample_data_meets_targets_without_python_udfs(spark, sample_dir):
    report = source_mix(spark, sample_dir)
    assert not any(
        keyword in get_executed_plan(report)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
    check_report(report, read_rows(sample_dir, "documents", "doc_id", "text", "source"))


def test_edge_case_rows_meet_targets(spark):
    sources = cycle([None, "b", "B", "", "🙂", "\uff5e"])
    rows = [
        (*row, next(sources))
        for row in [*EDGE_CASE_TEXTS, *((n, generate_text(n, n)) for n in range(60))]
    ]
    rows += [(1, None, "blank"), *[(2, "the same row", "b")] * 40]
    check_report(mix_report(plan_standard_mix(table(spark, rows))), rows)


def test_mix_matches_report_and_is_independent_of_partitioning(spark):
    docs = table(
        spark, [(n, generate_text(n, 5 + n % 20), "abcd"[n % 4]) for n in range(400)]
    )
    weights = frame(
        spark, [("a", 3.0), ("b", 1.0), ("b", 0.5), ("c", None), ("e", 9.0)], WEIGHTS
    )
    mix, repartitioned_mix = (
        plan_mix(df, weights, share=0.5, max_repeats=3, shard_words=400, block_words=20)
        for df in (docs, docs.repartition(7))
    )
    report = sorted(mix_report(mix).collect())
    assert report == sorted(mix_report(repartitioned_mix).collect())
    assert {shard for row in report for shard in row.shards} == set(range(8))
    assert [row.target / report[1].target for row in report[:4]] == [3, 1, 0, 0]

    mixed = apply_mix(mix, docs)
    doc_ids = [row.doc_id for row in mixed.collect()]
    assert mixed.columns == docs.columns and doc_ids != sorted(doc_ids)
    assert Counter(doc_ids) == Counter({row.doc_id: len(row.shards) for row in report})


def test_empty_input_produces_empty_report(spark):
    assert mix_report(plan_standard_mix(table(spark, []))).collect() == []
