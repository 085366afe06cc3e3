"""Join skew tests: heavily duplicated rows must not all be joined in a single task."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from meterloom.llm.joins import fetch_rows, join_by_row_key, row_key
from meterloom.llm.mixing import mix_report, apply_mix, plan_mix
from meterloom.llm.suffix_dedup import remove_repeats
from meterloom.llm.url_filter import apply_url_rules
from tests.compare import frame

ROWS, REPEATS = 6000, 5400


@pytest.fixture
def rows(spark, settings):
    """Return a skewed DataFrame in which 90% of rows are identical and have a null ID."""
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 8,
        }
    )
    ids = spark.range(0, ROWS, 1, 8).selectExpr("IF(id % 10 = 0, id, NULL) AS id")
    return ids.selectExpr("id", "nvl(string(id), 'x://a.org/') AS text")


def assert_balanced_and_count(result, column) -> Counter:
    collected = result.select(column, F.spark_partition_id()).collect()
    assert (
        max(Counter(partition_id for _, partition_id in collected).values())
        < 0.6 * REPEATS
    )
    return Counter(value for value, _ in collected)


def test_join_preserves_unmatched_duplicates_without_skew(rows):
    keyed = rows.select(*row_key("id", ["text"]), "id")
    lookup = keyed.filter("id < 100").withColumnRenamed("id", "answer")
    expected = {None: ROWS - 10, **dict.fromkeys(range(0, 100, 10), 1)}
    assert (
        assert_balanced_and_count(join_by_row_key(keyed, lookup), "answer") == expected
    )


def test_url_rules_apply_to_every_duplicate(spark, rows):
    rules = frame(
        spark, [("org", "/", "block")], "host string, path string, verdict string"
    )
    classified = apply_url_rules(rows, rules, "id", "text")
    assert assert_balanced_and_count(classified, "verdict") == {
        "block": REPEATS,
        "allow": ROWS - REPEATS,
    }


def test_remove_repeats_empties_every_duplicate_document(rows):
    cleaned = remove_repeats(rows, window=8, id_col="id")
    assert assert_balanced_and_count(cleaned, F.length("kept") == 0) == {
        True: REPEATS,
        False: ROWS - REPEATS,
    }


def test_fetch_rows_returns_one_row_per_key_occurrence(rows):
    fetched = fetch_rows(rows.select(*row_key("id", rows.columns)), rows, "id")
    assert assert_balanced_and_count(fetched, "row.id") == Counter(
        row.id for row in rows.collect()
    )


def test_mix_samples_and_shuffles_duplicates_independently(spark):
    docs = spark.range(0, ROWS, 1, 8).selectExpr(
        "id % 2 AS doc_id", "'a' AS text", "'s' AS source"
    )
    mix = plan_mix(
        docs, frame(spark, [("s", 1)], "source string, weight int"), share=0.5
    )
    doc_ids = [row.doc_id for row in apply_mix(mix, docs).collect()]
    assert len(doc_ids) == ROWS / 2 and sum(doc_ids) == pytest.approx(ROWS / 4, rel=0.1)
    assert sum(a != b for a, b in pairwise(doc_ids)) == pytest.approx(ROWS / 4, rel=0.1)
    assert dict(mix_report(mix).groupBy("doc_id").sum("taken").collect()) == Counter(
        doc_ids
    )
