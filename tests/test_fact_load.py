"""Test that loading avoids shuffling most facts, regardless of the number of spaces."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterloom.jobs.facts import FactStore
from meterloom.operators import joins
from meterloom.schemas import TABLE_SCHEMAS
from meterloom.storage import materialize
from tests.compare import assert_same_rows, frame

NOON = datetime(2024, 1, 25, 12)
SPACES = [f"s{i}" for i in range(40)]


def make_fact(fact_id, space, entity_id=1):
    return fact_id, space, "workflow", entity_id, 1, NOON, NOON, 1


@pytest.fixture
def load(spark, folder):
    def load_facts(rows):
        facts_df = materialize(
            frame(spark, rows, TABLE_SCHEMAS["usage_facts"]).coalesce(1)
        )
        store = FactStore(spark, str(folder))
        store.load(facts_df, frame(spark, zip(SPACES), "space_id string"))
        return store

    return load_facts


def test_non_duplicate_facts_are_not_shuffled(settings, monkeypatch, load):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rows = [make_fact(fact_id, SPACES[fact_id % 40]) for fact_id in range(1000)]
    loaded_df = load([*rows, *rows[:10], make_fact(-1, "closed")]).table()
    assert loaded_df.count() == 1000
    files_df = loaded_df.filter("fact_id >= 10").select(F.input_file_name())
    assert files_df.distinct().count() == 1


@pytest.mark.parametrize("broadcast_rows", [0, 10, 100])
def test_verdicts_do_not_depend_on_broadcast_threshold(
    spark, monkeypatch, load, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    expected = [
        (1, "s1", 1, "loaded"),
        (1, "s1", None, "no_entity"),
        (None, "s2", 1, "loaded"),
    ]
    expected += [(2, "closed", None, "unknown_space"), (3, None, 1, "unknown_space")]
    stored_df = load(
        [make_fact(*row[:3]) for row in expected + expected[1:3]]
    ).everything()
    assert_same_rows(
        stored_df.select("fact_id", "space_id", "entity_id", "verdict"), expected
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
