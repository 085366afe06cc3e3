"""Test each stream against a plain Python reference, restarting after every batch."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterloom.schemas import ENTITY_SCHEMA, PERIOD_START
from meterloom.sinks.change_log import ChangeLog
from meterloom.sources.requests import ListRequest
from meterloom.streaming import alerts, bursts, replies, usage
from meterloom.streaming.runner import read_landed
from tests.awkward import generate_edge_case_facts, ms, write_table
from tests.compare import assert_same_rows, frame

NOON = datetime(2024, 1, 25, 12)
DELIVERED = generate_edge_case_facts(Random(8), 600)
FACTS = sorted(set(DELIVERED), key=lambda fact: (fact[6], fact[0]))
SHUFFLED_BATCHES = [DELIVERED[:350], DELIVERED[350:]]


def period_start_ms(ts: datetime) -> int:
    return ms(datetime(*(ts - timedelta(days=21)).timetuple()[:2], 22))


def total(amounts):
    non_null = [amount for amount in amounts if amount is not None]
    return sum(non_null) if non_null else None


class LandingZone:
    def __init__(self, spark, folder, table):
        self.folder, self.table = folder / table, table
        self.folder.mkdir()
        self.stream = read_landed(spark, str(self.folder), table)

    def land(self, rows):
        file_index = len(list(self.folder.iterdir()))
        write_table(self.folder / f"{file_index}.parquet", self.table, rows)

    def feed(self, batches, *query_starters):
        for rows in batches:
            self.land(rows)
            for query in [start_query(self.stream) for start_query in query_starters]:
                query.awaitTermination()


class FailsAfterItsFirstWrite(ChangeLog):
    def upsert(self, *args):
        super().upsert(*args)
        raise OSError("made-up failure")


def test_ingest_appends_responses_once_and_quarantines_invalid_json(spark, folder):
    valid, empty, malformed = (
        (1, NOON, "s", 1, 2, body) for body in ('[{"id":5},{"id":6}]', "[]", "{bad")
    )
    LandingZone(spark, folder, "responses").feed(
        [[valid], [], [empty, malformed]],
        lambda df: replies.ingest_stream(
            df, ENTITY_SCHEMA, f"{folder}/rows", f"{folder}/a"
        ),
        lambda df: replies.quarantine_stream(df, f"{folder}/invalid", f"{folder}/b"),
    )
    ingested_df = spark.read.parquet(f"{folder}/rows").select("entity_index", "id")
    assert_same_rows(ingested_df, [(0, 5), (1, 6), (-1, None)])
    assert_same_rows(
        spark.read.parquet(f"{folder}/invalid"), [(*malformed, "invalid_json")]
    )


def test_reply_routing_drops_arbitrarily_late_duplicates(spark, folder):
    accepted = (1, "s", NOON, 200, "[7]", None)
    denied = (2, "s", datetime(2030, 1, 1), 401, "no", None)
    LandingZone(spark, folder, "api_replies").feed(
        [[accepted, accepted, denied], [accepted]],
        lambda df: replies.route_replies(df, f"{folder}/routed", f"{folder}/progress"),
    )
    assert_same_rows(
        replies.read_routed_replies(spark, f"{folder}/routed"),
        [
            (*accepted, 1, "accepted", "landing"),
            (*denied, None, "http_error", "quarantine"),
        ],
    )


def test_runs_match_replies_regardless_of_arrival_order(spark, folder):
    runs = LandingZone(spark, folder, "scheduled_runs")
    api_replies = LandingZone(spark, folder, "api_replies")
    table = ChangeLog(spark, f"{folder}/matches")
    delays = {1: 60, 2: 0, 3: 61, 9: 1}
    finished_at = {
        run_id: NOON + timedelta(seconds=delay) for run_id, delay in delays.items()
    }
    for started_ids, answered_ids in (([1, 3], [2, 9]), ([2, 4], [1, 2, 3])):
        runs.land([(run_id, "s", NOON, None) for run_id in started_ids])
        api_replies.feed(
            [
                [
                    (run_id, "other", finished_at[run_id], 500, "", None)
                    for run_id in answered_ids
                ]
            ],
            lambda df: replies.match_runs_with_replies(
                runs.stream, df, table, f"{folder}/p"
            ),
        )
    assert_same_rows(
        table.read().select("run_id", "space_id", "answered", "latency_us"),
        [
            (1, "s", True, 60_000_000),
            (2, "s", True, 0),
            (3, "s", False, None),
            (4, "s", False, None),
        ],
    )
    assert count_stored_rows(folder) == 2 + 4


def test_only_newer_non_empty_snapshot_replaces_served_snapshot(spark, folder):
    def make_response(response_id, space_id, hour, body):
        return response_id, NOON.replace(hour=hour), space_id, 1, 2, body

    table = ChangeLog(spark, f"{folder}/latest")
    retained = make_response(2, "b", 5, '[{"id":3}]')
    LandingZone(spark, folder, "responses").feed(
        [
            [
                make_response(1, "a", 5, '[{"id":1},{"id":2}]'),
                retained,
                make_response(3, "c", 5, '[{"id":4}]'),
            ],
            [
                make_response(4, "a", 6, '[{"id":9}]'),
                make_response(5, "a", 7, "[]"),
                retained,
            ],
            [
                make_response(6, "c", 4, '[{"id":0},{"id":0}]'),
                make_response(7, "b", 9, "{bad"),
            ],
        ],
        lambda df: replies.serve_latest_snapshots(df, table, f"{folder}/progress"),
    )
    assert_same_rows(
        table.read().select("space_id", "id"), [("a", 9), ("b", 3), ("c", 4)]
    )


def test_top_entities_recover_from_failure_between_writes(spark, folder):
    landing = LandingZone(spark, folder, "usage_facts")
    top_lists = ChangeLog(spark, f"{folder}/lists")

    def make_query_starter(table_cls):
        totals = table_cls(spark, f"{folder}/totals")
        request = ListRequest(limit=2)
        return lambda df: usage.maintain_top_entities(
            df, totals, top_lists, f"{folder}/p", request
        )

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        landing.feed(SHUFFLED_BATCHES[:1], make_query_starter(FailsAfterItsFirstWrite))
    landing.feed(SHUFFLED_BATCHES[1:], make_query_starter(ChangeLog))

    amounts = defaultdict(lambda: defaultdict(list))
    for _, space_id, table, entity_id, _, ts, _, amount in FACTS:
        if table == "workflow" and entity_id is not None:
            amounts[space_id, period_start_ms(ts)][entity_id].append(amount)
    expected = []
    for key, amounts_by_entity in amounts.items():
        totals = {
            entity_id: total(values) for entity_id, values in amounts_by_entity.items()
        }
        ranked_ids = sorted(
            totals, key=lambda e: (totals[e] is None, -(totals[e] or 0), e)
        )
        for index, entity_id in enumerate(ranked_ids[:2]):
            usage_amount = (
                None if totals[entity_id] is None else float(totals[entity_id])
            )
            expected.append(
                (
                    *key,
                    index,
                    entity_id,
                    usage_amount,
                    len(amounts_by_entity[entity_id]),
                )
            )
    assert_same_rows(top_lists.read(), expected)


def test_on_time_facts_are_aggregated_hourly_and_late_facts_quarantined(spark, folder):
    table = ChangeLog(spark, f"{folder}/hourly")
    LandingZone(spark, folder, "usage_facts").feed(
        SHUFFLED_BATCHES,
        lambda df: usage.publish_hourly_usage(df, table, f"{folder}/a"),
        lambda df: usage.quarantine_late_facts(df, f"{folder}/late", f"{folder}/b"),
    )
    hourly_amounts, late_facts = defaultdict(list), []
    for fact in FACTS:
        _, space_id, _, _, _, ts, received_at, amount = fact
        if received_at - ts > timedelta(hours=24):
            late_facts.append(fact)
        else:
            hourly_amounts[space_id, datetime(*ts.timetuple()[:4])].append(amount)
    expected = [
        (
            *key,
            len(values),
            total(values),
            max((a for a in values if a is not None), default=None),
        )
        for key, values in hourly_amounts.items()
    ]
    assert_same_rows(table.read().drop(PERIOD_START), expected)
    assert_same_rows(spark.read.parquet(f"{folder}/late"), late_facts)


def test_each_alert_is_raised_once_even_after_a_failure(spark, folder):
    limits = {
        "busy": Decimal(60),
        "Busy": Decimal("0.10"),
        "quiet": Decimal(5),
        "é": Decimal(0),
    }
    spaces_df = frame(
        spark, limits.items(), "space_id string, credit_limit decimal(18,2)"
    )
    landing = LandingZone(spark, folder, "usage_facts")

    def make_query_starter(table_cls):
        sink_args = (
            table_cls(spark, f"{folder}/balances"),
            f"{folder}/alerts",
            f"{folder}/progress",
        )
        return lambda _: alerts.raise_credit_alerts(
            str(landing.folder), spaces_df, *sink_args
        )

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        landing.feed([FACTS[:300]], make_query_starter(FailsAfterItsFirstWrite))
    landing.feed([FACTS[200:]], make_query_starter(ChangeLog))

    running_totals = defaultdict(Decimal)
    expected = {}
    for fact_id, space_id, _, _, _, ts, received_at, amount in FACTS:
        key = (space_id, period_start_ms(ts))
        running_totals[key] += amount or 0
        for percent in (80, 100):
            if (
                limits.get(space_id)
                and running_totals[key] * 100 >= limits[space_id] * percent
            ):
                expected.setdefault(
                    (*key, percent), (fact_id, received_at, float(running_totals[key]))
                )
    alerts_df = alerts.read_credit_alerts(spark, f"{folder}/alerts")
    assert_same_rows(alerts_df, [key + alert for key, alert in expected.items()])


def test_alerts_process_pending_files_together_regardless_of_batch_size(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(read_landed, "__defaults__", (1,))
    landing = LandingZone(spark, folder, "usage_facts")
    for fact_id in (2, 1):
        landing.land([(fact_id, "s", "workflow", 1, None, NOON, NOON, Decimal(10))])
    spaces_df = frame(
        spark, [("s", Decimal(10))], "space_id string, credit_limit decimal(18,2)"
    )
    sink_args = (
        ChangeLog(spark, f"{folder}/balances"),
        f"{folder}/alerts",
        f"{folder}/progress",
    )
    alerts.raise_credit_alerts(
        str(landing.folder), spaces_df, *sink_args
    ).awaitTermination()
    alerts_df = alerts.read_credit_alerts(spark, f"{folder}/alerts")
    assert_same_rows(alerts_df.select("threshold_pct", "fact_id"), [(80, 1), (100, 1)])


def count_stored_rows(folder) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in folder.glob("*/data/**/*.parquet")
    )


@pytest.mark.parametrize("stream", ["top", "hours", "alerts", "bursts"])
def test_late_fact_writes_only_changed_rows(spark, folder, stream):
    def make_fact(fact_id):
        return (
            fact_id,
            f"s{fact_id % 50}",
            "workflow",
            fact_id % 1000,
            None,
            NOON,
            NOON,
            Decimal(1),
        )

    landing = LandingZone(spark, folder, "usage_facts")
    checkpoint = f"{folder}/progress"
    first_table, second_table = (
        ChangeLog(spark, f"{folder}/{name}") for name in ("first", "second")
    )
    spaces_df = frame(
        spark, [("s0", Decimal(9))], "space_id string, credit_limit decimal(18,2)"
    )
    alert_args = (
        str(landing.folder),
        spaces_df,
        first_table,
        f"{folder}/alerts",
        checkpoint,
    )
    start_query = {
        "top": lambda df: usage.maintain_top_entities(
            df, first_table, second_table, checkpoint
        ),
        "hours": lambda df: usage.publish_hourly_usage(df, first_table, checkpoint),
        "alerts": lambda _: alerts.raise_credit_alerts(*alert_args),
        "bursts": lambda df: bursts.detect_bursts(
            df, first_table, second_table, checkpoint
        ),
    }[stream]
    landing.feed([list(map(make_fact, range(5000)))], start_query)
    initial_count = count_stored_rows(folder)
    landing.feed([[make_fact(5000)]], start_query)
    assert initial_count >= 50 and 1 <= count_stored_rows(folder) - initial_count <= 4


def test_new_response_writes_only_affected_snapshot(spark, folder):
    def make_response(response_id):
        return response_id, NOON, f"s{response_id % 100}", 1, 2, '[{"id":1},{"id":2}]'

    table = ChangeLog(spark, f"{folder}/latest")
    LandingZone(spark, folder, "responses").feed(
        [list(map(make_response, range(100))), [make_response(100)]],
        lambda df: replies.serve_latest_snapshots(df, table, f"{folder}/progress"),
    )
    assert (table.read().count(), count_stored_rows(folder)) == (200, 204)


def find_bursts(spark, folder, batches):
    sessions_table, bursts_table = (
        ChangeLog(spark, f"{folder}/{name}") for name in ("stretches", "bursts")
    )
    LandingZone(spark, folder, "usage_facts").feed(
        batches,
        lambda df: bursts.detect_bursts(
            df, sessions_table, bursts_table, f"{folder}/progress"
        ),
    )
    return bursts_table.read().drop(PERIOD_START)


def test_bursts_are_independent_of_arrival_order(spark, folder):
    sessions_by_entity = defaultdict(list)
    for _, space_id, _, entity_id, _, ts, _, amount in sorted(
        FACTS, key=lambda fact: fact[5]
    ):
        sessions = sessions_by_entity[space_id, entity_id]
        if not sessions or ts - sessions[-1][-1][0] > timedelta(minutes=10):
            sessions.append([])
        sessions[-1].append((ts, amount or 0))
    expected = [
        (
            space_id,
            entity_id,
            events[0][0],
            events[-1][0],
            len(events),
            float(sum(a for _, a in events)),
        )
        for (space_id, entity_id), sessions in sessions_by_entity.items()
        for events in sessions
        if entity_id is not None and len(events) >= 5
    ]
    assert expected
    assert_same_rows(find_bursts(spark, folder, SHUFFLED_BATCHES), expected)


@pytest.mark.parametrize("late_minute", [-1, 1])
def test_late_fact_merges_sessions_across_period_boundary(spark, folder, late_minute):
    def timestamp_at(minute):
        return datetime(2024, 1, 22) + timedelta(minutes=minute)

    def make_facts(*minutes):
        return [
            (m, "s", "workflow", 1, None, timestamp_at(m), NOON, Decimal(1))
            for m in minutes
        ]

    bursts_df = find_bursts(
        spark, folder, [make_facts(-19, -9, 9, 19, 30), make_facts(late_minute)]
    )
    assert_same_rows(bursts_df, [("s", 1, timestamp_at(-19), timestamp_at(19), 5, 5.0)])
