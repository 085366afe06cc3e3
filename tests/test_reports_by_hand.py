"""Test each report on small edge-case inputs against manually calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from meterloom.reports import audits, billing, changes, entities, fetching, reported
from meterloom.schemas import PERIOD_END, PERIOD_START, TABLE_SCHEMAS
from tests.awkward import PERIOD_BOUNDARIES, NAN, ms
from tests.compare import assert_same_rows, frame

DEC, JAN, FEB, MAR, _ = map(ms, PERIOD_BOUNDARIES)
DAY_MS = 86_400_000
TICK = timedelta(microseconds=1)


def day(day_of_year: int) -> datetime:
    """Return midnight on the given day of 2024, where day 1 is January 1."""
    return datetime(2024, 1, 1) + timedelta(days=day_of_year - 1)


def at(day_of_year: int) -> str:
    return f"{day(day_of_year).isoformat()}+00:00"


def snapshot(run, *entries, space="s", start=JAN, title=None, teams=()):
    """Build one run's rows from ``(id, amount)`` pairs, or a fallback row if there are none."""
    run = (at(run), space, start, start + 31 * DAY_MS)
    get_team = dict(enumerate(teams)).get
    rows = [
        (
            *run,
            index,
            entity_id,
            title,
            None,
            amount,
            None,
            get_team(index),
            None,
            None,
            None,
        )
        for index, (entity_id, amount) in enumerate(entries)
    ]
    return rows or [(*run, -1, *[None] * 8, "{}")]


def make_fact(
    fact_id, entity_id, ts, amount, space="s", table="workflow", received=None
):
    amount = None if amount is None else Decimal(amount)
    return fact_id, space, table, entity_id, None, ts, received or ts, amount


@pytest.fixture
def history(spark):
    return lambda *runs: frame(spark, sum(runs, []), TABLE_SCHEMAS["snapshot_history"])


@pytest.fixture
def facts(spark):
    return lambda *rows: frame(spark, [*rows, rows[0]], TABLE_SCHEMAS["usage_facts"])


@pytest.fixture
def spaces(spark):
    rows = [
        ("s", "Ours", 5, Decimal(10), 3),
        ("bad", None, 29, None, 0),
        ("zero", "", 0, None, 1),
    ]
    return frame(
        spark, [*rows, ("usual", None, None, None, None)], TABLE_SCHEMAS["workspaces"]
    )


def assert_report_rows(report_df, expected):
    assert_same_rows(report_df.drop("space_id", PERIOD_START), expected)


def test_snapshot_audit_counts_violations_and_allows_ties_and_fallbacks(history):
    invalid = snapshot(23, (1, 5.0), (9, 9.0), (1, NAN), (None, 6.0))
    valid = snapshot(24, (1, 2.0), (2, 2.0)), snapshot(25)
    audit_df = audits.snapshot_audit(
        history([invalid[0], invalid[0], *invalid[2:]], *valid)
    )
    assert_report_rows(audit_df, [(at(23), 1, 1, 1, 1, 1, 1)])


def test_collection_gaps_exceed_scheduled_interval_and_include_trailing_gap(
    history, spaces
):
    runs = [
        *map(snapshot, (1, 4, 8)),
        snapshot(1, space="bad"),
        snapshot(12, space="x"),
    ]
    expected = [
        (date(2024, 1, 4), date(2024, 1, 8), 4, 3),
        (date(2024, 1, 8), None, 4, 3),
    ]
    assert_report_rows(audits.collection_gaps(history(*runs), spaces), expected)


def test_stale_fallback_row_does_not_close_period(history):
    history_df = history(
        snapshot(20, (1, 1.0), start=DEC),
        snapshot(22, start=DEC),
        snapshot(22, space="only stale", start=DEC),
        snapshot(22, (1, 1.0), space="closed", start=DEC),
        snapshot(23, (1, 1.0), space="still running"),
    )
    requests_df = audits.closing_requests(history_df, day(25))
    assert_same_rows(
        requests_df.select("space_id", PERIOD_END, "last_collected_at", "unseen_ms"),
        [("s", JAN, day(20), 2 * DAY_MS), ("only stale", JAN, None, 31 * DAY_MS)],
    )


def test_metered_window_includes_period_start_and_excludes_report_time(history, facts):
    history_df = history(
        snapshot(23, (1, 99.0)), snapshot(25, (1, 5.0), (2, NAN), (1, 7.0))
    )
    facts_df = facts(
        make_fact(1, 1, day(22), 3),
        make_fact(2, 1, day(22) - TICK, 50),
        make_fact(3, 1, day(25), 50),
        make_fact(4, 3, day(23), None),
        make_fact(5, 2, day(23), 50, table="Workflow"),
    )
    assert_report_rows(
        audits.reported_vs_metered(history_df, facts_df).drop("ingested_at"),
        [
            (1, "both", 5.0, 3.0, 2.0),
            (2, "reported_only", None, None, 0.0),
            (3, "metered_only", None, None, 0.0),
        ],
    )


def test_workspace_anchor_days_apply_and_invalid_ones_are_reported(facts, spaces):
    facts_df = facts(
        make_fact(1, 1, day(5), 2),
        make_fact(2, 1, day(5) - TICK, None),
        make_fact(3, 1, day(22), 3, space="unknown"),
        make_fact(4, 1, day(21), 4, space="usual"),
        make_fact(5, 1, day(22), 5, space="bad"),
    )
    assert_same_rows(
        billing.usage_by_own_anchor_day(facts_df, spaces),
        [
            ("s", 5, ms(day(5)), ms(day(36)), 1, 2.0),
            ("s", 5, ms(datetime(2023, 12, 5)), ms(day(5)), 1, None),
            ("unknown", 22, JAN, FEB, 1, 3.0),
            ("usual", 22, DEC, JAN, 1, 4.0),
        ],
    )
    assert_same_rows(billing.invalid_anchor_days(spaces), [("bad", 29), ("zero", 0)])


def test_rollup_distinguishes_null_entity_table_from_subtotal(facts):
    facts_df = facts(
        make_fact(1, 7, day(22), 2, table=None), make_fact(2, 7, day(23), None)
    )
    assert_same_rows(
        billing.usage_rollup(facts_df),
        [
            ("period_space_table", JAN, "s", None, 1, 2.0, 1),
            ("period_space_table", JAN, "s", "workflow", 1, None, 1),
            ("period_space", JAN, "s", None, 2, 2.0, 1),
            ("period_table", JAN, None, None, 1, 2.0, 1),
            ("period_table", JAN, None, "workflow", 1, None, 1),
            ("period", JAN, None, None, 2, 2.0, 1),
            ("all", None, None, None, 2, 2.0, 1),
        ],
    )


def test_burn_down_applies_refunds_and_resets_each_period(facts, spaces):
    facts_df = facts(
        make_fact(1, 1, day(22), 12),
        make_fact(2, None, day(25), -4),
        make_fact(3, 1, day(53), 1),
    )
    assert_report_rows(
        billing.credit_burn_down(facts_df, spaces),
        [
            (date(2024, 1, 22), 12.0, 12.0, -2.0, 372.0),
            (date(2024, 1, 25), -4.0, 8.0, 2.0, 62.0),
            (date(2024, 2, 22), 1.0, 1.0, 9.0, 29.0),
        ],
    )


def test_fact_received_at_or_after_period_end_is_late(facts):
    facts_df = facts(
        make_fact(1, 1, day(21), 2, received=day(22)),
        make_fact(2, 1, day(21), 5, received=day(22) - TICK),
        make_fact(3, 1, day(20), -2, received=day(30)),
        make_fact(4, 2, day(21), 9),
        make_fact(5, None, day(21), 9, received=day(30)),
    )
    assert_report_rows(
        billing.late_usage_restatement(facts_df), [(1, 5.0, 0.0, 5.0, 2, day(30))]
    )


def test_increments_skip_missing_amounts_and_reset_each_period(history):
    runs = [snapshot(20, (1, -9.0), start=DEC), snapshot(23, (1, 5.0), (1, 8.0))]
    runs += [snapshot(24, (1, NAN)), snapshot(25, (1, 3.0))]
    assert_report_rows(
        changes.usage_increments(history(*runs)),
        [
            (1, at(20), -9.0, None, -9.0, False),
            (1, at(23), 5.0, None, 5.0, False),
            (1, at(25), 3.0, at(23), -2.0, True),
        ],
    )


def test_top_list_changes_skip_fallbacks_and_preserve_stored_ranks(history):
    previous = snapshot(23, (1, 1.0), (2, 1.0), (3, 1.0))
    current = snapshot(25, (1, 1.0), (3, 1.0), (None, 1.0), (4, 1.0))
    assert_report_rows(
        changes.top_list_changes(history(previous, snapshot(24), current)),
        [
            (at(25), 2, at(23), "left", 1, None, None),
            (at(25), 3, at(23), "moved", 2, 1, 1),
            (at(25), 4, at(23), "entered", None, 3, None),
        ],
    )


def test_reverting_attributes_creates_new_entity_version(history):
    titles = {23: None, 25: None, 26: "", 27: None}
    runs = [snapshot(run, (1, 1.0), title=title) for run, title in titles.items()]
    assert_report_rows(
        changes.entity_versions(history(*runs, snapshot(24))).drop(
            "id", "kind", "author_team"
        ),
        [
            (1, None, at(23), at(26), 2),
            (2, "", at(26), at(27), 1),
            (3, None, at(27), None, 1),
        ],
    )


def test_period_over_period_compares_only_consecutive_months(history):
    history_df = history(
        snapshot(10, (1, 99.0), start=DEC),
        snapshot(20, (1, 4.0), (2, -1.0), start=DEC),
        snapshot(23, (1, 5.0), (3, 2.0)),
        snapshot(90, (1, 7.0), start=MAR),
    )
    assert_report_rows(
        changes.period_over_period(history_df),
        [
            (1, "both", 5.0, 4.0, 1.0, 0.25),
            (2, "dropped", None, -1.0, 1.0, None),
            (3, "new", 2.0, None, 2.0, None),
        ],
    )


def test_reported_usage_is_forward_filled_to_period_end(history):
    runs = (
        snapshot(50, (1, 2.0), (2, NAN)),
        snapshot(52, (1, 3.0)),
        snapshot(53, (1, 9.0)),
    )
    assert_report_rows(
        reported.daily_reported_usage(history(*runs, snapshot(51))),
        [
            (date(2024, 2, 19), at(50), 2, 2.0, 0),
            (date(2024, 2, 20), at(50), 2, 2.0, 1),
            (date(2024, 2, 21), at(52), 1, 3.0, 0),
        ],
    )


def test_chargeback_normalizes_team_names_and_returns_null_share_for_zero_total(
    history, spaces
):
    teams = (" Ops ", "ops", " ")
    history_df = history(
        snapshot(23, (1, 99.0)),
        snapshot(24, (1, 2.0), (2, 1.0), (3, 1.0), teams=teams),
        snapshot(24, (1, NAN), space="closed"),
    )
    assert_report_rows(
        reported.team_chargeback(history_df, spaces),
        [
            ("Ours", "ops", 2, 3.0, 0.75),
            ("Ours", "unassigned", 1, 1.0, 0.25),
            (None, "unassigned", 1, 0.0, None),
        ],
    )


def test_global_top_entities_reranks_entries_and_ignores_misaligned_periods(
    history, spaces
):
    history_df = history(
        snapshot(23, (3, NAN), (2, 1.0), (1, 5.0)),
        snapshot(23, (9, 5.0), space="a"),
        snapshot(23, (8, 99.0), start=JAN + 3_600_000),
    )
    assert_report_rows(
        reported.global_top_entities(history_df, spaces, limit=3).drop("title"),
        [(0, None, 9, 5.0, 0), (1, "Ours", 1, 5.0, 2), (2, "Ours", 2, 1.0, 1)],
    )


def test_coverage_counts_entities_outside_top_list(facts):
    facts_df = facts(
        make_fact(0, 0, day(23), 2004),
        *(make_fact(n, n, day(23), 1) for n in range(1, 502)),
    )
    assert_report_rows(
        entities.top_list_coverage(facts_df), [(502, 2505.0, 2013.0, 2503.0, 2.0, 1)]
    )


def test_spike_requires_seven_active_days_and_over_five_times_baseline(facts):
    def make_series(first_id, space, active_days, last_amount):
        baseline = [
            make_fact(first_id + n, 1, day(n), 2, space)
            for n in range(1, active_days + 1)
        ]
        return [*baseline, make_fact(first_id, 4, day(15), last_amount, space)]

    facts_df = facts(
        *make_series(0, "s", 7, "5.01"),
        *make_series(20, "at", 7, 5),
        *make_series(40, "new", 6, 99),
    )
    assert_report_rows(
        entities.usage_spikes(facts_df), [(date(2024, 1, 15), 5.01, 1.0, 4, 5.01)]
    )


def test_idle_workflows_must_be_enabled_and_predate_period(spark, facts):
    def make_workflow(entity_id, created_at=None, enabled=True):
        return entity_id, "s", "workflow", None, created_at, {"enabled": enabled}

    workflows = [
        *map(make_workflow, (1, 2, 5)),
        make_workflow(3, day(22)),
        make_workflow(4, enabled=None),
    ]
    records_df = frame(spark, workflows, TABLE_SCHEMAS["entity_records"])
    facts_df = facts(
        make_fact(1, 1, day(21), 2),
        make_fact(2, 1, day(53), 9),
        make_fact(3, 2, day(22), 0, "x", None),
    )
    idle_df = entities.idle_entities(records_df, facts_df, day(22))
    assert_report_rows(idle_df, [(1, None, day(21), 2.0), (5, None, None, 0.0)])


def test_fetch_reports_are_consistent_for_one_day_of_runs(spark):
    def offset_ts(seconds):
        return day(23) + timedelta(seconds=seconds)

    responses = [(401, ""), (200, "{bad"), (200, "[]"), (500, "[]")]
    reply_rows = [
        (run_id, "s", offset_ts(run_id), *response, None)
        for run_id, response in enumerate(responses, 1)
    ]
    replies_df = frame(
        spark, [*reply_rows, reply_rows[-1]], TABLE_SCHEMAS["api_replies"]
    )
    run_rows = [
        (run_id, "s", day(23), "?" if run_id == 6 else None) for run_id in range(1, 7)
    ]
    runs_df = frame(spark, run_rows, TABLE_SCHEMAS["scheduled_runs"])

    assert_report_rows(
        fetching.refetch_plan(runs_df, replies_df),
        [(FEB, 5, "transport_error", 2, day(23))],
    )
    expected_health = (date(2024, 1, 23), 6, 2, 0, 2, 1, 1, 2_000_000, 4_000_000)
    assert_report_rows(
        fetching.fetch_health_daily(runs_df, replies_df), [expected_health]
    )
    assert_report_rows(
        fetching.fetch_outages(replies_df),
        [(1, offset_ts(1), offset_ts(2), 2, 1, offset_ts(3))],
    )
