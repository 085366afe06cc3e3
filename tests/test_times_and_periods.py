from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterloom.functions.periods import (
    is_period_start,
    period_dates,
    service_period_bounds,
)
from meterloom.functions.times import (
    epoch_ms,
    floor_to_minutes,
    iso_timestamp,
    parse_time,
    to_utc,
    utc_literal,
)
from tests.awkward import ms
from tests.compare import frame

DECEMBER = 1703203200000
JANUARY = 1705881600000
FEBRUARY = 1708560000000
MARCH = 1711065600000


def evaluate(spark, values, value_type, expression):
    df = frame(spark, [(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_period_bounds_for_aware_and_naive_timestamps(spark):
    expected = {
        "2024-01-21T23:59:59.999999Z": (DECEMBER, JANUARY),
        "2024-01-22T00:00:00Z": (JANUARY, FEBRUARY),
        "2024-01-22T00:30:00+01:00": (DECEMBER, JANUARY),
        "2024-01-21T20:00:00-05:00": (JANUARY, FEBRUARY),
        "2024-01-22T00:00:00": (JANUARY, FEBRUARY),
        "2024-02-29T12:00:00Z": (FEBRUARY, MARCH),
        "2023-12-31T23:59:59Z": (DECEMBER, JANUARY),
    }
    bounds = evaluate(
        spark, expected, "string", service_period_bounds(parse_time("value"))
    )
    assert bounds == list(expected.values())


def test_parse_time_returns_null_unless_input_is_strict_iso(spark):
    invalid_values = [
        *(None, "", "now", "2024-01-22", "2024-01-22 00:00:00", "2024-1-22T00:00:00"),
        *("2023-02-29T00:00:00", "2024-01-22T24:00:00", "2024-01-22T23:59:60"),
        *(
            "2024-01-22T00:00:00.",
            "2024-01-22T00:00:00.1234567",
            "2024-01-22T00:00:00z",
        ),
        *(
            "2024-01-22T00:00:00+18:01",
            "2024-01-22T00:00:00+01:60",
            "2024-01-22T00:00:00+0100",
        ),
        *(" 2024-01-22T00:00:00", "2024-01-22T00:00:00\n", "２０２４-01-22T00:00:00"),
    ]
    assert set(evaluate(spark, invalid_values, "string", parse_time("value"))) == {None}


@examples(max_examples=8, deadline=None, database=None)
@given(
    moments=st.lists(
        st.datetimes(datetime(1500, 1, 1), datetime(9000, 1, 1)), min_size=20
    ),
    anchor=st.integers(1, 28),
)
def test_period_is_anchored_month_containing_timestamp(spark, moments, anchor):
    bounds = evaluate(
        spark, moments, "timestamp_ntz", service_period_bounds("value", anchor)
    )
    for ts, actual in zip(moments, bounds):
        month = ts.year * 12 + ts.month - (ts.day < anchor) - 1
        assert actual == tuple(
            ms(datetime(m // 12, m % 12 + 1, anchor)) for m in (month, month + 1)
        )


@examples(max_examples=8, deadline=None, database=None)
@given(moments=st.lists(st.datetimes(), min_size=20))
def test_iso_timestamp_matches_python_isoformat_and_round_trips(spark, moments):
    moments += [datetime(2024, 1, 22), datetime(2024, 3, 10, 2, 30, 0, 120_000)]
    round_trip = F.struct(iso_timestamp("value"), parse_time(iso_timestamp("value")))
    expected = [(ts.replace(tzinfo=UTC).isoformat(), ts) for ts in moments]
    assert evaluate(spark, moments, "timestamp_ntz", round_trip) == expected


@pytest.mark.parametrize("anchor", [0, 29])
def test_anchor_day_must_exist_in_every_month(spark, anchor):
    with pytest.raises(ValueError, match="anchor_day"):
        service_period_bounds("ts", anchor)


def test_to_utc_keeps_timestamps_distinct_during_dst_overlap(spark):
    timestamps = [datetime(2023, 11, 5, hour, 30) for hour in (5, 6)]
    df = frame(spark, [(ts.replace(tzinfo=UTC),) for ts in timestamps], "at timestamp")
    assert [row.at for row in to_utc(df, "at").collect()] == timestamps


def test_utc_literal_converts_aware_datetime_to_utc(spark):
    paris_ts = datetime(2024, 1, 22, 0, 30, tzinfo=timezone(timedelta(hours=1)))
    assert evaluate(spark, [0], "int", utc_literal(paris_ts)) == [
        datetime(2024, 1, 21, 23, 30)
    ]


def test_timestamps_are_floored_in_dst_gap_and_before_epoch(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 39, 59),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    floored = F.struct(floor_to_minutes("value", 10), epoch_ms("value"))
    assert evaluate(spark, timestamps, "timestamp_ntz", floored) == [
        (datetime(2024, 3, 10, 2, 30), ms(timestamps[0])),
        (datetime(1969, 12, 31, 23, 50), -1),
    ]


def test_period_dates_returns_dates_and_label(spark):
    assert evaluate(
        spark, [JANUARY, None], "bigint", period_dates("value", F.lit(FEBRUARY))
    ) == [
        (date(2024, 1, 22), date(2024, 2, 22), "2024-01-22 → 2024-02-22"),
        (None, date(2024, 2, 22), None),
    ]


def test_period_starts_only_at_midnight_on_anchor_day(spark):
    bounds = [JANUARY, JANUARY + 1, JANUARY + 86_400_000, 2**63 - 1, -(2**63)]
    assert (
        evaluate(spark, bounds, "bigint", is_period_start("value"))
        == [True] + [False] * 4
    )
