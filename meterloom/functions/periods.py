"""Billing periods, which run from 00:00 UTC on the anchor day to the same day of the next month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions.columns import ColumnOrName, as_column
from meterloom.functions.times import utc_day
from meterloom.schemas import PERIOD_END, PERIOD_START

# The day of the month on which the service starts a billing period.
ANCHOR_DAY = 22
# Later days do not exist in every month, so they cannot anchor a monthly period.
LAST_ANCHOR_DAY = 28

DAY_MS = 86_400_000
_LAST_DAY_OF_9999_MS = 253_402_214_400_000


def period_start_date(
    ts: ColumnOrName, anchor_day: int | Column = ANCHOR_DAY
) -> Column:
    """Return the start date of the period containing a UTC timestamp or date."""
    if isinstance(anchor_day, int) and not 1 <= anchor_day <= LAST_ANCHOR_DAY:
        raise ValueError(
            f"anchor_day must lie in 1..{LAST_ANCHOR_DAY}, not {anchor_day}."
        )
    offset_days = anchor_day - 1
    return F.date_add(F.trunc(F.date_sub(utc_day(ts), offset_days), "MM"), offset_days)


def to_epoch_ms(day: ColumnOrName) -> Column:
    """Convert a date to epoch milliseconds at 00:00 UTC."""
    return F.unix_date(day).cast("bigint") * DAY_MS


def epoch_ms_to_date(ms: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.floor(as_column(ms) / DAY_MS).try_cast("int"))


def period_start_ms(ts: ColumnOrName, anchor_day: int | Column = ANCHOR_DAY) -> Column:
    return to_epoch_ms(period_start_date(ts, anchor_day))


def shift_months_ms(bound_ms: ColumnOrName, months: int) -> Column:
    """Shift a period boundary by calendar months. A period's start plus one month is its end."""
    return to_epoch_ms(F.add_months(epoch_ms_to_date(bound_ms), months))


def service_period_bounds(
    ts: ColumnOrName, anchor_day: int | Column = ANCHOR_DAY
) -> Column:
    """Return a struct of the inclusive start and exclusive end of the period containing ``ts``."""
    start = period_start_date(ts, anchor_day)
    return F.struct(
        to_epoch_ms(start).alias(PERIOD_START),
        to_epoch_ms(F.add_months(start, 1)).alias(PERIOD_END),
    )


def period_bounds_utc(
    ts: Column, anchor_day: int = ANCHOR_DAY
) -> tuple[Column, Column]:
    """Return the start and end of the period containing ``ts`` as UTC timestamps."""
    start = period_start_date(ts, anchor_day)
    return start.cast("timestamp_ntz"), F.add_months(start, 1).cast("timestamp_ntz")


def is_period_start(ms: ColumnOrName, anchor_day: int = ANCHOR_DAY) -> Column:
    """Check whether a stored boundary is midnight UTC on an anchor day."""
    ms = as_column(ms)
    in_range = ms.between(-_LAST_DAY_OF_9999_MS, _LAST_DAY_OF_9999_MS)
    return (
        in_range
        & (ms % DAY_MS == 0)
        & (F.dayofmonth(epoch_ms_to_date(ms)) == anchor_day)
    )


def period_key(start_ms: ColumnOrName = PERIOD_START) -> Column:
    """Return the period's start month as a ``yyyyMM`` integer, such as 202401.

    Dates are clamped to the years 1970-9999, so key cardinality is bounded even for dirty data.
    """
    day = epoch_ms_to_date(
        F.least(F.greatest(start_ms, F.lit(0)), F.lit(_LAST_DAY_OF_9999_MS))
    )
    return F.year(day) * 100 + F.month(day)


def period_dates(start_ms: ColumnOrName, end_ms: ColumnOrName) -> Column:
    """A struct of ``start_date``, ``end_date`` and a label like ``2024-01-22 → 2024-02-22``."""
    start = epoch_ms_to_date(start_ms)
    end = epoch_ms_to_date(end_ms)
    label = F.concat(start.cast("string"), F.lit(" → "), end.cast("string"))
    return F.struct(
        start.alias("start_date"), end.alias("end_date"), label.alias("period_label")
    )
