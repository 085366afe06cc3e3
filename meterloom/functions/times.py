"""UTC timestamp helpers. Values use ``timestamp_ntz`` to avoid daylight saving shifts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from meterloom.functions.columns import ColumnOrName, as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Date and time, with up to six fractional digits and an optional UTC offset of at most 18 hours.
_ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)


def utc_literal(dt: datetime | None = None) -> Column:
    """Return a UTC timestamp literal, defaulting to now. A naive ``dt`` is treated as UTC."""
    dt = dt or datetime.now(UTC)
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def instant_to_utc(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def parse_time(text: ColumnOrName) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; null if invalid. The offset defaults to UTC."""
    local_ts = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    offset = F.right(text, F.lit(6))
    has_offset = (offset != "+00:00") & F.left(offset, F.lit(1)).isin("+", "-")
    return F.when(
        has_offset, local_ts - offset.try_cast("interval hour to minute")
    ).otherwise(local_ts)


def to_utc(df: DataFrame, column: str) -> DataFrame:
    """Normalize a string, date or timestamp column (naive or timezone-aware) to UTC timestamps."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, StringType):
        return df.withColumn(column, parse_time(column))
    if isinstance(data_type, TimestampType):
        return df.withColumn(column, instant_to_utc(as_column(column)))
    return df.withColumn(column, as_column(column).cast("timestamp_ntz"))


def iso_timestamp(ts: ColumnOrName) -> Column:
    """A UTC time as ``2024-01-22T00:00:00.120000+00:00``, without the fraction if it is zero.

    Such texts sort in time order.
    """
    text = F.replace(as_column(ts).cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
    return F.concat(padded, F.lit("+00:00"))


def _seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (_seconds_between(start, end) * 1_000_000).cast("bigint")


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Convert a UTC timestamp to epoch seconds as an exact decimal."""
    return _seconds_between(F.expr(_EPOCH), ts)


def epoch_ms(ts: ColumnOrName) -> Column:
    """Convert a UTC timestamp to epoch milliseconds, rounding down."""
    return F.floor(epoch_seconds(ts) * 1000).cast("bigint")


def utc_day(ts: ColumnOrName) -> Column:
    return as_column(ts).cast("date")


def floor_to_minutes(ts: ColumnOrName, minutes: int) -> Column:
    """Round ``ts`` down to a multiple of ``minutes`` since midnight."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    offset = F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
    return utc_day(ts).cast("timestamp_ntz") + offset
