"""Arithmetic on ``timestamp_ntz`` values interpreted as UTC, independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from windrow.functions.numbers import floor_div

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def utc_time(timestamp: datetime | str) -> Column:
    """Build a UTC ``timestamp_ntz`` literal from a ``datetime`` or ISO string. Naive values are treated as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Build an interval literal of ``count`` seconds."""
    return F.make_dt_interval(secs=F.lit(count))


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return F.call_function(
        "div", _to_column(timestamp) - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def epoch_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to milliseconds since the epoch, rounded down."""
    return floor_div(epoch_micros(timestamp), 1000)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded down."""
    return floor_div(epoch_micros(end) - epoch_micros(start), 1000)


def period_start(timestamp: Column | str, length_seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``. Spark allows one time window per projection."""
    return F.window(timestamp, f"{length_seconds} seconds")["start"]


def period_number(timestamp: Column | str, length_seconds: int) -> Column:
    """Return the number of complete periods between the epoch and ``timestamp``."""
    return floor_div(epoch_micros(timestamp), length_seconds * 1_000_000)


def from_period_number(number: Column | str, length_seconds: int) -> Column:
    """Return the start timestamp for a period number."""
    return from_epoch_micros(_to_column(number) * (length_seconds * 1_000_000))


def enclosing_periods(
    timestamp: Column | str, lengths_seconds: Sequence[int]
) -> Column:
    """Return an array of the periods containing ``timestamp``, one (``period_seconds``, ``period_start``) struct per length."""
    periods = [
        F.struct(
            F.lit(length).cast("long").alias("period_seconds"),
            from_period_number(period_number(timestamp, length), length).alias(
                "period_start"
            ),
        )
        for length in lengths_seconds
    ]
    return F.array(*periods)


def ntz_to_timestamp(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(timestamp))


def timestamp_to_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(timestamp))


def utc_now() -> Column:
    """Return the UTC start time of the current query or micro-batch."""
    return timestamp_to_ntz(F.current_timestamp())
