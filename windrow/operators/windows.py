"""Window reports: the message count and first message of each time window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import (
    enclosing_periods,
    epoch_millis,
    timestamp_to_ntz,
    period_start,
    seconds,
    ntz_to_timestamp,
)
from windrow.functions.wire import byte_count, canonical_json, decode_utf8
from windrow.operators.decode import parsed_message
from windrow.schemas import ARRIVAL_ORDER, WINDOW_SECONDS

# Schema of a window summary, excluding its grouping keys and window bounds.
SUMMARY_FIELDS = (
    "processed_messages long, first_record struct<arrived_at: timestamp_ntz, topic: string, "
    "partition_id: long, msg_offset: long, payload: binary>"
)


def count_windows(
    records: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count rows and payload bytes per topic and window, without decoding payloads."""
    return records.groupBy(
        "topic", period_start("arrived_at", window_seconds).alias("window_start")
    ).agg(
        F.count("*").alias("records"),
        F.sum(byte_count("payload")).alias("payload_bytes"),
    )


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions for the number of decoded records and the first to arrive."""
    first_record = F.min(F.struct(*ARRIVAL_ORDER, "payload"))
    return [
        F.count("*").alias("processed_messages"),
        first_record.alias("first_record"),
    ]


def summary_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge the summaries of disjoint sets of records."""
    return [
        F.sum("processed_messages").alias("processed_messages"),
        F.min("first_record").alias("first_record"),
    ]


def summarize_windows(
    messages: DataFrame,
    keys: Sequence[str] = (),
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
    grace_seconds: int | None = None,
) -> DataFrame:
    """Summarise decoded records, batch or streaming, per key and epoch-aligned window of arrival time.

    Windows overlap if ``slide_seconds`` is less than ``window_seconds``. On a stream, ``grace_seconds`` is
    the watermark delay after which a window closes; without it every window stays open for late data.
    Partial aggregation emits one row per task, window and key, so a hot window or user is not a bottleneck.
    """
    durations = (
        f"{window_seconds} seconds",
        f"{slide_seconds or window_seconds} seconds",
    )
    if grace_seconds is None:
        # The window start is a cheaper sort key than the full window struct.
        windowed = messages.withColumn(
            "window_start", F.window("arrived_at", *durations)["start"]
        )
        summaries = windowed.groupBy("window_start", *keys).agg(*summary_aggregates())
    else:
        summaries = (
            messages.withColumn("event_time", ntz_to_timestamp("arrived_at"))
            .withWatermark("event_time", f"{grace_seconds} seconds")
            .groupBy(F.window("event_time", *durations), *keys)
            .agg(*summary_aggregates())
            .withColumn("window_start", timestamp_to_ntz("window.start"))
        )
    window_end = (F.col("window_start") + seconds(window_seconds)).alias("window_end")
    return summaries.select(
        *keys, "window_start", window_end, "processed_messages", "first_record"
    )


def message_example() -> Column:
    """Return the raw text of a summary's first message."""
    return decode_utf8(F.col("first_record.payload")).alias("message_example")


def first_message() -> Column:
    """Parse a summary's first message. Parsing once per window is cheaper than carrying parsed fields per record."""
    return parsed_message("first_record.payload")[0]


def recovered_json() -> Column:
    """Serialise the parsed fields of a summary's first message as canonical JSON."""
    return canonical_json(first_message()["message"], first_message()["uid"]).alias(
        "recovered_json"
    )


def build_window_reports(summaries: DataFrame) -> DataFrame:
    """Build reports from window summaries.

    ``processing_ms`` is the time from the first message's arrival to the window end, and ``expected_ms``
    is the window duration.
    """
    passthrough_cols = [
        name
        for name in summaries.columns
        if name not in ("processed_messages", "first_record")
    ]
    window_end_ms = epoch_millis("window_end")
    return summaries.select(
        *passthrough_cols,
        (window_end_ms - epoch_millis("first_record.arrived_at")).alias(
            "processing_ms"
        ),
        (window_end_ms - epoch_millis("window_start")).alias("expected_ms"),
        "processed_messages",
        message_example(),
        recovered_json(),
    )


def roll_up(
    summaries: DataFrame, keys: Sequence[str], periods_seconds: Sequence[int]
) -> DataFrame:
    """Roll up window summaries into periods of several lengths, each a multiple of the window duration."""
    return (
        summaries.select(
            "*", F.inline(enclosing_periods("window_start", periods_seconds))
        )
        .groupBy(*keys, "period_seconds", "period_start")
        .agg(
            *summary_merge_aggregates(),
            F.count("*").alias("active_windows"),
            F.max("processed_messages").alias("peak_window_messages"),
        )
    )
