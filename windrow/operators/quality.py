"""Data quality checks on produced records: invalid payloads, schema drift and sequence errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import period_start
from windrow.functions.wire import byte_count, is_plain_wire
from windrow.operators.decode import (
    JSON_OPTIONS,
    OK,
    STATUSES,
    decode_records,
    get_usable_messages,
)
from windrow.plans.counting import (
    count_set_bits,
    build_bitmap,
    bits_below,
    explode_consecutive_runs,
    word_index,
)
from windrow.plans.joins import join_lookup
from windrow.plans.lineage import checkpoint_rows
from windrow.plans.ordered import max_before, with_running_aggregates
from windrow.schemas import PARTITION_KEY

STEP_KINDS = ("in_order", "repeats", "restarts", "skips", "backwards")

# Matches a double- or single-quoted JSON string, capturing the opening quote and the remainder separately.
_JSON_STRING = r"""(")([^"\\]*+(?:\\.[^"\\]*+)*+")|(')([^'\\]*+(?:\\.[^'\\]*+)*+')"""
# Maps a JSON value's first character to its type, after strings have been prefixed with "s".
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def find_strict_failures(records: DataFrame) -> DataFrame:
    """Find where and why a strict consumer would fail in each partition, and count the records accepted before that."""
    offset = F.col("msg_offset")
    stop_offset = F.col("stop_offset")
    error_statuses = [status for status in STATUSES if status != OK]
    first_error_offsets = [
        F.min(F.when(F.col("status") == error_status, offset)).alias(error_status)
        for error_status in error_statuses
    ]
    bitmap = checkpoint_rows(
        build_bitmap(
            decode_records(records, "keep"),
            PARTITION_KEY,
            "msg_offset",
            *first_error_offsets,
        )
    )

    failures = (
        bitmap.unpivot(PARTITION_KEY, error_statuses, "status", "msg_offset")
        .groupBy(*PARTITION_KEY)
        .agg(
            F.min(offset).alias("stop_offset"),
            F.min_by("status", offset).alias("stop_status"),
        )
    )
    accepted_bits = F.when(
        stop_offset.isNull() | (F.col("word") < word_index(stop_offset)), F.col("bits")
    ).when(
        F.col("word") == word_index(stop_offset), bits_below(F.col("bits"), stop_offset)
    )
    return (
        join_lookup(bitmap, failures, PARTITION_KEY)
        .groupBy(
            *PARTITION_KEY,
            stop_offset.isNotNull().alias("failed"),
            "stop_offset",
            "stop_status",
        )
        .agg(count_set_bits(accepted_bits).alias("accepted_records"))
    )


def accepted_records(records: DataFrame, failures: DataFrame) -> DataFrame:
    """Keep records before their partition's ``stop_offset`` from :func:`find_strict_failures`, or all if it is null."""
    joined = join_lookup(
        records, failures.select(*PARTITION_KEY, "stop_offset"), PARTITION_KEY
    )
    return joined.filter(
        F.isnull("stop_offset") | (F.col("msg_offset") < F.col("stop_offset"))
    ).drop("stop_offset")


def summarize_payload_quality(records: DataFrame) -> DataFrame:
    """Compute record counts by status, the error rate and the maximum payload size per topic and minute."""
    decoded = decode_records(records, "keep").withColumn(
        "minute_start", period_start("arrived_at", 60)
    )
    max_payload_bytes = F.max(byte_count("payload")).alias("largest")
    status, bits = F.col("status"), F.col("bits")
    return (
        build_bitmap(
            decoded,
            [*PARTITION_KEY, "minute_start", "status"],
            "msg_offset",
            max_payload_bytes,
        )
        .groupBy("topic", "minute_start")
        .agg(
            *[
                count_set_bits(F.when(status == name, bits)).alias(f"{name}_records")
                for name in STATUSES
            ],
            (count_set_bits(F.when(status != OK, bits)) / count_set_bits()).alias(
                "bad_share"
            ),
            F.max("largest").alias("max_payload_bytes"),
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count usable payloads per topic, top-level field and JSON type, with first- and last-seen times."""
    wire_fields = F.array(
        _field_struct(F.lit("message"), F.lit("number")),
        _field_struct(F.lit("uid"), F.lit("string")),
    )
    # Payloads are counted by schema. Wire-format payloads have a known schema and need no parsing.
    fields = F.when(is_plain_wire(F.col("payload")), None).otherwise(
        _extract_top_level_fields(F.col("raw"))
    )
    messages_with_fields = get_usable_messages(records).withColumn("fields", fields)
    arrival_bounds = F.min("arrived_at").alias("first_seen"), F.max("arrived_at").alias(
        "last_seen"
    )
    return (
        build_bitmap(
            messages_with_fields,
            [*PARTITION_KEY, "fields"],
            "msg_offset",
            *arrival_bounds,
        )
        .select("*", F.inline(F.coalesce("fields", wire_fields)))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            count_set_bits().alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def classify_sequence_steps(records: DataFrame) -> DataFrame:
    """Classify and count the transitions between successive message sequence numbers in each partition.

    While sequence numbers increment with the offsets, their difference is constant. These ranges are
    run-length encoded before the shuffle, so only the transitions between runs require sorting.
    """
    offset = F.col("msg_offset")
    run_length = F.col("length")
    offset_delta = F.try_subtract("message", offset)
    # A record whose delta overflows 64 bits forms a single-record run.
    numbered_messages = get_usable_messages(records).dropna(subset="message")
    keyed_messages = numbered_messages.withColumns(
        {
            "lead": offset_delta,
            "alone": F.when(offset_delta.isNull(), F.struct(offset, "message")),
        }
    )
    runs = explode_consecutive_runs(
        build_bitmap(keyed_messages, [*PARTITION_KEY, "lead", "alone"], "msg_offset"),
        "msg_offset",
        "length",
    )

    first_seq = F.coalesce(offset + F.col("lead"), F.col("alone.message"))
    previous_seq = F.col("previous.last")
    previous_run = max_before(
        F.struct(offset, (first_seq + (run_length - 1)).alias("last"))
    )
    step_kind = (
        F.when(previous_seq.isNull(), None)
        .when(first_seq == previous_seq, "repeats")
        .when(F.try_subtract(first_seq, F.lit(1)) == previous_seq, "in_order")
        .when(first_seq == 1, "restarts")
        .when(first_seq > previous_seq, "skips")
        .otherwise("backwards")
    )
    step_counts = {name: F.count_if(step_kind == name) for name in STEP_KINDS}
    step_counts["in_order"] += F.sum(run_length - 1)
    return (
        with_running_aggregates(runs, PARTITION_KEY, offset, {"previous": previous_run})
        .groupBy(*PARTITION_KEY)
        .agg(
            F.sum(run_length).alias("numbered_records"),
            *[count.alias(name) for name, count in step_counts.items()],
        )
    )


def _field_struct(name: Column, json_type: Column) -> Column:
    return F.struct(name.alias("field_name"), json_type.alias("json_type"))


def _extract_top_level_fields(json_text: Column) -> Column:
    """Extract the name and type of each top-level JSON field, keeping the last occurrence of duplicate keys.

    Parsing as a string map makes "7" and 7 indistinguishable, so every string, including keys, is first
    prefixed with "s" inside its quotes.
    """
    prefixed_json = F.regexp_replace(json_text, _JSON_STRING, "$1$3s$2$4")
    entries = F.map_entries(
        F.from_json(prefixed_json, "map<string, string>", JSON_OPTIONS)
    )
    type_by_prefix = F.create_map(
        *[F.lit(part) for pair in _JSON_TYPES.items() for part in pair]
    )

    def parse_entry(entry: Column, index: Column) -> Column:
        matched_type = F.try_element_at(
            type_by_prefix, F.left(entry["value"], F.lit(1))
        )
        json_type = F.when(entry["value"].isNull(), "null").otherwise(
            F.coalesce(matched_type, F.lit("number"))
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("name"),
            index.alias("index"),
            json_type.alias("type"),
        )

    def deduplicate_fields(fields: Column) -> Column:
        last_occurrences = F.filter(
            fields,
            lambda field, index: ~field["name"].eqNullSafe(
                F.get(fields, index + 1)["name"]
            ),
        )
        return F.transform(
            last_occurrences, lambda field: _field_struct(field["name"], field["type"])
        )

    return F.transform(
        F.array(F.sort_array(F.transform(entries, parse_entry))), deduplicate_fields
    )[0]
