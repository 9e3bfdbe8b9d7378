"""Jobs that encode, decode and validate messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.wire import canonical_json, wire_json
from windrow.operators import quality
from windrow.operators.decode import (
    OK,
    decode_json,
    decode_records,
    decode_text,
    get_unusable_records,
    get_usable_messages,
)
from windrow.operators.offsets import deduplicate_in_log_order
from windrow.schemas import POSITION_KEY
from windrow.sources.dumps import read_dump, write_dump
from windrow.sources.folders import prepare_output_folder
from windrow.sources.tables import as_struct, read_table


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each outbound message in the wire format, escaping special characters in the uid."""
    sends = read_table(spark, data_dir, "outbound_messages").select(
        "run_id", "message", "uid"
    )
    encoded = sends.withColumn(
        "payload_text", wire_json(F.col("message"), F.col("uid"))
    )
    return encoded.withColumn(
        "payload_bytes", F.octet_length("payload_text").cast("long")
    )


def record_text_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's key and payload as text, even if the bytes are not valid UTF-8."""
    decoded = decode_text(read_table(spark, data_dir, "topic_records"))
    return decoded.select(
        *POSITION_KEY, "key_text", "payload_text", "valid_utf8", "payload_bytes"
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the usable records, keeping their raw text, position and arrival time."""
    messages = get_usable_messages(read_table(spark, data_dir, "topic_records"))
    return messages.select(*POSITION_KEY, "arrived_at", "raw", "message", "uid")


def message_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each record's validation status, and write unusable records to a quarantine folder."""
    records = read_table(spark, data_dir, "topic_records")
    get_unusable_records(records).write.parquet(
        f"{prepare_output_folder(spark, 'validate', output)}/quarantine"
    )
    return decode_records(records, "keep").select(*POSITION_KEY, "status")


def message_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and canonical JSON of each usable message."""
    messages = get_usable_messages(read_table(spark, data_dir, "topic_records"))
    return messages.select(
        *POSITION_KEY,
        "raw",
        canonical_json(F.col("message"), F.col("uid")).alias("recovered_json"),
    )


def custom_schema_decode(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    key: str = "event_id",
    column: str = "props",
    schema: str = "k bigint",
    status: str = "status",
) -> DataFrame:
    """Decode a JSON column of any table using a custom schema, with a status for each row."""
    df = read_table(spark, data_dir, table).select(key, F.col(column).alias("_text"))
    return decode_json(df, "_text", as_struct(schema), status).drop("_text")


def topic_dump_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dump the topics as JSON Lines, reload the files, and compute summary statistics per topic."""
    folder = prepare_output_folder(spark, "dump", output)
    write_dump(
        deduplicate_in_log_order(read_table(spark, data_dir, "topic_records")),
        f"{folder}/dump",
    )

    lines = decode_records(read_dump(spark, f"{folder}/dump"), "keep")
    is_usable = F.col("status") == OK
    lines.filter(~is_usable).select("topic", "raw", "status").write.parquet(
        f"{folder}/quarantine"
    )

    message = F.when(is_usable, F.col("message"))
    return lines.groupBy("topic").agg(
        F.count("*").alias("lines"),
        F.count_if(is_usable).alias("usable_lines"),
        F.count_if(~is_usable).alias("rejected_lines"),
        F.count_distinct("uid").alias("distinct_uids"),
        F.min(message).alias("min_message"),
        F.max(message).alias("max_message"),
    )


def payload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unusable payloads per topic and minute to identify when and where a producer sent bad data."""
    return quality.summarize_payload_quality(
        read_table(spark, data_dir, "topic_records")
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types that producers send, including those that decoding ignores."""
    return quality.profile_fields(read_table(spark, data_dir, "topic_records"))
