"""Schemas for records, messages and input tables, and defaults shared by all jobs."""

from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

WINDOW_SECONDS = 10
BATCH_SECONDS = 5
POOL_SIZE = 100
PROGRESS_STEP = 10_000

PARTITION_KEY = ["topic", "partition_id"]
# Deduplication key: rows with the same position are duplicates of one record.
POSITION_KEY = [*PARTITION_KEY, "msg_offset"]
# Sort order that determines the first record in a window.
ARRIVAL_ORDER = ["arrived_at", *POSITION_KEY]
# Identifies one consumer group on one partition.
READER_KEY = ["group_name", *PARTITION_KEY]
# Join key between a sent message and its record. The numeric column comes first because it sorts fastest.
MESSAGE_ID_KEY = ["message", "topic", "uid"]

RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition_id", LongType()),
        StructField("msg_offset", LongType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("msg_key", BinaryType()),
        StructField("payload", BinaryType()),
    ]
)
RECORD_COLUMNS = RECORD_SCHEMA.fieldNames()

# End offsets are exclusive: each is the offset of the partition's next record.
END_OFFSETS_SCHEMA = "topic string, partition_id long, end_offset long"

MESSAGE_SCHEMA = StructType(
    [StructField("message", LongType()), StructField("uid", StringType())]
)

QUARANTINE_SCHEMA = StructType([*RECORD_SCHEMA, StructField("status", StringType())])

TABLE_SCHEMAS = {
    "topic_records": RECORD_SCHEMA,
    "outbound_messages": "run_id long, topic string, message long, uid string, sent_at timestamp_ntz",
    "producer_plans": "plan_id long, topic string, end_exclusive long, pool_size long, stop_after long",
    "subscriptions": "group_name string, topic string, offset_reset string, subscribed_at timestamp_ntz",
    "offset_commits": (
        "group_name string, topic string, partition_id long, next_offset long, committed_at timestamp_ntz"
    ),
    "fetch_ranges": (
        "fetch_id long, group_name string, topic string, partition_id long, "
        "from_offset long, until_offset long, fetched_at timestamp_ntz"
    ),
    "bench_runs": (
        "bench_id long, started_at timestamp_ntz, machine_class string, threads long, "
        "delay_factor long, backpressure boolean, max_rate long"
    ),
    "console_lines": "bench_id long, line_no long, line_text string",
}
