"""Helpers for building small test tables. All payloads, uids and log lines in the tests are synthetic."""

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from windrow.plans.sizing import TASK_BYTES_SETTING
from windrow.schemas import TABLE_SCHEMAS
from windrow.session import default_settings
from windrow.sources.topics import TopicFolder
from windrow.streaming.base import StreamJob

BASE_TIME = datetime(2025, 6, 1)
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

_SCHEMAS = TABLE_SCHEMAS | {
    "topic_records": (
        "topic string, partition_id long, msg_offset long, arrived_at timestamp_ntz, msg_key binary, payload binary"
    ),
    "events": "event_id long, ts timestamp_ntz, user_id long, props string",
}
_ARROW_TYPES = {
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "long": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after :data:`BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def wire_payload(message: int | str, uid: str = "u") -> bytes:
    return f'{{"message": {message}, "uid":"{uid}"}}'.encode()


def escaped_wire_payload(message: int | None, uid: str) -> bytes:
    return wire_payload(json.dumps(message), json.dumps(uid, ensure_ascii=False)[1:-1])


def make_record(
    offset: int, seconds: float, payload=..., topic: str = "t", partition: int = 0
) -> tuple:
    """Build a ``topic_records`` row. The default payload has message number ``offset + 1``."""
    return (
        topic,
        partition,
        offset,
        time_at(seconds),
        None,
        wire_payload(offset + 1) if payload is ... else payload,
    )


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a flat DDL string or the name of an input table."""
    fields = [field.split() for field in _SCHEMAS.get(schema, schema).split(",")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    table = make_arrow_table(schema, rows)
    return spark.createDataFrame(table, _SCHEMAS.get(schema, schema))


def records(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, "topic_records", rows)


def write_tables(data_dir: Path | str, **tables) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in _SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_with_small_tasks(
    spark: SparkSession, task_bytes: int, job: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Run a job with a per-task byte limit and return its sorted rows and the maximum task count of any stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with default_settings(spark, {TASK_BYTES_SETTING: str(task_bytes)}):
            rows = sorted_rows(job())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return rows, max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def feed(job: StreamJob, *rows: tuple) -> None:
    """Append records to a topic folder next to the job's output, then process all available input."""
    topics = TopicFolder(job.spark, f"{job.folder}/input")
    if rows:
        topics.append(records(job.spark, *rows).coalesce(1))
    job.drain(topics.stream())


def uncommit_last_batch(job: StreamJob) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
