"""Command-line interface for producing, consuming and expiring records, and running streaming or batch jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
import typing
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from windrow import jobs
from windrow.operators.groups import OFFSET_RESETS
from windrow.operators.produce import Topics
from windrow.operators.retention import expire_records
from windrow.schemas import (
    BATCH_SECONDS,
    POOL_SIZE,
    PROGRESS_STEP,
    TABLE_SCHEMAS,
    WINDOW_SECONDS,
)
from windrow.session import get_session
from windrow.sources.folders import prepare_output_folder, read_or_create_text
from windrow.sources.kafka import STARTING_OFFSETS, KafkaTopics
from windrow.sources.tables import read_parquet_or_empty
from windrow.sources.topics import TopicFolder
from windrow.streaming.activity import SessionTracker, UserTable
from windrow.streaming.archive import Archive, Mirror
from windrow.streaming.base import StreamJob
from windrow.streaming.consumer import (
    UNUSABLE_CHOICES,
    ReportConsumer,
    WallClockConsumer,
)
from windrow.streaming.groups import ConsumerGroup
from windrow.streaming.lateness import LateRouter
from windrow.streaming.monitors import BatchMonitor, StallMonitor
from windrow.streaming.producer import PacedProducer
from windrow.streaming.retries import RetryFilter
from windrow.streaming.sinks import print_progress, print_reports
from windrow.streaming.throttle import Throttle

STREAM_JOBS = {
    "mirror": Mirror,
    "archive": Archive,
    "route-late": LateRouter,
    "drop-retries": RetryFilter,
    "users": UserTable,
    "sessions": SessionTracker,
    "stalls": StallMonitor,
    "batches": BatchMonitor,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("windrow").setLevel(logging.INFO)
    spark = get_session()
    # PySpark's SIGINT handler fails during a pending call. The jobs are safe to kill, so exit immediately on Ctrl-C.
    previous_handler = signal.signal(signal.SIGINT, signal.SIG_DFL)
    try:
        args.command(spark, args)
    finally:
        signal.signal(signal.SIGINT, previous_handler)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="windrow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    produce = commands.add_parser(
        "produce", help="publish numbered messages to a topic"
    )
    produce.set_defaults(command=_produce)
    _add_connection_args(produce)
    produce.add_argument("--topic", required=True)
    produce.add_argument(
        "--end", type=int, default=100_000_000, help="the first number that is not sent"
    )
    produce.add_argument(
        "--pool-size",
        type=_positive,
        default=POOL_SIZE,
        help="how many uids to draw from",
    )
    produce.add_argument(
        "--step",
        type=_positive,
        default=PROGRESS_STEP,
        help="messages per batch and progress line",
    )
    produce.add_argument(
        "--rate",
        type=_positive,
        help="messages per second; by default as many as possible",
    )

    consume = commands.add_parser("consume", help="print a report for every window")
    consume.set_defaults(command=_consume)
    _add_subscription_args(consume)
    consume.add_argument(
        "--window", type=_positive, default=WINDOW_SECONDS, metavar="SECONDS"
    )
    consume.add_argument(
        "--slide", type=_positive, metavar="SECONDS", help="let windows overlap"
    )
    consume.add_argument(
        "--grace",
        type=int,
        metavar="SECONDS",
        help="print windows this long after their end",
    )
    consume.add_argument(
        "--by", nargs="+", default=[], choices=["topic", "partition_id", "uid"]
    )
    consume.add_argument("--clock", choices=["arrival", "wall"], default="arrival")
    consume.add_argument("--on-unusable", choices=UNUSABLE_CHOICES, default="fail")
    consume.add_argument(
        "--group", help="commit positions under this name, and resume from its commits"
    )
    consume.add_argument(
        "--offset-reset",
        choices=OFFSET_RESETS,
        help="a group's start; by default as --start says",
    )
    _add_commits_arg(consume)

    expire = commands.add_parser(
        "expire", help="drop old records that no group needs, and merge small files"
    )
    expire.set_defaults(command=_expire)
    expire.add_argument("--topic-folder", required=True)
    expire.add_argument(
        "--before",
        required=True,
        metavar="TIME",
        help="records that arrived earlier are old; UTC",
    )
    _add_commits_arg(expire)

    streams = commands.add_parser(
        "stream", help="keep a streaming job running on the topics"
    )
    stream_jobs = streams.add_subparsers(required=True, metavar="JOB")
    for name, job in STREAM_JOBS.items():
        _add_subscription_args(_add_job_parser(stream_jobs, name, job, _stream))

    run = commands.add_parser("run", help="run a job over a folder of input tables")
    run_jobs = run.add_subparsers(required=True, metavar="JOB")
    for name, job in table_jobs().items():
        job_parser = _add_job_parser(run_jobs, name, job, _run)
        job_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--result",
            help="write the result here as Parquet; else its first rows are shown",
        )
    return parser


def table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of :mod:`windrow.jobs`, keyed by name."""
    module_names = [
        f"{jobs.__name__}.{entry.name}"
        for entry in pkgutil.iter_modules(jobs.__path__)
        if not entry.ispkg
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError("must be NAME=VALUE")
    return name, value


def _add_connection_args(parser: argparse.ArgumentParser) -> None:
    location = parser.add_mutually_exclusive_group(required=True)
    location.add_argument("--topic-folder", help="topics kept as Parquet files")
    location.add_argument("--brokers", help="topics on Kafka, as host:port[,host:port]")
    parser.add_argument(
        "--client",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Kafka client property",
    )


def _add_commits_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--commits",
        help="the table of the groups' commits; by default within the topic folder",
    )


def _add_subscription_args(parser: argparse.ArgumentParser) -> None:
    _add_connection_args(parser)
    parser.add_argument(
        "--topics",
        nargs="+",
        default=[],
        help="by default all topics of a topic folder",
    )
    parser.add_argument("--start", choices=STARTING_OFFSETS, default="earliest")
    parser.add_argument(
        "--every",
        type=_positive,
        metavar="SECONDS",
        help=f"batch cadence; default: {BATCH_SECONDS}",
    )
    parser.add_argument(
        "--max-batch",
        type=_positive,
        help="per batch: records from Kafka, or bytes of files",
    )
    parser.add_argument(
        "--max-rate", type=_positive, help="records per second from each partition"
    )
    parser.add_argument(
        "--output", help="folder for results and checkpoints; give it again to resume"
    )
    parser.add_argument(
        "--drain",
        action="store_true",
        help="stop when all present records are processed",
    )


def _add_job_parser(
    subparsers, name: str, job: Callable, command: Callable
) -> argparse.ArgumentParser:
    """Add a subparser for a job, with a flag for each optional numeric or string parameter."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    option_names = []
    for parameter in inspect.signature(job).parameters.values():
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        if parameter.default is not parameter.empty and arg_type in (int, float, str):
            is_sequence = typing.get_origin(parameter.annotation) is Sequence
            flag = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                flag,
                type=arg_type,
                nargs="+" if is_sequence else None,
                default=parameter.default,
                help="default: %(default)s",
            )
            option_names.append(parameter.name)
    parser.set_defaults(command=command, job=job, job_options=option_names)
    return parser


def _job_options(args: argparse.Namespace) -> dict:
    return {name: getattr(args, name) for name in args.job_options}


def _open_topics(spark: SparkSession, args: argparse.Namespace) -> Topics:
    if args.brokers:
        return KafkaTopics(spark, args.brokers, dict(args.client))
    return TopicFolder(spark, args.topic_folder)


def _commits_path(args: argparse.Namespace) -> str:
    if not (args.commits or args.topic_folder):
        raise SystemExit("--group needs --commits on Kafka")
    return args.commits or f"{args.topic_folder}/offset_commits.parquet"


def _produce(spark: SparkSession, args: argparse.Namespace) -> None:
    plan = spark.createDataFrame(
        [(0, args.topic, args.end, args.pool_size, None)],
        TABLE_SCHEMAS["producer_plans"],
    )
    folder = prepare_output_folder(spark, "produce")
    topics = _open_topics(spark, args)
    seed = uuid.uuid4().hex
    producer = PacedProducer(
        spark,
        folder,
        plan,
        topics,
        step=args.step,
        on_progress=print_progress,
        seed=seed,
    )
    if args.rate:
        batch_size = min(args.step, args.rate * BATCH_SECONDS)
        producer.run(batch_size, every_seconds=batch_size / args.rate)
    else:
        producer.run(args.step, every_seconds=0)


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = args.output or prepare_output_folder(spark, "consume")
    group = None
    if args.group:
        if args.max_batch and args.topic_folder:
            raise SystemExit(
                "--max-batch can take files out of order, which a group cannot commit: use --max-rate"
            )
        offset_reset = (
            args.offset_reset or OFFSET_RESETS[STARTING_OFFSETS.index(args.start)]
        )
        group = ConsumerGroup(spark, _commits_path(args), args.group, offset_reset)

    common_args = args.on_unusable, print_reports, group
    if args.clock == "wall":
        if args.slide or args.every or args.grace is not None:
            raise SystemExit("--slide, --every and --grace need --clock arrival")
        _subscribe(
            WallClockConsumer(spark, folder, args.by, args.window, *common_args),
            args,
            group,
            args.window,
        )
    else:
        consumer = ReportConsumer(
            spark,
            folder,
            args.by,
            args.window,
            args.slide,
            args.grace or 0,
            *common_args,
        )
        _subscribe(consumer, args, group)
        consumer.finish()


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    topics = TopicFolder(spark, args.topic_folder)
    commits = read_parquet_or_empty(
        spark, _commits_path(args), TABLE_SCHEMAS["offset_commits"]
    )
    expire_records(topics, commits, args.before).show()
    for path in topics.superseded():
        print(f"No longer needed: {path}")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    _subscribe(
        args.job(
            spark,
            args.output or prepare_output_folder(spark, "stream"),
            **_job_options(args),
        ),
        args,
    )


def _records(
    job: StreamJob, args: argparse.Namespace, group: ConsumerGroup | None
) -> DataFrame:
    topics = _open_topics(job.spark, args)
    if args.brokers and group:
        return group.resume_on_kafka(topics, args.topics, args.max_batch)
    if args.brokers:
        return topics.stream(args.topics, args.start, args.max_batch)
    if group:
        return group.resume(topics, job.folder, args.topics)
    start = read_or_create_text(
        job.spark,
        f"{job.folder}/start",
        topics.tail if args.start == "latest" else topics.oldest,
    )
    return topics.stream(args.topics, args.max_batch, start)


def _subscribe(
    job: StreamJob,
    args: argparse.Namespace,
    group: ConsumerGroup | None = None,
    trigger_seconds: int = BATCH_SECONDS,
) -> None:
    logging.getLogger(__name__).info("Results and checkpoints are in %s", job.folder)
    records = _records(job, args, group)
    trigger_seconds = args.every or trigger_seconds
    if args.max_rate:
        throttle = Throttle(
            job.spark, f"{job.folder}/throttle", args.max_rate * trigger_seconds
        )
        throttle.feed(job, records, None if args.drain else trigger_seconds)
    elif args.drain:
        job.drain(records)
    else:
        job.follow(records, trigger_seconds)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.job(spark, args.data, **_job_options(args))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=80)
