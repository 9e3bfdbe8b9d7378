"""Rate-limited streaming load generator."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.numbers import floor_div
from windrow.operators.offsets import filter_new_records
from windrow.operators.produce import Topics, run_records, schedule_runs
from windrow.plans.ordered import sum_before, with_running_aggregates
from windrow.schemas import BATCH_SECONDS, PARTITION_KEY, PROGRESS_STEP
from windrow.sources import folders
from windrow.streaming.base import MicroBatchJob, await_condition

PROGRESS_LABEL = "Messages pushed: "

_RUN_SCHEMA = (
    "plan_id long, topic string, partition_id long, pool_size long, pool_seed string, "
    "from_offset long, until_offset long, first_ticket long"
)


class PacedProducer(MicroBatchJob):
    """Publishes a fixed number of messages from ``plans`` per batch and reports progress.

    The input is a stream of sequence numbers from :meth:`tickets`. Each ticket produces one message, with plans run
    sequentially, or one message per plan if ``concurrent`` is set. The sequence is checkpointed, so a restart resumes
    it even with a different batch size. Plans are read only on the first start.

    Once a batch is readable, its progress lines are stored and passed to ``on_progress``: one every ``step`` messages
    of a plan, and one with the total when a plan completes. Use batches of at most ``step`` for timely updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        plans: DataFrame,
        topics: Topics,
        concurrent: bool = False,
        step: int = PROGRESS_STEP,
        on_progress: Callable[[DataFrame], None] | None = None,
        seed: str | None = None,
    ):
        super().__init__(spark, folder)
        self.topics = topics
        self.step = step
        self.on_progress = on_progress
        self._progress = self._log(
            "progress",
            "plan_id long, topic string, kind string, messages_pushed long, progress_line string, "
            "readable_messages long",
        )

        run_length = F.col("until_offset") - F.col("from_offset")
        schedule = self._log("schedule", _RUN_SCHEMA)
        if not schedule.has(0):
            first_ticket = sum_before(F.lit(0) if concurrent else run_length)
            runs = schedule_runs(plans, topics.ends(), seed)
            schedule.commit(
                0,
                with_running_aggregates(
                    runs, [], F.col("plan_id"), {"first_ticket": first_ticket}
                ),
            )
        self.runs = schedule.read(0)
        # An empty plan still needs a ticket so that its total is reported.
        (self.tickets_needed,) = self.runs.agg(
            F.zeroifnull(F.max(_last_ticket()) + 1)
        ).first()
        last_batch_id = self._progress.last_batch()
        self.tickets_used = (
            0 if last_batch_id is None else int(self._progress.note(last_batch_id))
        )

    def tickets(self, rows_per_batch: int) -> DataFrame:
        """Return the input stream. It yields one batch per trigger, so :meth:`drain` publishes exactly one batch."""
        return (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", rows_per_batch)
            .load()
        )

    def run(self, rows_per_batch: int, every_seconds: float = BATCH_SECONDS) -> None:
        """Publish one batch per trigger interval until all plans are complete."""
        with self.running(self.tickets(rows_per_batch), every_seconds) as (query,):
            await_condition(query, lambda: self.tickets_used >= self.tickets_needed)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        min_ticket, max_ticket = batch_df.agg(F.min("value"), F.max("value")).first()
        if (
            min_ticket is None
            or min_ticket >= self.tickets_needed
            or self._progress.has(batch_id)
        ):
            return
        base_offset = F.col("from_offset") - F.col("first_ticket")
        start = F.greatest("from_offset", base_offset + min_ticket)
        end = F.least("until_offset", base_offset + max_ticket + 1)
        records = run_records(self.runs, start, end)
        if not folders.make_marker(self.spark, f"{self.folder}/begun/{batch_id}"):
            # A previous attempt at this batch was interrupted and may have published some of its records.
            records = filter_new_records(self.topics.placed(), records)
        self.topics.append(records)

        self._progress.commit(
            batch_id, self._lines(min_ticket, max_ticket), note=str(max_ticket + 1)
        )
        if self.on_progress:
            self.on_progress(self._progress.read(batch_id))
        self.tickets_used = max_ticket + 1

    def progress(self) -> DataFrame:
        """Return all progress lines, each with its ``batch`` and the plan's readable message count at that time."""
        return self._progress.read_all()

    def _lines(self, min_ticket: int, max_ticket: int) -> DataFrame:
        """Build the progress lines for tickets ``min_ticket`` through ``max_ticket``, inclusive."""
        run_length = F.col("until_offset") - F.col("from_offset")
        pushed_before, pushed_after = (
            F.least(run_length, F.greatest(ticket - F.col("first_ticket"), F.lit(0)))
            for ticket in (min_ticket, max_ticket + 1)
        )
        steps_before = floor_div(pushed_before, self.step)
        steps_after = floor_div(pushed_after, self.step)
        # End offsets are unavailable for a broker, but it has acknowledged every pushed message.
        readable_count = F.coalesce(
            F.col("end_offset") - F.col("from_offset"), pushed_after
        )
        runs = self.runs.join(self.topics.ends(), PARTITION_KEY, "left").withColumn(
            "readable_messages", readable_count
        )

        milestones = runs.filter(steps_after > steps_before).withColumn(
            "number", F.explode(F.sequence(steps_before + 1, steps_after))
        )
        milestones = milestones.withColumns(
            {"kind": F.lit("milestone"), "number": F.col("number") * self.step}
        )
        totals = runs.filter(
            _last_ticket().between(min_ticket, max_ticket)
        ).withColumns({"kind": F.lit("total"), "number": run_length})
        text = F.concat(F.lit(PROGRESS_LABEL), F.col("number").cast("string"))
        return milestones.unionByName(totals).withColumns(
            {"messages_pushed": F.col("number"), "progress_line": text}
        )


def _last_ticket() -> Column:
    return F.greatest(
        F.col("first_ticket") + F.col("until_offset") - F.col("from_offset") - 1,
        F.lit(0),
    )
