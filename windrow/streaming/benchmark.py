"""Benchmark for the maximum throughput the consumer can sustain on this cluster."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.operators.generate import accepted_plans, planned_messages
from windrow.operators.produce import run_records, schedule_runs
from windrow.plans.lineage import checkpoint_rows
from windrow.schemas import WINDOW_SECONDS
from windrow.sources.folders import scratch_folder
from windrow.sources.topics import TopicFolder
from windrow.streaming.base import await_condition
from windrow.streaming.consumer import WallClockConsumer


def measure_sustained_rate(
    plans: DataFrame,
    initial_load: float = 1.0,
    tolerance: float = 0.5,
    window_seconds: int = WINDOW_SECONDS,
    windows_per_step: int = 2,
) -> DataFrame:
    """Increase the load until processing time exceeds the window, then bisect for the limit. Return one row per step.

    A single consumer runs throughout. Each step publishes ``windows_per_step`` windows of data, each containing all
    plans with their message counts scaled by ``load``. Publishing overlaps with processing of the previous window.
    A step is measured by its slowest window. ``highest_sustained_rate`` is null if even the minimum load is too high.
    """
    spark = plans.sparkSession
    expected_ms = window_seconds * 1000
    plans = checkpoint_rows(accepted_plans(plans).filter(planned_messages() > 0))
    (max_messages,) = plans.agg(F.max(planned_messages())).first()
    reports, steps = [], []

    with scratch_folder(spark, "benchmark") as temp_dir:
        topics = TopicFolder(spark, f"{temp_dir}/topics")
        consumer = WallClockConsumer(
            spark,
            f"{temp_dir}/consumer",
            (),
            window_seconds,
            sink=lambda df: reports.append(df.first()),
        )
        with consumer.running(topics.stream(), every_seconds=0) as (query,):

            def run_load(load: float, num_windows: int) -> None:
                for _ in range(num_windows):
                    append_id = _publish(topics, plans, load)
                    await_condition(
                        query,
                        lambda expected=append_id: consumer.batches_taken == expected,
                    )
                await_condition(query, lambda: len(reports) == consumer.batches_taken)

            def measure_utilization(load: float) -> float:
                run_load(load, windows_per_step)
                slowest_ms = max(
                    report.processing_ms for report in reports[-windows_per_step:]
                )
                steps.append(
                    (
                        len(steps),
                        load,
                        reports[-1].processed_messages,
                        slowest_ms,
                        expected_ms,
                    )
                )
                return max(slowest_ms, 1) / expected_ms

            if max_messages:
                # Warm-up: the first batch includes query compilation, so it is not measured.
                run_load(initial_load, 1)
                search_max_load(
                    measure_utilization,
                    initial_load,
                    tolerance,
                    least_load=1 / max_messages,
                )

    schema = "step long, load double, processed_messages long, processing_ms long, expected_ms long"
    return _with_rates(spark.createDataFrame(steps, schema))


def search_max_load(
    measure_utilization: Callable[[float], float],
    load: float,
    tolerance: float,
    least_load: float,
) -> None:
    """Search until a sustainable load and an unsustainable one are within a relative ``tolerance`` of each other.

    Until both bounds are known, each trial targets just past the limit extrapolated from the last measurement.
    """
    if load <= 0 or tolerance <= 0:
        raise ValueError("the first load and the tolerance must be above 0")
    lower_bound = 0.0
    upper_bound = math.inf
    margin = math.sqrt(1 + tolerance)
    while upper_bound > max(lower_bound * (1 + tolerance), least_load):
        utilization = measure_utilization(float(load))
        lower_bound, upper_bound = (
            (load, upper_bound) if utilization <= 1 else (lower_bound, load)
        )
        if lower_bound and upper_bound < math.inf:
            load = math.sqrt(lower_bound * upper_bound)
        else:
            load = (
                load / utilization * margin
                if lower_bound
                else max(load / utilization / margin**2, least_load)
            )


def _publish(topics: TopicFolder, plans: DataFrame, load: float) -> int:
    """Publish the scaled plans on half of the cores, so task queueing does not inflate the consumer's timings."""
    scaled_plans = plans.withColumn(
        "end_exclusive", F.ceil(planned_messages() * load) + 1
    )
    records = run_records(
        schedule_runs(scaled_plans, topics.ends()),
        F.col("from_offset"),
        F.col("until_offset"),
    )
    topics.append(
        records.coalesce(
            max(plans.sparkSession.sparkContext.defaultParallelism // 2, 1)
        )
    )
    return topics.last_append()


def _with_rates(steps: DataFrame) -> DataFrame:
    is_sustained = F.col("processing_ms") <= F.col("expected_ms")
    offered_rate = F.col("processed_messages") * 1000 / F.col("expected_ms")
    return steps.select(
        "step",
        "load",
        "processed_messages",
        offered_rate.alias("offered_rate"),
        "processing_ms",
        "expected_ms",
        F.try_divide(F.col("processed_messages") * 1000.0, "processing_ms").alias(
            "processing_rate"
        ),
        is_sustained.alias("kept_up"),
        steps.filter(is_sustained)
        .agg(F.max(offered_rate))
        .scalar()
        .alias("highest_sustained_rate"),
        steps.agg(F.bool_or(~is_sustained)).scalar().alias("limit_reached"),
    )
