"""Ordered window computations that avoid sending all rows of a key to one task.

A plain window partitioned by topic partition would sort that partition's entire log in one task. These
functions split each key into blocks, process the blocks in parallel, and exchange only a summary of
each block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from windrow.functions.numbers import floor_div
from windrow.plans.joins import join_lookup
from windrow.plans.lineage import checkpoint_rows
from windrow.plans.sizing import repartition_by_hash

# Block size at each level, in bits of the position.
# For arbitrary 64-bit integers: no window partition exceeds 2**24 positions, however sparse they are.
NUMBER_BLOCKS = (16, 24)
# For epoch microseconds: each block spans about 17 seconds.
MICROSECOND_BLOCKS = (24,)
# For period numbers, where a period lasts seconds: each block spans days.
PERIOD_BLOCKS = (16,)
# For positions from with_sort_position: one block per range partition.
RANGE_BLOCKS = (33,)

_TRAILING_BLOCK = 8192


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows of a key, or all following rows if ``later`` is set."""

    value: Column
    aggregate: Callable[[Column], Column]
    later: bool = False
    default: int | None = None


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, default=0)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows. For a struct that starts with the position, this is the previous row."""
    return RunningAggregate(value, F.max)


def min_before(value: Column) -> RunningAggregate:
    """Return the minimum over preceding rows."""
    return RunningAggregate(value, F.min)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum over following rows."""
    return RunningAggregate(value, F.min, later=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    aggregates: Mapping[str, RunningAggregate],
    ties: Sequence[str] = (),
    block_bits: Sequence[int] = NUMBER_BLOCKS,
) -> DataFrame:
    """Add running aggregates ordered by an integer ``position``, excluding the current row.

    ``ties`` lists tiebreaker columns for rows at the same position. Those rows go to one task, so aggregate
    duplicates first. Positions must not be null. ``df`` is scanned twice: once for block totals and once in full.
    """
    with_inputs = df.withColumns(
        {"_position": position}
        | {name: spec.value for name, spec in aggregates.items()}
    )
    defaults = {
        name: F.coalesce(name, F.lit(spec.default)) for name, spec in aggregates.items()
    }
    return (
        _accumulate(with_inputs, keys, aggregates, ties, block_bits)
        .withColumns(defaults)
        .drop("_position")
    )


def _accumulate(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    ties: Sequence[str],
    block_bits: Sequence[int],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its aggregate over the rows preceding or following ``_position``."""
    if not block_bits:
        preceding_frame = Window.partitionBy(*keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding_window = preceding_frame.orderBy("_position", *ties)
        # Spark recomputes an unbounded following frame for every row, so reverse the sort order instead.
        following_window = preceding_frame.orderBy(
            F.desc_nulls_first("_position"), *map(F.desc, ties)
        )
        return df.withColumns(
            {
                name: spec.aggregate(F.col(name)).over(
                    following_window if spec.later else preceding_window
                )
                for name, spec in aggregates.items()
            }
        )

    block = F.shiftright("_position", block_bits[0])
    block_totals = df.groupBy(*keys, block.alias("_position")).agg(
        *[spec.aggregate(F.col(name)).alias(name) for name, spec in aggregates.items()]
    )
    # Add the running aggregate of the other blocks to each block as an extra row that sorts first.
    carry_rows = _accumulate(
        block_totals, keys, aggregates, (), block_bits[1:]
    ).withColumnRenamed("_position", "_block")
    block_rows = df.withColumn("_block", block).unionByName(
        carry_rows, allowMissingColumns=True
    )
    return (
        _accumulate(block_rows, [*keys, "_block"], aggregates, ties, ())
        .dropna(subset="_position")
        .drop("_block")
    )


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    size_bytes: int | None = None,
) -> DataFrame:
    """Add window function columns that look back at most ``lookback`` along the integer column ``order_col``.

    ``build_columns`` receives a window ordered by ``order_col``. The tail of each block is replicated into the next.
    If given, ``size_bytes`` is the in-memory size of ``df`` and determines the number of shuffle partitions.
    """
    block_size = max(_TRAILING_BLOCK, lookback)
    source_block = floor_div(F.col(order_col), block_size)
    replicated = df.withColumn(
        "_block",
        F.explode(
            F.sequence(source_block, floor_div(F.col(order_col) + lookback, block_size))
        ),
    )
    if size_bytes is not None:
        replicated = repartition_by_hash(replicated, [*keys, "_block"], size_bytes)
    window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    return (
        replicated.withColumns(dict(build_columns(window)))
        .filter(F.col("_block") == source_block)
        .drop("_block")
    )


def with_sort_position(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a unique, non-consecutive ID that increases with ``order_cols`` (nulls first), and checkpoint the result.

    Range partitioning samples the data, so partitions are balanced for any value distribution. Adding the
    input partition ID to the range key also splits large groups of equal rows.
    """
    partitioned = df.withColumn(output_col, F.spark_partition_id()).repartitionByRange(
        *order_cols, output_col
    )
    return checkpoint_rows(
        partitioned.sortWithinPartitions(*order_cols).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row index within each key, ordered by ``order_cols`` ascending, nulls first."""
    sorted_df = with_sort_position(df, [*keys, *order_cols], "_id").withColumn(
        "_task", F.shiftright("_id", *RANGE_BLOCKS)
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_task")
    index_shifts = (
        sorted_df.groupBy(*keys, "_task")
        .agg(F.count("*").alias("rows"), F.max("_id").alias("last_id"))
        .select(
            *keys,
            "_task",
            (F.sum("rows").over(cumulative_window) - 1 - F.col("last_id")).alias(
                "_shift"
            )
        )
    )
    return (
        join_lookup(sorted_df, index_shifts, [*keys, "_task"])
        .withColumn(output_col, F.col("_id") + F.col("_shift"))
        .drop("_task", "_id", "_shift")
    )
