"""Operations on half-open integer ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.numbers import floor_div, shift_left, shift_right
from windrow.session import task_count

_COARSE_CHUNK_SIZE = 1 << 28
_CHUNK_SIZE = 1 << 14
# Range partitioning balances by chunk count, so chunks must be small to avoid skew between short and long ranges.
_SORTED_CHUNK_SIZE = 1 << 8


def expand_range(
    df: DataFrame,
    start: Column,
    end: Column,
    output_col: str,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode each row into one row per integer in ``[start, end)``, stored in ``output_col``.

    Ranges are split into chunks and repartitioned before they are exploded, so a huge range is distributed
    across the cluster and only one row per chunk is shuffled. With ``sort_cols``, each task gets a contiguous
    range sorted by those columns and ``output_col``, which reduces the number of output files.
    """
    num_tasks = task_count(df.sparkSession)
    ranges = df.filter(start < end).withColumns(
        {output_col: start.cast("long"), "_until": end}
    )
    chunks = _split_ranges(
        _split_ranges(ranges, output_col, _COARSE_CHUNK_SIZE), output_col, _CHUNK_SIZE
    ).repartition(num_tasks, *df.columns, output_col)
    if sort_cols:
        chunks = _split_ranges(
            chunks, output_col, _SORTED_CHUNK_SIZE
        ).repartitionByRange(num_tasks, *sort_cols, output_col)
        chunks = chunks.sortWithinPartitions(*sort_cols, output_col)
    return _split_ranges(chunks, output_col, 1).drop("_until")


def _split_ranges(ranges: DataFrame, start_col: str, chunk_size: int) -> DataFrame:
    chunk_starts = F.explode(
        F.sequence(start_col, F.col("_until") - 1, F.lit(chunk_size).cast("long"))
    )
    return ranges.withColumn(start_col, chunk_starts).withColumn(
        "_until", F.least("_until", F.col(start_col) + chunk_size)
    )


def split_into_aligned_ranges(
    df: DataFrame, start_col: str, end_col: str, unit: int
) -> DataFrame:
    """Split non-negative ranges into aligned segments that overlapping ranges share (dyadic decomposition).

    A segment either lies within one ``unit``, or is 2**k units long and starts at a multiple of its length. A range
    has at most two segments of each kind. Once identical segments are aggregated, the number of segments covering
    any value is therefore bounded, no matter how many ranges contained it.
    """
    start, end = F.col(start_col), F.col(end_col)
    # The units strictly between those containing the first and last values.
    inner_bounds = {
        "_inner_start": floor_div(start, unit) + 1,
        "_inner_until": floor_div(end - 1, unit),
    }
    inner_start, inner_end = map(F.col, inner_bounds)
    ranges = df.filter(start < end).withColumns(inner_bounds)

    head = F.array(start, F.least(end, inner_start * unit))
    tail = F.when(inner_start <= inner_end, F.array(inner_end * unit, end))
    outer_segments = ranges.select(
        *df.columns, F.explode(F.array(head, tail)).alias("_piece")
    )

    # At each level, full segments merge in pairs into the next level, leaving at most one unpaired at each end.
    level = F.col("_level")
    low = shift_right(inner_start - 1, level) + 1
    high = shift_right(inner_end, level)
    segment_length = shift_left(F.lit(unit), level)
    unpaired_indices = F.array(
        F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1)
    )
    inner_segments = (
        ranges.filter(inner_start < inner_end)
        .withColumn(
            "_level",
            F.explode(
                F.sequence(F.lit(0), F.length(F.bin(inner_end - inner_start)) - 1)
            ),
        )
        .filter(low < high)
        .withColumn("_number", F.explode(unpaired_indices))
        .select(
            *df.columns,
            F.array(
                F.col("_number") * segment_length,
                (F.col("_number") + 1) * segment_length,
            ).alias("_piece")
        )
    )

    segments = outer_segments.unionByName(inner_segments).withColumns(
        {start_col: F.col("_piece")[0], end_col: F.col("_piece")[1]}
    )
    return segments.dropna(subset=start_col).drop("_piece")
