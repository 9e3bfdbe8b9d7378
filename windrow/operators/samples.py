"""Uniform sampling of records per time window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.times import period_start
from windrow.functions.wire import decode_utf8
from windrow.operators.decode import get_usable_messages
from windrow.operators.offsets import with_payloads
from windrow.plans.counting import count_set_bits, build_bitmap, explode_bitmap
from windrow.schemas import PARTITION_KEY, POSITION_KEY, WINDOW_SECONDS


def sample_windows(
    records: DataFrame,
    sample_size: int = 5,
    seed: int = 0,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Sample ``sample_size`` usable records from each window, uniformly and without replacement.

    Selects the positions with the lowest hashes, so the sample does not depend on row order.
    Each task shuffles only its local top-k, and payloads are fetched only for the sampled records.
    """
    windowed = get_usable_messages(records).withColumn(
        "window_start", period_start("arrived_at", window_seconds)
    )
    offset_bitmaps = build_bitmap(
        windowed, ["window_start", *PARTITION_KEY], "msg_offset"
    )
    hash_order_window = Window.partitionBy("window_start").orderBy(
        F.xxhash64(F.lit(seed), *POSITION_KEY), *POSITION_KEY
    )
    sampled = (
        explode_bitmap(offset_bitmaps, "msg_offset")
        .select(
            "window_start",
            *POSITION_KEY,
            F.row_number().over(hash_order_window).alias("pick"),
        )
        .filter(F.col("pick") <= sample_size)
        .join(
            offset_bitmaps.groupBy("window_start").agg(
                count_set_bits().alias("window_records")
            ),
            "window_start",
        )
    )
    return with_payloads(sampled, records).select(
        "window_start",
        F.col("pick").cast("long"),
        "window_records",
        *POSITION_KEY,
        decode_utf8(F.col("payload")).alias("message_example"),
    )
