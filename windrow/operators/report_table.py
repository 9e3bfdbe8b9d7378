"""A persistent table of window reports, updated by incremental loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.times import period_number
from windrow.operators.decode import get_usable_messages
from windrow.operators.windows import (
    SUMMARY_FIELDS,
    summary_merge_aggregates,
    message_example,
    summarize_windows,
)
from windrow.schemas import WINDOW_SECONDS
from windrow.sources.merged_table import SegmentedUpsertTable

_SCHEMA = f"topic string, window_start timestamp_ntz, {SUMMARY_FIELDS}, first_load long, last_load long"


class ReportTable:
    """Reports per topic and window, stored in hourly segments.

    Each load is aggregated independently and merged with the stored summaries of the affected hours, so
    late-arriving records update earlier windows without rereading historical records.
    """

    def __init__(
        self, spark: SparkSession, path: str, window_seconds: int = WINDOW_SECONDS
    ):
        self.window_seconds = window_seconds
        self._table = SegmentedUpsertTable(
            spark, path, _SCHEMA, period_number("window_start", 3600), _merge_by_window
        )

    def summarize(self, records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Build summaries for :meth:`merge_summaries`. Extra grouping ``keys`` let one pass cover several loads."""
        return summarize_windows(
            get_usable_messages(records), [*keys, "topic"], self.window_seconds
        ).drop("window_end")

    def merge(self, load_id: int, records: DataFrame) -> bool:
        """Upsert a load, or do nothing and return False if it is already merged. Load IDs must be increasing."""
        return self.merge_summaries(load_id, self.summarize(records))

    def merge_summaries(self, load_id: int, summaries: DataFrame) -> bool:
        """Upsert a pre-aggregated load, with the same semantics as :meth:`merge`."""
        load_id_col = F.lit(load_id).cast("long")
        return self._table.upsert(
            load_id,
            summaries.withColumns(
                {"first_load": load_id_col, "last_load": load_id_col}
            ),
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        columns = [
            "topic",
            "window_start",
            "processed_messages",
            message_example(),
            "first_load",
            "last_load",
        ]
        return self._table.read().select(*columns)


def _merge_by_window(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("topic", "window_start").agg(
        *summary_merge_aggregates(),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
