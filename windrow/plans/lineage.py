"""Helpers for materialising a DataFrame so it can be reused without recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from windrow.session import default_settings
from windrow.sources.folders import scratch_folder, get_shared_root

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows to the shared checkpoint directory, so they survive executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce materialised rows to one partition per core, to avoid a task per file in cheap scans such as counts."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory and read them back.

    Use this instead of :func:`checkpoint_rows` in loops: a checkpoint inherits the size estimate of the plan it
    replaces, which multiplies with every join, whereas files report their actual size.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_compressed(rows: DataFrame, path: str) -> DataFrame:
    """Like :func:`written`, with zstd compression and shuffle file cleanup, for tables about as large as the input."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage rows in shared storage until the context exits. Streaming jobs use this to avoid leaking files."""
    with scratch_folder(rows.sparkSession, "staged") as scratch_dir:
        yield written(rows, f"{scratch_dir}/rows")
