"""Helpers for passing text to Python workers in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from queue import SimpleQueue
from threading import Event, Thread

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.llm.workers import BATCH_BYTES, prepare_python_workers
from windrow.sources.tables import as_struct

Batches = Iterator[pa.RecordBatch]
Rows = Iterator[tuple]

_BATCH_ROWS = 4096
_STALL_SECONDS = 3


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def utf8_bytes(column_name: str = "text") -> Column:
    """Encode a text column as valid UTF-8 bytes. Nulls become empty and invalid sequences become U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column_name)).cast("binary")


def drop_null_ids(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Cast the id column to long and drop rows with a null id, since they cannot be referenced."""
    return documents.withColumn(id_column, F.col(id_column).cast("long")).dropna(
        subset=id_column
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` over small, prefetched batches."""
    return prepare_python_workers(df).mapInArrow(
        lambda batches: func(prefetch_batches(batches)), schema
    )


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: StructType | str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples. The overhead is small for document-sized rows."""
    schema = as_struct(schema)
    arrow_schema = to_arrow_schema(schema)
    return map_batches(
        df, lambda batches: _as_batches(func(_as_rows(batches)), arrow_schema), schema
    )


def prefetch_batches(
    batches: Batches, stall_seconds: float = _STALL_SECONDS
) -> Batches:
    """Prefetch one batch, plus another each time the consumer stalls for ``stall_seconds``.

    The JVM keeps sending while a worker writes its output. A loopback connection whose buffers are full in both
    directions can deadlock unless the worker keeps reading.
    """
    queue, consumed = SimpleQueue(), Event()

    def prefetch() -> None:
        try:
            for batch in batches:
                queue.put(batch)
                while not queue.empty() and consumed.wait(stall_seconds):
                    consumed.clear()
            queue.put(None)
        except Exception as error:
            queue.put(error)

    Thread(target=prefetch, daemon=True).start()
    while (item := queue.get()) is not None:
        consumed.set()
        if isinstance(item, Exception):
            raise item
        yield item


def group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into blocks of at least ``block_bytes``. The last block may be smaller."""
    block, buffered_bytes = [], 0
    for batch in batches:
        block.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield block
            block, buffered_bytes = [], 0
    if block:
        yield block


def offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's zero-based offsets, including the end offset, and a view of its contiguous bytes."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying the bytes. This is the inverse of :func:`offsets_and_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _as_rows(batches: Batches) -> Rows:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _as_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    buffer, buffered_size = [], 0
    for row in rows:
        buffer.append(row)
        buffered_size += sum(
            len(value) for value in row if isinstance(value, bytes | str)
        )
        if buffered_size >= BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=schema)
