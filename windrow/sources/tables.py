"""Helpers for reading and writing Parquet tables with explicit schemas."""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow.schemas import TABLE_SCHEMAS
from windrow.sources import folders

_ROW_GROUP_ROWS = 1 << 17


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, inferring the schema if none is declared."""
    if name not in TABLE_SCHEMAS:
        return spark.read.parquet(table_path(data_dir, name))
    schema = as_struct(TABLE_SCHEMAS[name])
    # Partition discovery moves partition columns to the end and may add undeclared ones.
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.fieldNames())
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int
) -> DataFrame:
    """Stream a table in place, oldest files first. Supports a single file, a folder or a partitioned folder."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    path = table_path(data_dir, name)
    # The file source rejects a single file path, but accepts a glob that matches one file.
    return reader.parquet(
        path if folders.is_folder(spark, path) else table_path(data_dir, f"{{{name}}}")
    )


def splittable_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that caps row group size so that files can be split across read tasks.

    Messages compress so well that a default-sized row group, which must be read by a single task, would
    hold tens of millions of rows.
    """
    return df.write.option("parquet.block.row.count.limit", _ROW_GROUP_ROWS)


def append_rows(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Append rows to a Parquet table, passing any extra ``options`` to the writer.

    Each append stages its files under its own attempt ID. With the shared default ID, it would also
    commit any staged files left behind by an earlier append whose process was killed.
    """
    writer = splittable_writer(df).option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.options(**options or {}).parquet(
        path, mode="append", partitionBy=partition_by
    )


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_struct(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def read_parquet_or_empty(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the Parquet paths that exist, or return an empty DataFrame if none do."""
    existing_paths = [
        path
        for path in ([paths] if isinstance(paths, str) else paths)
        if folders.exists(spark, path)
    ]
    return (
        spark.read.schema(schema).parquet(*existing_paths)
        if existing_paths
        else empty_table(spark, schema)
    )


def get_partition_paths(partitions_df: DataFrame) -> list[str]:
    """Return a relative path, such as ``a=1/b=2``, for each row of partition values.

    Reading these paths directly avoids listing the whole table.
    """
    return [
        "/".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in partitions_df.collect()
    ]
