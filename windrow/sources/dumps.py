"""Read and write topics as JSON Lines files, for replay without a broker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.wire import is_blank, decode_utf8
from windrow.sources import folders
from windrow.sources.tables import empty_table
from windrow.sources.topics import TOPIC_DIR, topic_dir, topic_from_dir


def write_dump(records_df: DataFrame, path: str) -> None:
    """Write each non-blank payload as one line, partitioned by topic."""
    line = decode_utf8(F.col("payload"))
    for line_break in ("\r", "\n"):
        line = F.replace(line, F.lit(line_break), F.lit(" "))
    non_blank_df = records_df.filter(~is_blank(F.col("payload").cast("string")))
    non_blank_df.select(
        line, topic_dir(F.col("topic")).alias(TOPIC_DIR)
    ).write.partitionBy(TOPIC_DIR).text(path)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a dump into ``topic`` and ``payload`` columns that can be decoded like a record."""
    if not any(
        name.startswith(TOPIC_DIR) for name in folders.list_children(spark, path)
    ):
        return empty_table(spark, "topic string, payload binary")
    df = spark.read.schema(f"value string, {TOPIC_DIR} string").text(path, lineSep="\n")
    return df.select(
        topic_from_dir(F.col(TOPIC_DIR)).alias("topic"),
        F.col("value").cast("binary").alias("payload"),
    )
