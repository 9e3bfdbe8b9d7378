"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema. Empty input gives empty output, null text is treated as an empty string, and long text
is never truncated. Exact deduplication keeps one copy of duplicate rows and drops rows with a null ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm import stages
from windrow.llm.jobs import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    PIECE_COLUMNS,
    train_toxicity_model,
)
from windrow.llm.packing import pack_texts
from windrow.llm.secret_scan import train_scanner
from windrow.llm.starter_findings import generate_synthetic_findings
from windrow.llm.vocabulary import load_vocabulary
from windrow.plans.lineage import written
from windrow.sources.folders import prepare_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return stages.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the largest ``doc_id`` in each group."""
    return stages.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest ``doc_id`` in each group."""
    return stages.drop_near_duplicates(docs, shingle_words=3, radius=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the text without dropping any documents."""
    return stages.redact_secrets(
        docs, train_scanner(generate_synthetic_findings(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per piece with its sequence position and token ``ids``."""
    pieces_df = pack_texts(docs, load_vocabulary(PACKING_TOKENIZER), END_OF_DOCUMENT)
    return pieces_df.withColumn("ids_crc32", F.crc32("ids")).select(
        *PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under ``output_dir`` and reading it back for the next."""
    output_dir = prepare_output_folder(spark, "corpus", output_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
