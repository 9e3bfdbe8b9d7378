"""Corpus reporting jobs. Each job takes ``(spark, data_dir)`` and runs one operator over a full table.

``data_dir`` contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic) and ``pages`` (page_id, url,
html). Token ids and binary outputs are reported as digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm import bpe
from windrow.llm.content_archive import ContentArchive
from windrow.llm.exact_dedup import find_exact_duplicates
from windrow.llm.licenses import scan_licenses
from windrow.llm.line_cleaning import RULES, clean_lines
from windrow.llm.packing import pack_texts
from windrow.llm.secret_scan import train_scanner
from windrow.llm.simhash import find_near_duplicates
from windrow.llm.starter_findings import generate_synthetic_findings
from windrow.llm.text_statistics import STATISTICS, with_text_statistics
from windrow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from windrow.llm.vocabulary import load_vocabulary
from windrow.llm.warc import header_field, page_records, serialize_record
from windrow.plans.joins import join_lookup
from windrow.sources.folders import prepare_output_folder
from windrow.sources.tables import read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "loss_tokens",
]


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level cleaning and flag documents that are too short, too repetitive or lose too much text."""
    cleaned_df = clean_lines(with_text_statistics(_read_texts(spark, data_dir)))
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    return cleaned_df.select(
        "doc_id",
        *STATISTICS,
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        *(f"n_{rule}_lines" for rule in RULES),
        "lost_share",
        F.sha2("cleaned_text", 256).alias("cleaned_sha256"),
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build a deduplication index in ``folder`` and report which exact duplicate is retained for each document."""
    return find_exact_duplicates(_read_texts(spark, data_dir), folder)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licenses that match each document's full text or a notice within it."""
    return scan_licenses(_read_texts(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    vocabulary = load_vocabulary(MULTILINGUAL_RANKS, tokenizer_dir)
    return bpe.encode(
        _read_texts(spark, data_dir), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and report each piece's sequence and offset."""
    vocabulary = load_vocabulary(PACKING_TOKENIZER, tokenizer_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_texts(
        _read_texts(spark, data_dir), vocabulary, END_OF_DOCUMENT, content=checksum
    ).select(*PIECE_COLUMNS)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = find_near_duplicates(_read_texts(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on an 80% split of the labels and score every document."""
    scored_df = score_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def warc_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive each page as a WARC record in ``folder``, then read the records back and report their metadata."""
    archive = ContentArchive(spark, prepare_output_folder(spark, "web-archive", folder))
    archive.add(page_records(read_table(spark, data_dir, "pages")))

    def extract_page_id(field: str) -> Column:
        return F.regexp_extract(header_field(field), r":(-?\d+)>$", 1).cast("long")

    return archive.records().select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        F.crc32(serialize_record()).alias("record_crc32"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate secrets in each document and classify them as real secrets or false positives."""
    return train_scanner(generate_synthetic_findings(spark)).findings(
        read_table(spark, data_dir, "documents"), path="source"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents, excluding the holdout set."""
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_holdout())
        .select("doc_id", F.col("toxic").alias("label"))
    )
    return train_toxicity(
        join_lookup(_read_texts(spark, data_dir), labels_df, ["doc_id"])
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
