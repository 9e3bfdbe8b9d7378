"""Pipeline stages that filter or transform a DataFrame of documents and return the same columns.

Every stage accepts text of any length, preserves input columns that share a name with an operator's output,
and returns no rows for empty input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.exact_dedup import find_exact_duplicates
from windrow.llm.secret_scan import SecretScanner
from windrow.llm.simhash import find_near_duplicates
from windrow.llm.toxicity import ToxicityModel, score_toxicity
from windrow.plans.joins import Lookup, join_lookup
from windrow.plans.lineage import coalesce_to_cores


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row independently and keep those below ``threshold``. Null text is scored as an empty string."""
    return (
        score_toxicity(documents, model, "_toxicity")
        .filter(F.col("_toxicity") < threshold)
        .drop("_toxicity")
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID.

    Null and empty texts are treated as equal. Rows with a null ID are dropped.
    """
    return _filter_and_deduplicate(documents, find_exact_duplicates(documents))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest ID in each connected component of SimHash fingerprints.

    Null texts and texts with no words belong to the same component. Rows with a null ID are dropped.
    """
    components = find_near_duplicates(documents, shingle_words, radius)
    return _filter_and_deduplicate(
        documents,
        components.withColumn("kept", F.col("doc_id") == F.col("component_id")),
    )


def redact_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Redact secrets in every row, using ``source`` as the path and adjusting ``n_chars`` by the change in length."""
    path_column = "source" if "source" in documents.columns else None
    redacted = scanner.redact(
        documents.withColumn("_length", F.length("text")), path_column
    )
    if "n_chars" in documents.columns:
        length_delta = F.zeroifnull(F.length("text") - F.col("_length"))
        redacted = redacted.withColumn("n_chars", F.col("n_chars") + length_delta)
    return redacted.drop("_length")


def _filter_and_deduplicate(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Keep one row per ID flagged as ``kept``. Only dropped or duplicate IDs go into the lookup table."""
    flags_by_id = keep_flags.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicate_ids = Lookup(
        flags_by_id.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )
    keyed_rows = documents.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    ).dropna(subset="doc_id")
    deduplicated = dropped_or_duplicate_ids.join(keyed_rows, ["doc_id"], "left_anti")

    duplicate_ids = dropped_or_duplicate_ids.table.filter("kept")
    if coalesce_to_cores(duplicate_ids).count():
        versions = join_lookup(keyed_rows, duplicate_ids, ["doc_id"], "left_semi")
        deduplicated = deduplicated.unionByName(
            versions.groupBy("doc_id").agg(
                F.max_by("row", F.to_json("row")).alias("row")
            )
        )
    return deduplicated.select("row.*")
