"""Secret scanning: regex patterns extract candidates, and a random forest filters out false positives.

Features include a candidate's length, character transitions, dictionary coverage, path
and surrounding words. Everything runs in the JVM, and only candidates are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.batches import text_or_empty
from windrow.llm.secret_candidates import (
    CANDIDATE,
    DICTIONARY,
    candidate_features,
    find_candidates,
    row_key,
)
from windrow.plans.joins import join_lookup
from windrow.plans.lineage import checkpoint_rows

REDACTION = "[REDACTED]"


@dataclass(frozen=True)
class SecretScanner:
    """A trained random forest with its training dictionary and classification threshold.

    Documents must have ``doc_id`` and ``text``; the ``path`` argument names a column holding each text's source path.
    Text is never truncated, scores at or above the threshold are secrets, and empty input returns no rows.
    """

    forest: RandomForestClassificationModel
    dictionary: Sequence[str] = DICTIONARY
    threshold: float = 0.5

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the scanner to a new directory so later scans give the same predictions without retraining."""
        self.forest.save(f"{model_dir}/forest")
        words = F.lit(list(self.dictionary)).cast("array<string>")
        settings = spark.range(1, numPartitions=1).select(words, F.lit(self.threshold))
        settings.toDF("dictionary", "threshold").write.parquet(f"{model_dir}/settings")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SecretScanner":
        """Load a scanner written by :meth:`save`."""
        dictionary, threshold = spark.read.parquet(f"{model_dir}/settings").first()
        return cls(
            RandomForestClassificationModel.load(f"{model_dir}/forest"),
            tuple(dictionary),
            threshold,
        )

    def findings(self, documents: DataFrame, path: str | None = None) -> DataFrame:
        """Return each candidate's ``doc_id``, ``start`` and ``length`` in characters, ``score`` and ``is_secret``.

        Only the first two characters of the value are exposed, in ``hint``. Null or empty text has no candidates,
        and duplicate rows are reported once. Null IDs are treated like any other ID. Other columns are ignored.
        """
        return self._judged(documents, _path(path)).select(
            "row_key.doc_id",
            "start",
            F.length("value").cast("long").alias("length"),
            F.left("value", F.lit(2)).alias("hint"),
            "score",
            "is_secret",
        )

    def redact(
        self,
        documents: DataFrame,
        path: str | None = None,
        replacement: str = REDACTION,
    ) -> DataFrame:
        """Replace each secret in ``text``, preserving all rows and columns. Null or secret-free text is unchanged."""
        output_value = F.concat(
            "lead", F.when(F.col("is_secret"), replacement).otherwise(F.col("value"))
        )
        redactions = (
            self._judged(documents, _path(path))
            .groupBy(F.col("row_key").alias("_row_key"))
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("number", output_value.alias("shown")))
                )["shown"].alias("_shown"),
                F.bool_or("is_secret").alias("has_secret"),
            )
            .filter("has_secret")
            .drop("has_secret")
        )
        keyed_documents = documents.drop("_shown").withColumn(
            "_row_key", row_key(_path(path))
        )
        segments = F.zip_with(
            F.split("text", CANDIDATE),
            "_shown",
            lambda gap, value: F.concat_ws("", gap, value),
        )
        redacted_text = F.when(F.col("_shown").isNull(), F.col("text")).otherwise(
            F.array_join(segments, "")
        )
        return (
            join_lookup(keyed_documents, redactions, ["_row_key"], "left")
            .withColumn("text", redacted_text)
            .drop("_row_key", "_shown")
        )

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add ``score`` and ``is_secret`` to rows of (``value``, ``before``, ``after``, ``path``)."""
        predictions = self.forest.transform(
            candidates.drop("_votes").withColumn(
                "_features", _feature_vector(self.dictionary)
            )
        )
        scored = predictions.withColumn(
            "score", vector_to_array(F.col("_votes"))[1]
        ).drop("_features", "_votes")
        return scored.withColumn("is_secret", F.col("score") >= self.threshold)

    def _judged(self, documents: DataFrame, path: Column) -> DataFrame:
        return self.score(find_candidates(documents, path))


def train_scanner(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    num_trees: int = 30,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretScanner:
    """Train a scanner on labelled findings with ``value``, ``before``, ``after``, ``path`` and ``label`` columns.

    The label is 1 for a secret and 0 for a false positive; other rows are skipped. Both classes must be present.
    """
    label = F.col("label").try_cast("int")
    training_data = checkpoint_rows(
        findings.filter(label.isin(0, 1)).select(
            _feature_vector(dictionary).alias("_features"), label.alias("label")
        )
    )
    if tuple(training_data.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("training needs both secrets and false positives")
    forest = RandomForestClassifier(
        featuresCol="_features",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        seed=seed,
    ).fit(training_data)
    return SecretScanner(
        forest.setProbabilityCol("_votes").setRawPredictionCol("").setPredictionCol(""),
        dictionary,
    )


def _feature_vector(dictionary: Sequence[str]) -> Column:
    return array_to_vector(F.array(*candidate_features(dictionary).values()))


def _path(column_name: str | None) -> Column:
    return text_or_empty(column_name) if column_name else F.lit("")
