"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Training computes each n-gram's per-class document frequency over the deduplicated labelled texts. Discriminative
n-grams are selected as features and weighted by their log-count ratios, and a logistic regression is fitted
on them. No sampling is used, and the model size is bounded only by the number of hash buckets, 2^22.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windrow.llm.batches import Batches, Rows, map_batches, map_rows, text_or_empty
from windrow.llm.workers import prepare_python_workers
from windrow.plans.lineage import (
    materialize_compressed,
    coalesce_to_cores,
    checkpoint_rows,
)
from windrow.sources.folders import scratch_folder

SHORTEST_NGRAM, LONGEST_NGRAM = 4, 7

_HASH_BITS = 22
_CHUNK_CHARACTERS = 1 << 20
_SPARSE_VECTOR = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed n-grams, their weights and a bias. Each n-gram present in a text adds its weight to the log-odds once."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        table = pa.table(
            {"ngrams": [self.ngrams], "weights": [self.weights], "bias": [self.bias]}
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        return cls(np.array(row.ngrams, np.int32), np.array(row.weights), row.bias)


def train_toxicity(
    labelled_df: DataFrame, min_g_statistic: float = 13.0, l2_penalty: float = 1.0
) -> ToxicityModel:
    """Train a model on ``text`` and ``label`` (1 for toxic, 0 for clean). Rows with any other label are skipped.

    Rows are deduplicated by text and label, since duplicates add no evidence.
    The features are all n-grams whose G-test statistic is at least ``min_g_statistic``. Without this selection,
    noise from uninformative n-grams in a long text would outweigh a single insult.
    ``l2_penalty`` is the regularization strength. If no features are selected or a class is missing, the model
    predicts the smoothed toxic class prior, which is below 0.5 when there are no labelled rows.
    """
    label = F.col("label").try_cast("int")
    train_df = labelled_df.filter(label.isin(0, 1)).select(
        _valid_text().alias("text"), label.alias("label")
    )
    with scratch_folder(labelled_df.sparkSession, "toxicity") as temp_dir:
        return _fit(
            materialize_compressed(train_df.distinct(), f"{temp_dir}/texts"),
            min_g_statistic,
            l2_penalty,
        )


def _fit(
    train_df: DataFrame, min_g_statistic: float, l2_penalty: float
) -> ToxicityModel:
    n_clean, n_toxic = train_df.agg(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    ).first()
    prior_model = ToxicityModel(
        np.zeros(0, np.int32), np.zeros(0), math.log((n_toxic + 0.5) / (n_clean + 1))
    )
    if not (n_clean and n_toxic):
        return prior_model
    ngrams, log_ratios = _select_ngrams(train_df, n_clean, n_toxic, min_g_statistic)
    if not len(ngrams):
        return prior_model

    def vectorize(rows: Rows) -> Rows:
        feature_lookup = _build_feature_lookup(ngrams)
        for text, is_toxic in rows:
            indices = _extract_features(text, feature_lookup)
            yield is_toxic, (_SPARSE_VECTOR, len(ngrams), indices, log_ratios[indices])

    features_df = map_rows(
        train_df,
        vectorize,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )
    lr = LogisticRegression(
        regParam=l2_penalty / (n_clean + n_toxic),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    lr_model = lr.fit(coalesce_to_cores(checkpoint_rows(features_df)))
    return ToxicityModel(
        ngrams, lr_model.coefficients.toArray() * log_ratios, lr_model.intercept
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that ``text`` as a whole is toxic. Requires no shuffle.

    Rows are scored independently and without truncation, so duplicates get equal scores and empty input stays empty.
    Null or empty text is scored as having no known n-grams. Other columns pass through unchanged.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (_build_feature_lookup(model.ngrams), model)
    )

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        lookup, local_model = broadcast_model.value
        sums = np.array(
            [
                local_model.weights[_extract_features(text, lookup)].sum()
                for text in texts.to_pylist()
            ],
            float,
        )
        return pa.array(np.exp(-np.logaddexp(0, -(sums + local_model.bias))))

    return prepare_python_workers(documents).withColumn(
        output_col, predict_probability(_valid_text())
    )


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _select_ngrams(
    df: DataFrame, n_clean: int, n_toxic: int, min_g_statistic: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected n-grams and their log-count ratios, smoothed by one pseudocount split across the classes."""
    partial_counts = map_batches(df, _count_ngrams, "ngram int, clean long, toxic long")
    totals = partial_counts.groupBy("ngram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean_freq = F.col("clean")
    toxic_freq = F.col("toxic")
    toxic_prior = n_toxic / (n_clean + n_toxic)

    def g_test_term(observed: Column, prior: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / ((clean_freq + toxic_freq) * prior)),
        ).otherwise(0)

    g_statistic = g_test_term(toxic_freq, toxic_prior) + g_test_term(
        clean_freq, 1 - toxic_prior
    )
    log_ratio = F.log((toxic_freq + toxic_prior) / n_toxic) - F.log(
        (clean_freq + 1 - toxic_prior) / n_clean
    )
    selected = (
        totals.filter(g_statistic >= min_g_statistic)
        .select("ngram", log_ratio.alias("ratio"))
        .toArrow()
        .sort_by("ngram")
    )
    return selected["ngram"].to_numpy(), selected["ratio"].to_numpy()


def _count_ngrams(batches: Batches) -> Batches:
    """Pre-aggregate document frequencies in a fixed-size array, so each n-gram is shuffled once per task."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for batch in batches:
        for text, label in zip(
            batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True
        ):
            # NumPy increments a repeated index only once, so each n-gram counts once per text.
            counts[label][_hash_ngrams(text)] += 1
    seen_ngrams = np.flatnonzero(counts.any(axis=0))
    for ngrams in np.array_split(seen_ngrams, 1 + len(seen_ngrams) // (1 << 16)):
        clean_freq, toxic_freq = counts[:, ngrams].astype(np.int64)
        yield pa.record_batch(
            {"ngram": ngrams.astype(np.int32), "clean": clean_freq, "toxic": toxic_freq}
        )


def _build_feature_lookup(ngrams: np.ndarray) -> np.ndarray:
    """Build a lookup table from hash to 1-based feature index, with 0 for hashes that are not features."""
    feature_lookup = np.zeros(1 << _HASH_BITS, np.min_scalar_type(len(ngrams)))
    feature_lookup[ngrams] = np.arange(1, len(ngrams) + 1)
    return feature_lookup


def _extract_features(text: str, feature_lookup: np.ndarray) -> np.ndarray:
    indices = feature_lookup.take(_hash_ngrams(text))
    return np.unique(indices[indices > 0]).astype(np.int32) - 1


def _hash_ngrams(text: str) -> np.ndarray:
    """Return a text's n-gram hashes, possibly with duplicates. Very long texts are hashed in overlapping chunks."""
    padded = f" {text} "
    if len(padded) <= _CHUNK_CHARACTERS:
        return _hash_chunk(padded)
    is_present = np.zeros(1 << _HASH_BITS, bool)
    for start in range(0, len(padded), _CHUNK_CHARACTERS):
        is_present[
            _hash_chunk(padded[start : start + _CHUNK_CHARACTERS + LONGEST_NGRAM])
        ] = True
    return np.flatnonzero(is_present)


def _hash_chunk(text: str) -> np.ndarray:
    """Hash the n-grams in a chunk. An n-gram never spans words, but may include a separator at either end."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    folding_table = _case_folding_table()
    code_points = np.where(
        code_points < len(folding_table),
        folding_table.take(code_points, mode="clip"),
        code_points,
    )
    is_word_char = code_points != ord(" ")
    hashes = code_points
    within_word = np.ones(len(code_points), bool)
    ngram_hashes = []
    for length in range(2, LONGEST_NGRAM + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) + code_points[length - 1 :]
        within_word = within_word[:-1] & (is_word_char[length - 2 : -1] | (length == 2))
        if length >= SHORTEST_NGRAM:
            ngram_hashes.append(hashes[within_word])
    return np.concatenate(ngram_hashes) * np.uint32(0x9E3779B1) >> np.uint32(
        32 - _HASH_BITS
    )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a table for the Basic Multilingual Plane that lowercases alphanumerics and maps the rest to a space."""
    characters = map(chr, range(1 << 16))
    return np.array(
        [ord(char.lower()[0] if char.isalnum() else " ") for char in characters],
        np.uint32,
    )
