"""Test the toxicity classifier's accuracy on held-out data. The toxic terms are invented words."""

import math
import random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from windrow.llm.jobs import toxicity_scores
from windrow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from windrow.sources.tables import read_table

SCHEMA = "text string, label long"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        (f"{prose(n)} snorkwit" if n % 5 == 0 else prose(n), int(n % 5 == 0))
        for n in range(200)
    ]
    return train_toxicity(
        make_df(spark, SCHEMA, [*rows, (None, 0), ("snorkwit", None), ("snorkwit", 2)])
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    confusion_matrix = {
        row[:2]: row[2]
        for row in sorted_rows(
            scored_df.filter("held_out").groupBy("toxic", "predicted").count()
        )
    }
    assert (
        confusion_matrix[1, 1]
        / (confusion_matrix[1, 1] + confusion_matrix.get((1, 0), 0))
        > 0.8
    )
    assert confusion_matrix.get((0, 1), 0) / confusion_matrix[0, 0] < 0.02


def test_held_out_accuracy_is_robust_to_duplicates_of_long_toxic_document(
    spark, large_dir
):
    labelled_df = read_table(spark, large_dir, "documents").join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    labelled_df = labelled_df.withColumnRenamed("toxic", "label")
    is_held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    train_df = labelled_df.filter(~is_held_out).select("text", "label")
    longest_toxic_df = (
        train_df.filter("label = 1").orderBy(F.length("text").desc(), "text").limit(1)
    )
    trained_model = train_toxicity(
        train_df.union(spark.range(3000).crossJoin(longest_toxic_df).drop("id"))
    )
    scored_df = score_toxicity(labelled_df.filter(is_held_out), trained_model)
    clean_counts, toxic_counts = sorted_rows(
        scored_df.groupBy("label").agg(F.count_if(F.col("score") >= 0.5), F.count("*"))
    )
    assert toxic_counts[1] / toxic_counts[2] > 0.8
    assert clean_counts[1] / clean_counts[2] < 0.02


def test_ngrams_with_enough_evidence_are_selected_regardless_of_rank(spark):
    rng = random.Random(0)
    long_toxic_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(300)
    )
    suffixes = [long_toxic_text] * 30 + ["snorkwit"] * 20 + [""] * 200
    rows = [
        (f"{prose(n)} {suffix}", int(bool(suffix))) for n, suffix in enumerate(suffixes)
    ]
    trained_model = train_toxicity(make_df(spark, SCHEMA, rows))
    scored_df = score_toxicity(
        documents(spark, [f"{prose(900)} snorkwit", long_toxic_text, prose(901)]),
        trained_model,
    )
    assert [score >= 0.5 for _, score in sorted_rows(scored_df, "doc_id", "score")] == [
        True,
        True,
        False,
    ]
    assert len(trained_model.ngrams) > 6000


def test_training_deduplicates_by_text_and_label(spark):
    trained_model = train_toxicity(
        make_df(spark, SCHEMA, [("snorkwit", 1), ("snorkwit", 0), (prose(1), 0)] * 50)
    )
    assert len(trained_model.ngrams) == 0 and trained_model.bias == pytest.approx(
        math.log(1.5 / 3)
    )


def test_detects_toxic_term_in_variant_forms_and_at_end_of_long_text(spark, model):
    texts = [
        "SNORKWIT!",
        "such snorkwittery",
        f"{LONG_TEXT} snorkwit",
        LONG_TEXT,
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_toxicity(with_conflicting_columns(documents(spark, texts)), model)
    scores = [score for _, score in sorted_rows(scored_df, "doc_id", "score")]
    assert [score >= 0.5 for score in scores] == [True] * 3 + [False] * (len(texts) - 3)
    assert scores[4] == scores[5] == pytest.approx(1 / (1 + math.exp(-model.bias)))


def test_save_and_load_preserves_scores(spark, model, folder):
    model.save(spark, f"{folder}/model")
    df = documents(spark, ["snorkwit", prose(1)])
    loaded_model = ToxicityModel.load(spark, f"{folder}/model")
    assert sorted_rows(score_toxicity(df, loaded_model)) == sorted_rows(
        score_toxicity(df, model)
    )


@pytest.mark.parametrize(
    ("labels", "toxic"), [([], False), ([0, 0], False), ([1, 1], True), ([0, 1], False)]
)
def test_score_falls_back_to_prior_without_informative_ngrams(spark, labels, toxic):
    prior_model = train_toxicity(
        make_df(spark, SCHEMA, [("same text", label) for label in labels])
    )
    assert (
        score_toxicity(documents(spark, ["same text"]), prior_model).first().score
        >= 0.5
    ) is toxic
