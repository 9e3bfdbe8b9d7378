"""Tests that every pipeline stage is applied and clean documents are retained. Insults and credentials are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from tests.builders import make_df, sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from windrow.llm.secret_scan import REDACTION
from windrow.plans.joins import BROADCAST_LIMIT_SETTING
from windrow.session import default_settings

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_expected_content(spark, tmp_path):
    clean_texts = [prose(n) for n in range(80)]
    secret = hashlib.sha1(b"made up").hexdigest()
    toxic_texts = [f"{prose(n)} snorkwit" for n in range(80, 100)]
    special_cases = [
        f"Snorkwit! {prose(100)}",
        clean_texts[0],
        LONG_TEXT,
        f"{LONG_TEXT}\n",
        f"token={secret}",
        None,
        "",
    ]
    labels = [(doc_id, int(doc_id >= 80)) for doc_id in range(100)]
    data_dir = write_corpus(tmp_path, clean_texts + toxic_texts + special_cases, labels)
    pieces_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    remaining_ids, input_dtypes = (
        set(range(107)),
        spark.read.parquet(f"{data_dir}/documents.parquet").dtypes,
    )
    for name, removed_ids in zip(STAGES, [range(80, 101), [0, 105], [103], []]):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        remaining_ids -= set(removed_ids)
        assert (sorted_rows(stage_df, "doc_id"), stage_df.dtypes) == (
            [(doc_id,) for doc_id in sorted(remaining_ids)],
            input_dtypes,
        )
    assert sorted_rows(stage_df.filter("doc_id = 104"), "text", "n_chars") == [
        (f"token={REDACTION}", 16)
    ]
    assert sorted_rows(pieces_df.groupBy("doc_id").sum("length")) == sorted_rows(
        pieces_df.select("doc_id", "doc_tokens").distinct()
    )
    assert {doc_id for (doc_id,) in sorted_rows(pieces_df, "doc_id")} == remaining_ids


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [1, 2, 3, 3, 4, None]),
        ("exact_dedup", [2, 3, 4]),
        ("simhash_dedup", [1, 3, 4]),
    ],
)
def test_filters_handle_edge_case_rows_with_broadcast_disabled(
    spark, odd_corpus, name, kept
):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, prose(1)),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [(*row, None, None, None) for row in rows]),
        "keep_id",
    )
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        result_df = STAGES[name](spark, docs, odd_corpus)
        assert (sorted_rows(result_df, "doc_id"), result_df.dtypes) == (
            [(doc_id,) for doc_id in kept],
            docs.dtypes,
        )
