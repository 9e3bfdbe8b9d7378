"""Tests for the extendible hash index against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest

from tests.builders import make_df, sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)
from windrow.llm import exact_dedup
from windrow.llm.exact_dedup import TextIndex
from windrow.llm.hash_directory import KEY_BITS, ROOT_BUCKET, Directory
from windrow.sources import folders

SCHEMA = "doc_id long, text string"


def expected_duplicate_groups(rows, existing_rows=()) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in [*existing_rows, *rows]:
        groups[(text or "").encode().lower()].append(doc_id)
    keyed_rows = ((doc_id, (text or "").encode().lower()) for doc_id, text in rows)
    return sorted(
        (
            doc_id,
            max(groups[key]),
            len(groups[key]),
            doc_id == max(groups[key]),
            hashlib.sha256(key).hexdigest(),
        )
        for doc_id, key in keyed_rows
    )


@pytest.mark.parametrize(
    "key_bits", [KEY_BITS, 4], ids=["no collisions", "long chains"]
)
def test_edge_case_rows_are_grouped_by_text_bytes(spark, folder, key_bits):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT + ".", LONG_TEXT]),
        (3, "one"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, [*rows, (None, "one")]), "keep_id", "bucket"
    )
    index = TextIndex(spark, folder, bucket_bytes=1 << 16, key_bits=key_bits)
    assert sorted_rows(index.add(docs)) == expected_duplicate_groups(rows)


def test_buckets_split_on_overflow_and_incremental_load_rewrites_only_affected_buckets(
    spark, folder
):
    initial_rows = [(doc_id, prose(doc_id % 60)) for doc_id in range(80)]
    index = TextIndex(spark, folder, bucket_bytes=6000)
    assert sorted_rows(
        index.add(make_df(spark, SCHEMA, initial_rows))
    ) == expected_duplicate_groups(initial_rows)
    initial_buckets = index.buckets()
    assert len(initial_buckets) >= 4

    new_rows = [(-1, prose(7).upper().replace("Ü", "ü")), (100, prose(7))]
    reopened = TextIndex(spark, folder, bucket_bytes=6000)
    assert sorted_rows(
        reopened.add(make_df(spark, SCHEMA, new_rows))
    ) == expected_duplicate_groups(new_rows, initial_rows)
    assert len(index.buckets().items() - initial_buckets.items()) == 1


def test_failed_load_leaves_index_unchanged(spark, folder, monkeypatch):
    index = TextIndex(spark, folder)
    rows = [(1, "a"), (2, "A")]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(folders, "make_marker", None)
        index.add(make_df(spark, SCHEMA, rows))
    assert sorted_rows(
        index.add(make_df(spark, SCHEMA, rows))
    ) == expected_duplicate_groups(rows)


def test_hot_key_is_emitted_once_per_task_despite_combiner_overflows(monkeypatch):
    monkeypatch.setattr(exact_dedup, "_COMBINE_BYTES", 2000)
    rows = [(b"hot" if n % 3 == 0 else b"text %d" % n, n, 1) for n in range(3000)]
    combined = list(exact_dedup._combine_duplicates(iter(rows)))
    assert [entry for entry in combined if entry[0] == b"hot"] == [(b"hot", 2997, 1000)]
    assert len(combined) == 2001


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = Directory([ROOT_BUCKET])
    low, high = directory.split(ROOT_BUCKET)
    directory.split(low)
    assert directory.slots.tolist() == [0b100, 0b101, 0b11, 0b11]
    directory.split(high)
    assert (directory.depth, directory.bucket_of(2**KEY_BITS - 1)) == (2, 0b111)
