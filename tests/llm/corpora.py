"""Small synthetic corpora and the edge cases that every operator must handle."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_arrow_table, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_WORDS = [
    prefix + suffix
    for prefix in "b dr f gl k m pl st".split()
    for suffix in "an el ix or üm".split()
]


def prose(seed: int, words: int = 60) -> str:
    """Generate sentences of random pseudo-words, two sentences per line."""
    rng = random.Random(seed)
    sentences = [
        " ".join(rng.choices(_WORDS, k=10)).capitalize() + "."
        for _ in range(words // 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 2]) for start in range(0, len(sentences), 2)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "two words",
    "ÄB äb İ ẞ ΣΑΣ",
    "no break em\u0085next\x1cfile \x00 nul",
    "emoji 👩‍👩‍👧 and 漢字。 It's we'll they'RE 'tis",
    "<|endoftext|> # * $ % & | < >",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "a b c d e f g h " * 5,
    prose(1),
    prose(1),
]
LONG_TEXT = prose(2, words=300_000)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with operator outputs or common intermediate columns."""
    common_names = (
        "key",
        "count",
        "rows",
        "row",
        "label",
        "score",
        "kept",
        "start",
        "length",
        "ids",
        "value",
        "component",
    )
    return df.withColumns(
        dict.fromkeys((*common_names, *extra_names), F.lit("unrelated"))
    )


def write_corpus(data_dir: Path, texts, labels=()) -> str:
    """Write the corpus tables as Parquet, storing each text as both a document and a page."""
    rows = [
        (
            doc_id,
            text,
            None,
            "web" if doc_id % 2 else None,
            None if text is None else len(text),
        )
        for doc_id, text in enumerate(texts)
    ]
    pages = [
        (doc_id, source and f"https://example.com/{doc_id}", text)
        for doc_id, text, _, source, _ in rows
    ]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("page_id long, url string, html string", pages),
        data_dir / "pages.parquet",
    )
    pq.write_table(
        make_arrow_table("doc_id long, toxic long", labels), data_dir / "labels.parquet"
    )
    return str(data_dir)
