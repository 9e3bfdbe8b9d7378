"""Word, symbol and repetition counts that describe a text independently of any cleaning applied to it."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import utf8_bytes
from windrow.llm.workers import prepare_python_workers

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def with_text_statistics(documents: DataFrame, ngram_size: int = 8) -> DataFrame:
    """Add or replace five count columns computed over the full ``text``. All are zero for null or empty text.

    Words are split on ASCII whitespace; ``n_words`` counts them and ``word_chars`` counts their code points.
    ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. ``n_repeat_words`` counts the words covered by any repeated n-gram of ``ngram_size`` words.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        counts = [_compute_statistics(text, ngram_size) for text in texts.to_pylist()]
        return pa.array(counts, pa.struct([(name, pa.int64()) for name in STATISTICS]))

    documents = prepare_python_workers(documents)
    statistics = compute_batch_statistics(utf8_bytes())
    return documents.withColumns({name: statistics[name] for name in STATISTICS})


def _compute_statistics(text: bytes, ngram_size: int) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words, ngram_size),
    )


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_size)), strict=False))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    repeat_starts = np.flatnonzero(
        np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1
    )
    return int(np.minimum(np.diff(repeat_starts), ngram_size).sum()) + ngram_size
