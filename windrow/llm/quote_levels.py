"""Split a message into its author's original text and its quoted passages, by quote level."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

from xxhash import xxh3_64_intdigest

# Minimum length for a line to be matched on its own. Shorter lines are too common to identify a source.
MIN_LINE_CHARACTERS = 20

_QUOTE_MARKS = re.compile(r" {0,3}>[> \t]*")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb[^:]{0,80}|a écrit|escribió) ?:$", re.IGNORECASE
)
_BLANK_LINES = re.compile(r"\n{3,}")


def parse_message(text: str, scope: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return a message's unquoted text and distinct passages as (hash, quote level, weight); level 0 is unquoted.

    Passages are paragraphs (robust to re-wrapping) and lines (robust to trimming). Each level's full text combined
    with the level it quotes forms an extra, higher-weight passage that disambiguates common replies such as "Yes."
    """
    lines = _drop_attributions(list(_parse_quote_levels(text)))
    passage_weights: dict[tuple[str, int], int] = {}
    paragraphs_by_level = defaultdict(list)
    for (level, has_text), line_group in groupby(
        lines, lambda line: (line[0], bool(line[1].strip()))
    ):
        if has_text:
            normalized_lines = [_normalise(content) for _, content in line_group]
            paragraph = " ".join(normalized_lines)
            paragraphs_by_level[level].append(paragraph)
            passage_weights |= {
                (line, level): len(line)
                for line in normalized_lines
                if len(line) >= MIN_LINE_CHARACTERS
            }
            passage_weights[paragraph, level] = len(paragraph)
    for level, paragraphs in paragraphs_by_level.items():
        if level + 1 in paragraphs_by_level:
            level_text = " ".join(paragraphs)
            passage_weights[
                f"{level_text}\n{' '.join(paragraphs_by_level[level + 1])}", level
            ] = 3 * len(level_text)

    unquoted_text = _BLANK_LINES.sub(
        "\n\n", "\n".join(content for level, content in lines if level == 0)
    ).strip("\n")
    hashed_passages = [
        (_hash_passage(scope, passage), level, weight)
        for (passage, level), weight in passage_weights.items()
    ]
    return unquoted_text, hashed_passages


def _parse_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level and content. Inside an unquoted code fence, ``>`` is not a quote marker."""
    in_code_fence = False
    for line in text.replace("\r\n", "\n").split("\n"):
        quote_prefix = None if in_code_fence else _QUOTE_MARKS.match(line)
        if quote_prefix:
            yield quote_prefix[0].count(">"), line[quote_prefix.end() :]
        else:
            in_code_fence ^= line.startswith("```") and line.count("```") == 1
            yield 0, line


def _drop_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Drop attribution lines such as "Ann wrote:" when the next non-blank line has a deeper quote level."""
    filtered_lines, next_level = [], 0
    for level, content in reversed(lines):
        if not (next_level > level and _ATTRIBUTION.search(content.rstrip()[-100:])):
            filtered_lines.append((level, content))
        if content.strip():
            next_level = level
    return filtered_lines[::-1]


def _normalise(content: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", content).casefold().split())


def _hash_passage(scope: str, passage: str) -> int:
    return xxh3_64_intdigest(passage.encode(), xxh3_64_intdigest(scope.encode())) - (
        1 << 63
    )
