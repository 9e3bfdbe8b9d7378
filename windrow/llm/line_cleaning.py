"""Line-level cleaning: remove lines that fail a quality rule, then reject documents that lose too much text.

This preserves the article on a page with a menu and a cookie notice, whereas document-level filters would have to
keep or drop the whole page. Everything is a column expression, so there is no shuffle.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import text_or_empty

RULES = ("navigation", "boilerplate", "punctuation")

# Link and button captions, classified as navigation when they make up the whole line.
NAVIGATION_CAPTIONS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "log out",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "site map",
    "skip to content",
    "skip to main content",
)
# Phrases that mark a short line as boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)

_MENU_SEPARATOR = r"[|•·›]|\s[>»/]\s"
_NOISE_MARK = r"[!?#*$%&|<>^~=_\\]"
_TO_LAST_SENTENCE_END = r"""(?s)^.*(?:[.!?…؟।]["'”’»)\]]{0,3}(?=\s|$)|[。！？]|:$)"""


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the line-level quality rules.

    - Navigation: a standalone caption, or at least ``menu_items`` delimited items averaging at most
      ``item_words`` words.
    - Boilerplate: a line of at most ``boilerplate_words`` words that contains one of the ``phrases``.
    - Punctuation: complete sentences cover less than ``sentence_share`` of the line, or the line has at least
      ``noise_marks`` symbols and exclamation or question marks that make up more than ``noise_share`` of it.
    """

    captions: tuple[str, ...] = NAVIGATION_CAPTIONS
    menu_items: int = 3
    item_words: int = 4
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_words: int = 25
    sentence_share: float = 0.5
    noise_marks: int = 4
    noise_share: float = 0.12


def clean_lines(
    documents: DataFrame, rules: LineRules = LineRules(), max_lost_share: float = 0.4
) -> DataFrame:
    """Filter the lines of each row's ``text`` and add or replace the cleaning result columns.

    ``cleaned_text`` contains the passing lines, including blank ones, unchanged and in order.
    ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count removed lines by the first
    rule they fail. ``lost_share`` is the fraction of characters removed, ignoring whitespace around lines.
    ``kept`` is true if that fraction is at most ``max_lost_share`` and some text remains. Null, empty or blank
    texts have a ``lost_share`` of 0 and ``kept`` set to false. Rows are evaluated independently and without
    truncation, so duplicate rows get the same result and empty input returns no rows. Other columns are preserved.
    """

    def classify_line(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\r\v\f"))
        return F.struct(
            line.alias("line"),
            F.length(trimmed).alias("size"),
            _failed_rule(trimmed, rules).alias("rule"),
        )

    def count_chars(line_structs: Column) -> Column:
        return F.aggregate(
            line_structs, F.lit(0).cast("long"), lambda acc, line: acc + line["size"]
        )

    def count_failed_lines(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["rule"] == rule)).cast("long")

    lines = F.col("_lines")
    valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
    lost_share = F.zeroifnull(
        F.try_divide(count_chars(lines) - count_chars(valid_lines), count_chars(lines))
    )
    return (
        documents.withColumn(
            "_lines", F.transform(F.split(text_or_empty(), "\n"), classify_line)
        )
        .withColumn("cleaned_text", F.array_join(valid_lines["line"], "\n"))
        .withColumns({f"n_{rule}_lines": count_failed_lines(rule) for rule in RULES})
        .withColumns(
            {
                "lost_share": lost_share,
                "kept": (count_chars(valid_lines) > 0) & (lost_share <= max_lost_share),
            }
        )
        .drop("_lines")
    )


def _failed_rule(line: Column, rules: LineRules) -> Column:
    return (
        F.when(line == "", None)
        .when(_is_navigation(line, rules), "navigation")
        .when(_is_boilerplate(line, rules), "boilerplate")
        .when(_is_badly_punctuated(line, rules), "punctuation")
    )


def _is_navigation(line: Column, rules: LineRules) -> Column:
    item_count = _count_matches(line, _MENU_SEPARATOR) + 1
    is_menu = (item_count >= rules.menu_items) & (
        _count_matches(line, r"[\p{L}\p{N}]+") <= rules.item_words * item_count
    )
    return (
        line.rlike(rf"(?iU)^\W*+(?:{_regex_alternation(rules.captions)})\W*+$")
        | is_menu
    )


def _is_boilerplate(line: Column, rules: LineRules) -> Column:
    is_long = line.rlike(rf"^(?:\S++\s++){{{rules.boilerplate_words}}}")
    return ~is_long & line.rlike(rf"(?iu)\b(?:{_regex_alternation(rules.phrases)})\b")


def _is_badly_punctuated(line: Column, rules: LineRules) -> Column:
    line_length = F.length(line)
    noise_count = _count_matches(line, _NOISE_MARK)
    sentence_chars = F.length(F.regexp_extract(line, _TO_LAST_SENTENCE_END, 0))
    is_noisy = (noise_count >= rules.noise_marks) & (
        noise_count > rules.noise_share * line_length
    )
    return (sentence_chars < rules.sentence_share * line_length) | is_noisy


def _count_matches(line: Column, pattern: str) -> Column:
    return F.regexp_count(line, F.lit(pattern))


def _regex_alternation(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"
