"""Tests for line-level cleaning and the resulting document filtering. The pages are synthetic."""

from tests.builders import sorted_rows
from tests.llm.corpora import LONG_TEXT, documents, prose, with_conflicting_columns
from windrow.llm.jobs import line_quality
from windrow.llm.line_cleaning import RULES, clean_lines
from windrow.llm.text_statistics import with_text_statistics
from windrow.sources.tables import read_table

LINES = {
    "Home | News | Sport | About us": "navigation",
    "Shop > Garden > Hand tools": "navigation",
    "  Read more...": "navigation",
    "We use cookies to improve this site.": "boilerplate",
    "© 2020 Example Ltd. All Rights Reserved.": "boilerplate",
    "cheap watches best price free shipping": "punctuation",
    "WIN!! A!! PRIZE!! NOW!!": "punctuation",
    "Hi. and then a long tail of words that never comes to any end": "punctuation",
    "She went home.": None,
    'He asked, "Why?"\r': None,
    "The harvest was good this year. [3]": None,
    "You will need the following:": None,
    "今日は晴れです。": None,
    "Either a | b or b | c may be written here, as the manual explains at some length.": None,
    f"The court read the privacy policy {'and then went on ' * 6}to rule.": None,
}


def test_lines_are_flagged_by_expected_rule(spark):
    counts = sorted_rows(
        clean_lines(documents(spark, LINES)),
        "doc_id",
        *(f"n_{rule}_lines" for rule in RULES),
    )
    failed_rules = [
        next((rule for rule, count in zip(RULES, row[1:]) if count), None)
        for row in counts
    ]
    assert dict(zip(LINES, failed_rules)) == LINES


def test_cleaned_document_is_kept_unless_too_much_text_is_removed(spark):
    article = f"{prose(1)}\n\n{prose(2)}"
    menu = "Home | News | Sport"
    texts = [
        f"{menu}\n{article}\nAll rights reserved.",
        f"{menu}\nShort.",
        "abcd\nsixes.",
        "abcde\nsixes.",
    ]
    assert sorted_rows(
        clean_lines(documents(spark, texts)), "doc_id", "cleaned_text", "kept"
    ) == [
        (0, article, True),
        (1, "Short.", False),
        (2, "sixes.", True),
        (3, "sixes.", False),
    ]


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n\t",
        LONG_TEXT,
        LONG_TEXT.replace("\n", " "),
        "x" * 1_000_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "cleaned_text", "n_words", "_lines"
    )
    cleaned_df = clean_lines(with_text_statistics(docs.union(docs.limit(1))))
    assert sorted_rows(cleaned_df, "doc_id", "n_words", "lost_share", "kept") == [
        *[(0, 0, 0.0, False)] * 2,
        (1, 0, 0.0, False),
        (2, 0, 0.0, False),
        (3, 300_000, 0.0, True),
        (4, 300_000, 0.0, True),
        (5, 1, 1.0, False),
    ]


def test_quality_filter_matches_labels_within_tolerance(spark, medium_dir):
    labelled_df = line_quality(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    outcomes = sorted_rows(labelled_df.filter("NOT base_failed"), "quality", "kept")
    assert outcomes.count((1, False)) <= 0.01 * outcomes.count((1, True))
    assert outcomes.count((0, True)) <= 0.1 * outcomes.count((0, False))
