"""Tests for threading replies by their quoted text. All messages and names are synthetic."""

import pytest

from tests.builders import make_df, sorted_rows
from tests.llm.corpora import prose, with_conflicting_columns
from windrow.llm.quotations import build_chat_transcripts, thread_messages
from windrow.llm.quote_levels import parse_message
from windrow.plans.joins import BROADCAST_LIMIT_SETTING
from windrow.plans.lineage import checkpoint_rows
from windrow.session import default_settings

SCHEMA = "message_id long, sent_order long, forum string, text string"
QUESTION = "Does the pump run in winter?\nIt stands outside the barn."
REWRAPPED = (
    "Ann wrote:\n> does the pump run\n> in winter? It stands outside  the barn.\n\nYes."
)
INTERLEAVED = (
    "> It stands outside the barn.\nCover it.\n> never said by anyone\nOr not."
)
NESTED = (
    "Thanks!\n> Yes.\n>> Does the pump run in winter?\n> > It stands outside the barn."
)
LONG_TEXT = prose(4, 50_000)
# Input message row -> expected (parent_id, conversation_id, turn, text with quotes removed).
MESSAGES = {
    (9, 10, "farm", QUESTION): (None, 9, 0, QUESTION),
    (2, 20, "farm", REWRAPPED): (9, 9, 1, "Yes."),
    (3, 30, "farm", INTERLEAVED): (9, 9, 2, "Cover it.\nOr not."),
    # The nested quote disambiguates the two "Yes." messages. Without it, the latest one is the parent.
    (4, 40, "farm", "Yes."): (None, 4, 0, "Yes."),
    (5, 50, "farm", NESTED): (2, 9, 3, "Thanks!"),
    (6, 50, "farm", "> Yes.\nReally?"): (4, 4, 1, "Really?"),
    (7, 70, "farm", "Agreed.\n> A mail that was lost.\n> > Really?"): (
        6,
        4,
        2,
        "Agreed.",
    ),
    (8, 80, "town", "> Really?\nAnother forum."): (None, 8, 0, "Another forum."),
    (1, None, "farm", "> Thanks!\nToo early to quote that."): (
        None,
        1,
        0,
        "Too early to quote that.",
    ),
    (10, 90, None, None): (None, 10, 0, ""),
    (11, 91, None, LONG_TEXT): (None, 11, 0, LONG_TEXT),
    (12, 2**62, None, "> " + LONG_TEXT.replace("\n", "\n> ")): (11, 11, 1, ""),
}


@pytest.fixture(scope="module")
def linked(spark):
    rows = [*MESSAGES, (4, 40, "farm", "Yes."), (None, 0, "farm", "Yes.")]
    return checkpoint_rows(
        thread_messages(
            with_conflicting_columns(
                make_df(spark, SCHEMA, rows), "turn", "hash", "source"
            ),
            scope="forum",
        )
    )


def test_links_messages_to_parents_and_strips_quotes(linked):
    actual = {
        row[0]: row[1:]
        for row in sorted_rows(
            linked, "message_id", "parent_id", "conversation_id", "turn", "text"
        )
    }
    assert actual == {message[0]: expected for message, expected in MESSAGES.items()}
    assert sorted_rows(linked.filter("quote_level > 1"), "message_id", "source") == [
        (7, "unrelated")
    ]
    assert linked.count() == len(MESSAGES)


def test_transcripts_preserve_reply_order_and_limit_turns_per_part(linked):
    transcripts_df = build_chat_transcripts(linked, role="forum", turns_per_part=3)
    parts = sorted_rows(
        transcripts_df.filter("conversation_id = 9"), "part", "messages"
    )
    assert [[message.content for message in messages] for _, messages in parts] == [
        [QUESTION, "Yes.", "Cover it.\nOr not."],
        ["Thanks!"],
    ]


def test_message_id_breaks_ties_for_identical_text_and_sent_order(spark):
    texts = {
        message_id: "> Me too.\nWhy?" if message_id % 3 == 0 else "Me too."
        for message_id in range(900)
    }
    messages_df = make_df(
        spark,
        SCHEMA,
        [(message_id, None, None, text) for message_id, text in texts.items()],
    ).repartition(4)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = sorted_rows(
            thread_messages(messages_df), "message_id", "parent_id", "turn"
        )
    assert actual == [
        (n, n - 1, 1) if n and n % 3 == 0 else (n, None, 0) for n in texts
    ]


def test_uses_only_latest_message_version_with_broadcast_disabled(spark):
    versions = [(1, 1, None, "A draft."), *[(1, 2, None, "As sent.")] * 50]
    replies = [
        (2, 3, None, "> A draft.\nOld."),
        *[(3, 3, None, "> As sent.\nNew.")] * 2,
    ]
    messages_df = with_conflicting_columns(
        make_df(spark, SCHEMA, versions + replies),
        "_version",
        "_latest",
        "_passages",
        "place",
    )
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        actual = sorted_rows(
            thread_messages(messages_df), "message_id", "parent_id", "text"
        )
    assert actual == [(1, None, "As sent."), (2, None, "Old."), (3, 1, "New.")]


def test_empty_input_returns_no_rows(spark):
    assert thread_messages(make_df(spark, SCHEMA, [])).isEmpty()


def test_preserves_code_and_sentences_that_resemble_quotes():
    text = "As she wrote:\nrun this\n```\n>>> 1 + 1\n```"
    unquoted_text, passages = parse_message(text, "")
    assert unquoted_text == text and {level for _, level, _ in passages} == {0}
