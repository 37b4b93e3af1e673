"""Tests for quotation linking and reply ordering. All messages are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import make_df, get_query_plan
from weirlake.llm.quotations import build_chat_transcripts, link_quotations
from weirlake.llm.reply_order import order_replies, order_short_replies

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"

THREAD = [
    (1, 10, "ann", "Shall we meet at the harbour? I can bring the maps."),
    (
        1,
        20,
        "bo",
        "Today Ann wrote:\r\n> shall we meet at\r\n> the HARBOUR\r\n\r\nYes, at nine.",
    ),
    (1, 30, "cy", "> I can bring the maps.\nPlease do, as 3 > 2."),
    (
        1,
        40,
        "ann",
        "Too early.\n\n> > Shall we meet at the harbour?\n>\n> Yes, at nine.",
    ),
    (1, 50, "bo", "> Words from some other list.\nTen, then."),
]
EDGE_CASE_MESSAGES = [
    (2, 1, "di", "> Yes, at nine.\nNot from here."),
    (None, None, None, None),
    (None, 1, None, ""),
    (3, 1, "ed", "Same words."),
    (3, 2, "ed", "Same words."),
    (3, 3, "flo", "one"),
    (3, 3, "gus", "two"),
    (3, 4, "flo", ">Same words."),
    (4, 1, "hal", "\n".join(f"line {i}" for i in range(20_000))),
    (4, 2, "ida", "aside"),
    (4, 3, "jo", "".join(f"> line {i}\n" for i in range(20_000)) + "Long!"),
]


@pytest.fixture(scope="module", params=[256, 0], ids=["as short", "as long"])
def linked(spark, request):
    messages_df = make_df(spark, THREAD * 2 + EDGE_CASE_MESSAGES, MESSAGE_SCHEMA)
    messages_df = messages_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    return link_quotations(messages_df, short_conversation=request.param)


def collect_conversation(linked_df, conv_id, *columns):
    conversation_df = linked_df.where(col("conv_id").eqNullSafe(conv_id)).orderBy(
        "position"
    )
    return conversation_df.select(*columns).collect()


def test_replies_are_threaded_under_quoted_messages(linked):
    assert collect_conversation(
        linked, 1, "turn", "depth", "reply_to", "quotes", "text"
    ) == [
        (10, 0, None, [], THREAD[0][3]),
        (20, 1, 10, [(1, 10)], "Yes, at nine."),
        (40, 2, 20, [(1, 20), (2, 10)], "Too early."),
        (50, 3, 40, [], "Ten, then."),
        (30, 1, 10, [(1, 10)], "Please do, as 3 > 2."),
    ]
    assert not re.search("Python|Pandas|ArrowEval", get_query_plan(linked))


def test_edge_case_conversations(linked):
    assert collect_conversation(linked, 2, "reply_to", "text") == [
        (None, "Not from here.")
    ]
    assert collect_conversation(linked, None, "turn", "position", "text") == [
        (None, 0, None),
        (1, 1, ""),
    ]
    expected_with_ties = [(1, None), (2, 1), (3, 2), (3, 3), (4, 2)]
    assert collect_conversation(linked, 3, "turn", "reply_to") == expected_with_ties
    assert collect_conversation(linked, 4, "reply_to", "text")[1:] == [
        (1, "aside"),
        (1, "Long!"),
    ]


def test_transcripts_are_split_at_max_messages(linked):
    parts = (
        build_chat_transcripts(linked, max_messages=3)
        .where("conv_id = 1")
        .orderBy("part")
        .collect()
    )
    roles = [[message.role for message in part.messages] for part in parts]
    assert roles == [["ann", "bo", "ann"], ["bo", "cy"]]


def test_short_conversations_are_shuffled_once(spark):
    linked_df = link_quotations(make_df(spark, THREAD, MESSAGE_SCHEMA))
    assert len(re.findall("hashpartitioning", get_query_plan(linked_df))) == 1


def test_splitting_skewed_conversation_preserves_results(spark, vast):
    rng = random.Random(8)

    def make_message(conv_id, turn):
        nested_quote, direct_quote, body = (
            f"Remark {rng.randrange(6)}." for _ in range(3)
        )
        return (
            conv_id,
            turn // 2,
            "kim",
            rng.choice([f"> > {nested_quote}\n> {direct_quote}\n{body}", body, None]),
        )

    rows = [
        make_message(conv_id, turn)
        for conv_id, size in {None: 30, 1: 5}.items()
        for turn in range(size)
    ]
    unsplit_rows = link_quotations(make_df(spark, rows, MESSAGE_SCHEMA)).collect()
    split_rows = link_quotations(
        make_df(vast, rows * 2, MESSAGE_SCHEMA), short_conversation=10
    ).collect()
    assert any(len(row.quotes) == 2 for row in unsplit_rows)
    assert sorted(split_rows, key=repr) == sorted(unsplit_rows, key=repr)


@pytest.mark.parametrize("order", [order_replies, order_short_replies])
def test_skewed_conversation_order_matches_depth_first_traversal(vast, order):
    rng = random.Random(5)
    parents = [None, *(rng.choice([0, n, n, rng.randint(0, n)]) for n in range(59))]

    def traverse_depth_first(node, depth):
        yield node, depth
        for reply in (reply for reply, parent in enumerate(parents) if parent == node):
            yield from traverse_depth_first(reply, depth + 1)

    rows = [(1, *edge) for edge in enumerate(parents)] + [
        (2, 0, None),
        (2, 1, 0),
        (2, 2, 0),
    ]
    ordered_df = order(
        make_df(vast, rows, "conversation long, number long, parent long")
    )
    expected = [
        (1, position, *step) for position, step in enumerate(traverse_depth_first(0, 0))
    ]
    expected += [(2, 0, 0, 0), (2, 1, 1, 1), (2, 2, 2, 1)]
    positions_df = ordered_df.select("conversation", "position", "number", "depth")
    assert sorted(positions_df.collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert link_quotations(make_df(spark, [], MESSAGE_SCHEMA)).collect() == []
