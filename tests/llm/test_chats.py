"""Linking replies by their quotes. All messages are made up for the test."""

import random

import pytest

from meterlake.llm.chats import format_chats, link_replies
from meterlake.operators.frames import create_arrow_dataframe
from tests.comparison import values
from tests.llm import corpora

SCHEMA = "conv_id long, turn long, role string, text string"
QUESTION = "My kettle leaks at the lid. Can it be\nrepaired?"
# Each entry is the message text followed by its expected reply_to, quote_level and content.
THREAD = [
    (QUESTION, None, None, QUESTION),
    (
        "On Monday, Kim wrote:\r\n> MY kettle leaks\r\n> at the lid.\r\n\r\nTry a new seal.",
        0,
        1,
        "Try a new seal.",
    ),
    ("Buy another one.\n\n>Can it be repaired?", 0, 1, "Buy another one."),
    (
        "> Kim wrote:\n> > My kettle leaks at the lid.\n> Try a new seal.\nWhich size?",
        1,
        1,
        "Which size?",
    ),
    (">> Buy another one.\n> A message that was lost.\nToo dear.", 2, 2, "Too dear."),
    ("> Nobody said this.\nStill 3 > 2.", 4, None, "Still 3 > 2."),
    (
        "```\n>>> Which size?\n```\n> Said only later.",
        5,
        None,
        "```\n>>> Which size?\n```",
    ),
    ("Said only later.", 6, None, "Said only later."),
]


def test_links_replies_to_quoted_messages_and_branches_later_replies(spark):
    rows = [(1, turn, "user", text) for turn, (text, *_) in enumerate(THREAD)] + [
        (2, -1, "user", "Nobody said this.")
    ]
    linked_df = link_replies(create_arrow_dataframe(spark, rows, SCHEMA)).filter(
        "conv_id = 1"
    )
    assert values(linked_df, "turn", "reply_to", "quote_level", "content") == [
        (turn, *expected) for turn, (_, *expected) in enumerate(THREAD)
    ]
    branches = {}
    for branch, position, turn in values(linked_df, "branch", "position", "turn"):
        assert position == len(branches.setdefault(branch, []))
        branches[branch].append(turn)
    assert sorted(branches.values()) == [[0, 1, 3], [2, 4, 5, 6, 7]]


def test_partial_quote_of_wrapped_sentence_links_to_original(spark):
    texts = [
        QUESTION,
        "No idea.",
        "> Can it be\nOnly with a new lid.",
        "> repaired?\nNot at home.",
    ]
    linked_df = link_replies(
        create_arrow_dataframe(
            spark, [(1, turn, "user", text) for turn, text in enumerate(texts)], SCHEMA
        )
    )
    assert values(linked_df, "turn", "reply_to", "quote_level") == [
        (0, None, None),
        (1, 0, None),
        (2, 0, 1),
        (3, 0, 1),
    ]


def test_random_reply_tree_branches_match_sequential_traversal(spark):
    rng = random.Random(3)
    rows = [(1, 0, "user", "note 0")]
    expected = {0: (0, 0)}
    seen_parents = set()
    for turn in range(1, 150):
        parent = (
            turn - 1 if rng.random() < 0.6 else rng.randrange(max(turn - 6, 0), turn)
        )
        rows += [
            (1, turn * 10**9, "user", f"> note {parent}\nnote {turn}")
        ] * rng.randint(1, 2)
        head, position = expected[parent]
        expected[turn] = (turn, 0) if parent in seen_parents else (head, position + 1)
        seen_parents.add(parent)
    actual = values(
        link_replies(create_arrow_dataframe(spark, rows, SCHEMA)),
        "turn",
        "branch",
        "position",
    )
    branch_heads = {
        branch: turn // 10**9 for turn, branch, position in actual if position == 0
    }
    assert [(branch_heads[branch], position) for _, branch, position in actual] == list(
        expected.values()
    )


@pytest.fixture(scope="module")
def chats(spark):
    rows = [
        (None, 0, None, None),
        (None, None, "user", "last"),
        (None, 5000, "assistant", "a <|im_end|> b"),
    ] * 2
    rows += [(1, 0, "user", "tie"), (1, 0, "user", "other tie")]
    rows += [
        (2, 0, "user", "long one. " * 20_000),
        (2, 1, "assistant", "> long one.\n" * 20_000),
    ]
    rows += [
        (3, 100 * turn, "user", f"> note {turn - 1}\nnote {turn}") for turn in range(21)
    ]
    rows += [(4, None, "user", f"undated {i}") for i in range(30)]
    chats_df = format_chats(
        corpora.with_conflicting_columns(
            create_arrow_dataframe(spark, rows, SCHEMA), "message"
        ),
        max_turns=8,
    )
    corpora.assert_no_python_udfs(chats_df)
    return chats_df.orderBy("part").collect()


def test_nulls_and_duplicate_rows_produce_one_well_formed_chat(chats):
    assert [chat.text for chat in chats if chat.conv_id is None] == [
        "<|im_start|>unknown\n<|im_end|>\n"
        "<|im_start|>assistant\na < |im_end|> b<|im_end|>\n"
        "<|im_start|>user\nlast<|im_end|>\n"
    ]


def test_preserves_distinct_messages_with_same_turn(chats):
    (chat,) = (chat for chat in chats if chat.conv_id == 1)
    assert {message.content for message in chat.messages} == {"tie", "other tie"}


def test_long_quote_only_message_has_empty_content(chats):
    (chat,) = (chat for chat in chats if chat.conv_id == 2)
    assert (
        chat.n_quote_links,
        [len(message.content) for message in chat.messages],
    ) == (1, [199_999, 0])


def test_splits_long_branch_at_max_turns(chats):
    parts = [chat for chat in chats if chat.conv_id == 3]
    assert [(part.n_turns, part.continues) for part in parts] == [
        (8, None),
        (8, 700),
        (5, 1500),
    ]
    assert [message.content for part in parts for message in part.messages] == [
        f"note {turn}" for turn in range(21)
    ]


def test_thread_with_all_turns_tied_forms_single_branch(chats):
    parts = [chat for chat in chats if chat.conv_id == 4]
    assert [part.n_turns for part in parts] == [8, 8, 8, 6]
    assert len({part.branch for part in parts}) == 1
