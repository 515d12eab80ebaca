"""Tests for chat snapshot deduplication and rendering. All conversations are synthetic."""

from collections import Counter, defaultdict
from random import Random

import pytest

from firmfold.llm.chats import ChatTemplate, deduplicate_snapshots, render_chats
from firmfold.llm.tables import SCHEMAS
from tests.llm.support import with_conflicting_columns
from tests.support import get_final_plan, create_df, settings

CONVERSATIONS_SCHEMA = SCHEMAS["conversations"]


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_removes_duplicate_and_prefix_snapshots(spark, turns_per_part):
    rng = Random(0)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = {n: (turns[0], *rng.choices(turns, k=rng.randrange(7))) for n in range(400)}
    rows = [
        (n, n % 5 + i * (1 + n % 2), *turn)
        for n, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)

    prefixes = {chat[:size] for chat in chats.values() for size in range(len(chat))}
    first_ids = {chat: n for n, chat in reversed(chats.items())}
    counts = Counter(chats.values())
    expected = {
        (n, len(chat), counts[chat]): chat
        for chat, n in first_ids.items()
        if chat not in prefixes
    }
    actual = defaultdict(tuple)
    deduplicated_df = deduplicate_snapshots(
        create_df(spark, rows, CONVERSATIONS_SCHEMA), turns_per_part
    )
    for row in deduplicated_df.orderBy("part").collect():
        assert len(row.turns) <= turns_per_part
        actual[row.conv_id, row.n_turns, row.n_copies] += tuple(map(tuple, row.turns))
    assert actual == expected


@pytest.mark.parametrize("number", [5, None])
def test_many_tied_turns_are_split_into_bounded_parts(spark, number):
    texts = [f"line {n:04}" for n in range(700)]
    rows = [(1, number, "user", text) for text in texts] + [
        (1, number, "user", texts[3])
    ] * 300
    rows += [(2, i, "user", text) for i, text in enumerate(texts[:650])]
    rows += [(3, i, "user", text) for i, text in enumerate(texts)]
    rows += [(4, 0, "user", "alone")] * 100
    Random(0).shuffle(rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        *parts, single_turn_chat = sorted(
            deduplicate_snapshots(
                create_df(spark, rows, CONVERSATIONS_SCHEMA), 64
            ).collect()
        )
    assert [part[:4] for part in parts] == [(1, i, 700, 2) for i in range(11)]
    assert [len(part.turns) for part in parts] == [64] * 10 + [60]
    assert [turn.text for part in parts for turn in part.turns] == texts
    assert single_turn_chat == (4, 0, 1, 1, [("user", "alone")])


def test_renders_edge_case_rows_without_python_udfs(spark):
    long_text = "x" * 500_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [
        (1, 1, "user", "a"),
        (None, 0, "user", "lost"),
        (2, -4, "user", long_text),
        (3, 9, "unknown", ""),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, rows, CONVERSATIONS_SCHEMA), "section", "part", "turns", "high"
    )
    rendered_df = render_chats(
        deduplicate_snapshots(turns_df), ChatTemplate("", ": ", "|")
    )
    assert {
        row.conv_id: row.text for row in rendered_df.where("part = 0").collect()
    } == {
        1: "unknown: |user: a|user: b|",
        2: f"user: {long_text}|",
    }
    assert [row.text for row in rendered_df.where("part = 1").collect()] == [
        "user: last|"
    ]
    assert not any(
        keyword in get_final_plan(rendered_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_trained_spans_cover_assistant_responses_and_end_markers(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "é😀<|im_end|>"),
        ("assistant", "Yes 😀"),
        ("assistant", ""),
    ]
    turns_df = create_df(
        spark, [(7, i, *turn) for i, turn in enumerate(turns)], CONVERSATIONS_SCHEMA
    )
    (chat,) = render_chats(deduplicate_snapshots(turns_df)).collect()
    assert chat.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
    )
    assert [chat.text[slice(*span)] for span in chat.trained_spans] == [
        "Yes 😀<|im_end|>\n",
        "<|im_end|>\n",
    ]
