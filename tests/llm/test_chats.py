"""Tests for chat formatting. All chat turns are synthetic."""

import random

from factweave.llm.chats import format_chats
from tests.llm.corpora import with_clashing_columns


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def render_chat(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_drops_duplicate_and_prefix_conversations(large_scale_spark):
    rng = random.Random(0)
    roles = ("user", "assistant")
    chats = [
        [(rng.choice(roles), rng.choice(["a", "🙂"])) for _ in range(rng.randint(1, 5))]
        for _ in range(400)
    ]
    rows = [
        (i, i + 3 * j, *turn)
        for i, chat in enumerate(chats)
        for j, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    turns = make_turns_df(large_scale_spark, rows + rows[:50])
    result = sorted(format_chats(turns, turns_per_part=3).collect())
    assert [(row.conv_id, row.part, row.n_copies, row.text) for row in result] == [
        (i, start // 3, chats.count(chat), render_chat(chat[start : start + 3]))
        for i, chat in enumerate(chats)
        if chats.index(chat) == i
        and not any(other[: len(chat)] == chat != other for other in chats)
        for start in range(0, len(chat), 3)
    ]
    for row in result:
        turns = chats[row.conv_id][3 * row.part :][:3]
        responses = [
            f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.trained_spans] == responses


def test_handles_nulls_ties_and_long_turns(spark):
    long_text = "word " * 100_000
    rows = [(None, None, "user", "last"), (None, 0, None, None)]
    rows += [(1, 0, "user", long_text), (1, 0, "system", "")]
    assert {
        row.conv_id: row.text
        for row in format_chats(make_turns_df(spark, rows)).collect()
    } == {
        None: render_chat([("unknown", ""), ("user", "last")]),
        1: render_chat([("system", ""), ("user", long_text)]),
    }
    assert format_chats(make_turns_df(spark, [])).collect() == []
