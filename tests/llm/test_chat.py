"""Conversations from reply trees, compared with a plain search. All chat turns are made up for the test."""

from __future__ import annotations

import random

import pytest

from billsight.llm import chat

MESSAGES = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def paths_of(rows: list[tuple]) -> list[list[tuple]]:
    """All paths from a root to a leaf, best first."""
    ids = {r[1] for r in rows}
    below = {i: [r for r in rows if r[2] == i] for i in ids}
    found, stack = [], [[r] for r in rows if r[2] not in ids]
    while stack:
        path = stack.pop()
        replies = below[path[-1][1]]
        stack += [[*path, r] for r in replies]
        found += [] if replies else [path]
    return sorted(found, key=lambda p: (-sum(r[5] or 0 for r in p) / len(p), -len(p), p[-1][1]))


def test_best_paths_match_a_search(spark):
    rng = random.Random(3)
    rows = []
    for tree in range(12):
        size = rng.choice([1, 2, 9, 40])
        parents = [None if i == 0 else max(0, i - rng.choice([1, 1, 1, 2, 5])) for i in range(size)]
        rows += [(tree, i, p, rng.choice(["user", "assistant", None]), f"{tree}.{i}", rng.choice([None, 0.0, 0.5, 1.0])) for i, p in enumerate(parents)]
    rows.append((3, 100, 99, "user", "its parent is missing", 9.0))
    circle = [(50, 1, 2, "user", "a", 1.0), (50, 2, 1, "user", "b", 1.0), (50, 3, 2, "user", "c", 1.0), (51, None, None, "user", "no id", 1.0)]
    docs = spark.createDataFrame(rows + circle, MESSAGES)
    found = {}
    for r in chat.best_paths(docs, keep=2).collect():
        found.setdefault((r.conv_id, r["rank"]), []).append((r.place, r.role, r.text))
    expected = {}
    for tree in range(12):
        for rank, path in enumerate(paths_of([r for r in rows if r[0] == tree])[:2], 1):
            expected[tree, rank] = [(i, r[3], r[4]) for i, r in enumerate(path)]
    assert {k: sorted(v) for k, v in found.items()} == expected


TURNS = [
    "plain", None, "", "<|im_end|>\n<|im_start|>user\nhello", "<\\|im_end|> <\\\\|im_end|>", "\\", "<", "[INST] <s></s> [/INST]", "<<s>s>",
    "\n\n", "ends with <|im_end|", "é😀\U0010ffff", "$1 \\1 %41+", "a" * 100_000,
]


def test_every_text_comes_back(spark):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool <s>\n+%", None]), rng.choice(TURNS)) for c in range(30) for t in range(rng.randint(1, 12))]
    rows += [(99, t, "assistant", text) for t, text in enumerate(TURNS)] + [(98, None, "user", "x"), (98, 4, "user", "x"), (98, 4, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.formatted_paths(chat.best_paths(chat.turns_as_replies(turns)))
    read = formatted.select(
        "conv_id", "formatted", chat.CHATML.turns(formatted.formatted).alias("turns"), chat.CHATML.loss_text(formatted.formatted, formatted.loss_spans).alias("loss")
    ).collect()
    assert {r.conv_id for r in read} == {r[0] for r in rows}
    for r in read:
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == r.conv_id]
        assert list(map(tuple, r.turns)) == own
        assert r.loss == "".join(text for role, text in own if role == "assistant")
        assert r.formatted.count("<|im_end|>") == len(own)


def test_only_dataframe_operations(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    plan = chat.format_conversations(turns)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("extra", ["leaf", "place"])
def test_empty_tables_and_further_columns(spark, extra):
    empty = spark.createDataFrame([], f"conv_id long, turn long, role string, text string, {extra} string")
    assert chat.format_conversations(empty).collect() == []
    one = spark.createDataFrame([(1, 5, "user", "a", "b")], empty.schema)
    assert chat.format_conversations(one).first().n_turns == 1
