from __future__ import annotations

import random
from hashlib import sha256

import pytest

from eventide.llm import prefixes

TURNS = "conv_id bigint, turn int, role string, text string, note string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_figures(conversations: list[tuple[int, list[tuple[str, str]]]]) -> list[tuple]:
    """The same figures from a dictionary of all prefixes."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {key: [k for k in members if len(k) == len(key) + 1 and k[:-1] == key] for key in members}
    rows = []
    for key, convs in members.items():
        below = [k for k in members if k[: len(key)] == key]
        ends = sorted(conv for conv, turns in conversations if tuple(turns) == key)
        saved = sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k)
        digest = sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[key[:-1]]) if key else None
        leaves = sum(not children[k] for k in below)
        rows.append((min(convs), len(key), parent, len(convs), len(children[key]), leaves, saved, digest))
    return sorted(rows, key=str)


def made_conversations() -> list[tuple[int, list[tuple[str, str]]]]:
    """Invented chats: random branches, a common start, and one chat that a third of them repeat."""
    rng = random.Random(3)
    turn = [("user", "a"), ("user", "b é"), ("assistant", "世界" * 5), ("", "")]
    chats = [(i, [rng.choice(turn) for _ in range(rng.randint(0, 6))]) for i in range(150)]
    return chats + [(1000 - i, [turn[0], turn[2], turn[1]]) for i in range(80)] + [(5, chats[5][1])]


@pytest.mark.parametrize("shard", [prefixes.SHARD, 40, 7])
@pytest.mark.parametrize("ends", [prefixes.ENDS, 3])
def test_figures_equal_those_of_a_dictionary(spark, monkeypatch, shard, ends):
    monkeypatch.setattr(prefixes, "ENDS", ends)
    chats = made_conversations()
    df = spark.createDataFrame(chats, "conv_id bigint, turns array<struct<role: string, text: string>>")
    found = prefixes.prefix_figures(df, shard)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == plain_figures(chats)


def test_turns_are_ordered_and_nulls_are_empty(spark):
    # Invented turns: a missing number comes first, a repeated one is ordered by role and text.
    rows = [(1, 2, "user", "c", "x"), (1, None, None, "a", "x"), (1, 2, "user", "b", None), (2, 0, "user", None, "x"), (None, 1, "r", "t", "x")]
    whole = {r.conv_id: [tuple(t) for t in r.turns] for r in prefixes.whole_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert whole == {1: [("", "a"), ("user", "b"), ("user", "c")], 2: [("user", "")], None: [("r", "t")]}


def test_no_rows_null_ids_and_null_turns(spark):
    schema = "conv_id bigint, turns array<struct<role: string, text: string>>, path string, shard int"
    assert prefixes.prefix_figures(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, [("a", "b")], "x", 1), (3, None, "x", 1), (4, [(None, None)], None, None)]
    found = prefixes.prefix_figures(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == plain_figures([(3, []), (4, [("", "")])])
