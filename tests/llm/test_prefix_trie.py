"""The prefix trie against one built in plain Python, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from strata.llm import prefix_trie as trie

TURNS = "conv_id bigint, turn int, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved, nodes = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = sum(saved[p] for p in below) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        nodes.add((min(members[path]), len(path), parent, len(members[path]), len(below), leaves[path], saved[path], digest))
    return nodes


def frames(spark, conversations):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")


@pytest.mark.parametrize("shard_size", [7, 60, 10_000])
def test_trie_equals_a_plain_one_however_it_is_cut(spark, monkeypatch, shard_size):
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", shard_size)
    monkeypatch.setattr(trie, "PIECE_IDS", 5)
    chance = random.Random(3)
    # Few different turns, so that most conversations share their openings and many are equal.
    turn = lambda: (chance.choice(["user", "assistant"]), "a" * chance.choice([0, 1, 1, 1, 2]))
    conversations = {c: [turn() for _ in range(chance.choice([0, 1, 1, 2, 3, 5]))] for c in range(400)}
    conversations |= {c: [("user", "a")] * 80 for c in range(1000, 1050)}
    found = trie.prefix_trie(*frames(spark, conversations)).collect()
    assert len(found) == len({tuple(row) for row in found})
    assert {tuple(row) for row in found} == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [
        (1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"),  # null turn first, a repeated turn
        (2, 0, "", ""), (2, 5, "user", "b" * 50_000), (None, 0, "user", "left out"),
    ]
    turns = spark.createDataFrame([(*row, "x", 9) for row in rows], f"{TURNS}, path string, shard int")
    expected = plain_trie({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b" * 50_000)]})
    assert {tuple(row) for row in trie.prefix_trie(turns).collect()} == expected
    assert trie.prefix_trie(turns.limit(0)).count() == 0
