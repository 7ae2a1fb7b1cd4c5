"""Shared beginnings and subtree sums, against plain Python.  All conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from heatlens.llm.conversation_trie import shared_beginnings
from heatlens.llm.tour import subtree_sums

TURNS = "conv_id long, turn long, role string, text string, node long, depth string"


def plain_nodes(conversations):
    """Nodes from a dictionary of conversation id to its turns in order."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        children = [n for n in below if len(n) == len(node) + 1]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children),
                  sum(n not in parents for n in below), saved, digest))
    return rows


@pytest.mark.parametrize("short", [1 << 14, 2])
def test_nodes_match_a_plain_trie(spark, short):
    """With a short limit of two, the whole tour is ranked in rounds."""
    draw = random.Random(3)
    rows, conversations = [], {}
    for conv_id in [*range(60), 5000, 5001]:
        turns = [(draw.choice([None, "user"]), draw.choice([None, "", "héllo", "ok then"])) for _ in range(draw.randint(1, 6))]
        if conv_id % 5 == 0:
            turns = [("user", "the same"), ("user", "the same"), (None, None)]
        at = [None, *range(len(turns) - 1)]
        rows += [(conv_id, turn, *one, 1, "x") for turn, one in zip(at, turns, strict=True)]
        conversations[conv_id] = [(role or "", text or "") for role, text in turns]
    rows.append((None, 0, "user", "no conversation", 1, "x"))
    draw.shuffle(rows)
    turnless = spark.createDataFrame([(7777,), (3,), (None,)], "conv_id long")
    found = shared_beginnings(spark.createDataFrame(rows, TURNS), turnless, short)
    assert found.dtypes == [("conv_id", "bigint"), ("depth", "bigint"), ("parent_conv_id", "bigint"), ("n_convs", "bigint"),
                            ("n_children", "bigint"), ("n_leaves", "bigint"), ("saved_tokens", "bigint"), ("ends_sha256", "string")]
    collected = found.collect()
    assert len(collected) == len(set(collected))
    assert set(map(tuple, collected)) == plain_nodes(conversations | {7777: []})


def test_long_conversations_and_many_equal_ones(spark):
    long = [(i, turn, "user", f"turn {turn % 7}", 1, "x") for i in (1, 2) for turn in range(2500)]
    same = [(i, 0, "user", "hi", 1, "x") for i in range(10, 3000)]
    found = {(r.conv_id, r.depth): r for r in shared_beginnings(spark.createDataFrame(long + same, TURNS)).collect()}
    assert len(found) == 2502
    assert found[1, 2500].ends_sha256 == hashlib.sha256(b"1,2").hexdigest()
    assert found[10, 1].ends_sha256 == hashlib.sha256(",".join(map(str, range(10, 3000))).encode()).hexdigest()
    assert found[1, 1].saved_tokens == 2500 * 6 and found[1, 0].n_leaves == 2


def test_no_conversations(spark):
    assert shared_beginnings(spark.createDataFrame([], TURNS)).collect() == []


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_subtree_sums(spark, shape):
    draw = random.Random(8)
    parents = {n: {"chain": n - 1, "star": 0, "random": draw.randrange(n)}[shape] if n else -1 for n in range(300)}
    values, expected = {n: draw.randint(-5, 9) for n in parents}, defaultdict(int)
    for node, value in values.items():
        while node != -1:
            expected[node] += value
            node = parents[node]
    tree = spark.createDataFrame([(n, p, values[n]) for n, p in parents.items()], "node long, parent long, value long")
    assert {r.node: r.value for r in subtree_sums(tree, ["value"], short=20).collect()} == dict(expected)
