"""The trie of conversation beginnings, compared with one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerline.llm import prefix_trie as trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, inside in members.items():
        under = [other for other in members if other[:len(node)] == node]
        leaf = [v for v in under if not any(w[:-1] == v and w for w in members)]
        saved = sum((len(members[v]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", v[-1][1])) for v in under if v)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        rows.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                     sum(len(v) == len(node) + 1 for v in under), len(leaf), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [1, 3, 2048])
def test_nodes_equal_a_plain_trie(spark, block):
    chance = random.Random(block)
    # Made-up chat turns: few different ones, so that many conversations begin alike.
    said = [("user", "a b\tc"), ("user", "a  b"), ("assistant", ""), ("", "x\x0by z é")]
    conversations = {c * 7 % 1009: [chance.choice(said[:chance.choice([1, 2, 4])]) for _ in range(chance.randrange(6))] for c in range(250)}
    conversations |= {2000 + c: said * 2 for c in range(60)}  # many copies
    conversations[5000] = said * 40
    rows = [(c, i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    chance.shuffle(rows)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(6), every, block)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(conversations)


def test_small_blocks_add_up():
    a, b, c = (1, 1, 2), (2, 2, 3), (3, 3, 5)
    whole = trie.block_nodes([4, 1, 2, 9], [[a], [a], [a, b], [c]], -1, -1, 0)
    first = trie.block_nodes([4, 1], [[a], [a]], -1, 1, 0)
    second = trie.block_nodes([2, 9], [[a, b], [c]], 1, -1, 1)
    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
        assert whole[name][0] == first[name][0] + second[name][0], name
    assert first["key"][0] == second["key"][0] and first["ends"][1] == "4,1"


def test_odd_turns(spark):
    # Made-up turns: NULL numbers come first, and a repeated row is a second turn.
    rows = [(1, 0, "u", "b", ""), (1, None, "u", "a", ""), (2, 5, "u", "a", ""), (2, 6, "u", "b", ""), (None, 1, "u", "a", ""),
            (3, 1, None, None, ""), (3, 1, None, None, "")]
    got = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(
        {1: [("u", "a"), ("u", "b")], 2: [("u", "a"), ("u", "b")], 3: [("", ""), ("", "")]})
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
