"""Prefix trie of conversations against one built with dictionaries, in one shard and in many."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ledgerline.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, listed=()):
    """Nodes of the trie; `rows` hold (conv_id, turn, role, text)."""
    turns = defaultdict(list, {c: [] for c in listed})
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(turns):
        path = tuple(x[2:] for x in sorted(turns[conv]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv, len(path)))
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, held in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(held) - 1) * (len(node[-1][1].split()) if node else 0)
    return sorted((
        held[0][0], len(node), members[node[:-1]][0][0] if node else -1, len(held), children[node], leaves[node], saved[node],
        hashlib.sha256(",".join(str(conv) for conv, length in held if length == len(node)).encode()).hexdigest(),
    ) for node, held in members.items())


def found(spark, rows, listed=None):
    turns = spark.createDataFrame([(*row, "other") for row in rows], TURNS).repartition(3)
    ids = listed and spark.createDataFrame([(i,) for i in listed], "conv_id long")
    return sorted(tuple(-1 if x is None else x for x in row) for row in trie.conversation_trie(turns, ids).collect())


def test_every_opening_of_made_up_conversations(spark):
    """Chat turns made up for the test: few different ones, so that openings are shared."""
    rng = random.Random(4)
    rows = [
        (conv * 7, turn, rng.choice(["user", "assistant"]) if turn else "user", rng.choice(["hi", "how are you", "a b c d"][: 1 + turn]))
        for conv in range(300) for turn in range(rng.choice([1, 2, 3, 3, 6]))
    ]
    rows += [(5000, turn, "user", "again and again") for turn in range(150)]
    assert found(spark, rows) == expected(rows)


def test_odd_turns(spark):
    """Turns made up for the test: nulls, ties and repeated rows."""
    rows = [
        (1, None, "user", "first"), (1, 0, None, None), (1, 0, "", ""), (2, 0, "user", "first"), (2, 3, "", ""), (2, 3, "", ""),
        (3, 1, "b", "x"), (3, 1, "a", "y"), (4, 1, "a", "y"), (4, 2, "b", "x"), (5, 0, "u", "ser"), (6, 0, "us", "er"),
    ]
    assert found(spark, rows) == expected(rows)
    assert found(spark, [*rows, (None, 0, "user", "first")], [2, 9, None]) == expected(rows, [2, 9])
    assert found(spark, []) == []
    assert found(spark, [], [8]) == expected([], [8])


@pytest.mark.parametrize("turns", [1, 3, 100])
def test_shards_hold_whole_conversations(turns):
    ids = [1, 1, 2, 3, 3, 3, 3, 4]
    batches = [pa.record_batch({"conv_id": pa.array(ids[at : at + 3], pa.int64())}) for at in range(0, len(ids), 3)]
    cut = [table["conv_id"].to_pylist() for table in trie.shards(iter(batches), turns)]
    assert sum(cut, []) == ids
    assert all(a[-1] < b[0] for a, b in zip(cut, cut[1:]))
    assert len(cut) > 1 or turns == 100
