"""Prefix trie of conversations, to find openings that need be computed only once.

Conversations are dealt into shards of neighbouring ids. A shard indexes each
(position, turn) by a bitset of its conversations. Walking down from the root, a
node's bitset is met with the turns at the next position: what is left of it is a
child, its bits are counted, and conversations that end there are listed. Shards
name a node by a digest of its turns, so one opening shared by many conversations
costs a row a shard, and the rows are summed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

SHARD_TURNS = 1 << 15
_NODE = "shard long, at int, last int, high long, low long, up_high long, up_low long, depth long, conv_id long, n_convs long, words long, ends array<long>"


def shards(batches: Iterator[pa.RecordBatch], turns: int = SHARD_TURNS) -> Iterator[pa.Table]:
    """Rows in order of conv_id, in tables of about `turns` rows that hold whole conversations."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= turns:
            table = pa.Table.from_batches(held).combine_chunks()
            ids = table["conv_id"].to_numpy()
            whole = int(np.searchsorted(ids, ids[-1]))
            if whole:
                yield table.slice(0, whole)
            held = table.slice(whole).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def shard_nodes(shard: pa.Table) -> pa.RecordBatch:
    """The trie of one shard: a row for each node, parents before children; `last` is the last row of its subtree."""
    ids, first = np.unique(shard["conv_id"].to_numpy(), return_index=True)
    turns = shard["turn_key"].combine_chunks().dictionary_encode()
    names, codes = turns.dictionary.to_pylist(), turns.indices.fill_null(-1).to_pylist()
    words = shard["n_words"].to_pylist()
    # A conversation without turns has one row without a key.
    start = [int(at) + (codes[at] < 0) for at in first]
    end = [*map(int, first[1:]), len(codes)]
    postings, ended = defaultdict(int), defaultdict(int)
    for conv in range(len(ids)):
        bit = 1 << conv
        for position, code in enumerate(codes[start[conv] : end[conv]]):
            postings[position, code] |= bit
        ended[end[conv] - start[conv]] |= bit

    rows, lists = [], []
    stack = [((1 << len(ids)) - 1, 0, hashlib.md5(b"").digest(), None, -1, 0)]
    while stack:
        members, depth, name, parent, parent_row, n_words = stack.pop()
        lowest = (members & -members).bit_length() - 1
        at, over = len(rows), members & ended.get(depth, 0)
        rows.append((parent_row, depth, name, parent, int(ids[lowest]), members.bit_count(), n_words))
        lists.append([int(ids[i]) for i in _places(over)] or None)
        rest = members ^ over
        while rest:
            row = start[(rest & -rest).bit_length() - 1] + depth
            child = rest & postings[depth, codes[row]]
            stack.append((child, depth + 1, hashlib.md5(name + names[codes[row]]).digest(), name, at, words[row]))
            rest ^= child
    last = list(range(len(rows)))
    for at in range(len(rows) - 1, 0, -1):
        parent_row = rows[at][0]
        last[parent_row] = max(last[parent_row], last[at])
    _, depth, name, parent, least, n_convs, n_words = zip(*rows)
    own = np.frombuffer(b"".join(name), "i8").reshape(-1, 2)
    up = np.frombuffer(b"".join(x or bytes(16) for x in parent), "i8").reshape(-1, 2)
    root = np.array([x is None for x in parent])
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(rows), ids[0])), pa.array(range(len(rows)), pa.int32()), pa.array(last, pa.int32()),
        pa.array(own[:, 0]), pa.array(own[:, 1]), pa.array(up[:, 0], mask=root), pa.array(up[:, 1], mask=root),
        pa.array(depth, pa.int64()), pa.array(least, pa.int64()), pa.array(n_convs, pa.int64()), pa.array(n_words, pa.int64()),
        pa.array(lists, pa.list_(pa.int64())),
    ], names=[x.split()[0] for x in _NODE.split(", ")])


def _places(bits: int) -> np.ndarray:
    """The places of the ones, lowest first."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits.to_bytes((bits.bit_length() + 7) // 8, "little"), "u1"), bitorder="little"))


def _subtree_sums(shard: pa.Table) -> pa.Table:
    """For each node of a shard the sums over the rows from it to the last of its subtree."""
    shard = shard.sort_by("at")
    at, last = shard["at"].to_numpy(), shard["last"].to_numpy()
    sums = {}
    for name in ("n_leaves", "saved_tokens"):
        before = np.append(0, np.cumsum(shard[name].to_numpy()))
        sums[name] = before[last + 1] - before[at]
    return pa.table({"high": shard["high"], "low": shard["low"], **sums})


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same node, fed row by row."""
    node, digest, done = None, None, []
    for batch in batches:
        for high, low, ends in zip(*(batch[name].to_pylist() for name in ("high", "low", "ends"))):
            text = ",".join(map(str, ends)).encode()
            if node == (high, low):
                digest.update(b"," + text)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (high, low), hashlib.sha256(text)
        yield _digest_batch(done)
        done = []
    if node:
        yield _digest_batch([(*node, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening of the conversations in `turns` (conv_id, turn, role, text).

    An opening of `depth` turns is a node; its members are the conversations that start with it, and conv_id is the
    smallest of them. The row holds: the parent's conv_id; n_convs, the members; n_children; n_leaves, the childless
    nodes of its subtree; saved_tokens, the words that need not be computed again if each node of the subtree is computed
    once; and ends_sha256, the SHA-256 of the comma-joined ids of the members that end there, ascending.

    Defined cases: turns are taken in order of `turn`, null first, and equal ones by role and text; a missing
    role or text counts as empty; repeated rows are turns of their own; rows without a conv_id are left out;
    ids in `conv_ids` count as conversations even without turns; without any conversation there are no nodes;
    other columns are ignored. A task holds one conversation at a time as digests of 16 bytes a turn.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), role, text)
    keyed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.row_number().over(order).alias("position"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("turn_key"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"),
    )
    if conv_ids is not None:
        listed = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        keyed = keyed.unionByName(listed.select("conv_id", F.lit(0).alias("position"), F.lit(None).cast("binary").alias("turn_key"), F.lit(0).cast("long").alias("n_words")))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(shard_nodes, shards(batch for batch in batches if len(batch)))

    ordered = staged(keyed, "turns").repartitionByRange("conv_id").sortWithinPartitions("conv_id", "position")
    found = staged(ordered.drop("position").mapInArrow(walk, _NODE), "shard-nodes")

    node, parent = ["high", "low"], ["up_high", "up_low"]
    nodes = found.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.max("words").alias("words"), *(F.max(name).alias(name) for name in parent),
    )
    children = nodes.where("depth > 0").groupBy(*(F.col(a).alias(b) for a, b in zip(parent, node))).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, node, "left").fillna(0, "n_children"), "trie-nodes")

    # Each node counts once: in the shard of its smallest member.
    total = nodes.select(*node, F.col("conv_id").alias("least"), (F.col("words") * (F.col("n_convs") - 1)).alias("saved"), "n_children")
    counted = F.col("conv_id") == F.col("least")
    valued = found.select("shard", "at", "last", *node, "conv_id").join(total, node).select(
        "shard", "at", "last", *node, (counted & (F.col("n_children") == 0)).cast("long").alias("n_leaves"),
        F.when(counted, F.col("saved")).otherwise(0).alias("saved_tokens"),
    )
    sums = valued.groupBy("shard").applyInArrow(_subtree_sums, "high long, low long, n_leaves long, saved_tokens long")
    sums = sums.groupBy(*node).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    # A digest is read from start to end, so the lists of one node pass one task, but never lie in its memory together.
    ends = found.where("ends is not null").select(*node, "shard", "ends").repartition(*node).sortWithinPartitions(*node, "shard")
    digests = ends.drop("shard").mapInArrow(_end_digests, "high long, low long, ends_sha256 string")
    parents = nodes.select(*(F.col(a).alias(b) for a, b in zip(node, parent)), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, parent, "left").join(sums, node).join(digests, node, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
