"""Removes every passage that already stands earlier in the corpus, byte by byte.

Each stretch of `length` bytes is led by its anchor: the few bytes within it whose
hash is lowest. Equal stretches have equal anchors wherever they stand, so only places
that share an anchor are compared. A place is an anchor with all the bytes that it
leads. Where places are equal, all but the first are repeats. Places that differ but
share an anchor and the bytes on one side of it go to a run-length index, which finds
the stretches they have in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import sliced
from ledgerline.llm.marks import Marks, marked
from ledgerline.llm.run_index import RunIndex
from ledgerline.llm.staging import staged

LENGTH = 100
ANCHOR = 32
# Places that one index takes.
INDEXED = 4096
# Bytes that are searched for anchors at a time: few enough to stay in a core's cache. A place in them fits the low bits of a hash.
_PLACE_BITS = 15
_BLOCK = (1 << _PLACE_BITS) - (1 << 12)
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring stretches made into one of both."""
    made = (a ^ (a >> np.uint64(29))) * _MIX[0] + b
    made ^= made >> np.uint64(32)
    made *= _MIX[1]
    return made


def _lowest(values: np.ndarray, window: int) -> np.ndarray:
    """The least of each `window` neighbouring values."""
    size = 1
    while 2 * size <= window:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return values if size == window else np.minimum(values[: size - window], values[window - size :])


def places(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The places of short texts: text, first and last start of the stretches led, and hashes of the anchor, all bytes, and two sides.

    A side is the anchor with the bytes before or after it, half of what a stretch has besides: every stretch holds one of them.
    """
    ends = np.cumsum([len(text) for text in texts])
    data = b"".join(texts)
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in ("i8", "i8", "i8", "u8", "u8", "u8", "u8"))
    eight = _joined(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).astype("u8"), np.uint64(length))
    sixteen = _joined(eight[:-8], eight[8:])
    thirty_two = _joined(sixteen[:-16], sixteen[16:])
    place = np.uint64((1 << _PLACE_BITS) - 1)
    leader = (_lowest((thirty_two & ~place) | np.arange(len(thirty_two), dtype="u8"), length - ANCHOR + 1) & place).astype("i8")
    # No stretch crosses the end of a text.
    for end in ends.tolist():
        leader[max(0, end - length + 1) : end] = -1
    changes = np.append(True, leader[1:] != leader[:-1])
    first = np.flatnonzero(changes)
    last = np.append(first[1:], len(leader)) - 1
    first, last = first[leader[first] >= 0], last[leader[first] >= 0]
    content = (last - first).astype("u8")
    for edge in (first, last):
        for offset in [*range(0, length - ANCHOR, ANCHOR), length - ANCHOR]:
            content = _joined(content, thirty_two[edge + offset])
    text = np.searchsorted(ends, first, "right")
    start, anchor, half = np.append(0, ends)[text], leader[first], (length - ANCHOR + 1) // 2
    sides = []
    for at in (anchor - half, anchor):
        hashes = [thirty_two[np.clip(at + offset, 0, len(thirty_two) - 1)] for offset in [*range(0, half, ANCHOR), half]]
        side = np.full(len(at), len(sides), "u8")
        for part in hashes:
            side = _joined(side, part)
        sides.append(side)
    return text, first - start, last - start, thirty_two[anchor], content, *sides


def document_places(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """`places` of texts of any length, a block at a time; a long text is cut into overlapping parts."""
    held, numbers, starts, size = [], [], [], 0

    def found() -> tuple[np.ndarray, ...]:
        text, first, last, *hashes = places(held, length)
        start = np.array(starts, "i8")[text]
        return np.array(numbers, "i8")[text], first + start, last + start, *hashes

    for number, text in enumerate(texts):
        for start in range(0, max(1, len(text) - length + 1), _BLOCK - length):
            part = text[start : start + _BLOCK - 1]
            if held and size + len(part) > _BLOCK:
                yield found()
                held, numbers, starts, size = [], [], [], 0
            held.append(part), numbers.append(number), starts.append(start)
            size += len(part)
    if held:
        yield found()


def _found(batches: Iterator[pa.RecordBatch], column: int, length: int) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...]]]:
    """Batches with the places of the texts in a column."""
    for batch in sliced(batches):
        for found in document_places([(text or "").encode() for text in batch.column(column).to_pylist()], length):
            yield batch, found


def _places_at(rows: DataFrame, wanted: Marks, length: int) -> DataFrame:
    """The places of `rows` (row_id, text_id, text) whose anchors are marked."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _found(batches, 2, length):
            text, first, last, anchor, content, *_ = (x[wanted(found[3])] for x in found)
            # The anchor's 64 bits and 32 more tell places apart.
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)), pa.array(first), pa.array(last + length),
                pa.array(anchor.view("i8")), pa.array((content >> np.uint64(32)).astype("u4").view("i4")),
            ], names=["row_id", "text_id", "first", "end", "anchor", "content"])

    return rows.select("row_id", "text_id", "text").mapInArrow(find, "row_id long, text_id long, first long, end long, anchor long, content int")


def _places_alike(rows: DataFrame, differing: Marks, length: int) -> DataFrame:
    """Different places that share a side, with their bytes; each at its first row."""
    def find_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _found(batches, 0, length):
            *_, content, before, after = (x[differing(found[3])].view("i8") for x in found)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([before, after])), pa.array(np.concatenate([content, content]))], names=["id", "content"])

    sides = rows.select("text").mapInArrow(find_sides, "id long, content long").groupBy("id")
    shared = marked(staged(sides.agg((F.min("content") != F.max("content")).alias("differ")).where("differ").select("id"), "shared-sides"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _found(batches, 2, length):
            text, first, last, anchor, content, *_ = (x[differing(found[3]) & (shared(found[5]) | shared(found[6]))] for x in found)
            texts = {t: batch.column(2)[t].as_py().encode() for t in np.unique(text).tolist()}
            parts = [texts[t][a : b + length] for t, a, b in zip(text.tolist(), first.tolist(), last.tolist())]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)), pa.array(first),
                pa.array(anchor.view("i8")), pa.array(content.view("i8")), pa.array(parts, pa.binary()),
            ], names=["row_id", "text_id", "first", "anchor", "content", "bytes"])

    found = rows.select("row_id", "text_id", "text").mapInArrow(find, "row_id long, text_id long, first long, anchor long, content long, bytes binary")
    return found.groupBy("anchor", "content").agg(F.min(F.struct("row_id", "text_id", "first", "bytes")).alias("origin")).select("anchor", "origin.*")


def _shared_spans(group: pa.Table, length: int) -> pa.Table:
    """The spans of these places that stand earlier in another of them."""
    group = group.sort_by([(name, "ascending") for name in ("row_id", "text_id", "first")])
    found = {"row_id": [], "text_id": [], "start": [], "end": []}
    index = RunIndex(group["bytes"].to_pylist(), length)
    for row, text, first, repeated in zip(*(group[name].to_pylist() for name in ("row_id", "text_id", "first")), index.repeats()):
        edges = np.flatnonzero(np.diff(repeated.astype("i1"), prepend=0, append=0)).reshape(-1, 2) + first
        for start, end in edges.tolist():
            for name, value in zip(found, (row, text, start, end - 1 + length)):
                found[name].append(value)
    return pa.table(found, pa.schema([(name, pa.int64()) for name in found]))


def _runs(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and adjoining spans made into one."""
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    apart = start[1:] > end[:-1]
    return start[np.append(True, apart)], end[np.append(apart, True)]


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the listed spans out of each text."""
    for batch in sliced(batches):
        sizes, counts, starts, ends, kept = [], [], [np.zeros(0, "i8")], [np.zeros(0, "i8")], []
        spans = batch.column(2).flatten()
        all_starts, all_ends = (spans.field(name).to_numpy() for name in ("start", "end"))
        after = np.cumsum(batch.column(2).value_lengths().fill_null(0).to_numpy()).tolist()
        for text, a, b in zip(batch.column(1).to_pylist(), [0, *after], after):
            data = (text or "").encode()
            sizes.append(len(data))
            if a == b:
                counts.append(0)
                kept.append(data)
                continue
            start, end = _runs(all_starts[a:b], all_ends[a:b])
            counts.append(len(start))
            starts.append(start)
            ends.append(end)
            kept.append(b"".join([data[x:y] for x, y in zip([0, *end.tolist()], [*start.tolist(), len(data)])]))
        found = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (starts, ends)], names=["start", "end"])
        found = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), found)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), found, pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"]
        )


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, indexed: int = INDEXED) -> DataFrame:
    """Every document of `docs` (doc_id, text) without the bytes that repeat earlier ones.

    A byte goes if it lies in `length` bytes (64 or more) that also start earlier: in a document with a smaller id, or
    further up in the same one. The result has doc_id, n_bytes, `spans` (start and end of each removed run) and `kept`, the
    other bytes; a cut may fall inside a character.

    Defined cases: a null text is an empty one; repeated rows are one document, none earlier than the other; different
    texts under one id are documents of their own, in a fixed order; those without an id come last; an empty table
    gives no rows; other columns are ignored. An anchor with more than `indexed` different places is not
    indexed; the stretches of its places are then compared one by one through their digests.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("row_id"), F.xxhash64("text").alias("text_id"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _found(batches, 0, length):
            yield pa.RecordBatch.from_arrays([pa.array(found[3].view("i8"))], names=["id"])

    met = staged(rows.select("text").mapInArrow(anchors, "id long").groupBy("id").count().where("count > 1").select("id"), "shared-anchors")
    spots = staged(_places_at(rows, marked(met), length), "shared-places")
    spot = F.struct("row_id", "text_id", "first")
    # Written first, so that the join can split a place that very many documents share.
    origins = spots.groupBy("anchor", "content").agg(F.min(spot).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    origins = staged(origins, "repeated-places")
    copies = spots.join(origins, ["anchor", "content"]).where(spot > F.col("origin")).select("row_id", "text_id", F.col("first").alias("start"), "end")

    differing = spots.groupBy(F.col("anchor").alias("id")).agg((F.min("content") != F.max("content")).alias("differ")).where("differ").select("id")
    different = staged(_places_alike(rows, marked(staged(differing, "differing-anchors")), length), "different-places")
    crowded = different.groupBy("anchor").count().where(F.col("count") > indexed).select("anchor")
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(math.ceil(different.count() / indexed) or 1)).alias("bucket")
    spans = "row_id long, text_id long, start long, end long"
    alike = different.join(crowded, "anchor", "left_anti").groupBy(bucket).applyInArrow(lambda group: _shared_spans(group, length), spans)
    stretches = different.join(crowded, "anchor", "left_semi").withColumn("at", F.explode(F.sequence(F.lit(0), F.length("bytes") - length))).select(
        "row_id", "text_id", (F.col("first") + F.col("at")).alias("start"), F.md5(F.substring("bytes", F.col("at") + 1, F.lit(length))).alias("digest")
    )
    start = F.struct("row_id", "text_id", "start")
    earliest = stretches.groupBy("digest").agg(F.min(start).alias("origin"))
    one_by_one = stretches.join(earliest, "digest").where(start > F.col("origin")).select("row_id", "text_id", "start", (F.col("start") + length).alias("end"))

    removed = copies.unionByName(alike).unionByName(one_by_one).groupBy("row_id", "text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    removed = staged(removed, "repeated-spans")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return rows.join(removed, ["row_id", "text_id"], "left").select("doc_id", "text", "spans").mapInArrow(_without, schema)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that stand earlier, as sizes and a digest."""
    cut = without_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
