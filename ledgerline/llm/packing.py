"""Packs documents into training sequences with a controlled mixture of sources.

Each source is a queue. In every window each queue earns its share of the
window's tokens; it serves whole tokens and carries the rest, its deficit, into
the next window. What a queue has earned by a given window follows from its share
alone, so any task can find the place of any document without the windows before
it: the deficits carry across tasks just as across windows. The windows are laid
end to end and cut into sequences, so only the last sequence has padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.bpe import RANKS_FILE, SPLIT_PATTERN
from ledgerline.llm.chunks import ChunkCache, chunks
from ledgerline.llm.staging import staged

SEQUENCE_TOKENS = 1024
# A window is a training batch: long enough that few documents are cut for the mixture's sake.
WINDOW_SEQUENCES = 64
END_OF_DOCUMENT = np.zeros(1, "<u4").tobytes()
_FRACTION = 20
# The small queues are laid out in so many groups, each by a task of its own.
QUEUE_GROUPS = 4096


@lru_cache(maxsize=1)
def _chunk_ids(ranks_path: str) -> tuple[tiktoken.Encoding, ChunkCache]:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding, ChunkCache(lambda chunk: np.array(encoding.encode_ordinary(" " + chunk), "<u4").tobytes())


def tokenized(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, queue (the source), ids (32-bit integers, end to end), tokens, and the document's place in its task.

    `part` numbers the task and `before` counts the tokens of the same queue
    earlier in it; together they give the order of a queue without sorting texts.
    """
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("queue", T.StringType()), T.StructField("part", T.LongType()),
        T.StructField("before", T.LongType()), T.StructField("tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, cache = _chunk_ids(ranks_path)
        part, served = TaskContext.get().partitionId(), {}
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                before, tokens, packed = [], [], []
                for text, queue in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                    first, *rest = chunks(text or "")
                    ids = np.array(encoding.encode_ordinary(first), "<u4").tobytes() + b"".join(map(cache.__getitem__, rest)) + END_OF_DOCUMENT
                    packed.append(ids)
                    tokens.append(len(ids) // 4)
                    before.append(served.get(queue, 0))
                    served[queue] = before[-1] + tokens[-1]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(2), pa.array([part] * len(tokens)), pa.array(before), pa.array(tokens),
                     pa.array(packed, pa.binary())],
                    names=schema.names,
                )

    queue = F.coalesce(F.col("source").cast("string"), F.lit(""))
    return docs.select("doc_id", "text", queue.alias("queue")).mapInArrow(encode, schema)


def shared_small_queues(parts: DataFrame, window_tokens: int) -> DataFrame:
    """Parts with `lane`, the queue's name, or null for all queues with less than a token in each window.

    At most `window_tokens` queues can have a token in every window, so at most
    that many lanes exist, however many sources there are.
    """
    totals = parts.groupBy("queue").agg(F.sum("tokens").alias("total"))
    windows = parts.agg(F.ceil(F.sum("tokens") / window_tokens).alias("windows"))
    lanes = totals.crossJoin(F.broadcast(windows)).select("queue", F.when(F.expr("total >= windows"), F.col("queue")).alias("lane"))
    return parts.join(lanes, "queue")


def laid_in_lanes(parts: DataFrame) -> DataFrame:
    """Parts with `group`, and `first`, the place of each one's first token in its lane.

    The lane without a name may hold any number of queues. They are grouped by their hash and counted
    within each group; only the groups' totals are added up in one place.
    """
    parts = parts.withColumn("group", F.when(F.col("lane").isNull(), F.pmod(F.xxhash64("queue"), F.lit(QUEUE_GROUPS))))
    groups = parts.where("lane is null").groupBy("group").agg(F.sum("tokens").alias("total"))
    ahead = groups.select("group", (F.sum("total").over(Window.orderBy("group")) - F.col("total")).alias("ahead"))
    in_order = Window.partitionBy("lane", "group").orderBy("queue", "part")
    counted = parts.withColumn("first", F.sum("tokens").over(in_order) - F.col("tokens"))
    return counted.join(F.broadcast(ahead), "group", "left").withColumn("first", F.col("first") + F.coalesce("ahead", F.lit(0))).drop("ahead")


class Schedule:
    """Where each token of each lane goes. `shares` are the lanes' parts of a window and sum to 1."""

    def __init__(self, totals: list[int], shares: list[float], window_tokens: int):
        self.totals = np.array(totals, "int64")
        self.quantum = np.maximum(1, np.ceil(np.array(shares) * window_tokens * (1 << _FRACTION))).astype("int64")
        self.window = lru_cache(maxsize=256)(self._window)

    def served(self, windows: int) -> np.ndarray:
        """Tokens each lane has given after so many windows: all it has earned but the fraction it carries."""
        whole, fraction = self.quantum >> _FRACTION, self.quantum & ((1 << _FRACTION) - 1)
        return np.minimum(self.totals, windows * whole + (windows * fraction >> _FRACTION))

    def _window(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each lane its first token in a window, its first one after it, and where the first one is laid."""
        start, end = self.served(window), self.served(window + 1)
        return start, end, start.sum() + np.cumsum(end - start) - (end - start)

    def slices(self, lane: int, first: int, tokens: int) -> Iterator[tuple[int, int, int]]:
        """(start in the document, length, position) of each slice of the lane's tokens from `first` on."""
        quantum, done = int(self.quantum[lane]), 0
        window = -(-((first + 1) << _FRACTION) // quantum) - 1
        while done < tokens:
            start, end, laid = (int(x[lane]) for x in self.window(window))
            length = min(tokens - done, end - first - done)
            if length > 0:
                yield done, length, laid + first + done - start
                done += length
            window += 1


def pack_documents(
    docs: DataFrame, ranks_path: str, targets: dict[str, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS, window_sequences: int = WINDOW_SEQUENCES,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids (32-bit integers), doc_tokens, sequence_id, offset.

    `targets` gives the shares of named sources in every window, summing to 1 at
    most; the others share the rest by their size. Without it all sources go by their size,
    so the mixture holds to the end. A source that runs dry leaves the later windows shorter.

    Defined cases: a null or empty text is a document of the end token alone; a
    null source counts as an empty one; equal rows are each packed; an empty table gives
    no rows; other columns are ignored.
    """
    window_tokens = sequence_tokens * window_sequences
    encoded = staged(tokenized(docs, ranks_path), "tokenized-documents")
    parts = encoded.groupBy("queue", "part").agg(F.sum("tokens").alias("tokens"))
    parts = staged(laid_in_lanes(shared_small_queues(parts, window_tokens)), "queue-parts")
    # At most `window_tokens` rows and one more, by the rule above.
    lanes = parts.groupBy("lane").agg(F.sum("tokens").alias("total")).orderBy("lane").collect()
    total = sum(x.total for x in lanes)
    named = targets or {}
    rest = sum(x.total for x in lanes if x.lane not in named)
    if rest and sum(named.values()) >= 1:
        raise ValueError("the targets leave nothing for the other sources")
    shares = [named.get(x.lane, x.total / rest * (1 - sum(named.values())) if rest else 0) for x in lanes]
    schedule_of = ([x.total for x in lanes], shares, window_tokens) if total else None
    number = {x.lane: i for i, x in enumerate(lanes)}

    schema = T.StructType([
        docs.schema["doc_id"], *[T.StructField(n, T.LongType()) for n in ("start", "length")],
        T.StructField("ids", T.BinaryType()), *[T.StructField(n, T.LongType()) for n in ("doc_tokens", "sequence_id", "offset")],
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule = Schedule(*schedule_of)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for doc in batch.slice(at, 500).to_pylist():
                    for start, length, position in schedule.slices(number[doc["lane"]], doc["first"], doc["tokens"]):
                        while length:
                            sequence, offset = divmod(position, sequence_tokens)
                            piece = min(length, sequence_tokens - offset)
                            rows.append((doc["doc_id"], start, piece, doc["ids"][4 * start : 4 * (start + piece)], doc["tokens"], sequence, offset))
                            start, length, position = start + piece, length - piece, position + piece
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=arrow_schema)

    arrow_schema = pa.schema([
        (f.name, pa.binary() if f.name == "ids" else pa.int64() if f.name != "doc_id" else to_arrow_type(f.dataType)) for f in schema
    ])
    placed = encoded.join(parts.select("queue", "part", "lane", F.col("first").alias("part_first")), ["queue", "part"])
    return placed.select(
        "doc_id", "lane", (F.col("part_first") + F.col("before")).alias("first"), "tokens", "ids"
    ).mapInArrow(cut, schema)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents, with a checksum in place of the ids."""
    pieces = pack_documents(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens that mix the sources by their size."""
    return packed_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"))
