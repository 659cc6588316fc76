"""Byte-level BPE by backtracking over longest matches.

An Aho-Corasick automaton over Latin-1 strings (one character per byte) finds
every vocabulary entry in a piece. The encoder takes the longest entry at each
position, and keeps it only if it may follow the one before: merging the bytes of
the two alone must give back exactly these two. That answer is remembered. A
position that can't be continued is marked and never tried again, so the work
is linear in the length of the piece, and the result equals the ranked merges.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.chunks import ChunkCache, chunks

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {i: token for token, i in ranks.items()}
        self.size = {i: len(token) for token, i in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.automaton = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (i, len(token) - 1))
        self.automaton.make_automaton()
        self.right_edge = lru_cache(maxsize=None)(lambda token: self._edge(token, -1))
        self.left_edge = lru_cache(maxsize=None)(lambda token: self._edge(token, 0))
        self.shorter = lru_cache(maxsize=None)(self._shorter)
        self.may_follow = lru_cache(maxsize=1 << 18)(self._may_follow)
        self.pieces = ChunkCache(lambda piece: array("i", self.encode_piece(piece.encode())).tobytes())

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merged(self, data: bytes, below: int) -> list[bytes]:
        """What the ranked merges under rank `below` leave of a few bytes."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one edge of a token while it is merged, each with the rank that ends it."""
        part, ends = self.token_bytes[token], len(self.ranks)
        edge = [(part, ends)]
        while len(part) > 1:
            ends = self.ranks[part]
            part = self.merged(part, ends)[side]
            edge.append((part, ends))
        return edge

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before those that make the two tokens."""
        for before, before_ends in self.right_edge(left):
            for after, after_ends in self.left_edge(right):
                rank = self.ranks.get(before + after)
                if rank is not None and rank < before_ends and rank <= after_ends:
                    return False
        return True

    def _shorter(self, token: int) -> int:
        """The next shorter entry that starts the bytes of a token, or -1."""
        data = self.token_bytes[token]
        return next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), -1)

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [-1] * len(piece)
        for last, (token, before_last) in self.automaton.iter(piece.decode("latin-1")):
            longest[last - before_last] = token
        size, shorter, may_follow = self.size, self.shorter, self.may_follow
        dead = bytearray(len(piece) + 1)
        taken: list[int] = []
        at, token = 0, longest[0]
        while at < len(piece):
            if token < 0:
                if not taken:
                    raise ValueError("the vocabulary lacks a byte of this text")
                dead[at] = 1
                token = taken.pop()
                at -= size[token]
            elif dead[at + size[token]] or (taken and not may_follow(taken[-1], token)):
                token = shorter(token)
            else:
                taken.append(token)
                at += size[token]
                token = longest[at] if at < len(piece) else -1
        return taken

    def encode_packed(self, text: str) -> bytes:
        """The ids as 32-bit integers, end to end."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str) -> list[int]:
        return array("i", self.encode_packed(text)).tolist()

    def decode(self, ids) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=1)
def _worker_encoder(path: str) -> tuple[BytePairEncoder, ChunkCache]:
    """One encoder per Python worker, with the chunks it has met."""
    encoder = BytePairEncoder.from_file(path)
    return encoder, ChunkCache(lambda chunk: encoder.encode_packed(" " + chunk))


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, `ids` (the tokens of the whole text) and `decoded` (the bytes that these ids stand for).

    Defined cases: a null or empty text has no ids; equal rows are each encoded;
    an empty table gives no rows; other columns are ignored. `ranks_path` is read
    by every Python worker.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False)), T.StructField("decoded", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, cache = _worker_encoder(ranks_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = []
                for text in rows.column(1).to_pylist():
                    first, *rest = chunks(text or "")
                    texts.append(encoder.encode_packed(first) + b"".join(map(cache.__getitem__, rest)))
                offsets = np.cumsum([0, *(len(x) // 4 for x in texts)], dtype="int32")
                ids = np.frombuffer(b"".join(texts), "i4")
                decoded = [encoder.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(offsets, ids), pa.array(decoded, pa.binary())],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def encode_and_decode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
