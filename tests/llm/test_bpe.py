"""The backtracking encoder against the library that defines the ids."""

import hashlib
import os
import random

import pytest
import tiktoken

from ledgerline.llm.bpe import RANKS_FILE, SPLIT_PATTERN, BytePairEncoder, encode_and_decode_documents, encode_documents
from ledgerline.llm.chunks import chunks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def encoders():
    own = BytePairEncoder.from_file(PATH)
    return own, tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})


def test_random_texts_encode_as_by_the_library(encoders):
    own, library = encoders
    rng = random.Random(7)
    letters = [*" \n\t  abAB'st'ré日本1²٣!?-_\x1c 　é😀", "the", "tion", " re", "<|endoftext|>"]
    for _ in range(20000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 14)))
        first, *rest = chunks(text)
        ids = own.encode(first) + [i for chunk in rest for i in own.encode(" " + chunk)]
        assert ids == library.encode_ordinary(text), repr(text)
        assert own.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 20000, "ab" * 9000, " " * 5000, "-=" * 3000, "é" * 4000, "thethethe" * 2000])
def test_long_pieces(encoders, text):
    assert encoders[0].encode(text) == encoders[1].encode_ordinary(text)


def test_whole_table(spark, sf, encoders):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    rows = encode_and_decode_documents(spark, sf).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = encoders[1].encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_null_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (None, "hi", 5)], "doc_id long, text string, ids int")
    got = sorted((r.doc_id or 0, r.ids, bytes(r.decoded)) for r in encode_documents(docs, PATH).collect())
    assert [(i, d) for i, _, d in got] == [(0, b"hi"), (1, b""), (2, b""), (2, b"")]
    assert encode_documents(docs.limit(0), PATH).count() == 0
