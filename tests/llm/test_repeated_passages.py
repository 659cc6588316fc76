"""Removal of repeated passages against a dictionary of every stretch."""

import random

import numpy as np
import pytest

from ledgerline.llm import repeated_passages as P
from ledgerline.llm.run_index import RunIndex


def expected(rows, length):
    """`rows` hold (doc_id, text), each id once."""
    seen, result = set(), []
    for doc, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        cut = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            stretch = data[start : start + length]
            if stretch in seen:
                cut[start : start + length] = True
            seen.add(stretch)
        edges = np.flatnonzero(np.diff(cut.astype("i1"), prepend=0, append=0)).reshape(-1, 2)
        result.append((str(doc), len(data), edges.tolist(), bytes(np.frombuffer(data, "u1")[~cut])))
    return sorted(result)


def found(spark, rows, length=100, **options):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, first int, spans int").repartition(3)
    return sorted((str(r.doc_id), r.n_bytes, [list(s) for s in r.spans], bytes(r.kept)) for r in P.without_repeated_passages(docs, length, **options).collect())


def made_up_texts():
    """Texts made up for the test that share passages of all lengths around the limit."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdéfg") for _ in range(rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (12, 16, 18, 20, 22, 25, 40, 200)]
    texts = []
    for _ in range(120):
        parts = [rng.choice(passages)[rng.randrange(9) :] if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randrange(30))) for _ in range(rng.randrange(1, 8))]
        texts.append(rng.choice([" ", "\n"]).join(parts))
    return texts + rng.choices(texts, k=20)


@pytest.mark.parametrize("indexed", [P.INDEXED, 3])
def test_every_repeated_stretch_goes(spark, indexed):
    rows = list(enumerate(made_up_texts()))
    assert found(spark, rows, indexed=indexed) == expected(rows, 100)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "a" * 99), (4, "a" * 100), (5, "a" * 350), (None, "b" + "a" * 150), (7, "ab" * 200), (8, "é" * 120)]
    assert found(spark, rows) == expected(rows, 100)
    twice = [(5, "a" * 350)] * 2
    assert found(spark, twice) == expected(twice[:1], 100) * 2
    one_id = [(5, "a" * 120), (5, "a" * 120 + "b")]
    assert sorted(len(kept) for *_, kept in found(spark, one_id)) in ([0, 2], [1, 1])
    assert found(spark, []) == []


def test_texts_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(P, "_BLOCK", 300)
    rng = random.Random(3)
    texts = [bytes(rng.choices(b"abc", k=n)) for n in (0, 99, 100, 1000, 301, 5, 2000, 300)]
    starts = []
    for text, first, last, *_ in P.document_places(texts, 100):
        starts += [(t, s) for t, a, b in zip(text.tolist(), first.tolist(), last.tolist()) for s in range(a, b + 1)]
    assert sorted(starts) == [(t, s) for t, text in enumerate(texts) for s in range(len(text) - 99)]


def test_index_finds_what_stands_earlier():
    rng = random.Random(2)
    for length in (1, 2, 3, 5, 8, 13):
        for _ in range(40):
            letters = b"ab\0"[: rng.choice([1, 2, 3])]
            texts = [bytes(rng.choices(letters, k=rng.randrange(30))) for _ in range(rng.randrange(1, 8))]
            seen, earlier = set(), []
            for text in texts:
                stretches = [text[i : i + length] for i in range(len(text))]
                earlier.append([])
                for stretch in stretches:
                    earlier[-1].append(len(stretch) == length and stretch in seen)
                    seen.add(stretch)
            assert [x.tolist() for x in RunIndex(texts, length).repeats()] == earlier


def test_index_grows_with_what_is_new():
    rng = random.Random(6)
    text = bytes(rng.choices(b"abcdefgh", k=400))
    once, often = RunIndex([text], 100), RunIndex([text] * 50, 100)
    assert len(often.run_rows) <= len(once.run_rows) + 50
    assert len(often.match_rows) <= len(once.match_rows) + 50 * 100


def test_index_sorts_again_only_what_is_tied(monkeypatch):
    rng = random.Random(8)
    text, sizes, argsort = bytes(rng.choices(range(1, 256), k=5000)), [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda keys, **options: (sizes.append(len(keys)), argsort(keys, **options))[1])
    RunIndex([text, text[:200]], 100)
    assert sum(sizes) < 4 * (5000 + 200)
