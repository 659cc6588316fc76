"""Similarity join: every group against a comparison of all pairs, and odd texts."""

import random

import numpy as np
import pyarrow as pa

from ledgerline.llm.shingle_join import _CELLS, Parts, Prefixes, _alike, _compared_once, similar_documents, sketch, without_near_copies


def sets(text, words):
    found = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
    return grams or ({tuple(found)} if found else set())


def compared(texts, words, percent):
    """Component of each id by comparing all pairs."""
    made = {i: sets(t, words) for i, t in texts.items()}
    component = {i: i for i in texts}
    for i in texts:
        for j in texts:
            both = len(made[i] & made[j])
            if i < j and both and 100 * both >= percent * len(made[i] | made[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return component, {i: len(s) for i, s in made.items()}


def made_up_texts():
    """Texts made up for the test: families of edited copies around the threshold that share one passage."""
    rng = random.Random(1)
    vocabulary = [f"w{i}é" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = {}
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([5, 40, 150, 400]))
        for _ in range(rng.choice([1, 2, 9, 20])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy) + (f" {passage}" if family % 2 else "")
    return texts


def test_groups_match_all_pairs(spark):
    texts = made_up_texts() | {900: None, 901: "", 902: " \n\t", 903: "One", 904: "one", 905: "one two", 906: "ONE  two\n", 907: "x " * 50000}
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in texts.items()], "doc_id long, text string, key double").repartition(4)
    for words, percent in ((3, 90), (5, 80)):
        component, sizes = compared(texts, words, percent)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words, percent).collect()}
        assert got == {i: (sizes[i], component[i]) for i in texts}
    assert {r.doc_id for r in without_near_copies(docs).collect()} == set(component.values())


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "other words"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in similar_documents(docs).collect()), key=str)
    assert got == sorted([(1, 1), (1, 1), (2, 1), (None, 1), (None, None), (3, 3), (3, 3)], key=str)
    kept = [(r.doc_id, r.text) for r in without_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a b c d"), (None, "a b c d"), (None, "other words"), (3, None), (3, None)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_are_no_copies(spark):
    rows = [(5, "a b c d e f"), (5, "g h i j k l"), (5, "g h i j k l"), (5, None), (3, "a b c d e f"), (9, "m n o p q r"), (9, "m n o p q r")]
    kept = [tuple(r) for r in without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(kept, key=str) == sorted([(3, "a b c d e f"), (5, "g h i j k l"), (5, None), (9, "m n o p q r")], key=str)


def test_linked_sets_share_enough_of_every_prefix():
    """Random sets right at the threshold, of equal sizes and of sizes as different as a link allows."""
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        prefixes = Prefixes(rng.integers(0, 5, _CELLS, "u4"), percent)
        for _ in range(3000):
            union = int(rng.integers(1, 400))
            tokens = rng.integers(0, 1 << 63, union, "u8")
            apart = union - -(-percent * union // 100)
            only_a = int(rng.choice([0, apart // 2, apart]))
            a, b = tokens[apart - only_a :], np.concatenate([tokens[: apart - only_a], tokens[apart:]])
            least = max(prefixes.least(a), prefixes.least(b))
            assert least >= 1
            for x, y in zip([prefixes.rare(a), *prefixes.others(a)], [prefixes.rare(b), *prefixes.others(b)]):
                assert len(np.intersect1d(x, y)) >= least


def test_linked_sets_agree_in_whole_parts():
    """Random sets right at the threshold share enough parts, and sets with half of their shingles in common don't."""
    rng = np.random.default_rng(6)

    def agreeing(parts, a, b):
        shared = {d for digests, _ in parts.dealt(b) for d in digests.tolist()}
        return any(sum(d in shared for d in digests.tolist()) >= least for digests, least in parts.dealt(a))

    for percent in (80, 90):
        parts = Parts(percent)
        for _ in range(3000):
            union = int(rng.integers(1, 600))
            tokens = rng.integers(0, 1 << 64, union, "u8")
            apart = union - -(-percent * union // 100)
            only_a = int(rng.choice([0, apart // 2, apart]))
            a, b = np.sort(tokens[apart - only_a :]), np.sort(np.concatenate([tokens[: apart - only_a], tokens[apart:]]))
            assert agreeing(parts, a, b) and agreeing(parts, b, a)
        tokens = rng.integers(0, 1 << 64, 600, "u8")
        assert not agreeing(parts, np.sort(tokens[:400]), np.sort(tokens[200:]))


def test_only_close_and_unconnected_documents_are_compared_further():
    """Sets of 1,000 shingles: right at the threshold, and with half of their shingles shared."""
    rng = np.random.default_rng(7)
    tokens = rng.integers(0, 1 << 63, 3000, "u8") << np.uint64(1)
    base, linked, half = tokens[:1000], tokens[52:1052], tokens[500:1500]

    def kept(components, *sets):
        columns = {
            "id": range(len(sets)), "digest": [b""] * len(sets), "component": components, "key": [1] * len(sets), "block": [0] * len(sets),
            "first_block": [0] * len(sets), "last_block": [0] * len(sets), "size": [len(x) for x in sets], "sketch": [sketch(x) for x in sets],
        }
        return _alike(pa.table({name: pa.array(values) for name, values in columns.items()}), 90)["id"].to_pylist()

    assert kept([0, 1, 2], base, linked, half) == [0, 1]
    assert kept([0, 0, 2], base, linked, half) == []


def test_documents_that_meet_in_many_places_are_compared_once(spark):
    rows = [(i, b"%d" % i, i, key, 0, 0, 0) for key in range(50) for i in (1, 2)] + [(i, b"%d" % i, i, 50, 0, 0, 0) for i in (1, 2, 3)]
    rows += [(i, b"%d" % i, i, 51, i - 1, 0, 1) for i in (1, 2)]
    paired = spark.createDataFrame(rows, "id long, digest binary, component long, key long, block long, first_block long, last_block long")
    assert sorted((r.key, r.id) for r in _compared_once(paired).collect()) == [(0, 1), (0, 2), (50, 1), (50, 2), (50, 3), (51, 1), (51, 2)]
