"""Near-duplicate vectors and nearest neighbours against a comparison of all pairs."""

import numpy as np

from ledgerline.llm.components import connected_components
from ledgerline.llm.embedding_dedup import near_duplicate_embeddings
from ledgerline.llm.neighbours import QUERIES, best, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, codes string"
# Vectors without a direction.
ODD = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] + [1.0] * 15), (9005, [float("inf")] + [1.0] * 15), (9006, [None] + [1.0] * 15)]


def made_up_vectors():
    """Clusters with cosines around the threshold, and exact copies."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    rows = np.concatenate([centres[rng.integers(0, 40, 400)] + rng.normal(size=(400, 16)) * 0.3, np.repeat(centres[:2], 30, axis=0)])
    return rows.astype("float32")


def table(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, v, "x") for i, v in ODD]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_links_match_all_pairs(spark):
    vectors = made_up_vectors()
    unit = vectors.astype("float64")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = np.arange(len(unit))
    for _ in range(len(unit)):
        component = np.where(linked, component, len(unit)).min(axis=1)
    got = {r.vec_id: r for r in near_duplicate_embeddings(table(spark, vectors)).collect()}
    assert len(got) == len(vectors) + len(ODD)
    assert [(got[i].n_links, got[i].component_id) for i in range(len(unit))] == list(zip(linked.sum(axis=1) - 1, component))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in ODD)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert near_duplicate_embeddings(table(spark, vectors).limit(0)).count() == 0


def test_small_tables_are_searched_whole(spark):
    vectors = made_up_vectors().astype("float64")
    rows = table(spark, vectors)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=5).collect()}
    assert len(got) == 5 * len(range(0, len(vectors), 20))
    for query in range(0, len(vectors), 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        order = np.lexsort((np.arange(len(vectors)), -scores))[:5]
        assert [got[query, i + 1] for i in range(5)] == [(j, scores[j]) for j in order]
    assert nearest_neighbours(rows.limit(0), rows).count() == 0


def test_nine_in_ten_are_found_without_searching_all(spark):
    vectors = np.random.default_rng(8).normal(size=(3000, 32)).astype("float32").astype("float64")
    rows = table(spark, vectors)
    found = nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=20, least_searched=0).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    nearest = {(20 * i, j) for i, row in enumerate(scores) for j in np.argsort(-row)[:20].tolist()}
    assert len(found) == len(nearest)
    # Some are missed, so the search did leave out leaves.
    assert 0.9 * len(nearest) <= len(nearest & {(r.query_id, r.vec_id) for r in found}) < len(nearest)


def test_many_queries_are_ranked_at_once():
    """With copies, repeated ids and queries that are in the block themselves."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(90, 8))
    vectors[:40] = vectors[0]
    ids, asked = rng.permutation(90) // 2, rng.integers(0, 60, 2 * QUERIES + 7)
    queries = vectors[rng.integers(0, 90, len(asked))]
    for k in (1, 20, 89, 200):
        found = list(best(asked, queries, ids, vectors, k))
        assert len(found) == 3
        expected = []
        for query_id, query in zip(asked, queries):
            scores = (vectors * query).sum(axis=1)
            order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
            expected += [(query_id, ids[i], scores[i]) for i in order]
        assert [row for part in found for row in zip(*part)] == expected


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(301), 0) | {1000: 1000, 1001: 1000}


def test_vectors_without_an_id(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.1]), (None, [5.0, -1.0]), (None, None)], "vec_id long, embedding array<float>")
    found = sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in near_duplicate_embeddings(rows).collect()), key=str)
    assert found == [(1, 1, 1, True), (2, 1, 1, False), *[(None, 0, None, True)] * 3]
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(rows, rows).orderBy("query_id").collect()] == [(1, 2), (2, 1)]
