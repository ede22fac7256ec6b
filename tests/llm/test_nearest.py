import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import nearest
from tidemark.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, vector string, is_query int"


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_SIZE", 1000)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 24))[rng.integers(0, 40, 2500)] + rng.normal(size=(2500, 24)) * 0.4
    rows = [(i, v.tolist(), "", 0) for i, v in enumerate(vectors)]
    found = by_query(nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect())
    assert sorted(found) == list(range(0, 2500, 20))
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert len({i for i, _ in near}) == 20 and near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert np.allclose([s for _, s in near], scores[[i for i, _ in near]], rtol=1e-12)
        hits += len(set(np.argsort(-scores)[:20]) & {i for i, _ in near})
    assert hits / (20 * len(found)) >= 0.9


def test_odd_vectors_and_ties(spark):
    rows = [(i, [1.0, 0.0], "", 0) for i in range(60)] + [(100 + i, [0.5, float(i)], "", 0) for i in range(5)]
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows += [(200 + 20 * i, v, "", 0) for i, v in enumerate(odd)] + [(None, [9.0, 9.0], "", 0), rows[0], (400, [1.0], "", 0)]
    found = by_query(nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect())
    assert sorted(found) == [0, 20, 40, 100]
    for query in (0, 20, 40):  # all are equally near: the smallest ids win
        assert found[query] == [(i, 1.0) for i in range(21) if i != query][:20]
    assert [i for i, _ in found[100]][:4] == [0, 1, 2, 3]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_recall_with_uneven_lengths():
    vectors = np.random.default_rng(3).normal(size=(2500, 96))
    graph = nearest.Graph(vectors, beam=48)
    queries = np.arange(0, 2500, 10)

    def recall():
        hits = 0
        for query, nodes in zip(queries, graph.search(vectors[queries])):
            hits += len(set(np.argsort(-vectors @ vectors[query])[:21]) & set(nodes))
        return hits / (21 * len(queries))

    assert recall() < 0.8
    graph.improve(21)
    assert recall() >= 0.9


def test_few_vectors_are_all_found():
    for vectors in (np.ones((1, 3)), np.eye(5)):
        graph = nearest.Graph(vectors)
        graph.improve(21)
        assert all(len(nodes) == len(vectors) for nodes in graph.search(vectors))
