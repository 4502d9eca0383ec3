"""Graph search against comparison with every vector."""

import numpy as np

from kestrel.llm import vector_graph
from kestrel.llm.vector_graph import nearest_embeddings, nearest_vectors


def brute(rows, queries, k):
    """``{query_id: [(vec_id, cosine)]}`` by comparing all."""
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    ids, points = np.array([i for i, _ in good]), np.array([v / np.linalg.norm(v) for _, v in good])
    out = {}
    for i, v in good:
        if i in queries:
            score = points @ (v / np.linalg.norm(v))
            out[i] = sorted(((round(-float(s), 9), int(o)) for o, s in zip(ids, score) if o != i))[:k]
    return out


def found(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((round(-r.score, 9), r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_all_embeddings(spark, sf01, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 200)
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want = brute(rows, {i for i, _ in rows if i % 50 == 0}, 5)
    got = found(nearest_embeddings(spark, sf01))
    assert set(got) == set(want)
    assert sum(len(set(got[i]) & set(want[i])) for i in want) >= 0.95 * 5 * len(want)


def test_one_graph_finds_neighbours_in_clusters():
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 32))
    points = np.repeat(centres, 100, 0) + random.normal(0, 0.3, (4000, 32))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = vector_graph.Graph(unit).search(unit[::40].astype(np.float32), vector_graph.QUERY_WIDTH)[0][:, :6]
    true = np.argsort(-(unit[::40] @ unit.T), 1)[:, :6]
    assert np.mean([len(set(a) & set(b)) / 6 for a, b in zip(near, true)]) >= 0.95


def test_odd_vectors(spark):
    # Made-up rows: unusable vectors, a common vector, a repeated row, a null id, another length, and ties.
    bad = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (None, [1.0, 0.0])]
    rows = [*bad, *((i, [1.0, 2.0]) for i in range(10, 40)), (10, [1.0, 2.0]), (50, [2.0, 1.0]), (51, [-0.0, 1.0]), (52, [0.0, 1.0]), (60, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 0.5, 3) for r in rows], "vec_id long, embedding array<double>, score double, rank int")
    got = found(nearest_vectors(vectors, vectors, 5))
    want = brute([r for r in dict(rows[7:-1]).items()], set(dict(rows)), 5)
    assert got == want and 60 not in got and [i for _, i in got[10]] == [11, 12, 13, 14, 15]
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0
