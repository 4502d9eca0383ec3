"""Near vectors against all-pairs comparison, and components against union-find."""

import random

import numpy as np

from kestrel.llm import near_vectors
from kestrel.llm.components import components


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_equal_union_find(spark):
    random.seed(1)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 500)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = roots({x for e in links for x in e}, links)
    assert all(got.get(n, n) == r for n, r in want.items())
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute(rows, least):
    good = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links = []
    for label in {r[2] for r in good}:
        part = [r for r in good if r[2] == label]
        unit = np.array([r[1] for r in part], float)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        links += [(part[a][0], part[b][0]) for a, b in zip(*np.nonzero(unit @ unit.T >= least)) if a < b]
    return links


def test_links_and_components_equal_brute_force(spark, sf01, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    size, top = len(rows[0][1]), max(r[0] for r in rows) + 1
    rows += [(top + i, v, lab) for i, (v, lab) in enumerate([(None, 1), ([0.0] * size, 1), ([None] * size, 1), ([float("nan")] * size, 1), (rows[0][1], None), (rows[0][1], rows[0][2])])]
    noise = np.random.default_rng(3)
    rows += [(top + 10 + i, [float(x) for x in np.array(rows[1][1]) + noise.normal(0, 0.01, size)], rows[1][2]) for i in range(60)]
    vectors = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, label int, copies int")
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    links = brute(rows, near_vectors.LEAST_COSINE)
    got = {r.vec_id: r for r in near_vectors.near_duplicates(vectors).collect()}
    want, n = roots([r[0] for r in rows], links), {r[0]: 0 for r in rows}
    for a, b in links:
        n[a] += 1
        n[b] += 1
    assert len(links) > 1000 and sum(r.n_links for r in got.values()) >= 0.98 * 2 * len(links)
    assert all(got[i].n_links <= n[i] for i in n)
    assert sum(got[i].component_id == want[i] for i in n) >= 0.99 * len(n) and all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert near_vectors.near_duplicates(vectors.limit(0)).count() == 0
