"""Laws of queries that have no SQL: PCA, sampling, models, neighbours, pairs, streams."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import classify as C
from kestrel.operators import series as S
from kestrel.operators.pairs import blocked_gram
from kestrel.plans import cover, weather


@pytest.fixture(scope="module")
def weather_model(spark, sf01):
    kept = weather._kept(spark, sf01)
    rows, comps = weather.fitted_model(kept)
    return rows, comps


def test_pca_invariants(weather_model):
    rows, comps = weather_model
    cov = {}
    for r in rows.collect():
        cov.setdefault(r.measurement, np.zeros((365, 365)))[r.i] = [0.0 if v is None else v for v in r.cov_row]
    by_m = {}
    for r in comps.collect():
        by_m.setdefault(r.measurement, []).append(r)
    assert by_m
    for m, rs in by_m.items():
        rs.sort(key=lambda r: r.component)
        c = (cov[m] + cov[m].T) / 2
        vals = np.array([r.eigenvalue for r in rs])
        vecs = np.array([r.vector for r in rs]).T
        assert np.all(np.diff(vals) <= 1e-9)
        assert vals.sum() == pytest.approx(np.trace(c), rel=1e-6, abs=1e-6)
        assert np.allclose(vecs.T @ vecs, np.eye(365), atol=1e-8)
        assert np.allclose(c @ vecs[:, :5], vecs[:, :5] * vals[:5], atol=1e-6 * max(1.0, abs(vals[0])))
        big = np.argmax(np.abs(vecs), axis=0)
        assert np.all(vecs[big, np.arange(365)] > 0)


def test_variance_explained_ends_at_one(spark, weather_model):
    _, comps = weather_model
    last = S.variance_explained(comps).where("component = 365").collect()
    assert last and all(r.cumulative_share == pytest.approx(1.0) for r in last)


def test_residuals_fall_for_complete_series(spark, weather_model):
    rows, comps = weather_model
    x = np.linspace(0, 2 * np.pi, 365)
    series = [("TMAX", [float(v) for v in 100 * np.sin(x + k)]) for k in range(3)]
    df = spark.createDataFrame(series, "measurement string, values array<double>")
    basis = S.basis_table(comps, weather.means_of(rows), 3)
    out = S.decompose_series(df, basis, 3).collect()
    for r in out:
        assert r.res_1 >= r.res_2 - 1e-12 >= r.res_3 - 2e-12


def test_approximation_error_never_rises(spark, sf01):
    errs = weather.approximation_error(spark, sf01).collect()
    by_row = {}
    for r in errs:
        by_row.setdefault((r.station, r.measurement, r.year), []).append((r.frequency, r.error))
    for v in by_row.values():
        e = [x[1] for x in sorted(v)]
        assert all(a >= b - 1e-9 for a, b in zip(e, e[1:]))


def test_alternating_demean_never_rises(spark, sf01):
    rows = weather.alternating_demean(spark, sf01).collect()
    order = {"raw": 0, "year": 1, "station": 2}
    by_m = {}
    for r in rows:
        by_m.setdefault(r.measurement, []).append((r.round, order[r.step], r.rms))
    for v in by_m.values():
        rms = [x[2] for x in sorted(v)]
        assert len(rms) == 11 and all(a >= b - 1e-9 for a, b in zip(rms, rms[1:]))


def test_sample_and_split_are_keyed_and_sized(spark, sf01):
    labels = cover.cover_binary_labels(spark, sf01)
    n = labels.count()
    s1 = {r.line_id for r in C.sample_rows(labels.coalesce(1), 0.1, 255).collect()}
    s7 = {r.line_id for r in C.sample_rows(labels.repartition(7), 0.1, 255).collect()}
    assert s1 == s7
    assert abs(len(s1) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    split = {r.line_id: r.split for r in cover.cover_split(spark, sf01).collect()}
    assert len(split) == n and set(split.values()) <= {"train", "test"}
    n_test = sum(1 for v in split.values() if v == "test")
    assert abs(n_test - 0.3 * n) <= 4 * math.sqrt(0.21 * n)


def test_classifiers_learn_separable_data_and_reload(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] > 0).astype(float)
    df = spark.createDataFrame([(i, float(y[i]), [float(v) for v in x[i]]) for i in range(400)],
                               "line_id bigint, label double, features array<double>")
    split = C.assign_split(df, (0.7, 0.3), 7)
    for make in (lambda t: C.train_boosted_trees(t, 3, 10, 0.25), lambda t: C.train_random_forest(t, 5, 10)):
        model, errors, _ = C.train_and_score(split, make)
        err = {r.split: r.error for r in errors.collect()}
        majority = min(y.mean(), 1 - y.mean())
        assert 0 <= err["test"] < majority
    path = tempfile.mkdtemp(prefix="kestrel-model-")
    model = C.train_boosted_trees(split.where("split = 'train'"), 3, 5, 0.25)
    model.write().overwrite().save(path)
    from pyspark.ml.classification import GBTClassificationModel
    again = GBTClassificationModel.load(path)
    a = C.predict(model, split).withColumnRenamed("prediction", "p1")
    b = C.predict(again, split).select("line_id", F.col("prediction").alias("p2"))
    assert a.join(b, "line_id").where("p1 <> p2").count() == 0


def test_blocked_gram_does_not_depend_on_blocks(spark):
    rng = np.random.default_rng(2)
    rows = [(f"e{e}", int(t), float(rng.normal()), float(rng.random() < 0.5))
            for e in range(12) for t in range(30) if rng.random() < 0.8]
    df = spark.createDataFrame(rows, "e string, t int, x double, w double")
    prods = [("xx", "x", "x"), ("xw", "x", "w")]
    one = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in blocked_gram(df, "e", "t", ["x", "w"], prods, n_blocks=1).collect())
    five = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in blocked_gram(df, "e", "t", ["x", "w"], prods, n_blocks=5).collect())
    assert one == five
    x = {}
    for e, t, v, w in rows:
        x[(e, t)] = (v, w)
    brute = {}
    for (a, t), (va, wa) in x.items():
        for (b, t2), (vb, wb) in x.items():
            if t == t2 and a <= b:
                s = brute.setdefault((a, b), [0.0, 0.0])
                s[0] += va * vb
                s[1] += va * wb
    got = {(r[0], r[1]): (r[2], r[3]) for r in one}
    for k, (xx, xw) in brute.items():
        assert got[k][0] == pytest.approx(xx) and got[k][1] == pytest.approx(xw)
