"""Rain dependence: bitmaps, components of the score table, and summaries made without a table of pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from kestrel.operators import daybits, spectral
from kestrel.operators.relational import number_rows
from kestrel.plans import weather


def test_bitmaps_count_shared_days(spark):
    random = np.random.default_rng(1)
    series = {(f"s{k}", year): np.where(random.random(365) < 0.3, np.nan, random.integers(0, 3, 365)) for k in range(9) for year in range(2000, 2003) if random.random() < 0.7}
    rows = [(*key, [None if np.isnan(x) else float(x) for x in values]) for key, values in series.items()]
    bits = daybits.day_bits(spark.createDataFrame([*rows, ("s0", 1999, None)], "station string, year int, values array<double>"))
    want = {}
    for (a, year), x in series.items():
        for (b, other), y in series.items():
            both = ~np.isnan(x) & ~np.isnan(y)
            if a < b and year == other and both.any():
                want[a, b] = np.add(want.get((a, b), 0), [both.sum(), (x[both] > 0).sum(), (y[both] > 0).sum(), ((x > 0) & (y > 0)).sum()])
    for blocks in (1, 4):
        got = {(r.station_a, r.station_b): (r.m, r.n1, r.n2, r.l) for r in daybits.cooccurrence(bits, blocks).collect()}
        assert got == {pair: tuple(counts) for pair, counts in want.items()}


@pytest.mark.parametrize("n", [1, 2, 5, 70])
def test_components_equal_numpy(spark, monkeypatch, n):
    monkeypatch.setattr(spectral, "WIDTH", 8)
    monkeypatch.setattr(spectral, "KEPT", 24)  # carries on with the best columns several times
    random = np.random.default_rng(n)
    matrix = random.normal(size=(n, n)) + 3 * np.outer(np.arange(n) % 2, np.ones(n))
    matrix = np.tril(matrix, -1) + np.tril(matrix, -1).T - 0.4 * np.eye(n)
    pairs = [(f"s{i:02d}", f"s{j:02d}", float(matrix[i, j])) for i in range(n) for j in range(i + 1, n)] or [("s00", "s00", None)]
    centred = matrix - matrix.mean(0)
    values, vectors = (x[..., ::-1] for x in np.linalg.eigh(centred.T @ centred))
    if n == 1:
        pairs = []
    got = spectral.leading_components(spark.createDataFrame(pairs, "station_a string, station_b string, score double"), 3, -0.4).collect()
    assert len(got) == (0 if n == 1 else n * min(3, n))
    for c in range(min(3, n) if n > 1 else 0):
        mine = {r.name: r for r in got if r.component == c + 1}
        loading = np.array([mine[name].loading for name in sorted(mine)])
        true = vectors[:, c] * np.sign(vectors[np.argmax(np.abs(vectors[:, c])), c])
        assert np.isclose(mine["s00"].share, values[c] / values.sum(), atol=1e-9)
        assert np.allclose(loading, true, atol=1e-6) or np.allclose(loading, -true, atol=1e-6) and np.isclose(abs(loading).max(), loading.max(), atol=1e-6)


def test_rows_are_numbered_across_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000 % 97).alias("n"), F.col("id").cast("string").alias("word"))
    got = [(r.n, r.word) for r in number_rows(rows, [F.desc("n"), F.asc("word")]).orderBy("rank").collect()]
    assert got == sorted(got, key=lambda r: (-r[0], r[1])) and len(got) == 5000
    assert {r.rank for r in number_rows(rows, [F.asc("word")], first=0).collect()} == set(range(5000))
    assert number_rows(rows.limit(0), [F.asc("word")]).count() == 0


def test_first_years_are_sent_to_the_observations(spark, sf01):
    # A join by measurement would gather all observations of a measurement in one task.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = weather.daily_panel(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_days_of_long_records_are_all_counted(spark):
    # Made-up records: every day is observed and wet, for more years than are counted together.
    rows = [(name, year, [1.0] * 365) for name in ("s0", "s1", "s2") for year in range(1950, 2000 if name == "s0" else 2010)]
    bits = daybits.day_bits(spark.createDataFrame(rows, "station string, year int, values array<double>"))
    got = {(r.station_a, r.station_b): {r.m, r.n1, r.n2, r.l} for r in daybits.cooccurrence(bits, 1).collect()}
    assert got == {("s0", "s1"): {50 * 365}, ("s0", "s2"): {50 * 365}, ("s1", "s2"): {60 * 365}}


def test_close_components_settle_in_few_products(spark, monkeypatch):
    # Made-up scores whose fourth component barely stands out from the noise.
    n, random = 300, np.random.default_rng(4)
    matrix = np.triu(random.normal(size=(n, n)), 1)
    signal, _ = np.linalg.qr(random.normal(size=(n, 4)))
    matrix = np.triu(matrix + signal * [70, 60, 52, 46] @ signal.T, 1)
    matrix += matrix.T
    names = [f"s{i:03d}" for i in range(n)]
    sums = spark.createDataFrame([(name, float(row.sum()), float(row @ row)) for name, row in zip(names, matrix)], "name string, total double, squares double")
    products = []

    def times(vectors, width):
        products.append(width)
        got = {r.name: r.newest for r in vectors.collect()}
        return spark.createDataFrame(list(zip(names, (matrix @ [got[name] for name in names]).tolist())), "name string, newest array<double>")

    monkeypatch.setattr(spectral, "WIDTH", 8)
    found = {(r.component, r.name): r.loading for r in spectral.components_of_products(sums, times, 4).collect()}
    centred = matrix - matrix.mean(0)
    true = np.linalg.eigh(centred.T @ centred)[1][:, ::-1]
    for c in range(4):
        vector = true[:, c] * np.sign(true[np.argmax(np.abs(true[:, c])), c])
        assert np.allclose([found[c + 1, name] for name in names], vector, atol=1e-6)
    assert len(products) <= 18


def test_every_two_blocks_have_their_own_task(spark):
    n_blocks, day = 6, [1.0] + [float("nan")] * 364
    rows = [(f"s{k}", 1990 + k % 3, day) for k in range(120)]
    bits = daybits.day_bits(spark.createDataFrame(rows, "station string, year int, values array<double>"))
    tasks = daybits.compared(bits, n_blocks, lambda tiles: ({"task": [TaskContext.get().partitionId()], "tiles": [sum(1 for _ in tiles)]} for _ in range(1)), "task long, tiles long")
    assert sorted(r.task for r in tasks.collect()) == list(range(n_blocks * (n_blocks + 1) // 2))


def test_stations_without_a_shared_year_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(daybits, "TILE", 10)
    # Made-up stations: the first twenty end before the others start.
    stations = [{"station": f"s{k * 7 % 40:02}", "days": [{"year": 1950 + k // 20 * 30, "present": bytes([255] * 45 + [248]), "wet": bytes([128] + [0] * 45)}]} for k in range(40)]
    table = pa.Table.from_pylist([row | {"block": 0, "low": 0, "high": 0} for row in stations], pa.schema(
        {"station": pa.string(), "days": pa.list_(pa.struct({"year": pa.int32(), "present": pa.binary(), "wet": pa.binary()})), "block": pa.int32(), "low": pa.int32(), "high": pa.int32()}))
    tiles = list(daybits._tiles(table, []))
    assert len(tiles) == 6  # of 10
    pairs = [tile.pairs() for tile in tiles]
    year = {row["station"]: row["days"][0]["year"] for row in stations}
    got = sorted((a, b) for p in pairs for a, b in zip(p["station_a"].to_pylist(), p["station_b"].to_pylist()))
    assert got == [(a, b) for a in sorted(year) for b in sorted(year) if a < b and year[a] == year[b]]
    assert {tuple(int(p[c][i]) for c in ("m", "n1", "n2", "l")) for p in pairs for i in range(len(p["m"]))} == {(365, 1, 1, 1)}
