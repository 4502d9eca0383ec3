"""Nearest neighbours, the wide CSV export and sector predictions."""

import csv

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import neighbours
from kestrel.operators.neighbours import nearest_neighbours
from kestrel.plans import stocks


@pytest.mark.parametrize("include_self", [True, False])
def test_neighbours_equal_comparison_with_all(spark, monkeypatch, include_self):
    monkeypatch.setattr(neighbours, "CELL", 8)
    random = np.random.default_rng(1)
    # Ties on purpose, one point held by a third of all names, and a cluster far away.
    points = np.concatenate([random.integers(0, 4, (80, 3)), np.ones((60, 3)), random.normal(50, 1, (30, 3))]).astype(float)
    names = [f"t{i:03d}" for i in random.permutation(len(points))]
    df = spark.createDataFrame([(n, [float(x) for x in p]) for n, p in zip(names, points)], "ticker string, embedding array<double>")
    got = {(r.query, r.rank): (r.neighbor, r.distance) for r in nearest_neighbours(df, "ticker", "embedding", 5, include_self).collect()}
    want = {}
    for i, name in enumerate(names):
        away = ((points - points[i]) ** 2).sum(1)
        near = sorted((away[j], names[j]) for j in range(len(names)) if include_self or j != i)[:5]
        want |= {(name, rank): (other, distance) for rank, (distance, other) in enumerate(near, 1)}
    assert got == want
    assert nearest_neighbours(df.limit(0), "ticker", "embedding", 5).count() == 0 and nearest_neighbours(df.limit(3), "ticker", "embedding", 5).count() == 9


def test_most_pairs_are_never_compared():
    random = np.random.default_rng(2)
    points = np.repeat(random.normal(0, 10, (40, 10)), 50, 0) + random.normal(0, 0.5, (2000, 10))
    pivots = points[random.permutation(2000)[:200]]
    away = np.sqrt(neighbours.distances(points, pivots))
    cell, away = away.argmin(1), away.min(1)
    inner = np.full((200, 10), np.inf)
    for c in range(200):
        near = np.sort(away[cell == c])[:10]
        inner[c, :len(near)] = near
    radius = np.array([away[cell == c].max(initial=0) for c in range(200)])
    least = neighbours.reach(pivots, radius, inner, 10)
    compared = sum((cell == c).sum() * (away >= least[c, cell]).sum() for c in range(200))
    assert compared < 0.1 * 2000 ** 2


def test_wide_csv_of_very_many_tickers(spark, tmp_path):
    # Made-up prices: 5,000 tickers of which each date has some, one with a comma in its name.
    rows = spark.range(5000).select(F.when(F.col("id") == 7, 'A,"B"').otherwise(F.format_string("T%04d", "id")).alias("ticker"), "id", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("day")) \
        .where("(id + day) % 3 = 0").selectExpr("ticker", "date_add(DATE'2015-01-01', day) date", "id + day / 4D price", "day / 8D log_return")
    path = stocks.export_wide_csv(rows, str(tmp_path / "wide"))
    files = list((tmp_path / "wide").glob("part-*"))
    assert len(files) == 1 and path == str(tmp_path / "wide")
    with open(files[0], newline="") as lines:
        table = list(csv.reader(lines))
    assert len(table) == 11 and {len(line) for line in table} == {10_001} and [line[0] for line in table[1:]] == sorted(line[0] for line in table[1:])
    want = {(str(r.date), r.ticker): (r.price, r.log_return) for r in rows.collect()}
    at = {name: k for k, name in enumerate(table[0])}
    for line in table[1:]:
        for ticker in ("T0000", "T0001", "T0002", 'A,"B"', "T4998", "T4999"):
            cells = line[at[f"{ticker}_P"]], line[at[f"{ticker}_D"]]
            assert cells == ("", "") if (line[0], ticker) not in want else tuple(map(float, cells)) == want[line[0], ticker]


def test_sector_shares_and_export_over_all_quotes(spark, sf01):
    rows = stocks.sector_confusion(spark, sf01).collect()
    known = {r.ticker: r.sector_id for r in spark.read.parquet(f"{sf01}/ticker_info.parquet").collect()}
    predicted = [(known[r.ticker], r.predicted) for r in stocks.knn_sector(spark, sf01).collect() if r.ticker in known]
    assert {(r.sector_id, r.predicted): r.n_tickers for r in rows} == {pair: predicted.count(pair) for pair in predicted}
    for sector in {r.sector_id for r in rows}:
        assert sum(r.share for r in rows if r.sector_id == sector) == pytest.approx(1)
    dates = stocks.daily_returns(spark, sf01).select("date").distinct().count()
    assert stocks.wide_returns_export(spark, sf01).count() == dates + 1
