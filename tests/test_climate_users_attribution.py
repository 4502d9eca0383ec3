"""Station climate, return attribution and user forecasts against SQL; repost scores against a dense solution."""

import datetime
import json
import os

import numpy as np
import pytest

from kestrel.operators.links import link_scores
from kestrel.plans import attribution, climate, users

from .oracle import duck

CASES = {
    "climate_normals": (climate.climate_normals, climate.CLIMATE_NORMALS_SQL),
    "station_trends": (climate.station_trends, climate.STATION_TRENDS_SQL),
    "return_attribution": (attribution.return_attribution, attribution.RETURN_ATTRIBUTION_SQL),
    "group_forecast": (users.group_forecast, users.GROUP_FORECAST_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such copy of the tables")
    query, sql = CASES[name]
    want, got = duck(path).sql(sql), query(spark, path)
    assert got.columns == want.columns
    got, want = (sorted(map(tuple, rows), key=lambda r: repr(r[:2])) for rows in (got.collect(), want.fetchall()))
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g == pytest.approx(w, abs=1e-6)


def solved(links):
    """Scores from the linear equations, all nodes at once."""
    nodes = sorted({x for link in links for x in link})
    n, at = len(nodes), {x: i for i, x in enumerate(nodes)}
    m = np.zeros((n, n))
    for s, t in links:
        m[at[t], at[s]] = 1
    out = m.sum(axis=0)
    m = np.where(out > 0, m / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))))


def test_repost_scores_solve_the_equations(spark, sf001):
    rows = users.repost_ranking(spark, sf001).collect()
    links = {(r.source, r.target) for r in users.repost_links(spark.read.parquet(f"{sf001}/post_lines.parquet")).collect()}
    assert {r.user_id: r.score for r in rows} == pytest.approx(solved(links), abs=1e-10) and sum(r.score for r in rows) == pytest.approx(1)
    assert {r.user_id: r.n_reposters for r in rows} == {r.user_id: sum(t == r.user_id for _, t in links) for r in rows}


def test_scores_of_a_ring_with_a_tail(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("a", "e")]
    got = {r.node: r.score for r in link_scores(spark.createDataFrame(links, "source string, target string")).collect()}
    assert got == pytest.approx(solved(links), abs=1e-10)
    assert link_scores(spark.createDataFrame([], "source string, target string")).count() == 0


def test_only_reposts_of_others_link(spark):
    # Posts made up for this test.
    def line(user, status):
        return json.dumps({"text": "t", "user": {"id_str": user}} | ({} if status is ... else {"retweeted_status": status}))

    values = [line("1", {"user": {"id_str": "2"}})] * 2 + [line("1", {"user": {"id_str": "1"}}), line("1", {"user": {"id_str": 3}}), line("1", {"user": None}),
                                                           line("1", None), line("1", "x"), line("1", ...), line("3", {"user": {"id_str": ""}}), "{", None]
    rows = spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")
    assert sorted(map(tuple, users.repost_links(rows).collect())) == [("1", "2"), ("3", "")]


def test_attribution_equals_plain_least_squares(spark):
    random = np.random.default_rng(8)
    sectors = {"a": "x", "b": "x", "c": "x", "d": "y", "e": "y", "f": "z"}
    days = [datetime.date(2020, 1, 1) + datetime.timedelta(i) for i in range(40)]
    # "g" has no sector, "flat" never varies, and some days are missing.
    returns = {(t, d): 0.0 if t == "flat" else float(random.normal() / 50) for t in [*sectors, "g", "flat"] for d in days if random.random() < 0.9}

    def fit(y, x):
        x, y = x - x.mean(), y - y.mean()
        slope = x @ y / (x @ x) if x @ x > 1e-20 else 0.0
        return slope, y - slope * x

    market = {d: np.mean([r for (_, day), r in returns.items() if day == d]) for d in days}
    dates = {t: [d for d in days if (t, d) in returns] for t in [*sectors, "g", "flat"]}
    first = {t: fit(np.array([returns[t, d] for d in ds]), np.array([market[d] for d in ds])) for t, ds in dates.items()}
    left = {(t, d): e for t, ds in dates.items() for d, e in zip(ds, first[t][1])}
    got = {r.ticker: r for r in attribution.attributed_returns(
        spark.createDataFrame([(*k, v) for k, v in returns.items()], "ticker string, date date, log_return double"),
        spark.createDataFrame(list(sectors.items()), "ticker string, sector_id string")).collect()}
    assert got.keys() == dates.keys() and got["flat"][1:] == (len(dates["flat"]), 0.0, None, None, None)
    for t in [*sectors, "g"]:
        mates = [o for o in sectors if o != t and sectors[o] == sectors.get(t)]
        sector = np.array([np.mean([left[o, d] for o in mates if (o, d) in left] or [0.0]) for d in dates[t]])
        own = fit(first[t][1], sector)[1]
        r = np.array([returns[t, d] for d in dates[t]])
        total, rest = np.sum((r - r.mean()) ** 2), np.sum(first[t][1] ** 2)
        assert got[t][1:] == pytest.approx((len(r), first[t][0], 1 - rest / total, (rest - own @ own) / total, own @ own / total))


@pytest.mark.parametrize("query", [users.group_forecast, users.repost_ranking])
def test_tables_of_users_stay_off_the_driver(spark, sf001, query):
    rows = query(spark, sf001)
    assert rows.count() > 0 and rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
