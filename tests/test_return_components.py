"""Return components against a direct decomposition of the ticker-by-ticker covariance."""

import datetime

import numpy as np
import pytest

from kestrel.operators import prices as PX
from kestrel.plans import cover, stocks


@pytest.mark.parametrize("n_tickers, n_dates", [(5, 30), (12, 6)])
def test_components_equal_those_of_the_covariance(spark, n_tickers, n_dates):
    rng = np.random.default_rng(n_tickers)
    m = rng.normal(size=(n_tickers, n_dates)) * np.arange(1, n_tickers + 1)[:, None]
    m[0, 1] = 0.0  # a missing return
    first = datetime.date(2020, 1, 1)
    cells = [(f"T{i:02}", first + datetime.timedelta(3 * j), float(m[i, j])) for i in range(n_tickers) for j in range(n_dates) if (i, j) != (0, 1)]
    rows, days, n, found = stocks._components(spark.createDataFrame(cells, "ticker string, date date, log_return double"))
    values, vectors = np.linalg.eigh(np.cov(m, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert n == n_tickers
    got = [r["eigenvalue"] for r in found.orderBy("component").collect()]
    assert np.allclose(got, values[:len(got)])
    assert np.allclose(values[len(got):], 0)
    lead = 4
    entries = {r["ticker"]: r["embedding"] for r in PX.component_entries(rows, days, found, lead).collect()}
    want = vectors[:, :lead] * np.sign(vectors[np.abs(vectors[:, :lead]).argmax(0), range(lead)])
    assert np.allclose([entries[t] for t in sorted(entries)], want)


def test_no_returns_give_no_components(spark):
    rows, days, n, found = stocks._components(spark.createDataFrame([], "ticker string, date date, log_return double"))
    assert n == 0 and found.count() == 0
    assert PX.component_entries(rows, days, found).count() == 0


def test_every_event_line_is_parsed_or_set_aside(spark, tmp_path):
    good = ",".join(["1.0e+00"] * 29)
    lines = [(1, good), (2, ""), (3, good + ",1"), (4, good.replace("1.0e+00", "x", 1)), (5, good), (6, ""), (7, None)]
    spark.createDataFrame(lines, "line_id long, value string").write.parquet(f"{tmp_path}/particle_lines.parquet")
    assert {r["line_id"] for r in cover.particle_ingest(spark, str(tmp_path)).collect()} == {1, 5}
    assert sorted(r["line_id"] for r in cover.particle_quarantine(spark, str(tmp_path)).collect()) == [2, 3, 4, 6, 7]
