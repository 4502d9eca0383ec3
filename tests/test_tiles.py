"""Map tiles and the models within them."""

import numpy as np
import pytest

from kestrel.operators import tiles
from kestrel.operators.group_models import group_models
from kestrel.plans import tiles as jobs
from kestrel.plans import weather


def balanced(rows, bounds, share):
    """The laws of a cut map: no row of another tile within a tile's bounds, and no tile above its share."""
    at = {}
    for lat, lon, n in rows:
        at[lat, lon] = at.get((lat, lon), 0) + n
    lat, lon, n = np.array([(*k, v) for k, v in at.items()]).T
    most = max(np.bincount(np.unique(axis, return_inverse=True)[1], n).max() for axis in (lat, lon))
    for b in bounds:
        inside = (lat >= b.min_latitude) & (lat <= b.max_latitude) & (lon >= b.min_longitude) & (lon <= b.max_longitude)
        assert n[inside].sum() == b.n_rows <= n.sum() * share + 2 * most
    assert sum(b.n_rows for b in bounds) == n.sum()


def test_bounds_of_all_weather_rows(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/weather_years.parquet").select("latitude", "longitude", "station", "measurement", "year").distinct().collect()
    bounds = jobs.geo_tile_bounds(spark, sf01).collect()
    balanced([(r.latitude, r.longitude, 1) for r in rows], bounds, 1 / 256)
    assert all(len(b.tile) == 8 and set(b.tile) <= set("SB") for b in bounds) and sum(b.n_stations for b in bounds) >= len({r.station for r in rows})
    named = {r.station: r for r in jobs.geo_tiles(spark, sf01).collect()}
    assert set(named) == {r.station for r in rows} | {r.station for r in spark.read.parquet(f"{sf01}/stations.parquet").collect()}


@pytest.mark.parametrize("bins", [2, 256])
def test_cuts_of_crowded_and_wide_positions(spark, monkeypatch, bins):
    monkeypatch.setattr(tiles, "BINS", bins)
    random = np.random.default_rng(8)
    # Made-up positions: most rows within a hair's breadth, a few very far away, and one place with very many rows.
    rows = [(float(a), float(b), 1) for a, b in random.normal(0, 1e-7, (4000, 2))] + [(float(a), float(b), 3) for a, b in random.uniform(-90, 90, (300, 2))] + [(5.0, 5.0, 900)]
    positions = spark.createDataFrame(rows, "latitude double, longitude double, n long")
    cuts = tiles.balanced_cuts(positions, 5)
    bounds = positions.groupBy(tiles.tile_name(cuts, positions.latitude, positions.longitude).alias("tile")).agg(
        *(getattr(tiles.F, f)(axis).alias(f"{f}_{axis}") for f in ("min", "max") for axis in tiles.AXES), tiles.F.sum("n").alias("n_rows")).collect()
    balanced(rows, bounds, 1 / 32)


def test_no_positions(spark):
    assert np.isinf(tiles.balanced_cuts(spark.createDataFrame([], "latitude double, longitude double, n long"), 3)).all()


def test_group_models_equal_numpy(spark, monkeypatch):
    from kestrel.operators import group_models as module
    monkeypatch.setattr(module, "PART_ROWS", 100)
    random = np.random.default_rng(3)
    sizes = {"one": 1, "few": 7, "many": 700}
    series = {g: np.where(random.random((n, 12)) < 0.1, np.nan, random.normal(size=(n, 12)).astype(np.float16).astype(float)) for g, n in sizes.items()}
    rows = [(g, "m", i, [None if np.isnan(x) else float(x) for x in row]) for g, held in series.items() for i, row in enumerate(held)]
    got = {r.g: r for r in group_models(spark.createDataFrame(rows, "g string, m string, id int, values array<double>"), ["g", "m"], ["id"], 3, 12).collect()}
    for g, held in series.items():
        there = ~np.isnan(held)
        filled = np.where(there, held, 0)
        with np.errstate(all="ignore"):
            mean = filled.sum(0) / there.sum(0)
            matrix = np.nan_to_num(filled.T @ filled / (there.T.astype(int) @ there) - np.outer(mean, mean))
        assert got[g].n_series == sizes[g] and np.allclose(got[g].eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:3]) and np.isclose(got[g].variance, np.trace(matrix))
        assert (got[g].covariance is None) == (g != "many") == (got[g].series is not None)
        assert all(np.allclose(matrix @ v, w * np.array(v)) for v, w in zip(got[g].vectors, got[g].eigenvalues))


def test_tile_models_cover_all_kept_series(spark, sf001, tmp_path):
    raw = weather._raw(spark, sf001)
    rows = jobs.run_tile_job(spark, raw, str(tmp_path / "tiles")).collect()
    kept = weather.filter_complete_series(spark, sf001).count()
    assert sum(r.n_series for r in rows if r.component == 1) == kept == spark.read.parquet(str(tmp_path / "tiles" / "decomposed")).count()
    assert len(rows) % 3 == 0 and all(r.cumulative_share is None or r.cumulative_share <= 1 + 1e-9 or r.eigenvalue > 0 for r in rows)
    assert {(r.tile, r.measurement) for r in rows} == {(r.tile, r.measurement) for r in spark.read.parquet(str(tmp_path / "tiles" / "value_stats")).collect()}
