"""What explains yearly series, and value statistics that grow with new years."""

import numpy as np
import pytest

from kestrel.operators import series
from kestrel.plans import weather


def test_shares_add_up(spark, sf001):
    kept = {(r.station, r.measurement, r.year): r for r in weather.decompose_series(spark, sf001).collect()}
    rows = weather.variance_reduction(spark, sf001).collect()
    assert len(rows) == len(kept) > 0
    for r in rows:
        own = kept[r.station, r.measurement, r.year]
        if own.res_mean is not None:
            assert r.by_mean + own.res_mean == pytest.approx(1)
        if own.res_3 is not None:
            assert r.by_1 + r.by_2 + r.by_3 + own.res_3 == pytest.approx(1) and r.by_2 == pytest.approx(own.res_1 - own.res_2)


def test_height_effect(spark, sf01):
    random = np.random.default_rng(4)
    heights, effect = random.uniform(0, 3000, 50), random.normal(size=50)
    rows = [("A", float(h), float(e)) for h, e in zip(heights, effect)] + [("flat", 5.0, 1.0), ("flat", 5.0, 2.0), ("same", 1.0, 0.1 + 0.2), ("same", 2.0, 0.3), ("one", 1.0, 1.0)]
    got = {r.measurement: r for r in weather.elevation_effect_of(spark.createDataFrame(rows, "measurement string, elevation double, mean_coeff_1 double")).collect()}
    assert got["A"].correlation == pytest.approx(np.corrcoef(heights, effect)[0, 1]) and got["A"].slope == pytest.approx(np.polyfit(heights, effect, 1)[0])
    assert (got["flat"].correlation, got["flat"].slope, got["one"].slope, got["same"].correlation) == (None,) * 4 and got["same"].slope == pytest.approx(0, abs=1e-12)
    known = {r.station for r in spark.read.parquet(f"{sf01}/stations.parquet").collect() if r.elevation not in (None, -999.9)}
    per = [(r.measurement, r.station) for r in weather.coefficient_map(spark, sf01).collect() if r.station in known]
    assert {r.measurement: r.n_stations for r in weather.elevation_effect(spark, sf01).collect()} == {m: sum(x == m for x, _ in per) for m, _ in per}


def test_counts_of_two_halves_give_the_statistics_of_the_whole(spark, sf001):
    rows = weather.unpacked(spark, sf001)
    old, new = (series.value_counts(rows.where(part)) for part in ("year < 1990", "year >= 1990"))
    got, want = ({r.measurement: r for r in series.value_stats(counts).collect()} for counts in (series.merged_counts(old, new), series.value_counts(rows)))
    assert got.keys() == want.keys() and all(tuple(got[m])[1:] == pytest.approx(tuple(want[m])[1:]) for m in want)
