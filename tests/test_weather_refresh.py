"""Years added to saved statistics must give what a fresh computation over all of them gives."""

import pytest
from pyspark.sql import functions as F

from kestrel.operators import series as S
from kestrel.plans import weather, weather_refresh
from kestrel.session import cut_lineage


def test_added_years_equal_a_fresh_computation(spark, sf001, tmp_path):
    kept = cut_lineage(weather.kept_from_raw(spark.read.parquet(f"{sf001}/weather_years.parquet")))
    years = sorted(r.year for r in kept.select("year").distinct().collect())
    split, state = years[len(years) // 2], str(tmp_path / "state")
    first = weather_refresh.refresh(spark, kept.where(F.col("year") <= split), state).collect()
    # All years again: the earlier ones must not count twice.
    rows = {(r.measurement, r.year): r for r in weather_refresh.refresh(spark, kept, state).collect()}
    assert all(rows[r.measurement, r.year] == r for r in first)
    assert rows.keys() == {(r.measurement, r.year) for r in kept.select("measurement", "year").distinct().collect()}
    for year in (split, years[-1]):
        part = kept.where(F.col("year") <= year)
        stats = {r.measurement: r for r in S.value_stats(S.value_counts(part)).collect()}
        model = S.variance_explained(S.fit_pca(S.covariance_rows(part))).where("component <= 3").collect()
        n = {r.measurement: r["count"] for r in part.groupBy("measurement").count().collect()}
        here = [r for (m, y), r in rows.items() if y == year]
        assert here
        for r in here:
            s = stats[r.measurement]
            assert (r.n_series, r.n_values, r.low100, r.high100) == (n[r.measurement], s.n, s.low100, s.high100)
            assert (r.mean, r.std_pop) == pytest.approx((s.mean, s.std_pop))
            if r.share_1 is not None:
                assert [r.share_1, r.share_2, r.share_3] == pytest.approx([m.cumulative_share for m in sorted(model, key=lambda m: m.component) if m.measurement == r.measurement], abs=1e-6)
    saved = weather.load_weather_model(spark, state)["components"]
    assert saved.count() == 365 * len(n)
