"""End-to-end jobs write their stages and agree with the single queries."""

import tempfile

from pyspark.sql import functions as F

from kestrel.plans import posts, weather
from kestrel.sources.files import read_table


def test_post_job_reports_and_ranking(spark, sf01):
    out = tempfile.mkdtemp(prefix="kestrel-postjob-")
    lines = read_table(spark, sf01, "post_lines").select("line_id", "value")
    groups = read_table(spark, sf01, "user_groups").select("user_id", "group_id")
    report = posts.run_post_job(spark, lines, groups, out)
    assert report["n_lines"] == lines.count()
    assert report["n_users"] == posts.distinct_post_users(spark, sf01).first()[0]
    assert report["posts_per_group"] == [(r.group_id, r.n_posts) for r in posts.posts_per_group(spark, sf01).collect()]
    written = spark.read.parquet(f"{out}/distinctive_tokens")
    expected = posts.distinctive_tokens(spark, sf01)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    valid = spark.read.parquet(f"{out}/valid_posts")
    bad = spark.read.parquet(f"{out}/quarantine")
    assert valid.count() + bad.count() == report["n_lines"]


def test_weather_job_saves_and_reloads_model(spark, sf01):
    out = tempfile.mkdtemp(prefix="kestrel-weatherjob-")
    dec = weather.run_weather_job(spark, weather._raw(spark, sf01), out)
    assert dec.count() == weather.filter_complete_series(spark, sf01).count()
    model = weather.load_weather_model(spark, out)
    comps = model["components"]
    fresh = weather.weather_pca_model(spark, sf01)
    a = {(r.measurement, r.component): r.eigenvalue for r in comps.collect()}
    b = {(r.measurement, r.component): r.eigenvalue for r in fresh.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(b[k])) for k in a)
    assert model["means"].count() == comps.select("measurement").distinct().count()
    stats = spark.read.parquet(f"{out}/value_stats")
    assert stats.where(F.col("n") > 0).count() > 0
