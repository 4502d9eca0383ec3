"""The intrusion and cover type jobs: counts that add up, splits without shared records, and fewer errors than the commonest answer."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from kestrel.operators import classify
from kestrel.plans import connections, cover, intrusions


def test_intrusion_job(spark, sf01, tmp_path):
    lines, out = spark.read.parquet(f"{sf01}/conn_lines.parquet"), str(tmp_path)
    rows = {r.kind: r for r in intrusions.run_intrusion_job(spark, lines, out).collect()}
    valid = connections.valid_records(lines)
    kinds = {r.kind: r["count"] for r in valid.groupBy(F.regexp_replace("label", r"\.$", "").alias("kind")).count().collect()}
    assert {k: r.n_train + r.n_test for k, r in rows.items()} == kinds
    assert spark.read.parquet(f"{out}/quarantine").count() + valid.count() == lines.count()
    split = intrusions.labelled_records(intrusions.typed_records(lines).where("reason IS NULL"))
    assert split.groupBy("features").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0
    tests = sum(r.n_test for r in rows.values())
    normal = rows["normal"].n_test
    wrong = sum(r.n_flagged if k == "normal" else r.n_test - r.n_flagged for k, r in rows.items())
    assert wrong < min(normal, tests - normal)


def test_records_with_one_kind_or_none(spark, tmp_path):
    # Records made up for this test.
    line = ",".join(["0", "tcp", "http", "SF", *["1"] * 37, "normal."])
    lines = spark.createDataFrame([(1, line), (2, line), (3, line + "x,"), (4, None)], "line_id bigint, value string")
    got = intrusions.run_intrusion_job(spark, lines, str(tmp_path / "one")).collect()
    assert [(r.kind, r.n_train + r.n_test, r.n_flagged) for r in got] == [("normal", 2, 0)]
    assert {r.line_id for r in spark.read.parquet(str(tmp_path / "one/quarantine")).collect()} == {3, 4}
    assert intrusions.run_intrusion_job(spark, lines.where("line_id > 2"), str(tmp_path / "none")).count() == 0


def test_cover_type_job(spark, sf01, tmp_path):
    lines, out = spark.read.parquet(f"{sf01}/cover_lines.parquet"), str(tmp_path)
    rows = cover.run_cover_type_job(spark, lines, out).collect()
    tested = spark.read.parquet(f"{out}/predictions")
    total = tested.count()
    assert sum(r.n_rows for r in rows) == total > 0
    per_label = {label: sum(r.n_rows for r in rows if r.label == label) for label in {r.label for r in rows}}
    assert all(abs(r.share - r.n_rows / per_label[r.label]) < 1e-12 for r in rows)
    assert sum(r.n_rows for r in rows if r.label != r.predicted) < total - max(per_label.values())
    aside = spark.read.parquet(f"{out}/quarantine")
    assert aside.count() + cover.cover_ingest(spark, sf01).where(F.col("label").isin(*range(1, 8))).count() == lines.count()


def test_boosted_cover_model(spark, sf01, tmp_path):
    errors = {r.split: r for r in cover.cover_boosted_trees(spark, sf01).collect()}
    labels = {r.line_id: r.label for r in cover.cover_binary_labels(spark, sf01).collect()}
    test = {r.line_id for r in cover.cover_split(spark, sf01).where("split = 'test'").collect()}
    predicted = cover.cover_predictions(spark, sf01).collect()
    assert {r.line_id: r.label for r in predicted} == {k: labels[k] for k in test} and len(predicted) == len(test) == errors["test"].n_rows
    wrong = sum(r.prediction != r.label for r in predicted) / len(test)
    assert wrong == pytest.approx(errors["test"].error)
    ones = sum(labels[k] for k in test) / len(test)
    assert wrong < min(ones, 1 - ones)
    stored = cover.cover_model_store(spark, sf01, str(tmp_path / "model")).collect()
    assert {r.line_id: r.prediction for r in stored} == {r.line_id: r.prediction for r in predicted}
    assert all(r.prediction == r.reloaded_prediction for r in stored)


def test_models_of_a_sweep_are_trained_side_by_side(spark):
    rows = spark.range(200).select(F.col("id").alias("line_id"), (F.col("id") % 2).cast("double").alias("label"), F.array((F.col("id") % 2).cast("double")).alias("features"))
    both_started = Barrier(2, timeout=60)

    def make(train, depth):
        both_started.wait()
        return classify.train_random_forest(train, depth, 2)

    got = classify.depth_sweep(classify.assign_split(rows, (0.7, 0.3), 1), (1, 2), make).collect()
    assert [(r.depth, r.split, r.error) for r in got] == [(1, "test", 0.0), (1, "train", 0.0), (2, "test", 0.0), (2, "train", 0.0)]
    assert all(got[k].n_rows + got[k + 1].n_rows == 200 for k in (0, 2))
