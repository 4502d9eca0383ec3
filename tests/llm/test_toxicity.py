"""Toxicity on held-out texts and odd rows."""

from pyspark.sql import functions as F

from kestrel.llm import toxicity


def test_held_out_texts_are_told_apart(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = toxicity.toxicity_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows) and any(r.toxic for r in rows)
    altered = labels.withColumn("toxic", F.when(toxicity.in_fold(F.col("doc_id"), 0), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    again = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, altered).collect()}
    assert all(abs(again[r.doc_id] - r.score) < 1e-9 for r in rows)


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (4, 0), (4, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        rows = toxicity.toxicity_scores(odd_docs, known).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.toxicity_scores(no_docs, labels).count() == 0
