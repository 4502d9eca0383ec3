"""Which connections are attacks? Raw records to a saved model and the attacks of each kind that it catches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import classify as C
from kestrel.plans.connections import N_FIELDS, classify_records
from kestrel.session import scratch_path
from kestrel.sources.files import read_table, write_parquet

# Protocol, service and flag; all other fields are numbers.
TEXT_FIELDS = (2, 3, 4)
# Texts are dealt into as many classes as a tree can tell apart.
TEXT_CLASSES = 32
NORMAL = "normal"
DEPTH, TREES, SEED = 10, 20, 255


def typed_records(lines: DataFrame) -> DataFrame:
    """Every line: line_id, reason (null if valid), kind, and field_1 to field_41 as text or numbers (null if unreadable)."""
    # The one-element explode splits a line once instead of once per field.
    rows = classify_records(lines, keep_fields=True).select("*", F.explode(F.array("fields")).alias("f"))

    def field(i: int) -> Column:
        text = F.try_element_at("f", F.lit(i))
        return (text if i in TEXT_FIELDS else text.try_cast("double")).alias(f"field_{i}")

    reason = F.coalesce("reason", F.when(F.col("duration").isNull(), F.lit("bad_duration")))
    return rows.select("line_id", reason.alias("reason"), F.regexp_replace("label", r"\.\z", "").alias("kind"), *(field(i) for i in range(1, N_FIELDS)),
                       F.xxhash64(F.slice("f", 1, N_FIELDS - 1)).alias("content"))


def labelled_records(records: DataFrame) -> DataFrame:
    """Features and label (1 for an attack) of typed records, split by what the record holds, so that repeats stay together."""

    def feature(i: int) -> Column:
        c = F.col(f"field_{i}")
        if i in TEXT_FIELDS:
            return F.pmod(F.xxhash64(c), F.lit(TEXT_CLASSES)).cast("double")
        # All numbers are counts, sizes and rates, so -1 sets the missing ones apart.
        return F.when(c.isNull() | F.isnan(c), -1.0).otherwise(c)

    rows = records.select("line_id", "kind", "content", (F.col("kind") != NORMAL).cast("double").alias("label"),
                          F.array(*(feature(i) for i in range(1, N_FIELDS))).alias("features"))
    return C.assign_split(rows, (0.7, 0.3), SEED, "content")


def run_intrusion_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Writes ``records``, ``quarantine``, ``model`` and ``predictions`` of the test lines; returns the counts of each kind.

    Without both attacks and normal connections to learn from, no model is saved and the only known answer is given.
    """
    out = out_dir.rstrip("/")
    write_parquet(typed_records(lines).withColumn("valid", F.col("reason").isNull()), f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    write_parquet(records.where(~F.col("valid")).select("line_id", "reason"), f"{out}/quarantine")
    rows = labelled_records(records.where("valid"))
    train, test = (rows.where(F.col("split") == name) for name in ("train", "test"))
    answers = [r["label"] for r in train.select("label").distinct().collect()]
    if len(answers) == 2:
        model = C.train_random_forest(train, DEPTH, TREES, SEED)
        C.save_model(model, f"{out}/model")
        scored = C.predict(model, test, ("line_id", "kind"))
    else:
        scored = test.select("line_id", "kind", F.lit(answers[0] if answers else 0.0).alias("prediction"))
    write_parquet(scored, f"{out}/predictions")
    tested = spark.read.schema("line_id bigint, kind string, prediction double").parquet(f"{out}/predictions")
    parts = train.select("kind", F.lit(1).alias("train"), F.lit(0).alias("test"), F.lit(0).alias("flagged")).unionByName(
        tested.select("kind", F.lit(0).alias("train"), F.lit(1).alias("test"), F.col("prediction").cast("int").alias("flagged")))
    return parts.groupBy("kind").agg(*(F.sum(c).alias(f"n_{c}") for c in ("train", "test", "flagged")))


def intrusion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind of connection: lines learned from, lines tested, and those of them taken for attacks."""
    return run_intrusion_job(spark, read_table(spark, data_dir, "conn_lines").select("line_id", "value"), scratch_path(spark, "intrusions"))
