"""Post files as a stream: exactly-once ingest and running counts per group.

Each micro-batch is written under its own ``batch=<id>`` folder with
overwrite, so a batch replayed after a crash or restart replaces its own
output instead of adding to it; the checkpoint records which files each
batch consumed, so a restart resumes without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.plans.posts import posts_per_group_of
from kestrel.sources.posts import VALID_COLUMNS, parse_post_lines

POST_LINE_SCHEMA = "line_id bigint, source_file string, value string"


def post_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """New post-line files in ``landing_dir``, read with an explicit schema."""
    reader = spark.readStream.schema(POST_LINE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def start_post_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parse every new file; write posts by status ('valid' or the quarantine reason).

    Runs until the files present at start are processed (availableNow), so
    it can be scheduled repeatedly; call ``awaitTermination`` on the result.
    """
    out = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_post_lines(batch).withColumn("status", F.coalesce(F.col("reason"), F.lit("valid")))
        parsed.drop("reason").write.mode("overwrite").partitionBy("status").parquet(f"{out}/by_status/batch={batch_id}")

    return (post_line_stream(spark, landing_dir, max_files_per_trigger).writeStream
            .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_ingested_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid posts written so far by :func:`start_post_ingest`."""
    return (spark.read.parquet(f"{out_dir.rstrip('/')}/by_status")
            .where(F.col("status") == "valid").select(*VALID_COLUMNS))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{out_dir.rstrip('/')}/by_status")
            .where(F.col("status") != "valid").select("line_id", F.col("status").alias("reason")))


def start_group_counts(spark: SparkSession, landing_dir: str, user_groups: DataFrame, out_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per micro-batch, posts per group (per-user counts first, then the lookup).

    Each batch writes its counts to ``deltas/batch=<id>``; the running table
    is their sum (:func:`read_group_counts`). Pre-aggregating by user keeps a
    prolific user to one row per batch before the lookup join.
    """
    out = out_dir.rstrip("/")
    from kestrel.sources.posts import valid_posts

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        delta = posts_per_group_of(valid_posts(batch), user_groups)
        delta.write.mode("overwrite").parquet(f"{out}/deltas/batch={batch_id}")

    return (post_line_stream(spark, landing_dir, max_files_per_trigger).writeStream
            .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_group_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    deltas = spark.read.parquet(f"{out_dir.rstrip('/')}/deltas")
    return (deltas.groupBy("group_id").agg(F.sum("n_posts").cast("bigint").alias("n_posts"))
            .where(F.col("n_posts") > 0).orderBy("group_id"))
