"""Tokens whose use rises: a daily ranking that follows the post stream.

Each micro-batch saves who used which token on which day under its own ``batch=<id>`` folder, then ranks the days it
touches anew. A batch replayed after a stop replaces its own folders, and a user counts once per token and day however
often or late their posts arrive.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.text import words
from kestrel.operators.relational import top_k_per_group
from kestrel.sources.posts import valid_posts
from kestrel.streaming.posts import post_line_stream

DAYS_BEFORE = 7
TOP_K = 10
USES = "user_id string, token string, batch bigint, date date"
RANKING = "date date, rank int, token string, n_users bigint, n_before bigint, score double, batch bigint"


def token_uses(posts: DataFrame) -> DataFrame:
    """Distinct ``date, user_id, token`` of posts with a time; a post without tokens keeps its date with a null token."""
    return (posts.where(F.col("created_at").isNotNull())
            .select(F.col("created_at").cast("date").alias("date"), "user_id", F.explode_outer(F.array_distinct(words("text"))).alias("token")).distinct())


def rising_tokens(uses: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` tokens of each date whose users rose most against the seven days before: date, rank, token, n_users, n_before, score."""
    counts = uses.where(F.col("token").isNotNull()).distinct().groupBy("date", "token").agg(F.count(F.lit(1)).alias("n_users"))
    before = Window.partitionBy("token").orderBy(F.unix_date("date")).rangeBetween(-DAYS_BEFORE, -1)
    rows = counts.withColumn("n_before", F.coalesce(F.sum("n_users").over(before), F.lit(0)))
    rows = rows.withColumn("score", DAYS_BEFORE * (F.col("n_users") + 1) / (F.col("n_before") + DAYS_BEFORE))
    return top_k_per_group(rows, ["date"], [F.desc("score"), F.desc("n_users"), F.asc("token")], k).select(
        "date", "rank", "token", "n_users", "n_before", "score")


def start_trends(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Updates the ranking with all new files in ``landing_dir``, then ends; read it with :func:`read_trends`.

    Only days in the batch and the week after each can change, and only they and the week before are read again.
    """
    out = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{out}/uses/batch={batch_id}"
        token_uses(valid_posts(batch)).write.mode("overwrite").partitionBy("date").parquet(path)
        new = [r["date"] for r in spark.read.schema("token string, date date").parquet(path).select("date").distinct().collect()]
        changed = {d + timedelta(i) for d in new for i in range(DAYS_BEFORE + 1)}
        needed = changed | {d - timedelta(i) for d in changed for i in range(1, DAYS_BEFORE + 1)}
        # Later batches exist only if this one is replayed; they rank their own days again.
        uses = spark.read.schema(USES).parquet(f"{out}/uses").where(F.col("date").isin(sorted(needed))).select("date", "user_id", "token")
        rising_tokens(uses).where(F.col("date").isin(sorted(changed))).write.mode("overwrite").parquet(f"{out}/rankings/batch={batch_id}")

    return (post_line_stream(spark, landing_dir, max_files_per_trigger).writeStream
            .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_trends(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current ranking of every date that has a whole week of the stream before it."""
    out = out_dir.rstrip("/")
    first = spark.read.schema(USES).parquet(f"{out}/uses").agg(F.min("date")).first()[0]
    rows = spark.read.schema(RANKING).parquet(f"{out}/rankings")
    latest = rows.withColumn("_latest", F.max("batch").over(Window.partitionBy("date"))).where(F.col("batch") == F.col("_latest"))
    since = F.lit(first).cast("date") + F.expr(f"INTERVAL {DAYS_BEFORE} DAY")
    return latest.where(F.col("date") >= since).select("date", "rank", "token", "n_users", "n_before", "score")
