"""Which words set each user group apart? Raw post lines to ranked tokens.

Plan: lines -> narrow JSON parse (valid posts, quarantine with a reason) ->
distinct (user, token) -> users per token -> frequent tokens -> group lookup
-> log2 share per (group, token) -> top ten per group.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import text as TX
from kestrel.operators.relational import assign_groups, count_rows
from kestrel.session import stored
from kestrel.sources.files import read_table, scan_manifest, write_parquet
from kestrel.sources.posts import VALID_COLUMNS, parse_post_lines, quarantined_posts, valid_posts

MIN_USERS = 100
TOP_K = 10
UNLISTED_GROUP = 7


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_lines").select("line_id", "source_file", "value")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_posts(_lines(spark, data_dir))


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_groups").select("user_id", "group_id")


def post_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines in the collected post files, broken ones included."""
    return count_rows(_lines(spark, data_dir), "n_lines")


def valid_posts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid posts, stored as a table."""
    return stored(_valid(spark, data_dir), "valid-posts")


def quarantined_posts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_posts(_lines(spark, data_dir))


def distinct_post_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid(spark, data_dir).agg(F.count_distinct("user_id").alias("n_users"))


def posts_per_group_of(valid: DataFrame, groups: DataFrame) -> DataFrame:
    # Count per user first so a prolific user is one row before the lookup join.
    per_user = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    grouped = assign_groups(per_user, groups, "user_id", "group_id", UNLISTED_GROUP)
    return grouped.groupBy("group_id").agg(F.sum("n").cast("bigint").alias("n_posts")).orderBy("group_id")


def posts_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_per_group_of(_valid(spark, data_dir), _groups(spark, data_dir))


def token_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.token_user_counts(TX.token_users(_valid(spark, data_dir)))


def frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.frequent_tokens(token_user_counts(spark, data_dir), MIN_USERS, 20)


def relative_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = TX.token_users(_valid(spark, data_dir))
    return TX.relative_popularity(pairs, _groups(spark, data_dir), MIN_USERS, UNLISTED_GROUP)


def distinctive_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the ten tokens that most set each user group apart."""
    return TX.distinctive_tokens(relative_popularity(spark, data_dir), TOP_K)


_FILE_HOUR = r"(\d{4})-(\d{2})-(\d{2})/part-(\d{2})\.jsonl$"


def file_hour(source_file) -> "F.Column":
    """The hour a post file covers, from its name (.../YYYY-MM-DD/part-HH.jsonl)."""
    part = [F.regexp_extract(source_file, _FILE_HOUR, i).try_cast("int") for i in range(1, 5)]
    return F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], F.lit(0), F.lit(0))


def post_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid posts per file hour: all, late ones (created before the file's hour)
    and those without a readable creation time."""
    lines = _lines(spark, data_dir)
    valid = valid_posts(lines, keep=("source_file",)).withColumn("file_hour", file_hour(F.col("source_file")))
    return (valid.groupBy("file_hour")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.count(F.when(F.col("created_at") < F.col("file_hour"), 1)).alias("n_late"),
                 F.count(F.when(F.col("created_at").isNull(), 1)).alias("n_no_time"))
            .orderBy("file_hour"))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tokens of every valid post (line_id, position, token, kind)."""
    return TX.tokenize(_valid(spark, data_dir), "text", ("line_id",))


def user_post_text_of(valid: DataFrame, pieces: int | None = None) -> DataFrame:
    """Each user's texts joined with one space, by numeric post id then line id.

    The posts are range-partitioned on (user, post order), so a prolific
    user's posts spread over many tasks that each join a contiguous run;
    the runs are then joined in order. Only the final concatenation of a
    user's runs (the output value itself) happens in one task.
    """
    n = pieces or int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # try_cast keeps ANSI mode from failing on non-numeric ids.
    pid = F.col("post_id").try_cast("decimal(38,0)")
    keyed = valid.select("user_id", pid.isNull().alias("no_id"), pid.alias("pid"),
                         F.col("line_id").alias("lid"), F.col("text").alias("t"))
    ranged = keyed.repartitionByRange(n, "user_id", "no_id", "pid", "lid").withColumn("piece", F.spark_partition_id())
    runs = ranged.groupBy("user_id", "piece").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("no_id", "pid", "lid", "t"))), lambda x: x["t"]), " ")
        .alias("run"))
    return runs.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("n_posts"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "run"))), lambda x: x["run"]), " ")
        .alias("document"))


def user_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_post_text_of(_valid(spark, data_dir))


# ---- the batch job -------------------------------------------------------------

def run_post_job(spark: SparkSession, lines: DataFrame, user_groups: DataFrame, out_dir: str,
                 min_users: int = MIN_USERS, k: int = TOP_K) -> dict:
    """Parse once, write posts by status, report counts and write the ranking.

    ``lines`` has line_id and value. One scan parses every line and writes a
    Parquet dataset partitioned by ``status`` ('valid' or the reason); every
    later step reads only the 'valid' partition (partition pruning).
    """
    out = out_dir.rstrip("/")
    parsed = parse_post_lines(lines).withColumn("status", F.coalesce(F.col("reason"), F.lit("valid")))
    write_parquet(parsed.drop("reason"), f"{out}/posts_by_status", ["status"])
    by_status = spark.read.parquet(f"{out}/posts_by_status")
    valid = by_status.where(F.col("status") == "valid").select(*VALID_COLUMNS)
    quarantine = by_status.where(F.col("status") != "valid").select("line_id", F.col("status").alias("reason"))
    write_parquet(valid, f"{out}/valid_posts")
    write_parquet(quarantine, f"{out}/quarantine")
    status_counts = {r["status"]: r["n"] for r in by_status.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_users = valid.agg(F.count_distinct("user_id")).first()[0]
    per_group = [(r.group_id, r.n_posts) for r in posts_per_group_of(valid, user_groups).collect()]
    pairs = TX.token_users(valid)
    ranking = TX.distinctive_tokens(TX.relative_popularity(pairs, user_groups, min_users, UNLISTED_GROUP), k)
    write_parquet(ranking, f"{out}/distinctive_tokens")
    report = {
        "n_lines": sum(status_counts.values()),
        "by_status": status_counts,
        "n_users": n_users,
        "posts_per_group": per_group,
    }
    return report


def main(argv: list[str] | None = None) -> None:
    """spark-submit entry: --manifest <list file> --groups <parquet> --out <folder>."""
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--manifest", required=True, help="text file listing post files, one per line")
    ap.add_argument("--groups", required=True, help="Parquet lookup with user_id and group_id")
    ap.add_argument("--out", required=True)
    ap.add_argument("--min-users", type=int, default=MIN_USERS)
    ap.add_argument("--k", type=int, default=TOP_K)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    raw = scan_manifest(spark, args.manifest)
    lines = raw.withColumn("line_id", F.monotonically_increasing_id())
    groups = spark.read.parquet(args.groups).select("user_id", "group_id")
    print(json.dumps(run_post_job(spark, lines, groups, args.out, args.min_users, args.k)))


if __name__ == "__main__":
    main()


# ---- reference SQL (DuckDB) for testing the queries above ----------------------

VALID_POSTS_SQL = r"""
SELECT line_id,
       json_extract_string(value, '$.id_str') AS post_id,
       json_extract_string(value, '$.user.id_str') AS user_id,
       json_extract_string(value, '$.text') AS text,
       try_strptime(json_extract_string(value, '$.created_at'), '%a %b %d %H:%M:%S +0000 %Y') AS created_at
FROM post_lines
WHERE CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
           THEN coalesce(json_type(value::JSON, '$.user.id_str') = 'VARCHAR'
                         AND json_type(value::JSON, '$.text') = 'VARCHAR', false)
           ELSE false END
"""

POST_LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS n_lines FROM post_lines"

DISTINCT_POST_USERS_SQL = f"SELECT count(DISTINCT user_id)::BIGINT AS n_users FROM ({VALID_POSTS_SQL})"

POSTS_PER_GROUP_SQL = f"""
SELECT coalesce(g.group_id, 7)::INT AS group_id, count(*)::BIGINT AS n_posts
FROM ({VALID_POSTS_SQL}) v LEFT JOIN user_groups g ON v.user_id = g.user_id
GROUP BY 1 ORDER BY 1
"""

_TOKEN_PAIRS_SQL = f"""
SELECT DISTINCT user_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+')) AS token
FROM ({VALID_POSTS_SQL})
"""

TOKEN_USER_COUNTS_SQL = f"""
SELECT token, count(*)::BIGINT AS n_users FROM ({_TOKEN_PAIRS_SQL}) WHERE token <> '' GROUP BY token
"""

FREQUENT_TOKENS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n_users DESC, token))::INT AS rank, token, n_users
FROM ({TOKEN_USER_COUNTS_SQL}) WHERE n_users >= 100
ORDER BY n_users DESC, token LIMIT 20
"""

RELATIVE_POPULARITY_SQL = f"""
WITH pairs AS ({_TOKEN_PAIRS_SQL}),
     counts AS (SELECT token, count(*) AS n_users FROM pairs GROUP BY token HAVING count(*) >= 100)
SELECT coalesce(g.group_id, 7)::INT AS group_id, p.token, count(*)::BIGINT AS n_group_users,
       c.n_users::BIGINT AS n_users, log2(count(*) / c.n_users) AS score
FROM pairs p JOIN counts c USING (token) LEFT JOIN user_groups g ON p.user_id = g.user_id
GROUP BY 1, 2, c.n_users
"""

DISTINCTIVE_TOKENS_SQL = f"""
SELECT group_id, rank, token, score FROM (
  SELECT group_id, (row_number() OVER (PARTITION BY group_id ORDER BY score DESC, token))::INT AS rank, token, score
  FROM ({RELATIVE_POPULARITY_SQL})) WHERE rank <= 10
"""

USER_POST_TEXT_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n_posts,
       string_agg(text, ' ' ORDER BY try_cast(post_id AS HUGEINT) NULLS LAST, line_id) AS document
FROM ({VALID_POSTS_SQL}) GROUP BY user_id
"""

_HOUR_RE = r"(\d{4}-\d{2}-\d{2})/part-(\d{2})\.jsonl$"

POST_HOUR_COUNTS_SQL = f"""
WITH v AS ({VALID_POSTS_SQL.replace("SELECT line_id,", "SELECT line_id, source_file,", 1)}),
     h AS (SELECT *, try_strptime(regexp_extract(source_file, '{_HOUR_RE}', 1) || ' ' ||
                                  regexp_extract(source_file, '{_HOUR_RE}', 2), '%Y-%m-%d %H') AS file_hour FROM v)
SELECT file_hour, count(*)::BIGINT AS n_posts,
       count(*) FILTER (WHERE created_at < file_hour)::BIGINT AS n_late,
       count(*) FILTER (WHERE created_at IS NULL)::BIGINT AS n_no_time
FROM h GROUP BY 1 ORDER BY 1
"""
