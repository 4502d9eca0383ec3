"""Network connection records: keyed records, duration totals and profiles.

A record is 42 comma-separated fields; the first is the duration in seconds
and the last the interaction label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import filter_positive_cos, latency_profile, map_cos
from kestrel.sources.files import read_table

N_FIELDS = 42
LONGEST_K = 1000


def _fields(value: Column) -> Column:
    # Drop one trailing carriage return (\z is the absolute end), then split.
    return F.split(F.regexp_replace(value, r"\r\z", ""), ",", -1)


def keyed_records(lines: DataFrame) -> DataFrame:
    """Every line keyed by its last field: line_id, label, fields."""
    f = _fields(F.col("value"))
    return lines.select("line_id", F.element_at(f, -1).alias("label"), f.alias("fields"))


def classify_records(lines: DataFrame, keep_fields: bool = False) -> DataFrame:
    """line_id, duration, label and reason (NULL for a valid record), with all fields as text if asked for."""
    f = _fields(F.col("value"))
    first = F.element_at(f, 1)
    reason = (F.when(F.size(f) != N_FIELDS, F.lit("field_count"))
              .when(~first.rlike("^[0-9]+$"), F.lit("bad_duration")))
    return lines.select("line_id", first.try_cast("bigint").alias("duration"),
                        F.element_at(f, -1).alias("label"), reason.alias("reason"), *([f.alias("fields")] if keep_fields else []))


def valid_records(lines: DataFrame) -> DataFrame:
    return classify_records(lines).where(F.col("reason").isNull() & F.col("duration").isNotNull()) \
        .select("line_id", "duration", "label")


def quarantined_records(lines: DataFrame) -> DataFrame:
    c = classify_records(lines)
    return c.where(F.col("reason").isNotNull() | F.col("duration").isNull()) \
        .select("line_id", F.coalesce("reason", F.lit("bad_duration")).alias("reason"))


def duration_profile(valid: DataFrame, k: int = LONGEST_K) -> DataFrame:
    """Per label: n, mean, population std and the k longest durations."""
    return latency_profile(valid, "label", "duration", k, tie="line_id")


def _conn(spark, data_dir):
    return read_table(spark, data_dir, "conn_lines").select("line_id", "value")


def keyed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_records(_conn(spark, data_dir))


def duration_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import Window

    totals = valid_records(_conn(spark, data_dir)).groupBy("label").agg(
        F.sum("duration").cast("bigint").alias("total_duration"), F.count(F.lit(1)).alias("n_rows"))
    # One row per label: a small ranking after the distributed aggregate.
    w = Window.orderBy(F.desc("total_duration"), F.asc("label"))
    return totals.select(F.row_number().over(w).cast("int").alias("rank"), "label", "total_duration", "n_rows")


def mean_duration_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_records(_conn(spark, data_dir)).groupBy("label") \
        .agg(F.avg("duration").alias("mean_duration")).orderBy("label")


def duration_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_profile(valid_records(_conn(spark, data_dir)))


def duration_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_cos(valid_records(_conn(spark, data_dir)), "duration").select("line_id", "duration", "cos_value")


def positive_cosine_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_positive_cos(valid_records(_conn(spark, data_dir)), "duration").select("line_id", "duration")


def max_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_records(_conn(spark, data_dir)).agg(F.max("duration").alias("max_duration"))


def connection_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_records(_conn(spark, data_dir))


# ---- reference SQL (DuckDB) ----------------------------------------------------

_SPLIT = r"string_split(regexp_replace(value, '\r\z', ''), ',')"

KEYED_CONNECTIONS_SQL = f"SELECT line_id, {_SPLIT}[-1] AS label, {_SPLIT} AS fields FROM conn_lines"

_VALID = f"""
SELECT line_id, f[1]::BIGINT AS duration, f[-1] AS label
FROM (SELECT line_id, {_SPLIT} AS f FROM conn_lines)
WHERE len(f) = 42 AND regexp_full_match(f[1], '[0-9]+')
"""

DURATION_BY_LABEL_SQL = f"""
SELECT row_number() OVER (ORDER BY sum(duration) DESC, label)::INT AS rank, label,
       sum(duration)::BIGINT AS total_duration, count(*)::BIGINT AS n_rows
FROM ({_VALID}) GROUP BY label
"""

MEAN_DURATION_BY_LABEL_SQL = f"SELECT label, avg(duration) AS mean_duration FROM ({_VALID}) GROUP BY label ORDER BY label"

DURATION_PROFILE_BY_LABEL_SQL = f"""
SELECT label, count(*)::BIGINT AS n, avg(duration) AS mean, stddev_pop(duration) AS std_pop,
       list(duration ORDER BY duration DESC)[1:1000] AS longest
FROM ({_VALID}) GROUP BY label
"""

DURATION_COSINES_SQL = f"SELECT line_id, duration, cos(duration) AS cos_value FROM ({_VALID})"

POSITIVE_COSINE_DURATIONS_SQL = f"SELECT line_id, duration FROM ({_VALID}) WHERE cos(duration) > 0"

MAX_DURATION_SQL = f"SELECT max(duration) AS max_duration FROM ({_VALID})"
