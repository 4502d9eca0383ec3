"""Forest cover and particle events: parse, relabel, sample, split, train, score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import classify as C
from kestrel.operators.relational import expand_range
from kestrel.session import scratch_path
from kestrel.sources.files import read_table, write_parquet

COVER_FIELDS = 55
PARTICLE_FIELDS = 29
SEED = 255
FOREST_DEPTHS = (1, 3, 6, 10, 15, 20)
POSITIVE = 2
COVER_NAMES = {1: "Spruce/Fir", 2: "Lodgepole Pine", 3: "Ponderosa Pine", 4: "Cottonwood/Willow",
               5: "Aspen", 6: "Douglas-fir", 7: "Krummholz"}


def _cover_lines(spark, data_dir):
    return read_table(spark, data_dir, "cover_lines").select("line_id", "value")


def cover_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid cover lines: the 55th number is the label, the first 54 the features."""
    return C.ingest_labeled(_cover_lines(spark, data_dir), COVER_FIELDS, label_first=False)


def cover_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.quarantine_labeled(_cover_lines(spark, data_dir), COVER_FIELDS, label_first=False)


def cover_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.class_distribution(cover_ingest(spark, data_dir), COVER_NAMES)


def cover_binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.binarize_label(cover_ingest(spark, data_dir), POSITIVE)


def cover_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sample_rows(cover_binary_labels(spark, data_dir), 0.1, SEED)


def cover_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.assign_split(cover_binary_labels(spark, data_dir), (0.7, 0.3), SEED).select("line_id", "split")


def _cover_split_rows(spark, data_dir):
    return C.assign_split(cover_binary_labels(spark, data_dir), (0.7, 0.3), SEED)


def _cover_model(split_rows: DataFrame):
    return C.train_boosted_trees(split_rows.where(F.col("split") == "train"), depth=10, rounds=10, rate=0.25, seed=SEED)


def cover_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _cover_split_rows(spark, data_dir)
    model = _cover_model(rows)
    scored = model.transform(C.with_vector(rows)).select("split", "label", "prediction")
    return C.error_rate(scored)


def cover_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _cover_split_rows(spark, data_dir)
    model = _cover_model(rows)
    return C.predict(model, rows.where(F.col("split") == "test"))


def cover_model_store(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Save the model and a text description of its trees, reload, compare predictions."""
    rows = _cover_split_rows(spark, data_dir)
    model = _cover_model(rows)
    path = C.save_model(model, folder or scratch_path(spark, "cover-model"))
    reloaded = C.load_model(path, "boosted")
    test = C.with_vector(rows.where(F.col("split") == "test"))
    first = model.transform(test).select("line_id", "prediction")
    second = reloaded.transform(test).select("line_id", F.col("prediction").alias("reloaded_prediction"))
    return first.join(second, "line_id")


def _sample_split(df: DataFrame) -> DataFrame:
    return C.assign_split(C.sample_rows(df, 0.1, SEED), (0.7, 0.3), SEED)


def cover_boosted_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _sample_split(cover_binary_labels(spark, data_dir))
    return C.depth_sweep(rows, (1, 3, 6, 10), lambda t, d: C.train_boosted_trees(t, d, 10, 0.1, SEED))


def cover_forest_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _sample_split(cover_binary_labels(spark, data_dir))
    return C.depth_sweep(rows, (1, 3, 6, 10, 15, 20), lambda t, d: C.train_random_forest(t, d, 10, SEED))


def slope_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid cover line's slope x expanded to the integers 1..x."""
    slope = cover_ingest(spark, data_dir).select("line_id", F.element_at("features", 3).cast("int").alias("x"))
    return expand_range(slope, "x", "i").select("line_id", "i")


def run_cover_type_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Tells all cover types apart: writes ``quarantine``, ``model`` and ``predictions`` of the test rows; returns how types are confused.

    Rows are split by their features, so equal ones never stand on both sides. The depth is chosen on a part of the
    training rows. Without training rows there is no model and no result.
    """
    out = out_dir.rstrip("/")
    parsed = C.parse_numeric_csv(lines, COVER_FIELDS, label_first=False)
    known = F.col("valid") & F.coalesce(F.col("label").isin([float(t) for t in COVER_NAMES]), F.lit(False))
    write_parquet(parsed.withColumn("known", known), f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    reason = F.when(F.col("valid"), F.lit("unknown_type")).otherwise(F.lit("not_numeric_csv"))
    write_parquet(parsed.where(~F.col("known")).select("line_id", reason.alias("reason")), f"{out}/quarantine")
    # Adding 0.0 makes -0.0 equal to 0.0 for the hash too.
    content = F.xxhash64(F.transform("features", lambda x: x + F.lit(0.0)))
    rows = C.assign_split(parsed.where("known").select("line_id", "label", "features", content.alias("content")), (0.7, 0.3), SEED, "content")
    train, test = (rows.where(F.col("split") == name) for name in ("train", "test"))
    confused = "label int, predicted int, n_rows bigint, share double"
    if train.isEmpty():
        return spark.createDataFrame([], confused)
    depth = C.best_depth(train, FOREST_DEPTHS, lambda t, d: C.train_random_forest(t, d, 10, SEED), SEED + 1, "content")
    model = C.train_random_forest(train, depth, 10, SEED)
    C.save_model(model, f"{out}/model")
    write_parquet(C.predict(model, test), f"{out}/predictions")
    scored = spark.read.schema("line_id bigint, label double, prediction double").parquet(f"{out}/predictions")
    counts = scored.groupBy(F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("predicted")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("label")))


def cover_type_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cover types a forest tells apart and which it confuses, on rows that it has not seen."""
    return run_cover_type_job(spark, _cover_lines(spark, data_dir), scratch_path(spark, "cover-types"))


# ---- particle events -----------------------------------------------------------

def _particle_lines(spark, data_dir):
    return read_table(spark, data_dir, "particle_lines").select("line_id", "value")


def particle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ingest_labeled(_particle_lines(spark, data_dir), PARTICLE_FIELDS, label_first=True, number=C.EXP_NUMBER)


def particle_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that :func:`particle_ingest` leaves out, so that none vanishes unseen."""
    return C.quarantine_labeled(_particle_lines(spark, data_dir), PARTICLE_FIELDS, label_first=True, number=C.EXP_NUMBER).select("line_id")


def _particle_rows(spark, data_dir):
    return _sample_split(particle_ingest(spark, data_dir))


def particle_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    _, errors, _ = C.train_and_score(_particle_rows(spark, data_dir),
                                     lambda t: C.train_boosted_trees(t, 10, 10, 0.25, SEED))
    return errors


def particle_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    _, errors, _ = C.train_and_score(_particle_rows(spark, data_dir),
                                     lambda t: C.train_random_forest(t, 10, 15, SEED))
    return errors


def particle_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test error of boosted trees and random forests for each depth, on all events and one split."""
    rows = C.assign_split(particle_ingest(spark, data_dir), (0.7, 0.3), SEED)
    return C.depth_sweeps(rows, {"boosted": ((1, 3, 6, 10), lambda t, d: C.train_boosted_trees(t, d, 10, 0.1, SEED)),
                                 "forest": (FOREST_DEPTHS, lambda t, d: C.train_random_forest(t, d, 10, SEED))})


# ---- reference SQL (DuckDB) ----------------------------------------------------

_COVER = r"""
SELECT line_id, p[55] AS label, p[1:54] AS features FROM (
  SELECT line_id, list_transform(string_split(value, ','), lambda x: trim(x)) AS s,
         list_transform(string_split(value, ','), lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS p
  FROM cover_lines)
WHERE len(s) = 55 AND list_bool_and(list_transform(s, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')))
"""

COVER_INGEST_SQL = _COVER

COVER_CLASS_DISTRIBUTION_SQL = f"""
SELECT label, CASE label WHEN 1 THEN 'Spruce/Fir' WHEN 2 THEN 'Lodgepole Pine' WHEN 3 THEN 'Ponderosa Pine'
  WHEN 4 THEN 'Cottonwood/Willow' WHEN 5 THEN 'Aspen' WHEN 6 THEN 'Douglas-fir' WHEN 7 THEN 'Krummholz' END AS name,
  count(*)::BIGINT AS n, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM ({_COVER}) GROUP BY label ORDER BY n DESC, label
"""

COVER_BINARY_LABELS_SQL = f"SELECT line_id, CASE WHEN label = 2 THEN 1.0 ELSE 0.0 END::DOUBLE AS label, features FROM ({_COVER})"

SLOPE_RANGES_SQL = f"""
SELECT line_id, unnest(range(1, features[3]::INT + 1))::INT AS i FROM ({_COVER}) WHERE features[3] >= 1
"""

PARTICLE_INGEST_SQL = r"""
SELECT line_id, p[1] AS label, p[2:29] AS features FROM (
  SELECT line_id, list_transform(string_split(value, ','), lambda x: trim(x)) AS s,
         list_transform(string_split(value, ','), lambda x: TRY_CAST(trim(x) AS DOUBLE)) AS p
  FROM particle_lines)
WHERE len(s) = 29 AND list_bool_and(list_transform(s, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
"""
