"""Labelled-example preparation, keyed sampling and tree-ensemble training.

Sampling and splitting hash each row's key with a seed, so the chosen rows
do not depend on partitioning, task retries or executor loss.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Models of a sweep that are trained side by side. Each has many short jobs, which leave most cores idle when they run alone.
MODELS_AT_ONCE = 3
EXP_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_numeric_csv(lines: DataFrame, n_fields: int, label_first: bool, number: str = PLAIN_NUMBER) -> DataFrame:
    """Numeric CSV lines to (line_id, label, features, valid).

    A line is valid with exactly ``n_fields`` pieces, each (trimmed) a number; a null line is not.
    """
    pieces = F.transform(F.split(F.col("value"), ",", -1), lambda p: F.trim(p))
    valid = F.coalesce((F.size(pieces) == n_fields) & F.forall(pieces, lambda p: p.rlike(number)), F.lit(False))
    nums = F.transform(pieces, lambda p: p.try_cast("double"))
    if label_first:
        label, feats = F.element_at(nums, 1), F.slice(nums, 2, n_fields - 1)
    else:
        label, feats = F.element_at(nums, n_fields), F.slice(nums, 1, n_fields - 1)
    return lines.select("line_id", F.when(valid, label).alias("label"), F.when(valid, feats).alias("features"),
                        valid.alias("valid"))


def ingest_labeled(lines: DataFrame, n_fields: int, label_first: bool, number: str = PLAIN_NUMBER) -> DataFrame:
    return parse_numeric_csv(lines, n_fields, label_first, number).where("valid").drop("valid")


def quarantine_labeled(lines: DataFrame, n_fields: int, label_first: bool, number: str = PLAIN_NUMBER) -> DataFrame:
    return parse_numeric_csv(lines, n_fields, label_first, number).where(~F.col("valid")) \
        .select("line_id", F.lit("not_numeric_csv").alias("reason"))


def class_distribution(df: DataFrame, names: dict[int, str], label: str = "label") -> DataFrame:
    """Count and percent per class, largest first, with class names."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())  # one row per class: a tiny window
    name_map = F.create_map(*[x for k, v in names.items() for x in (F.lit(float(k)), F.lit(v))])
    return (counts.withColumn("percent", F.col("n") * 100.0 / total)
            .select(label, F.element_at(name_map, F.col(label)).alias("name"), "n", "percent")
            .orderBy(F.desc("n"), label))


def binarize_label(df: DataFrame, positive: float, label: str = "label") -> DataFrame:
    return df.withColumn(label, (F.col(label) == F.lit(float(positive))).cast("double"))


def key_uniform(key: str, seed: int, purpose: str) -> Column:
    """A uniform [0, 1) draw that depends only on the key, seed and purpose."""
    h = F.xxhash64(F.col(key), F.lit(seed), F.lit(purpose))
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str = "line_id") -> DataFrame:
    """Keep each row with probability ``fraction``, decided by its key."""
    return df.where(key_uniform(key, seed, "sample") < fraction)


def assign_split(df: DataFrame, weights: Sequence[float], seed: int, key: str = "line_id",
                 names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Tag every row with exactly one split by cumulative weight ranges."""
    total = float(sum(weights))
    u = key_uniform(key, seed, "split")
    expr, acc = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn("split", expr)


def with_vector(df: DataFrame, features: str = "features") -> DataFrame:
    return df if "fv" in df.columns else df.withColumn("fv", array_to_vector(F.col(features)))


def train_boosted_trees(train: DataFrame, depth: int, rounds: int = 10, rate: float = 0.1, seed: int = 255):
    est = GBTClassifier(featuresCol="fv", labelCol="label", maxIter=rounds, maxDepth=depth, stepSize=rate,
                        seed=seed, maxBins=32)
    return est.fit(with_vector(train))


def train_random_forest(train: DataFrame, depth: int, trees: int = 10, seed: int = 255):
    est = RandomForestClassifier(featuresCol="fv", labelCol="label", numTrees=trees, maxDepth=depth,
                                 impurity="gini", seed=seed, cacheNodeIds=True)
    return est.fit(with_vector(train))


def predict(model, df: DataFrame, keep: Sequence[str] = ("line_id", "label")) -> DataFrame:
    """Each row's label next to its prediction, matched by row, never position."""
    return model.transform(with_vector(df)).select(*keep, "prediction")


def error_rate(scored: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("error"))


def train_and_score(split_df: DataFrame, train_fn) -> tuple[object, DataFrame, float]:
    """Fit on the 'train' rows; return the model, error per split and fit seconds."""
    train = split_df.where(F.col("split") == "train")
    t0 = time.time()
    model = train_fn(train)
    seconds = time.time() - t0
    scored = model.transform(with_vector(split_df)).select("line_id", "split", "label", "prediction")
    return model, error_rate(scored), seconds


def depth_sweeps(split_df: DataFrame, sweeps: Mapping[str, tuple[Sequence[int], Callable]]) -> DataFrame:
    """Train and test error and training seconds of each algorithm at each of its depths, given as ``(depths, make_fn)``.

    The split input is persisted once with its vectors (memory, spilling to disk) because each
    model reads it many times; it is rebuilt from lineage if an executor dies. A few models are
    trained at the same time, the deepest first, so the seconds of one include waiting for others.
    """
    cached = with_vector(split_df).drop("features").persist(StorageLevel.MEMORY_AND_DISK)
    spark = split_df.sparkSession
    models = [(name, int(depth), make_fn) for name, (depths, make_fn) in sweeps.items() for depth in depths]

    def train(model: tuple) -> list[tuple]:
        name, depth, make_fn = model
        _, errors, seconds = train_and_score(cached, lambda t: make_fn(t, depth))
        return [(name, depth, r["split"], int(r["n_rows"]), float(r["error"]), float(seconds)) for r in errors.collect()]

    pool = ThreadPool(MODELS_AT_ONCE)
    try:
        deepest_first = sorted(models, key=lambda model: -model[1])
        parts = [row for rows in pool.map(inheritable_thread_target(spark)(train), deepest_first, 1) for row in rows]
    finally:
        pool.terminate()
        cached.unpersist()
    return spark.createDataFrame(sorted(parts), "algorithm string, depth int, split string, n_rows bigint, error double, seconds double")


def depth_sweep(split_df: DataFrame, depths: Sequence[int], make_fn) -> DataFrame:
    """The same for one algorithm."""
    return depth_sweeps(split_df, {"": (depths, make_fn)}).drop("algorithm")


def save_model(model, path: str, describe: bool = True) -> str:
    """Store a fitted tree model and, optionally, a text description of its trees."""
    model.write().overwrite().save(f"{path}/model")
    if describe and hasattr(model, "toDebugString"):
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(model.toDebugString,)], "description string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/description")
    return path


def best_depth(train: DataFrame, depths: Sequence[int], make_fn, seed: int, key: str) -> int:
    """The depth with the fewest errors on a part of the training rows that is held back for it; the smallest of equals."""
    rows = assign_split(train.drop("split"), (0.7, 0.3), seed, key)
    errors = depth_sweep(rows, depths, make_fn).where(F.col("split") == "test").orderBy("error", "depth").first()
    return errors["depth"] if errors else depths[0]


def load_model(path: str, kind: str = "boosted"):
    """Reload a model stored by :func:`save_model` ('boosted' or 'forest')."""
    from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel

    cls = GBTClassificationModel if kind == "boosted" else RandomForestClassificationModel
    return cls.load(f"{path}/model")
