"""Near-duplicate vectors by Euclidean p-stable hashing.

Unit vectors are projected on random directions; the cell of width ``CELL`` that each of several
projections falls into names a bucket. Vectors that share a bucket in any table are compared exactly,
block against block, so a crowded bucket is many tasks and no pair leaves its task unless it is a link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import through_table
from kestrel.llm.components import components
from kestrel.sources.files import read_table

LEAST_COSINE = 0.93
# At the least cosine, two vectors share a bucket in some table with probability 0.98, at 0.96 with 0.9998.
TABLES = 64
PROJECTIONS = 8
CELL = 1.0
# Vectors of one bucket that are compared in one task.
BLOCK = 1024
# Rows of small buckets that one call compares, on average.
POOL = 8192
SEED = 20


def distinct_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, classes)``: equal vectors of one label become one class, named by a hash of both.

    Vectors that are null, empty, zero or hold null or non-finite numbers, or whose label is null, have no class.
    """
    v, zero = F.col(vector_col), F.lit(0).cast(vectors.schema[vector_col].dataType.elementType)
    good = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(good & F.col(label_col).isNotNull(), F.transform(v, lambda x: x + zero)).alias("vector"), F.col(label_col).alias("label"))
    rows = rows.withColumn("class", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    classes = rows.where("class is not null").groupBy("class").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
    return rows.select("vec_id", "class"), classes


def units(column: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    unit = np.stack(column.to_numpy()).astype(float)
    unit /= np.abs(unit).max(1, keepdims=True)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def hashed(classes: DataFrame) -> DataFrame:
    """``class, copies, vector, buckets``: the bucket of each class in every table."""

    def run(batches):
        plans: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                if size not in plans:
                    random = np.random.default_rng(SEED)
                    plans[size] = random.normal(size=(size, TABLES * PROJECTIONS)), random.uniform(0, CELL, TABLES * PROJECTIONS)
                directions, shift = plans[size]
                cells = np.floor((units(part["vector"]) @ directions + shift) / CELL).astype(np.int64).reshape(len(part), TABLES, PROJECTIONS)
                key = np.full((len(part), TABLES), size, np.int64) + pd.util.hash_array(part["label"].to_numpy().astype(str)).astype(np.int64)[:, None]
                for k in range(PROJECTIONS):
                    key = (key ^ cells[:, :, k]) * np.int64(0x100000001B3) + np.int64(k)
                yield part[["class", "copies", "vector"]].assign(buckets=list(key))

    vector = classes.schema["vector"].dataType.simpleString()
    return classes.mapInPandas(run, f"class long, copies long, vector {vector}, buckets array<long>")


def earlier_buckets(part: pd.DataFrame) -> np.ndarray:
    """The bucket of each row in every table, or a number of its own where it was alone or the table comes later."""
    keys = np.repeat(part["class"].to_numpy()[:, None], TABLES, 1)
    row = np.repeat(np.arange(len(part)), part["met_table"].map(len))
    keys[row, np.concatenate(part["met_table"].to_numpy()).astype(int)] = np.concatenate(part["met_bucket"].to_numpy())
    return keys


def near_links(classes: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``class, links, other``: partial numbers of linked vectors of other classes, and one linked class of each component found.

    A bucket with more than ``BLOCK`` classes is cut into blocks and every pair of blocks compared in a
    task of its own. A pair that shares several buckets counts in the first of them only.
    """
    vectors = through_table(hashed(classes), "vector-buckets")
    names = vectors.select("class", F.posexplode("buckets").alias("table", "bucket"))
    crowd = names.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pools = 1 + (crowd.agg(F.sum("n")).first()[0] or 0) // POOL
    shared = names.join(crowd, ["table", "bucket"]).groupBy("class").agg(F.array_sort(F.collect_list(F.struct(F.col("table").cast("tinyint").alias("table"), "bucket", "n"))).alias("shared"))
    # A row of a table takes along only the shared buckets of earlier tables, which tell whether a pair was met there.
    earlier = lambda name: F.transform(F.slice("shared", 1, F.col("place")), lambda x: x[name])
    rows = vectors.select("class", "copies", "vector").join(shared, "class").select("class", "copies", "vector", "shared", F.posexplode("shared").alias("place", "own")) \
        .select("class", "copies", "vector", "own.*", earlier("table").alias("met_table"), earlier("bucket").alias("met_bucket")) \
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    # Buckets of one block are many and small: each call takes a pool of them. A larger one has calls of its own.
    name = F.xxhash64("table", "bucket")
    rows = rows.withColumn("pool", F.when(F.col("blocks") == 1, F.pmod(name, F.lit(pools))).otherwise(name)) \
        .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})

    def pairs_of(rows: np.ndarray, table: int, sides: tuple[int, int], block: np.ndarray, unit: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links within one bucket that no earlier table has found."""
        left, right = (rows[block[rows] == side] for side in sides)
        a, b = np.nonzero(unit[left] @ unit[right].T >= least)
        a, b = left[a], right[b]
        if sides[0] == sides[1]:
            a, b = a[a < b], b[a < b]
        fresh = [~(keys[a[i:i + 100_000], :table] == keys[b[i:i + 100_000], :table]).any(1) for i in range(0, len(a), 100_000)]
        fresh = np.concatenate(fresh or [np.zeros(0, bool)])
        return a[fresh], b[fresh]

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["table", "bucket"])
        unit, keys = units(part["vector"]), earlier_buckets(part)
        table, bucket, block, copies, names = (part[c].to_numpy() for c in ("table", "bucket", "block", "copies", "class"))
        sides = int(part["low"].iloc[0]), int(part["high"].iloc[0])
        starts = np.flatnonzero((table[1:] != table[:-1]) | (bucket[1:] != bucket[:-1])) + 1
        found = [pairs_of(rows, table[rows[0]], sides, block, unit, keys) for rows in np.split(np.arange(len(part)), starts)]
        a, b = (np.concatenate(side) for side in zip(*found))
        links = np.bincount(a, copies[b], len(part)) + np.bincount(b, copies[a], len(part))
        root = np.arange(len(part))  # smallest linked row, followed until it stands still
        while len(a):
            low_root = np.minimum(root[a], root[b])
            after = root.copy()
            np.minimum.at(after, root[a], low_root)
            np.minimum.at(after, root[b], low_root)
            after = after[after]
            if (after == root).all():
                break
            root = after
        held = links > 0
        return pd.DataFrame({"class": names[held], "links": links[held].astype(np.int64), "other": names[root[held]]})

    return rows.drop("n", "blocks", "with").groupBy(F.size("vector"), "pool", "low", "high").applyInPandas(compare, "class long, links long, other long")


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    Vectors of one label link at a cosine of ``least`` or more. Equal vectors always link. Those that are null,
    zero or hold null or non-finite numbers, or whose label is null, link with nothing and are kept.
    Repeated rows count as vectors of their own.
    """
    rows, classes = distinct_vectors(vectors, id_col, vector_col, label_col)
    classes = through_table(classes, "vector-classes")
    links = through_table(near_links(classes, least), "vector-links")
    roots = components(links.select(F.col("class").alias("a"), F.col("other").alias("b")))
    joined = classes.select("class", "copies", "least").join(links.groupBy("class").agg(F.sum("links").alias("links")), "class", "left") \
        .join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    known = joined.join(smallest, "root").select("class", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    result = rows.join(known, "class", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all ``embeddings``."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
