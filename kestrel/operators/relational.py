"""Relational building blocks: projections, filters, lookups, aggregates, top-k, sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import stored

# ---- projections and filters -------------------------------------------------

def select_columns(df: DataFrame, names: Sequence[str] | None = None, suffix: str | None = None) -> DataFrame:
    """Project by name, or keep the columns ending in ``suffix`` with it stripped."""
    if suffix is not None:
        cols = [F.col(f"`{c}`").alias(c[: -len(suffix)]) for c in df.columns if c.endswith(suffix)]
        return df.select(*cols)
    return df.select(*names)


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows where every named column equals its value (exact, case-sensitive)."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def count_containing(df: DataFrame, col: str, text: str, alias: str = "n") -> DataFrame:
    """One row: how many values contain ``text`` (case-sensitive substring)."""
    return df.where(F.col(col).contains(text)).agg(F.count(F.lit(1)).alias(alias))


def filter_positive_cos(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value, read in radians, has a cosine strictly above zero."""
    return df.where(F.cos(F.col(col)) > 0)


def filter_min_length(df: DataFrame, col: str, n: int = 4) -> DataFrame:
    """Rows whose string has at least ``n`` code points."""
    return df.where(F.char_length(F.col(col)) >= n)


def expand_range(df: DataFrame, col: str, alias: str = "i") -> DataFrame:
    """Each row repeated for i = 1..x; nothing when x < 1."""
    x = F.col(col).cast("int")
    return df.withColumn(alias, F.explode(F.when(x >= 1, F.sequence(F.lit(1), x)).otherwise(F.array().cast("array<int>"))))


def map_cos(df: DataFrame, col: str, alias: str = "cos_value") -> DataFrame:
    return df.withColumn(alias, F.cos(F.col(col).cast("double")))


def assemble_vectors(df: DataFrame, cols: Sequence[str], fill: float = 0.0, alias: str = "features") -> DataFrame:
    """Columns to one ARRAY<DOUBLE>, missing (NULL or NaN) as ``fill``."""
    parts = [F.coalesce(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(fill)), F.lit(fill)) for c in cols]
    return df.withColumn(alias, F.array(*parts))


def minmax_scale(df: DataFrame, col: str, by: Sequence[str] = (), alias: str = "scaled") -> DataFrame:
    """(x - min) / (max - min) within each ``by`` group; NULL when max = min."""
    if by:
        # Bounds per group by partial aggregation, joined back on the group keys.
        bounds = df.groupBy(*by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
        span = F.when(F.col("_hi") != F.col("_lo"), F.col("_hi") - F.col("_lo"))
        return (df.join(bounds, list(by)).withColumn(alias, F.try_divide(F.col(col) - F.col("_lo"), span))
                .drop("_lo", "_hi"))
    # One pass for the two bounds (a two-number model), then a narrow map.
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None or hi is None or hi == lo:
        return df.withColumn(alias, F.lit(None).cast("double"))
    return df.withColumn(alias, (F.col(col) - F.lit(lo)) / F.lit(hi - lo))


# ---- lookups -----------------------------------------------------------------

def assign_groups(df: DataFrame, lookup: DataFrame, key: str, group: str = "group_id", default: int = 7) -> DataFrame:
    """Attach the lookup's group to each row; keys not listed get ``default``."""
    out = df.join(lookup.select(key, group), key, "left")
    return out.withColumn(group, F.coalesce(F.col(group), F.lit(default)).cast("int"))


def label_or_key(df: DataFrame, dim: DataFrame, key: str, dim_key: str, label: str, alias: str = "label") -> DataFrame:
    """The dimension's label for each key, or the key itself when unknown."""
    d = dim.select(F.col(dim_key).alias(key), F.col(label).alias("_label"))
    out = df.join(d, key, "left")
    return out.withColumn(alias, F.coalesce(F.col("_label"), F.col(key))).drop("_label")


def restrict_to_vocabulary(df: DataFrame, vocab: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` value is in the vocabulary (left semi join)."""
    return df.join(vocab.select(col).distinct(), col, "left_semi")


# ---- aggregates --------------------------------------------------------------

def count_rows(df: DataFrame, alias: str = "n") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def sum_by_key(df: DataFrame, key: str, col: str, alias: str = "total") -> DataFrame:
    """Totals per key, largest first (ties by key)."""
    return df.groupBy(key).agg(F.sum(col).alias(alias)).orderBy(F.desc(alias), key)


def mean_by_key(df: DataFrame, key: str, col: str, alias: str = "mean") -> DataFrame:
    """Means per key in key order (partial and final merge by the planner)."""
    return df.groupBy(key).agg(F.avg(col).alias(alias)).orderBy(key)


def count_by_key(df: DataFrame, key, alias: str = "n") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def keys_above_count(df: DataFrame, key: str, n: int, where: Column | None = None, alias: str = "n") -> DataFrame:
    """Keys (non-null) whose row count, after ``where``, is strictly above ``n``."""
    if where is not None:
        df = df.where(where)
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))
            .where(F.col(alias) > n))


def top_keys(df: DataFrame, key: str, n: int, alias: str = "n", rank: str = "rank") -> DataFrame:
    """The ``n`` most frequent non-null keys, ties by key; rank 1..n."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    return rank_top_n(counts, [F.desc(alias), F.asc(key)], n, rank)


def concat_ordered(df: DataFrame, col: str, order: str, sep: str = " ", by: Sequence[str] = (), alias: str = "text") -> DataFrame:
    """Strings joined with ``sep`` in ``order`` (an explicit order, not partition order)."""
    agg = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(col).alias("v")))),
                                   lambda s: s["v"]), sep).alias(alias)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def max_of_arrays(df: DataFrame, col: str, alias: str = "max_value") -> DataFrame:
    return df.agg(F.max(F.array_max(col)).alias(alias))


def sum_of_maxima(df: DataFrame, col: str, alias: str = "sum_of_max") -> DataFrame:
    return df.agg(F.sum(F.array_max(col)).alias(alias))


# Parts of a group that are ranked on their own before the whole group is.
SPREAD = 32


def sort_counts(df: DataFrame, key: str, n: str = "n") -> DataFrame:
    """Count descending, then key ascending."""
    return df.orderBy(F.desc(n), F.asc(key))


def latency_profile(df: DataFrame, by: str, col: str, k: int = 1000, tie: str | None = None) -> DataFrame:
    """Per group: n, mean, population std and the k largest values (descending).

    The k largest are first found in ``SPREAD`` parts of each group, so the task
    of a dominant group reads k rows per part, however many map tasks there are.
    """
    stats = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("mean"),
                               F.stddev_pop(col).alias("std_pop"))
    order = [F.desc(col)] + ([F.asc(tie)] if tie else [])
    parts = df.withColumn("_part", F.pmod(F.xxhash64(tie or col), F.lit(SPREAD)))
    top = top_k_per_group(top_k_per_group(parts, [by, "_part"], order, k, "_r"), [by], order, k, "_r")
    longest = top.groupBy(by).agg(F.sort_array(F.collect_list(col), asc=False).alias("longest"))
    return stats.join(longest, by).select(by, "n", "mean", "std_pop", "longest")


# ---- ranking -----------------------------------------------------------------

def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    The planner inserts a partial per-partition group limit before the
    shuffle, so a huge group ships at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def rank_top_n(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """Global top ``n`` (a take-ordered limit), then ranks 1..n over those rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_rows(df: DataFrame, order: Sequence[Column], number: str = "rank", first: int = 1) -> DataFrame:
    """All rows numbered in ``order`` without gaps, by as many tasks as there are partitions.

    The rows are dealt by ranges of the order and numbered inside each; the sizes of earlier ranges are added.
    """
    parts = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = parts.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this window is small.
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return parts.withColumn(number, inside).join(F.broadcast(before), "_range") \
        .withColumn(number, F.col(number) + F.col("_before") + (first - 1)).drop("_range", "_before")


def extreme_rows(df: DataFrame, by: Sequence[str], col: str, n: int, tie: Sequence[str], side: str = "side") -> DataFrame:
    """Per group, the ``n`` rows with the lowest (``low``) and highest (``high``) value."""
    low = top_k_per_group(df, by, [F.asc(col)] + [F.asc(t) for t in tie], n).withColumn(side, F.lit("low"))
    high = top_k_per_group(df, by, [F.desc(col)] + [F.asc(t) for t in tie], n).withColumn(side, F.lit("high"))
    return low.unionByName(high)


# ---- set operations ----------------------------------------------------------

def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Both bags, duplicates kept."""
    return a.unionByName(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Values present in both, once each."""
    return a.intersect(b)


def subtract_values(a: DataFrame, b: DataFrame, col: str) -> DataFrame:
    """Remove every copy of any value present in ``b``; other repeats stay.

    A null-safe anti join on the distinct values of ``b``.
    """
    bv = b.select(F.col(col).alias("_v")).distinct()
    return a.join(bv, a[col].eqNullSafe(bv["_v"]), "left_anti")


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()
