"""Price series: forward log returns, return covariance, embeddings, box counts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.pairs import blocked_gram

# Series multiplied by one task, and rows of the day-by-day matrix merged by one.
KEYS_PER_TASK = 4096
DAYS_PER_TASK = 64


def log_returns(prices: DataFrame, key: str = "ticker", t: str = "date", price: str = "price") -> DataFrame:
    """Forward return ln(p[next] / p) to the key's next row; the last row is dropped.

    The window is per key and the time span per key is bounded, so no task
    holds more than one key's history.
    """
    w = Window.partitionBy(key).orderBy(t)
    nxt = F.lead(price).over(w)
    return (prices.withColumn("_next", nxt)
            .where(F.col("_next").isNotNull())
            .select(key, t, price, F.ln(F.col("_next") / F.col(price)).alias("log_return")))


def return_covariance(returns: DataFrame, key: str = "ticker", t: str = "date", value: str = "log_return",
                      block_size: int = 1024) -> DataFrame:
    """Population covariance over all dates of every ordered ticker pair; a missing return is 0.

    cov(a, b) = S_ab / N - (s_a / N)(s_b / N), with S_ab the sum of products
    over dates where both have a return (blocked matrix products), s the
    per-ticker sums and N the number of dates with any return.
    """
    n_dates = returns.select(t).distinct().agg(F.count(F.lit(1)).alias("n_dates"))
    sums = returns.groupBy(key).agg(F.sum(value).alias("s"))
    long_df = returns.select(key, F.datediff(F.col(t), F.lit("1970-01-01")).alias("_t"), value)
    g = blocked_gram(long_df, key, "_t", [value], [("sxy", value, value)], block_size)
    both = g.select(F.col("entity_a").alias("ticker_a"), F.col("entity_b").alias("ticker_b"), "sxy")
    ordered = both.unionByName(both.where(F.col("ticker_a") != F.col("ticker_b"))
                               .select(F.col("ticker_b").alias("ticker_a"), F.col("ticker_a").alias("ticker_b"), "sxy"))
    sa = sums.select(F.col(key).alias("ticker_a"), F.col("s").alias("sa"))
    sb = sums.select(F.col(key).alias("ticker_b"), F.col("s").alias("sb"))
    # The date count is one number: read it once and use it as a literal.
    n_val = n_dates.first()["n_dates"]
    x = ordered.join(sa, "ticker_a").join(sb, "ticker_b").withColumn("n_dates", F.lit(n_val))
    n = F.col("n_dates").cast("double")
    return x.select("ticker_a", "ticker_b", F.col("n_dates").cast("bigint").alias("n_dates"),
                    (F.col("sxy") / n - (F.col("sa") / n) * (F.col("sb") / n)).alias("cov"))


def dated_rows(returns: DataFrame, key: str = "ticker", t: str = "date", value: str = "log_return") -> DataFrame:
    """One row per key: its days (since 1970) and the returns on them, as many as the time span has days."""
    day = F.datediff(F.col(t), F.lit("1970-01-01")).alias("day")
    rows = returns.groupBy(key).agg(F.collect_list(F.struct(day, F.col(value).alias("x"))).alias("cells"))
    return rows.select(key, F.col("cells.day").alias("days"), F.col("cells.x").alias("values"))


def centred(rows: pd.DataFrame, days: np.ndarray) -> np.ndarray:
    """Keys x days matrix of returns less each key's mean; a missing return is 0."""
    m = np.zeros((len(rows), len(days)))
    for line, at, x in zip(m, rows["days"], rows["values"]):
        line[np.searchsorted(days, at)] = x
    return m - m.mean(axis=1, keepdims=True)


def return_components(rows: DataFrame, days: np.ndarray, n_keys: int) -> DataFrame:
    """Principal components of the key-by-key return covariance, largest first, without building that matrix.

    The day-by-day matrix of the same centred returns has the same non-zero eigenvalues, and its size is fixed
    by the time span. Returns ``component, eigenvalue, cumulative_share, axis`` (a unit vector over ``days``) for
    the first ``min(n_keys, len(days))`` components; all later ones are 0. The share is NULL without any variance.
    """
    found = "component int, eigenvalue double, cumulative_share double, axis array<double>"
    if n_keys <= len(days):
        # With no more keys than days, the key-by-key matrix is the smaller one.
        def few(part: pd.DataFrame) -> pd.DataFrame:
            m = centred(part, days)
            values, mixes = np.linalg.eigh(m @ m.T / len(days))
            values = np.maximum(values[::-1], 0.0)
            if not values.any():
                return pd.DataFrame({"component": [], "eigenvalue": [], "cumulative_share": [], "axis": []})
            scale = np.where(values > values[0] * 1e-12, 1 / np.sqrt(np.maximum(values, 1e-300) * len(days)), 0.0)
            return pd.DataFrame({"component": np.arange(1, len(values) + 1, dtype=np.int32), "eigenvalue": values,
                                 "cumulative_share": np.cumsum(values) / values.sum(), "axis": list((m.T @ mixes[:, ::-1] * scale).T)})

        return rows.withColumn("matrix", F.lit(0)).groupBy("matrix").applyInPandas(few, found)
    schema = "day int, products array<double>"

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(days), len(days)))
        for batch in batches:
            m = centred(batch, days)
            total += m.T @ m
        if total.any():
            yield pd.DataFrame({"day": np.arange(len(days), dtype=np.int32), "products": list(total)})

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        day, at = np.unique(part["day"], return_inverse=True)
        total = np.zeros((len(day), len(days)))
        np.add.at(total, at, np.stack(part["products"]))
        return pd.DataFrame({"day": day, "products": list(total)})

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        m = np.zeros((len(days), len(days)))
        m[part["day"]] = np.stack(part["products"])
        m = (m + m.T) / (2 * len(days))
        # No more than n eigenvalues differ from 0; random mixes of the columns span all their eigenvectors.
        n = min(n_keys, len(days))
        span, _ = np.linalg.qr(m @ np.random.default_rng(0).normal(size=(len(days), n)))
        values, axes = np.linalg.eigh(span.T @ m @ span)
        values, axes = np.maximum(values[::-1], 0.0), span @ axes[:, ::-1]
        return pd.DataFrame({"component": np.arange(1, n + 1, dtype=np.int32), "eigenvalue": values,
                             "cumulative_share": np.cumsum(values) / values.sum(), "axis": list(axes.T)})

    parts = rows.repartition(math.ceil(n_keys / KEYS_PER_TASK) or 1, "days").mapInPandas(products, schema)
    merged = parts.groupBy(F.floor(F.col("day") / DAYS_PER_TASK).alias("block")).applyInPandas(merge, schema)
    return merged.withColumn("matrix", F.lit(0)).groupBy("matrix").applyInPandas(solve, found)


def component_entries(rows: DataFrame, days: np.ndarray, components: DataFrame, d: int = 10, key: str = "ticker") -> DataFrame:
    """``embedding`` of each key: its entries in the first ``d`` unit eigenvectors of the return covariance.

    Each eigenvector is signed so that its largest entry is positive. Components without variance have entries of 0.
    """
    lead = components.where(F.col("component") <= d).orderBy("component").select("eigenvalue", "axis").collect()
    if not lead:
        return rows.select(key, F.array().cast("array<double>").alias("embedding"))
    values = np.array([r["eigenvalue"] for r in lead])
    scale = np.where(values > values[0] * 1e-12, 1 / np.sqrt(np.maximum(values, 1e-300) * len(days)), 0.0)
    basis = np.array([r["axis"] for r in lead]).T * scale

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "embedding": list(centred(batch, days) @ basis)})

    entries = rows.mapInPandas(project, f"{key} string, embedding array<double>")
    at = [F.col("embedding")[j] for j in range(len(lead))]
    signs = entries.agg(*[F.max_by(F.signum(x), F.abs(x)) for x in at]).first()
    return entries.select(key, F.array(*[x * F.lit(s or 1.0) for x, s in zip(at, signs)]).alias("embedding"))


def box_counts(prices: DataFrame, key: str = "ticker", t: str = "date", price: str = "price",
               scales: Sequence[int] = (4, 1024), cover: str = "steps") -> DataFrame:
    """Cells of an n x n grid marked by each log-price curve, for each n in ``scales``.

    Column(t) = t div (len div n); row(t) = floor((y - min)/((max - min)/n)).
    A step from row p to row c marks rows p..c-1 (rising), p down to c+1
    (falling) or c (flat), in column(t); cells with column or row >= n are
    not counted. NULL when len < n or the curve is constant.

    ``cover='full'`` instead spreads columns as t * n div len, clamps rows
    and columns to n - 1 and also marks the first point, so both ends of the
    curve count.
    """
    if cover not in ("steps", "full"):
        raise ValueError("cover must be 'steps' or 'full'")
    w = Window.partitionBy(key).orderBy(t)
    whole = Window.partitionBy(key)
    base = (prices.select(key, t, F.ln(F.col(price)).alias("y"))
            .withColumn("i", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("len", F.count(F.lit(1)).over(whole).cast("int"))
            .withColumn("lo", F.min("y").over(whole)).withColumn("hi", F.max("y").over(whole)))
    x = base.withColumn("n", F.explode(F.array(*[F.lit(int(s)) for s in scales])))
    # try_divide: a constant curve or a series shorter than n yields NULL, not an error.
    row = F.floor(F.try_divide(F.col("y") - F.col("lo"), (F.col("hi") - F.col("lo")) / F.col("n"))).cast("int")
    if cover == "full":
        row = F.least(row, F.col("n") - 1)
    x = x.withColumn("row", row).withColumn("prev", F.lag("row").over(Window.partitionBy(key, "n").orderBy("i")))
    col = F.floor(F.try_divide(F.col("i"), F.floor(F.col("len") / F.col("n")))).cast("int")
    if cover == "full":
        col = F.least(F.floor(F.col("i") * F.col("n") / F.col("len")), F.col("n") - 1).cast("int")
    marks = F.when(F.col("row") > F.col("prev"), F.sequence(F.col("prev"), F.col("row") - 1)) \
        .when(F.col("row") < F.col("prev"), F.sequence(F.col("prev"), F.col("row") + 1)) \
        .otherwise(F.array(F.col("row")))
    ok = (F.col("len") >= F.col("n")) & (F.col("hi") > F.col("lo"))
    steps = x.where(F.col("prev").isNotNull() & ok).select(key, "n", col.alias("c"), F.explode(marks).alias("r"))
    if cover == "full":
        steps = steps.unionByName(x.where((F.col("i") == 0) & ok).select(key, "n", col.alias("c"), F.col("row").alias("r")))
    counted = (steps.where((F.col("c") < F.col("n")) & (F.col("r") < F.col("n")) & (F.col("r") >= 0))
               .groupBy(key, "n").agg(F.count_distinct("c", "r").alias("boxes")))
    keys = x.select(key, "n").distinct()
    valid = x.where(ok).select(key, "n").distinct().withColumn("_v", F.lit(True))
    return (keys.join(valid, [key, "n"], "left").join(counted, [key, "n"], "left")
            .select(key, F.col("n").cast("int").alias("n"),
                    F.when(F.col("_v"), F.coalesce("boxes", F.lit(0))).cast("bigint").alias("boxes")))


def fractal_dimension(boxes: DataFrame, n1: int = 4, n2: int = 1024, key: str = "ticker") -> DataFrame:
    b1 = F.max(F.when(F.col("n") == n1, F.col("boxes")))
    b2 = F.max(F.when(F.col("n") == n2, F.col("boxes")))
    x = boxes.groupBy(key).agg(b1.alias("boxes_1"), b2.alias("boxes_2"))
    dim = F.when((F.col("boxes_1") > 0) & (F.col("boxes_2") > 0),
                 F.ln(F.col("boxes_2") / F.col("boxes_1")) / F.lit(float(np.log(n2 / n1))))
    return x.select(key, "boxes_1", "boxes_2", dim.alias("dimension"))
