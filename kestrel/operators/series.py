"""Yearly series analytics: profiles, exact tails, masked covariance and PCA.

Series are rows with keys and ``values ARRAY<DOUBLE>`` (365 days, NULL for a
missing day). Where ``gaps`` can be given, the series may also be packed float16
bytes, which take a quarter of the memory on their way to Python, and those with
more missing days are left out. Matrix-valued aggregates are computed as per-partition partial
sums (one NumPy product per Arrow batch) merged by a keyed aggregate, so the
data is read once for all groups and only d x d partials are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.mathx import array_dot, zero_fill
from kestrel.sources.packed import pieces

N_DAYS = 365


def observed_values(df: DataFrame, keys: Sequence[str], col: str = "values") -> DataFrame:
    """One row per key and observed day: keys, day, value."""
    return (df.select(*keys, F.posexplode(col).alias("day", "value"))
            .where(F.col("value").isNotNull())
            .withColumn("day", F.col("day").cast("int")))


def n_missing(col: str = "values", n: int = N_DAYS):
    # Not by coalesce: the size of NULL is -1 when ANSI mode is off.
    return F.when(F.col(col).isNull(), n).otherwise(F.size(F.filter(F.col(col), lambda v: v.isNull()))).cast("int")


def series_maxima(df: DataFrame, by: str = "measurement", col: str = "values") -> DataFrame:
    m = F.array_max(col)
    return df.groupBy(by).agg(F.max(m).alias("max_value"), F.sum(m).alias("sum_of_row_max"),
                              F.count(m).alias("n_rows"))


def value_counts(df: DataFrame, by: Sequence[str] = ("measurement",), col: str = "values") -> DataFrame:
    """``by, value, n``: how often each value was observed.

    Packed series have at most 65,536 distinct values, so this table stays small. Counts of new series can be
    added to stored ones (:func:`merged_counts`), and all value statistics follow from them without the series.
    """
    return observed_values(df, by, col).groupBy(*by, "value").agg(F.count(F.lit(1)).alias("n"))


def merged_counts(*counts: DataFrame, by: Sequence[str] = ("measurement",)) -> DataFrame:
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*by, "value").agg(F.sum("n").alias("n"))


def value_stats(counts: DataFrame, by: Sequence[str] = ("measurement",), percents: Sequence[int] = (100, 1000)) -> DataFrame:
    """Per group: n, mean, population std, and exact low and high bounds at ranks L+1 and n-L+1 (L = n div p)."""
    group = Window.partitionBy(*by)
    upto = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total, high = F.sum("n").over(group), F.sum("n").over(upto)
    ranked = counts.select(*by, "value", "n", total.alias("_total"), (F.sum(F.col("value") * F.col("n")).over(group) / total).alias("_mean"), high.alias("_high"))

    def at(rank):
        return F.max(F.when((F.col("_high") - F.col("n") < rank) & (F.col("_high") >= rank), F.col("value")))

    bounds = []
    for p in percents:
        cut = F.floor(F.col("_total") / p)
        bounds += [at(cut + 1).alias(f"low{p}"), at(F.least(F.col("_total") - cut + 1, F.col("_total"))).alias(f"high{p}")]
    off = F.col("value") - F.col("_mean")
    return ranked.groupBy(*by).agg(F.sum("n").alias("n"), F.first("_mean").alias("mean"), F.sqrt(F.sum(off * off * F.col("n")) / F.sum("n")).alias("std_pop"), *bounds)


def tail_quantiles_approx(obs: DataFrame, by: str = "measurement", col: str = "value",
                          percents: Sequence[int] = (100, 1000), accuracy: int = 20000) -> DataFrame:
    """Approximate tail bounds with a mergeable quantile sketch per group."""
    probs = []
    for p in percents:
        probs += [1.0 / p, 1.0 - 1.0 / p]
    q = F.percentile_approx(col, probs, accuracy)
    out = obs.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    cols = [by, "n"]
    for i, p in enumerate(percents):
        cols += [F.col("_q")[2 * i].alias(f"low{p}"), F.col("_q")[2 * i + 1].alias(f"high{p}")]
    return out.select(*cols)


def missing_profile(df: DataFrame, by: str = "measurement", col: str = "values") -> DataFrame:
    return df.groupBy(by, n_missing(col).alias("n_missing")).agg(F.count(F.lit(1)).alias("n_rows"))


def seasonal_profile(df: DataFrame, by: str = "measurement", col: str = "values", n: int = N_DAYS) -> DataFrame:
    """Per group and day: valid count, mean, population std, mean -/+ std."""
    # Missing days stay in the rows: they count for no statistic but keep days that no series has.
    days = df.select(by, F.posexplode(F.coalesce(F.col(col), F.array_repeat(F.lit(None).cast("double"), n))).alias("day", "value"))
    out = days.groupBy(by, "day").agg(F.count("value").alias("n_valid"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std_pop"))
    return out.select(by, "day", "n_valid", "mean", "std_pop",
                      (F.col("mean") - F.col("std_pop")).alias("lower"),
                      (F.col("mean") + F.col("std_pop")).alias("upper"))


def scale_series(df: DataFrame, kinds: Sequence[str], divisor: float = 10.0, by: str = "measurement",
                 col: str = "values") -> DataFrame:
    scaled = F.transform(F.col(col), lambda v: v / F.lit(divisor))
    return df.withColumn(col, F.when(F.col(by).isin(*kinds), scaled).otherwise(F.col(col)))


# ---- masked covariance ----------------------------------------------------------

ROW_BLOCK = 32


# Groups whose sums a task holds at a time, each two d x d matrices.
HELD_GROUPS = 16


def _partial_moments(by: str, col: str, d: int, gaps: int | None, blk: int = ROW_BLOCK):
    def blocks(acc: dict) -> Iterator[pa.RecordBatch]:
        # One row per group and block of matrix rows; each carries the group's
        # column sums so the merge knows every day mean without another pass.
        for key, (zz, mm, sz, sm) in acc.items():
            starts = list(range(0, d, blk))
            yield pa.RecordBatch.from_pydict({
                by: pa.array([key] * len(starts), pa.string()),
                "blk": pa.array(np.array(starts, dtype=np.int32) // blk),
                "sxx": pa.array([zz[i:i + blk].ravel() for i in starts], pa.list_(pa.float64())),
                "nboth": pa.array([mm[i:i + blk].ravel() for i in starts], pa.list_(pa.float64())),
                "sx": pa.array([sz] * len(starts), pa.list_(pa.float64())),
                "nx": pa.array([sm] * len(starts), pa.list_(pa.float64())),
            })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict = {}
        for b in pieces(batches):
            ok, x = _values_matrix(b.column(b.schema.get_field_index(col)), d, gaps)
            if not ok.any():
                continue
            g = b.column(b.schema.get_field_index(by)).to_numpy(zero_copy_only=False)[ok]
            for key in pd.unique(g):
                if key not in acc and len(acc) == HELD_GROUPS:
                    yield from blocks(acc)
                    acc = {}
                xs = x[g == key]
                m = ~np.isnan(xs)
                z = np.where(m, xs, 0.0)
                mf = m.astype(np.float64)
                s = acc.setdefault(key, [np.zeros((d, d)), np.zeros((d, d)), np.zeros(d), np.zeros(d)])
                s[0] += z.T @ z
                s[1] += mf.T @ mf
                s[2] += z.sum(axis=0)
                s[3] += mf.sum(axis=0)
        yield from blocks(acc)
    return run


# Map tasks whose partial sums are merged together at first.
TASKS_PER_SUM = 64


MOMENT_SUMS = ("sxx", "nboth", "sx", "nx")


def covariance_sums(df: DataFrame, by: str = "measurement", col: str = "values", d: int = N_DAYS, gaps: int | None = None) -> DataFrame:
    """The sums behind a masked covariance, in blocks of matrix rows: ``by, blk, sxx, nboth, sx, nx``.

    Sums of different rows add up, so those of new series can be stored beside older ones. Each task accumulates Z'Z, M'M and column sums per group (Z zero-filled
    values, M the presence mask) with one matrix product per group and Arrow
    batch, and emits them in blocks of matrix rows. Blocks are summed over
    ``TASKS_PER_SUM`` map tasks at a time and then as a whole, so the memory of
    a merge stays small with very many map tasks, and never grows with rows.
    """
    schema = f"{by} string, blk int, " + ", ".join(f"{c} array<double>" for c in MOMENT_SUMS)
    parts = df.select(by, col).mapInArrow(_partial_moments(by, col, d, gaps), schema) \
        .withColumn("tasks", F.floor(F.spark_partition_id() / TASKS_PER_SUM))

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[[by, "blk"]].head(1).assign(**{c: [np.sum(np.stack(pdf[c].to_numpy()), axis=0)] for c in MOMENT_SUMS})

    return parts.groupBy(by, "blk", "tasks").applyInPandas(add, schema)


def covariance_rows(df: DataFrame, by: str = "measurement", col: str = "values", d: int = N_DAYS, gaps: int | None = None) -> DataFrame:
    """Masked covariance as d rows per group: i, mean_i, cov_row[d], n_both_row[d]."""
    return covariance_of_sums(covariance_sums(df, by, col, d, gaps), by, d)


def covariance_of_sums(parts: DataFrame, by: str = "measurement", d: int = N_DAYS) -> DataFrame:
    """The rows of :func:`covariance_rows` from all stored sums of each group."""

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        sxx = np.sum(np.stack(pdf["sxx"].to_numpy()), axis=0)
        nb = np.sum(np.stack(pdf["nboth"].to_numpy()), axis=0)
        sx = np.sum(np.stack(pdf["sx"].to_numpy()), axis=0)
        nx = np.sum(np.stack(pdf["nx"].to_numpy()), axis=0)
        rows = len(sxx) // d
        sxx, nb = sxx.reshape(rows, d), nb.reshape(rows, d)
        with np.errstate(divide="ignore", invalid="ignore"):
            means = np.where(nx > 0, sx / np.where(nx > 0, nx, 1), np.nan)
            i0 = int(pdf["blk"].iloc[0]) * ROW_BLOCK
            idx = np.arange(i0, i0 + rows)
            cov = np.where(nb > 0, sxx / np.where(nb > 0, nb, 1), np.nan) - means[idx][:, None] * means[None, :]
        return pd.DataFrame({by: pdf[by].iloc[0], "i": idx.astype(np.int32), "mean_i": means[idx],
                             "cov_row": [np.where(np.isnan(r), None, r) for r in cov],
                             "n_both_row": [r.astype(np.int64) for r in np.rint(nb)]})

    out = f"{by} string, i int, mean_i double, cov_row array<double>, n_both_row array<bigint>"
    return parts.groupBy(by, "blk").applyInPandas(merge, out)


def masked_covariance(df: DataFrame, by: str = "measurement", col: str = "values", d: int = N_DAYS, gaps: int | None = None) -> DataFrame:
    """Long form: (by, i, j, mean_i, n_both, cov) with
    mean_i over rows with day i and cov = sum(x_i x_j)/n_both - mean_i mean_j."""
    return long_covariance(covariance_rows(df, by, col, d, gaps), by)


def long_covariance(rows: DataFrame, by: str = "measurement") -> DataFrame:
    x = rows.select(by, "i", "mean_i", F.posexplode(F.arrays_zip("cov_row", "n_both_row")).alias("j", "cell"))
    return x.select(by, "i", F.col("j").cast("int").alias("j"), "mean_i",
                    F.col("cell.n_both_row").alias("n_both"), F.col("cell.cov_row").alias("cov"))


# ---- eigen decomposition per group ---------------------------------------------

def _sign_fix(vecs: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry (first on ties) is positive."""
    idx = np.argmax(np.abs(vecs), axis=0)
    signs = np.sign(vecs[idx, np.arange(vecs.shape[1])])
    signs[signs == 0] = 1.0
    return vecs * signs


def fit_pca(rows: DataFrame, by: str = "measurement", d: int = N_DAYS) -> DataFrame:
    """Eigenvalues (descending) and unit eigenvectors of each group's matrix.

    Input is :func:`covariance_rows` (d rows per group); NULL cells read as 0
    and are counted. A group holds d^2 numbers whatever the data volume.
    """

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        c = np.zeros((d, d))
        idx = pdf["i"].to_numpy()
        mat = np.array([np.asarray(r, dtype=np.float64) if r is not None else np.full(d, np.nan)
                        for r in pdf["cov_row"]], dtype=np.float64)
        nulls = int(np.isnan(mat).sum())
        c[idx] = np.nan_to_num(mat, nan=0.0)
        c = (c + c.T) / 2.0
        w, v = np.linalg.eigh(c)
        order = np.argsort(w)[::-1]
        w, v = w[order], _sign_fix(v[:, order])
        return pd.DataFrame({by: pdf[by].iloc[0], "component": np.arange(1, d + 1, dtype=np.int32),
                             "eigenvalue": w, "vector": list(v.T), "n_null_cells": nulls})

    schema = f"{by} string, component int, eigenvalue double, vector array<double>, n_null_cells bigint"
    return rows.select(by, "i", "cov_row").groupBy(by).applyInPandas(solve, schema)


def variance_explained(model: DataFrame, by: str = "measurement") -> DataFrame:
    w = Window.partitionBy(by).orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("eigenvalue").over(Window.partitionBy(by))
    return model.select(by, "component", "eigenvalue",
                        F.when(total != 0, F.sum("eigenvalue").over(w) / total).alias("cumulative_share"))


def gram_matrix(model: DataFrame, k: int, by: str = "measurement") -> DataFrame:
    """Dot products of the first k vectors of each group, both orders."""
    lead = model.where(F.col("component") <= k).select(by, "component", "vector")
    a = lead.select(by, F.col("component").alias("a"), F.col("vector").alias("va"))
    b = lead.select(by, F.col("component").alias("b"), F.col("vector").alias("vb"))
    return a.join(b, by).select(by, "a", "b", array_dot(F.col("va"), F.col("vb")).alias("dot"))


# ---- projection and residuals ---------------------------------------------------

def _minus_scaled(coeff: str):
    def f(r, v):
        return r - F.col(coeff) * v
    return f


def _plus_scaled(coeff: str):
    def f(a, v):
        return a + F.col(coeff) * v
    return f


def basis_table(model: DataFrame, means: DataFrame, k: int, by: str = "measurement") -> DataFrame:
    """One row per group: mean (NULL read as 0) and the first k vectors."""
    vecs = model.where(F.col("component") <= k).groupBy(by).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("component", "vector"))), lambda s: s["vector"]).alias("basis"))
    return means.select(by, zero_fill(F.col("mean")).alias("mean")).join(vecs, by)


def _basis_model(basis: DataFrame, by: str) -> dict:
    """The broadcast model: per group the mean vector and the k basis vectors."""
    return {r[by]: (np.asarray(r["mean"], dtype=np.float64), np.asarray(r["basis"], dtype=np.float64))
            for r in basis.collect()}


def _values_matrix(series: pa.Array, d: int, gaps: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which series, arrays or packed float16 bytes, have ``d`` days and at most ``gaps`` missing ones, and their values."""
    ok = np.array(series.is_valid())
    if pa.types.is_binary(series.type):
        ok &= np.asarray(pc.binary_length(series).fill_null(0)) == 2 * d
        x = np.frombuffer(b"".join(series.filter(pa.array(ok)).to_pylist()), "<f2").astype(np.float64).reshape(-1, d)
    else:
        ok &= np.asarray(pc.list_value_length(series).fill_null(0)) == d
        x = series.filter(pa.array(ok)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, d)
    if gaps is not None:
        few = np.isnan(x).sum(axis=1) <= gaps
        ok[ok] = few
        x = x[few]
    return ok, x


def decompose_series(df: DataFrame, basis: DataFrame, k: int = 3, by: str = "measurement",
                     col: str = "values", d: int = N_DAYS, missing: str = "zero", gaps: int | None = None) -> DataFrame:
    """Coefficients on the first k components and the residual shares.

    c_j = v_j . (zero_fill(f) - mean), so a missing day adds -mean to the
    projection; with ``missing='mean'`` a missing day is read as the mean
    and adds nothing. Over observed days total_var = sum f^2,
    R0 = sum (f - mean)^2 and R_j after removing j components; res_mean =
    R0 / total_var, res_j = R_j / R0 (NULL on a zero divisor). The basis
    (k + 1 vectors per group) is a small model shipped to every task; each
    Arrow batch is decomposed with a few matrix products.
    """
    if missing not in ("zero", "mean"):
        raise ValueError("missing must be 'zero' or 'mean'")

    def fill_of(mean):
        return mean if missing == "mean" else 0.0

    model = _basis_model(basis, by)
    keys = [c for c in df.columns if c != col]
    out_cols = ["total_var", "res_mean"] + [f"res_{j + 1}" for j in range(k)] + [f"coeff_{j + 1}" for j in range(k)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name != col)
    schema += ", " + ", ".join(f"{c} double" for c in out_cols)

    def run(batches):
        for b in pieces(batches):
            ok, x = _values_matrix(b.column(b.schema.get_field_index(col)), d, gaps)
            b = b.filter(pa.array(ok))
            groups = b.column(b.schema.get_field_index(by)).to_numpy(zero_copy_only=False)
            has = np.array([g in model for g in groups], dtype=bool)
            if not has.any():
                continue
            b, x, groups = b.filter(pa.array(has)), x[has], groups[has]
            res = {c: np.full(len(groups), np.nan) for c in out_cols}
            for g in pd.unique(groups):
                sel = groups == g
                mean, vecs = model[g]
                vecs = vecs[:k]
                f = x[sel]
                obs = ~np.isnan(f)
                coeff = (np.where(obs, f, fill_of(mean)) - mean) @ vecs.T
                total = np.where(obs, f * f, 0.0).sum(axis=1)
                r = np.where(obs, f - mean, 0.0)
                r0 = (r * r).sum(axis=1)
                res["total_var"][sel] = total
                with np.errstate(divide="ignore", invalid="ignore"):
                    res["res_mean"][sel] = np.where(total != 0, r0 / total, np.nan)
                    for j in range(k):
                        r = r - np.where(obs, np.outer(coeff[:, j], vecs[j]), 0.0)
                        rj = (r * r).sum(axis=1)
                        res[f"res_{j + 1}"][sel] = np.where(r0 != 0, rj / r0, np.nan)
                for j in range(k):
                    res[f"coeff_{j + 1}"][sel] = coeff[:, j]
            arrays = [b.column(b.schema.get_field_index(c)) for c in keys]
            arrays += [pa.array(res[c], mask=np.isnan(res[c])) for c in out_cols]
            yield pa.RecordBatch.from_arrays(arrays, names=keys + out_cols)

    return df.mapInArrow(run, schema)


def reconstruct_series(decomposed: DataFrame, basis: DataFrame, keys: Sequence[str], k: int = 3,
                       by: str = "measurement") -> DataFrame:
    """mean + sum_{j<=k} c_j v_j on all days, one row per series and k = 0..k."""
    x = decomposed.join(F.broadcast(basis), by)
    recs = [F.col("mean")]
    for j in range(k):
        prev = recs[-1]
        recs.append(F.zip_with(prev, F.element_at("basis", j + 1), _plus_scaled(f"coeff_{j + 1}")))
    arr = F.array(*[F.struct(F.lit(i).alias("k"), r.alias("values")) for i, r in enumerate(recs)])
    return x.select(*keys, F.explode(arr).alias("r")).select(*keys, F.col("r.k").cast("int").alias("k"),
                                                             F.col("r.values").alias("values"))


# ---- harmonic basis -------------------------------------------------------------

def harmonic_basis(frequency: int, d: int = N_DAYS) -> np.ndarray:
    """Orthonormal yearly basis: constant, then sin k, cos k for k = 1..frequency."""
    x = 2 * np.pi * np.arange(d) / d
    rows = [np.full(d, 1 / np.sqrt(d))]
    for k in range(1, frequency + 1):
        rows.append(np.sqrt(2 / d) * np.sin(k * x))
        rows.append(np.sqrt(2 / d) * np.cos(k * x))
    return np.array(rows)


def _project_batches(col: str, basis: np.ndarray, passthrough: list[str], mode: str, freqs: Sequence[int], gaps: int | None):
    d = basis.shape[1]

    def run(batches):
        for b in pieces(batches):
            ok, x = _values_matrix(b.column(b.schema.get_field_index(col)), d, gaps)
            if not len(x):
                continue
            b, x = b.filter(pa.array(ok)), np.nan_to_num(x)
            c = x @ basis.T
            n = x.shape[0]
            keys = {p: b.column(b.schema.get_field_index(p)) for p in passthrough}
            if mode == "coeff":
                idx = np.tile(np.arange(basis.shape[0], dtype=np.int32), n)
                rep = np.repeat(np.arange(n), basis.shape[0])
                out = {p: keys[p].take(pa.array(rep)) for p in passthrough}
                out.update({"index": pa.array(idx), "coeff": pa.array(c.reshape(-1))})
            else:
                norm2 = (x * x).sum(axis=1)
                cum = np.cumsum(c * c, axis=1)
                errs = np.stack([np.sqrt(np.maximum(norm2 - cum[:, 2 * f], 0.0)) for f in freqs], axis=1)
                rep = np.repeat(np.arange(n), len(freqs))
                out = {p: keys[p].take(pa.array(rep)) for p in passthrough}
                out.update({"frequency": pa.array(np.tile(np.array(freqs, dtype=np.int32), n)),
                            "error": pa.array(errs.reshape(-1))})
            yield pa.RecordBatch.from_pydict(out)
    return run


def harmonic_coefficients(df: DataFrame, keys: Sequence[str], frequency: int = 4, col: str = "values", gaps: int | None = None) -> DataFrame:
    """Coefficient of every series on each harmonic basis vector (missing = 0)."""
    basis = harmonic_basis(frequency)
    fields = [df.schema[k] for k in keys]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", index int, coeff double"
    return df.select(*keys, col).mapInArrow(_project_batches(col, basis, list(keys), "coeff", (), gaps), schema)


def approximation_error(df: DataFrame, keys: Sequence[str], frequencies: Sequence[int] = (0, 2, 4, 8, 16, 32, 64),
                        col: str = "values", gaps: int | None = None) -> DataFrame:
    """L2 distance of each series (missing = 0) from its harmonic approximation.

    The basis is orthonormal, so the error is sqrt(|f|^2 - sum of squared
    coefficients up to index 2F).
    """
    basis = harmonic_basis(max(frequencies))
    fields = [df.schema[k] for k in keys]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", frequency int, error double"
    return df.select(*keys, col).mapInArrow(_project_batches(col, basis, list(keys), "error", tuple(frequencies), gaps), schema)


def ecdf(df: DataFrame, col: str, by: str, buckets: int = 256) -> DataFrame:
    """Sorted values with position i from 0, cdf = i/n and survival = 1 - i/n.

    Ranks are computed without a single-task sort: approximate quantiles
    cut each group into value buckets (equal values share a bucket), bucket
    sizes give each bucket's offset, and rows are numbered within buckets.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(by).agg(F.percentile_approx(col, probs, 10000).alias("_b"), F.count(F.lit(1)).alias("_n"))
    x = df.select(by, col).join(F.broadcast(bounds), by)
    x = x.withColumn("_bk", F.size(F.filter("_b", lambda b: b < F.col(col)))).drop("_b")
    sizes = x.groupBy(by, "_bk").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    x = x.join(F.broadcast(offsets), [by, "_bk"])
    i = (F.col("_off") + F.row_number().over(Window.partitionBy(by, "_bk").orderBy(col)) - 1).cast("bigint")
    return x.select(by, i.alias("i"), col, (i / F.col("_n")).alias("cdf"), (1 - i / F.col("_n")).alias("survival"))
