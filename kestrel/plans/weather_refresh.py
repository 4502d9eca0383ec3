"""Yearly weather update: add new years to saved statistics and components without reading earlier years again.

The saved state is one small set of sums per year (series, counts of each value, sums behind the covariance). They add
up, so what holds after a year follows from the sums of all years up to it.
"""

from __future__ import annotations

import argparse

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import series as S
from kestrel.plans.weather import KEYS, META, kept_from_raw, means_of
from kestrel.session import scratch_path, stored
from kestrel.sources.files import read_table, write_parquet

# Years whose covariance sums (2 MB per measurement) one task holds at a time.
YEARS_PER_PASS = 32
N_SHARES = 3
SHARES = "measurement string, year int, " + ", ".join(f"share_{k} double" for k in range(1, N_SHARES + 1))


def _save_years(df: DataFrame, path: str) -> None:
    """Writes a table by year; a year written again replaces itself."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)


def _saved_years(spark: SparkSession, path: str) -> set[int]:
    try:
        return {r["year"] for r in spark.read.parquet(path).select("year").distinct().collect()}
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return set()


def add_years(series: DataFrame, years: list[int], out: str) -> None:
    """Saves the sums of ``years``. Those of the covariance come last and mark a year as complete."""
    rows = stored(series.where(F.col("year").isin(years)).select("measurement", "year", "values"), "new-years")
    _save_years(rows.groupBy("measurement", "year").agg(F.count(F.lit(1)).alias("n_series")), f"{out}/series")
    _save_years(S.value_counts(rows, ("measurement", "year")), f"{out}/counts")
    # Sorted, so that a task adds up one measurement and year after the other.
    keyed = rows.select(F.concat_ws("/", "year", "measurement").alias("part"), "values").repartition("part").sortWithinPartitions("part")
    part = F.split("part", "/", 2)
    _save_years(S.covariance_sums(keyed, "part").select(part[1].alias("measurement"), part[0].cast("int").alias("year"), "blk", *S.MOMENT_SUMS), f"{out}/sums")


def _shares_after_each_year(pdf: pd.DataFrame) -> pd.DataFrame:
    """Variance shares of the first components of one measurement after each year; rows without a year come before all."""
    d, out, total = S.N_DAYS, [], None
    for year, rows in pdf.sort_values("blk").groupby(pdf["year"].fillna(-1)):
        # A block may be stored in several parts.
        blocks = [{c: np.sum(np.stack(b[c].to_numpy()), axis=0) for c in S.MOMENT_SUMS} for _, b in rows.groupby("blk")]
        new = [np.concatenate([b[c] for b in blocks]).reshape(d, d) for c in ("sxx", "nboth")] + [blocks[0]["sx"], blocks[0]["nx"]]
        total = new if total is None else [a + b for a, b in zip(total, new)]
        if year == -1:
            continue
        sxx, both, sx, nx = total
        mean = sx / np.maximum(nx, 1)
        cov = np.where(both > 0, sxx / np.maximum(both, 1) - np.outer(mean, mean), 0.0)
        values = np.linalg.eigvalsh((cov + cov.T) / 2)[::-1]
        size = np.sum(np.diag(sxx) / np.maximum(nx, 1))
        known = abs(values.sum()) > 1e-12 * size
        out.append([pdf["measurement"].iloc[0], int(year), *(np.cumsum(values)[:N_SHARES] / values.sum() if known else [None] * N_SHARES)])
    return pd.DataFrame(out, columns=["measurement", "year", *(f"share_{k}" for k in range(1, N_SHARES + 1))])


def summarise_years(spark: SparkSession, years: list[int], out: str) -> None:
    """Saves what holds for each measurement after each of ``years``, which follow each other among the saved years."""
    upto = F.col("year") <= max(years)
    n_series = spark.read.parquet(f"{out}/series").where(upto).withColumn(
        "n_series", F.sum("n_series").over(Window.partitionBy("measurement").orderBy("year")))
    # Each count belongs to its own year and all later ones that are asked for and have rows of the measurement.
    after = n_series.where(F.col("year").isin(years)).groupBy("measurement").agg(F.collect_list("year").alias("years"))
    counts = spark.read.parquet(f"{out}/counts").where(upto).join(F.broadcast(after), "measurement")
    counts = counts.select("measurement", "value", "n", F.explode(F.filter("years", lambda y: y >= F.col("year"))).alias("year"))
    stats = S.value_stats(S.merged_counts(counts, by=("measurement", "year")), ("measurement", "year"), (100,))

    sums = spark.read.parquet(f"{out}/sums").select("measurement", "year", "blk", *S.MOMENT_SUMS)
    earlier = sums.where(F.col("year") < min(years))

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.head(1).assign(year=None, **{c: [np.sum(np.stack(pdf[c].to_numpy()), axis=0)] for c in S.MOMENT_SUMS})

    parts = earlier.groupBy("measurement", "blk").applyInPandas(add, sums.schema).unionByName(sums.where(F.col("year").isin(years)))
    shares = parts.groupBy("measurement").applyInPandas(_shares_after_each_year, SHARES)
    _save_years(n_series.join(stats, ["measurement", "year"]).join(shares, ["measurement", "year"]).select(
        "measurement", "year", "n_series", F.col("n").alias("n_values"), "mean", "std_pop", "low100", "high100",
        *(f"share_{k}" for k in range(1, N_SHARES + 1))), f"{out}/summary")


def refresh(spark: SparkSession, series: DataFrame, out_dir: str) -> DataFrame:
    """Adds the years of ``series`` that ``out_dir`` does not have yet and returns the summary after each year.

    Years already saved are neither read nor counted again, and a run that was stopped is finished by the next one. The day means,
    covariance and components of all years are saved under ``model``, where ``load_weather_model`` finds them.
    """
    out = out_dir.rstrip("/")
    offered = {r["year"] for r in series.select("year").distinct().collect()}
    new = sorted(offered - _saved_years(spark, f"{out}/sums"))
    for i in range(0, len(new), YEARS_PER_PASS):
        add_years(series, new[i:i + YEARS_PER_PASS], out)
    saved = _saved_years(spark, f"{out}/sums")
    # Also the years after a late one, and those that a stopped run left without a summary.
    stale = saved - _saved_years(spark, f"{out}/summary") | set(new)
    todo = sorted(y for y in saved if stale and y >= min(stale))
    for i in range(0, len(todo), YEARS_PER_PASS):
        summarise_years(spark, todo[i:i + YEARS_PER_PASS], out)
    if todo:
        write_parquet(S.covariance_of_sums(spark.read.parquet(f"{out}/sums").drop("year")), f"{out}/model/covariance", ["measurement"])
        covariance = spark.read.parquet(f"{out}/model/covariance")
        write_parquet(means_of(covariance), f"{out}/model/means")
        write_parquet(S.fit_pca(covariance), f"{out}/model/components")
    schema = f"n_series bigint, n_values bigint, mean double, std_pop double, low100 double, high100 double, {SHARES}"
    summary = spark.read.schema(schema).parquet(f"{out}/summary") if saved else spark.createDataFrame([], schema)
    return summary.select("measurement", "year", "n_series", "n_values", "mean", "std_pop", "low100", "high100", "share_1", "share_2", "share_3")


def weather_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the kept series say after each year: values, tails and the variance that three components carry."""
    raw = read_table(spark, data_dir, "weather_years").select(*KEYS, *META, "vector")
    return refresh(spark, kept_from_raw(raw), scratch_path(spark, "weather-refresh"))


def main(argv: list[str] | None = None) -> None:
    """spark-submit entry: --input <weather Parquet> --state <folder kept between runs>."""
    ap = argparse.ArgumentParser(description=__doc__)
    ap.add_argument("--input", required=True)
    ap.add_argument("--state", required=True)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    raw = spark.read.parquet(args.input).select(*KEYS, *META, "vector")
    print(refresh(spark, kept_from_raw(raw), args.state).count(), "measurements and years")


if __name__ == "__main__":
    main()
