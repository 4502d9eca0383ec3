"""Stocks: per-ticker price files to returns, components, neighbours and dimension.

Job: quotes keyed by file name (deny list applied) -> daily price per ticker
-> forward log returns (written long) -> wide CSV export -> components of the
returns (missing = 0) -> 10-d embeddings -> exact nearest tickers with sectors; box-counting dimension of each log-price curve.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import prices as PX
from kestrel.operators.neighbours import nearest_neighbours
from kestrel.operators.relational import label_or_key, number_rows
from kestrel.session import cut_lineage, scratch_path, stored
from kestrel.sources.files import key_from_path, read_table, write_parquet

# Tickers left out of the analysis.
DENY = ("STT", "BSX", "PRGO", "WMB", "CMG")
EMBED_DIM = 10
K_NEIGHBOURS = 10
SCALES = (4, 1024)


def daily_prices(quotes: DataFrame, deny: tuple[str, ...] = DENY) -> DataFrame:
    """One adjusted-open price per ticker and date (largest of any repeats)."""
    q = quotes.select(key_from_path(F.col("source_file")).alias("ticker"), "date", F.col("adj_open").alias("price"))
    q = q.where(F.col("price").isNotNull() & (F.col("price") > 0) & ~F.col("ticker").isin(*deny))
    # One shuffle by ticker serves both the per-day dedup and the per-ticker
    # windows that follow (repeats are rare, so map-side combining gains little).
    return q.repartition("ticker").groupBy("ticker", "date").agg(F.max("price").alias("price"))


def _quotes(spark, data_dir):
    return read_table(spark, data_dir, "quotes").select("source_file", "date", "adj_open")


def _returns(spark, data_dir):
    return PX.log_returns(daily_prices(_quotes(spark, data_dir)))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each ticker and date with the return to the next one, stored as a table."""
    return stored(_returns(spark, data_dir).select("ticker", "date", "price", "log_return"), "daily-returns")


def wide_lines(returns: DataFrame) -> DataFrame:
    """``date, value``: the lines of a CSV with a price (``_P``) and a return (``_D``) column per ticker; the header has no date.

    A date is one row whatever the number of tickers: its filled cells in ticker order, with the commas of the gaps between.
    """
    tickers = number_rows(returns.select("ticker").distinct(), [F.asc("ticker")], "place", 0)
    n = tickers.count()
    quoted = F.when(F.col("ticker").rlike('[",\\r\\n]'), F.concat(F.lit('"'), F.regexp_replace("ticker", '"', '""'), F.lit('"'))).otherwise(F.col("ticker"))
    header = tickers.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", quoted.alias("name")))), lambda t: F.concat(F.lit(","), t["name"], F.lit("_P,"), t["name"], F.lit("_D"))), "").alias("cells"))
    cell = F.struct("place", F.concat(F.lit(","), F.col("price").cast("string"), F.lit(","), F.col("log_return").cast("string")).alias("text"))
    days = returns.join(tickers, "ticker").groupBy("date").agg(F.array_sort(F.collect_list(cell)).alias("cells"))
    gap = lambda size: F.repeat(F.lit(",,"), size.cast("int"))
    filled = F.transform("cells", lambda c, i: F.concat(gap(c["place"] - F.coalesce(F.get("cells", i - 1)["place"], F.lit(-1)) - 1), c["text"]))
    line = F.concat(F.col("date").cast("string"), F.array_join(filled, ""), gap(F.lit(n - 1) - F.element_at("cells", -1)["place"]))
    return header.select(F.lit(None).cast("date").alias("date"), F.concat(F.lit("date"), "cells").alias("value")).union(days.select("date", line.alias("value")))


def export_wide_csv(returns: DataFrame, path: str) -> str:
    """One CSV file of prices and returns, a line for each date; its single task sorts no more than one row per date."""
    wide_lines(returns).repartition(1).sortWithinPartitions(F.asc_nulls_first("date")).select("value").write.mode("overwrite").text(path)
    return path


def wide_returns_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the exported CSV."""
    return spark.read.text(export_wide_csv(_returns_table(spark, data_dir), scratch_path(spark, "wide-returns")))


def _returns_table(spark, data_dir):
    """Prices and returns written once to the shared folder, as their users read them several times."""
    return cut_lineage(_returns(spark, data_dir))


def return_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    return PX.return_covariance(_returns_table(spark, data_dir))


def _components(returns: DataFrame):
    """``(rows, days, n, components)`` of a written returns table."""
    rows = cut_lineage(PX.dated_rows(returns))
    day = F.datediff("date", F.lit("1970-01-01")).alias("day")
    days = np.array(sorted(r["day"] for r in returns.select(day).distinct().collect()), dtype=np.int64)
    n = rows.count()
    return rows, days, n, cut_lineage(PX.return_components(rows, days, n))


def _embeddings(returns: DataFrame) -> DataFrame:
    rows, days, _, components = _components(returns)
    return PX.component_entries(rows, days, components, EMBED_DIM)


def return_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues of the return covariance, one per ticker; those beyond the number of dates are 0."""
    _, days, n, components = _components(_returns_table(spark, data_dir))
    share = components.agg(F.max("cumulative_share")).first()[0]
    rest = spark.range(min(n, len(days) if share is not None else 0) + 1, n + 1).select(
        F.col("id").cast("int").alias("component"), F.lit(0.0).alias("eigenvalue"), F.lit(share).cast("double").alias("cumulative_share"))
    return components.select("component", "eigenvalue", "cumulative_share").unionByName(rest)


def ticker_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _embeddings(_returns_table(spark, data_dir))


def _labels(spark, data_dir, tickers: DataFrame, col: str = "ticker") -> DataFrame:
    info = read_table(spark, data_dir, "ticker_info")
    return label_or_key(tickers, info, col, "ticker", "sector_id", "label")


def nearest_of(spark, data_dir, emb: DataFrame, k: int = K_NEIGHBOURS, include_self: bool = True) -> DataFrame:
    nn = nearest_neighbours(emb, "ticker", "embedding", k, include_self=include_self)
    nn = nn.select(F.col("query").alias("ticker"), "rank", "neighbor", "distance")
    return _labels(spark, data_dir, nn, "neighbor").select("ticker", "rank", "neighbor", "distance", "label")


def nearest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_of(spark, data_dir, cut_lineage(ticker_embeddings(spark, data_dir)))


def knn_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plurality sector of each ticker's 10 nearest other tickers (ties: smallest label)."""
    emb = cut_lineage(ticker_embeddings(spark, data_dir))
    nn = nearest_of(spark, data_dir, emb, K_NEIGHBOURS, include_self=False)
    votes = nn.groupBy("ticker", "label").agg(F.count(F.lit(1)).cast("int").alias("votes"))
    w = Window.partitionBy("ticker").orderBy(F.desc("votes"), F.asc("label"))
    best = votes.withColumn("_r", F.row_number().over(w)).where("_r = 1") \
        .select("ticker", F.col("label").alias("predicted"), "votes")
    own = _labels(spark, data_dir, emb.select("ticker")).select("ticker", F.col("label").alias("own_label"))
    return best.join(own, "ticker").select("ticker", "predicted", "votes", "own_label")


def sector_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """True sector against the one that a ticker's neighbours suggest, with its share of the true sector's tickers."""
    known = read_table(spark, data_dir, "ticker_info").select("ticker", "sector_id")
    pairs = knn_sector(spark, data_dir).join(known, "ticker").groupBy("sector_id", "predicted").agg(F.count(F.lit(1)).alias("n_tickers"))
    return pairs.withColumn("share", F.col("n_tickers") / F.sum("n_tickers").over(Window.partitionBy("sector_id")))


def sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tickers = _returns(spark, data_dir).select("ticker").distinct()
    return (_labels(spark, data_dir, tickers).groupBy("label")
            .agg(F.count_distinct("ticker").alias("n_tickers")).orderBy(F.desc("n_tickers"), "label"))


def box_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PX.box_counts(_returns(spark, data_dir), scales=SCALES)


def fractal_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return PX.fractal_dimension(box_counts(spark, data_dir), *SCALES)


def run_stock_job(spark: SparkSession, quotes: DataFrame, ticker_info_dir: str, out_dir: str | None = None) -> DataFrame:
    """Returns, wide export, fractal dimensions and nearest tickers, all written."""
    out = (out_dir or scratch_path(spark, "stock-job")).rstrip("/")
    write_parquet(PX.log_returns(daily_prices(quotes)), f"{out}/returns")
    returns = spark.read.parquet(f"{out}/returns")
    export_wide_csv(returns, f"{out}/wide_returns_csv")
    write_parquet(PX.fractal_dimension(PX.box_counts(returns, scales=SCALES), *SCALES), f"{out}/fractal_dimension")
    emb = cut_lineage(_embeddings(returns))
    write_parquet(nearest_of(spark, ticker_info_dir, emb), f"{out}/nearest_tickers")
    return spark.read.parquet(f"{out}/nearest_tickers").select("ticker", "rank", "neighbor", "distance", "label")


def stock_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stock_job(spark, _quotes(spark, data_dir), data_dir)


# ---- reference SQL (DuckDB) ----------------------------------------------------

_PRICES = """
SELECT regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.csv$', '') AS ticker, date, max(adj_open) AS price
FROM quotes WHERE adj_open > 0 GROUP BY 1, 2
"""

DAILY_RETURNS_SQL = f"""
SELECT ticker, date, price, ln(nxt / price) AS log_return FROM (
  SELECT *, lead(price) OVER (PARTITION BY ticker ORDER BY date) AS nxt FROM ({_PRICES})
  WHERE ticker NOT IN ('STT', 'BSX', 'PRGO', 'WMB', 'CMG')) WHERE nxt IS NOT NULL
"""

RETURN_COVARIANCE_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL}),
     n AS (SELECT count(DISTINCT date) AS n FROM r),
     t AS (SELECT DISTINCT ticker FROM r),
     s AS (SELECT ticker, sum(log_return) AS s FROM r GROUP BY ticker),
     p AS (SELECT a.ticker AS ta, b.ticker AS tb, sum(a.log_return * b.log_return) AS sxy
           FROM r a JOIN r b ON a.date = b.date GROUP BY 1, 2)
SELECT t1.ticker AS ticker_a, t2.ticker AS ticker_b, n.n::BIGINT AS n_dates,
       coalesce(p.sxy, 0) / n.n - (s1.s / n.n) * (s2.s / n.n) AS cov
FROM t t1 CROSS JOIN t t2 CROSS JOIN n
LEFT JOIN p ON p.ta = t1.ticker AND p.tb = t2.ticker
JOIN s s1 ON s1.ticker = t1.ticker JOIN s s2 ON s2.ticker = t2.ticker
"""

SECTOR_COUNTS_SQL = f"""
SELECT coalesce(i.sector_id, r.ticker) AS label, count(DISTINCT r.ticker)::BIGINT AS n_tickers
FROM (SELECT DISTINCT ticker FROM ({DAILY_RETURNS_SQL})) r LEFT JOIN ticker_info i ON i.ticker = r.ticker
GROUP BY 1 ORDER BY n_tickers DESC, label
"""

BOX_COUNTS_SQL = f"""
WITH b AS (SELECT ticker, ln(price) AS y, (row_number() OVER (PARTITION BY ticker ORDER BY date) - 1) AS i,
                  count(*) OVER (PARTITION BY ticker) AS len, min(ln(price)) OVER (PARTITION BY ticker) AS lo,
                  max(ln(price)) OVER (PARTITION BY ticker) AS hi FROM ({DAILY_RETURNS_SQL})),
     x AS (SELECT *, floor((y - lo) / ((hi - lo) / n))::BIGINT AS row FROM b, (SELECT unnest([4, 1024]) AS n)
           WHERE len >= n AND hi > lo),
     s AS (SELECT ticker, n, i // (len // n) AS c, row, lag(row) OVER (PARTITION BY ticker, n ORDER BY i) AS prev FROM x),
     m AS (SELECT ticker, n, c, unnest(CASE WHEN row > prev THEN range(prev, row) WHEN row < prev THEN range(prev, row, -1)
                                            ELSE [row] END) AS r FROM s WHERE prev IS NOT NULL),
     cnt AS (SELECT ticker, n, count(DISTINCT (c, r)) AS boxes FROM m WHERE c < n AND r < n AND r >= 0 GROUP BY 1, 2),
     keys AS (SELECT DISTINCT ticker, n, len >= n AND hi > lo AS ok FROM b, (SELECT unnest([4, 1024]) AS n))
SELECT k.ticker, k.n::INT AS n, CASE WHEN k.ok THEN coalesce(cnt.boxes, 0) END::BIGINT AS boxes
FROM keys k LEFT JOIN cnt USING (ticker, n)
"""

FRACTAL_DIMENSION_SQL = f"""
SELECT ticker, max(boxes) FILTER (WHERE n = 4) AS boxes_1, max(boxes) FILTER (WHERE n = 1024) AS boxes_2,
  CASE WHEN boxes_1 > 0 AND boxes_2 > 0 THEN ln(boxes_2 / boxes_1) / ln(1024 / 4) END AS dimension
FROM ({BOX_COUNTS_SQL}) GROUP BY ticker
"""


QUOTE_SCHEMA = ("date date, open double, high double, low double, close double, volume double, "
                "ex_dividend double, split_ratio double, adj_open double, adj_high double, adj_low double, "
                "adj_close double, adj_volume double")


def main(argv: list[str] | None = None) -> None:
    """spark-submit entry: --prices <folder of <TICKER>.csv> --info <dir with ticker_info.parquet> --out <folder>."""
    import argparse

    from kestrel.sources.files import scan_keyed_files

    ap = argparse.ArgumentParser(description="Stock returns, components, neighbours and dimensions")
    ap.add_argument("--prices", required=True)
    ap.add_argument("--info", required=True)
    ap.add_argument("--out", required=True)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    deny = spark.createDataFrame([(t,) for t in DENY], "key string")
    files = scan_keyed_files(spark, args.prices, QUOTE_SCHEMA, exclude=deny)
    quotes = files.select(F.concat(F.lit("quotes/"), F.col("key"), F.lit(".csv")).alias("source_file"), "date", "adj_open")
    print(run_stock_job(spark, quotes, args.info, args.out).count(), "neighbour rows written")


if __name__ == "__main__":
    main()
