"""What moves a ticker: the market, its sector, or itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans.stocks import DAILY_RETURNS_SQL, daily_returns
from kestrel.session import cut_lineage
from kestrel.sources.files import read_table

# Log returns that differ by less are equal up to rounding.
EQUAL = 1e-12


def _fit(rows: DataFrame, y: str, x: str, slope: str, rest: str) -> DataFrame:
    """Adds each ticker's least-squares ``slope`` of y on x and what ``rest`` remains; on equal x the slope is 0."""
    own = Window.partitionBy("ticker")
    rows = rows.withColumn("_x", F.col(x) - F.avg(x).over(own)).withColumn("_y", F.col(y) - F.avg(y).over(own))
    xx = F.sum(F.col("_x") * F.col("_x")).over(own)
    varied = xx > F.count(F.lit(1)).over(own) * EQUAL ** 2
    rows = rows.withColumn(slope, F.when(varied, F.sum(F.col("_x") * F.col("_y")).over(own) / xx).otherwise(0.0))
    left = F.col("_y") - F.col(slope) * F.col("_x")
    return rows.withColumn(rest, F.when(F.abs(left) > EQUAL, left).otherwise(0.0)).drop("_x", "_y")


def attributed_returns(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Per ticker: its slope on the market's mean return, and the shares of its variation that the market, then its sector, then neither explain.

    ``returns`` has ticker, date and log_return and is read several times, so it should be a written table; ``sectors`` has
    ticker and sector_id. The sector's movement is the mean of what the market leaves of its other tickers that day, 0 without
    any. A ticker without a sector stands alone. Shares are null for a return that never varies.
    """
    market = returns.groupBy("date").agg(F.avg("log_return").alias("market"))
    rows = returns.select("ticker", "date", "log_return").join(market, "date").join(sectors, "ticker", "left")
    rows = cut_lineage(_fit(rows, "log_return", "market", "market_beta", "off_market"))
    together = rows.where(F.col("sector_id").isNotNull()).groupBy("sector_id", "date").agg(
        F.sum("off_market").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    others = F.when(F.col("_n") > 1, (F.col("_sum") - F.col("off_market")) / (F.col("_n") - 1)).otherwise(0.0)
    rows = _fit(rows.join(together, ["sector_id", "date"], "left").withColumn("sector", others), "off_market", "sector", "_slope", "own")

    def squares(c: str):
        return F.sum(F.col(c) * F.col(c))

    rows = rows.withColumn("off", F.col("log_return") - F.avg("log_return").over(Window.partitionBy("ticker")))
    sums = rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_days"), F.first("market_beta").alias("market_beta"), squares("off").alias("all"),
                                      squares("off_market").alias("rest"), squares("own").alias("own"))
    total = F.when(F.col("all") > F.col("n_days") * EQUAL ** 2, F.col("all"))
    return sums.select("ticker", "n_days", "market_beta", (1 - F.col("rest") / total).alias("market_share"),
                       ((F.col("rest") - F.col("own")) / total).alias("sector_share"), (F.col("own") / total).alias("own_share"))


def return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's daily movement split into the market's part, its sector's and its own."""
    sectors = read_table(spark, data_dir, "ticker_info").select("ticker", "sector_id")
    return attributed_returns(daily_returns(spark, data_dir), sectors)


# ---- reference SQL (DuckDB) ----------------------------------------------------

def _line(rows: str, y: str, x: str) -> str:
    return f"""SELECT ticker, avg({y}) AS my, avg({x}) AS mx,
      CASE WHEN max({x}) - min({x}) > 1e-12 THEN regr_slope({y}, {x}) ELSE 0 END AS b FROM {rows} GROUP BY ticker"""


RETURN_ATTRIBUTION_SQL = f"""
WITH r AS (SELECT ticker, date, log_return AS r, avg(log_return) OVER (PARTITION BY date) AS m FROM ({DAILY_RETURNS_SQL})),
     f AS ({_line('r', 'r', 'm')}),
     e AS (SELECT r.*, b, r - my - b * (m - mx) AS e, coalesce('s' || sector_id, 't' || ticker) AS s
           FROM r JOIN f USING (ticker) LEFT JOIN ticker_info USING (ticker)),
     z AS (SELECT a.ticker, a.date, coalesce(avg(o.e), 0) AS z FROM e a LEFT JOIN e o ON a.s = o.s AND a.date = o.date AND a.ticker <> o.ticker GROUP BY ALL),
     ez AS (SELECT * FROM e JOIN z USING (ticker, date)),
     g AS ({_line('ez', 'e', 'z')}),
     t AS (SELECT ticker, count(*) AS n_days, any_value(ez.b) AS market_beta, var_pop(r) * count(*) AS total, sum(e * e) AS rest,
                  sum(pow(e - my - g.b * (z - mx), 2)) AS own FROM ez JOIN g USING (ticker) GROUP BY ticker)
SELECT ticker, n_days, market_beta, 1 - rest / total AS market_share, (rest - own) / total AS sector_share, own / total AS own_share FROM t
"""
