"""Station climate from yearly series: monthly normals and long-term trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.series import observed_values
from kestrel.plans.weather import FILTER_COMPLETE_SERIES_SQL, KEYS, OBSERVED_VALUES_SQL, distinct_rows, kept_from_raw
from kestrel.sources.files import read_table
from kestrel.sources.packed import unpack_series

# Measurements behind each normal: daily high and low in tenths of °C, rain in tenths of mm.
NORMALS = {"high": "TMAX", "low": "TMIN", "rain": "PRCP"}
YEARS_PER_SLOPE = 10


def monthly_normals(observed: DataFrame) -> DataFrame:
    """Per station and month: mean high and low in °C, rain of a whole month in mm, and the days behind each.

    ``observed`` has station, measurement, day (0 to 364, without 29 February) and value. Rain is the mean day times the
    days of the month, so missing days do not lower it. A value that no day supports is null.
    """
    # Any year of 365 days gives the month.
    date = F.date_add(F.lit("2001-01-01").cast("date"), F.col("day"))
    of = {name: F.when(F.col("measurement") == kind, F.col("value") / 10) for name, kind in NORMALS.items()}
    days = F.dayofmonth(F.last_day(F.make_date(F.lit(2001), F.col("month"), F.lit(1))))
    return (observed.groupBy("station", F.month(date).alias("month"))
            .agg(*(F.avg(v).alias(f"mean_{name}") for name, v in of.items()), *(F.count(v).alias(f"n_{name}") for name, v in of.items()))
            .select("station", "month", "mean_high", "mean_low", (F.col("mean_rain") * days).alias("rain"), "n_high", "n_low", "n_rain"))


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate of each station over all its years, to compare with published tables."""
    raw = read_table(spark, data_dir, "weather_years").where(F.col("measurement").isin(*NORMALS.values()))
    series = unpack_series(distinct_rows(raw.select(*KEYS, "latitude", "longitude", "elevation", "vector")))
    return monthly_normals(observed_values(series, ["station", "measurement"]))


def yearly_levels(series: DataFrame) -> DataFrame:
    """How far each year lies from its station's usual course: the mean distance of its observed days from those days' norms.

    A day's norm is its mean over all years, so a gap in one season does not look like a change.
    """
    norm = F.avg("value").over(Window.partitionBy("station", "measurement", "day"))
    return (observed_values(series, KEYS).withColumn("off", F.col("value") - norm)
            .groupBy("station", "measurement", "year").agg(F.avg("off").alias("level")))


def level_trends(levels: DataFrame) -> DataFrame:
    """Least-squares change of ``level`` in ten years per station and measurement, with its standard error.

    The slope is null below two years and its error below three.
    """
    one = Window.partitionBy("station", "measurement")
    x, y = F.col("year") - F.avg("year").over(one), F.col("level") - F.avg("level").over(one)
    rows = levels.select("station", "measurement", x.alias("x"), y.alias("y"))
    slope = F.try_divide(F.sum(F.col("x") * F.col("y")).over(one), F.sum(F.col("x") * F.col("x")).over(one))
    rows = rows.withColumn("slope", slope).withColumn("rest", F.col("y") - F.col("slope") * F.col("x"))
    n = F.count(F.lit(1))
    spread = F.sum(F.col("rest") * F.col("rest")) / F.when(n > 2, n - 2) / F.sum(F.col("x") * F.col("x"))
    return rows.groupBy("station", "measurement").agg(
        n.alias("n_years"), (F.first("slope") * YEARS_PER_SLOPE).alias("slope"), (F.sqrt(spread) * YEARS_PER_SLOPE).alias("std_error"))


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each measurement rises or falls at every station, and how sure that is.

    The packed rows are shuffled once by station and measurement; removing repeats, norms, levels and lines all keep
    that partitioning.
    """
    raw = read_table(spark, data_dir, "weather_years").repartition("station", "measurement")
    return level_trends(yearly_levels(kept_from_raw(raw)))


# ---- reference SQL (DuckDB) ----------------------------------------------------

CLIMATE_NORMALS_SQL = f"""
WITH o AS (SELECT *, month(DATE '2001-01-01' + day) AS m FROM ({OBSERVED_VALUES_SQL}) WHERE measurement IN ('TMAX', 'TMIN', 'PRCP'))
SELECT station, m::INT AS month, avg(value / 10) FILTER (measurement = 'TMAX') AS mean_high,
       avg(value / 10) FILTER (measurement = 'TMIN') AS mean_low,
       avg(value / 10) FILTER (measurement = 'PRCP') * [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m] AS rain,
       count(*) FILTER (measurement = 'TMAX') AS n_high, count(*) FILTER (measurement = 'TMIN') AS n_low,
       count(*) FILTER (measurement = 'PRCP') AS n_rain
FROM o GROUP BY station, m
"""

STATION_TRENDS_SQL = f"""
WITH o AS (SELECT * FROM ({OBSERVED_VALUES_SQL}) SEMI JOIN ({FILTER_COMPLETE_SERIES_SQL}) USING (station, measurement, year)),
     norm AS (SELECT station, measurement, day, avg(value) AS norm FROM o GROUP BY ALL),
     level AS (SELECT station, measurement, year, avg(value - norm) AS level FROM o JOIN norm USING (station, measurement, day) GROUP BY ALL),
     line AS (SELECT station, measurement, count(*) AS n, regr_slope(level, year) AS b, avg(year) AS my, avg(level) AS ml,
                     regr_sxx(level, year) AS sxx FROM level GROUP BY ALL)
SELECT station, measurement, n AS n_years, CASE WHEN n > 1 THEN 10 * any_value(b) END AS slope,
       CASE WHEN n > 2 THEN 10 * sqrt(sum(pow(level - ml - b * (year - my), 2)) / (n - 2) / any_value(sxx)) END AS std_error
FROM level JOIN line USING (station, measurement) GROUP BY station, measurement, n
"""
