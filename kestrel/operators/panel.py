"""Panels of (entity, time, value): calendars, effects and demeaning."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from kestrel.session import cut_lineage
from kestrel.sources.packed import pieces

N_DAYS = 365


def is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def day_to_date(year: Column, day: Column) -> Column:
    """Day d (0..364) of a 365-day year counted from 1 January, skipping 29 February."""
    shift = F.when(is_leap(year) & (day >= 59), 1).otherwise(0)
    return F.date_add(F.make_date(year, F.lit(1), F.lit(1)), (day + shift).cast("int"))


def date_to_day(date: Column) -> Column:
    """Inverse of :func:`day_to_date`; NULL for 29 February."""
    doy = F.dayofyear(date) - 1
    leap = is_leap(F.year(date))
    feb29 = (F.month(date) == 2) & (F.dayofmonth(date) == 29)
    return F.when(~feb29, doy - F.when(leap & (F.month(date) > 2), 1).otherwise(0))


def to_yearly_series(daily: DataFrame, keys: Sequence[str], date: str = "date", value: str = "value",
                     n: int = N_DAYS) -> DataFrame:
    """Daily readings to one row per key and year with ``n`` slots (NULL = no reading).

    29 February is left out. Repeated readings of one day keep the largest.
    """
    day = date_to_day(F.col(date))
    readings = daily.select(*keys, F.year(date).alias("year"), day.alias("day"), F.col(value).cast("double").alias("v")).where(F.col("day") < n)
    # A year's readings are gathered before they are shuffled and put in their slots all at once.
    years = readings.groupBy(*keys, "year").agg(F.collect_list(F.struct("day", "v")).alias("readings"))
    names = [*keys, "year"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            lists = batch.column("readings")
            days, found = lists.flatten().flatten()
            known = np.asarray(found.is_valid())
            slots = np.repeat(np.arange(len(lists)) * n, lists.value_lengths().to_numpy(zero_copy_only=False)) + days.to_numpy(zero_copy_only=False)
            values, empty = np.full(len(lists) * n, -np.inf), np.ones(len(lists) * n, bool)
            np.maximum.at(values, slots[known], found.to_numpy(zero_copy_only=False)[known])
            empty[slots[known]] = False
            series = pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1, dtype=np.int32) * n, pa.int32()), pa.array(values, mask=empty, from_pandas=False))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), series], names=[*names, "values"])

    return years.mapInArrow(run, StructType([*(years.schema[name] for name in names), StructField("values", ArrayType(DoubleType()))]))


def daily_panel(obs: DataFrame, rows: DataFrame, entity: str = "station", by: str = "measurement") -> DataFrame:
    """Observed (entity, by, year, day, value) as one timeline per entity.

    t = (year - first year of the group) * 365 + day; date from (year, day). The first year is that of ``rows``,
    the series behind the values: they may begin with a year without any reading.
    """
    # One row for each group: sent to the observations, which a join by group would gather in one task.
    x = obs.join(F.broadcast(rows.groupBy(by).agg(F.min("year").alias("_y0"))), by)
    t = ((F.col("year") - F.col("_y0")) * N_DAYS + F.col("day")).cast("int")
    return x.select(entity, by, t.alias("t"), day_to_date(F.col("year"), F.col("day")).alias("date"), "value")


def _rms(col: str) -> Column:
    return F.sqrt(F.avg(F.col(col) * F.col(col)))


def effect_rms(cells: DataFrame, a: str, b: str, value: str, by: str = "measurement") -> DataFrame:
    """RMS of the cells raw, less the mean of their ``a``, less the mean of their ``b``."""
    mean_a = cells.groupBy(by, a).agg(F.avg(value).alias("_ma"))
    mean_b = cells.groupBy(by, b).agg(F.avg(value).alias("_mb"))
    x = cells.join(mean_a, [by, a]).join(mean_b, [by, b])
    return x.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_cells"), _rms(value).alias("rms_raw"),
        F.sqrt(F.avg(F.pow(F.col(value) - F.col("_ma"), 2))).alias(f"rms_less_{a}"),
        F.sqrt(F.avg(F.pow(F.col(value) - F.col("_mb"), 2))).alias(f"rms_less_{b}"))


def alternating_demean(cells: DataFrame, a: str, b: str, value: str, rounds: int = 5,
                       by: str = "measurement") -> DataFrame:
    """Subtract ``a`` means then ``b`` means, ``rounds`` times; RMS after each step.

    The cells are checkpointed to the shared folder after every round so the
    plan stays short and a lost executor recomputes at most one round.
    """
    cur = cells.select(by, a, b, F.col(value).cast("double").alias("v"))
    reports = [cur.groupBy(by).agg(_rms("v").alias("rms")).select(by, F.lit(0).alias("round"), F.lit("raw").alias("step"), "rms")]
    for r in range(1, rounds + 1):
        for key, step in ((a, a), (b, b)):
            # Group means by partial aggregation, joined back (no per-group window buffers).
            means = cur.groupBy(by, key).agg(F.avg("v").alias("_m"))
            cur = cur.join(means, [by, key]).withColumn("v", F.col("v") - F.col("_m")).drop("_m")
            cur = cut_lineage(cur)
            reports.append(cur.groupBy(by).agg(_rms("v").alias("rms"))
                           .select(by, F.lit(r).alias("round"), F.lit(step).alias("step"), "rms"))
    out = reports[0]
    for rep in reports[1:]:
        out = out.unionByName(rep)
    return out


def pivot_panel(df: DataFrame, row: Sequence[str], col: str, value: str) -> DataFrame:
    """Rows by ``row`` and one column per ``col`` value (the keys are collected)."""
    keys = sorted(r[0] for r in df.select(col).distinct().collect())
    return df.groupBy(*row).pivot(col, keys).agg(F.first(value))
