"""Covariance and components of yearly series for many groups at once.

The series are dealt by group, large groups in several parts, and stream through their task in group order, so a task holds the sums
of one group at a time. A group with few series hands on the series themselves, which are smaller than its matrix of days.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.series import N_DAYS, _sign_fix
from kestrel.sources.packed import pack_series

# Up to so many series, a group's part is handed on as series instead of sums.
FEW = 256
# Series in a part before a group gets another one, and the most parts of a group.
PART_ROWS, MOST_PARTS = 8192, 64


def sums_of(series: np.ndarray) -> np.ndarray:
    """Sums of products, common days, values and days of series with gaps (NaN), one below the other."""
    there = ~np.isnan(series)
    filled, there = np.where(there, series, 0.0), there.astype(float)
    return np.concatenate([filled.T @ filled, there.T @ there, filled.sum(0)[None], there.sum(0)[None]])


def covariance(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Day means and covariance (NaN where no series has both days)."""
    d = sums.shape[1]
    products, both, values, days = sums[:d], sums[d:2 * d], sums[-2], sums[-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = values / days
        return mean, products / both - np.outer(mean, mean)


def partial_sums(batches: Iterator[pd.DataFrame], by: Sequence[str], d: int) -> Iterator[pd.DataFrame]:
    """One row per group and part: its number of series and either the series or their sums, as bytes."""
    keys = [*by, "part"]

    def pieces():
        for batch in batches:
            for key, piece in batch.groupby(keys, sort=False):
                yield key, np.frombuffer(b"".join(piece["vector"]), "<f2").reshape(-1, d)

    for key, found in groupby(pieces(), key=lambda piece: piece[0]):
        few, sums, n = [], 0, 0
        for _, series in found:
            few.append(series)
            n += len(series)
            if sum(map(len, few)) > FEW:
                sums, few = sums + sums_of(np.concatenate(few).astype(float)), []
        if not np.isscalar(sums) and few:
            sums, few = sums + sums_of(np.concatenate(few).astype(float)), []
        yield pd.DataFrame([(*key[:-1], n, np.concatenate(few).tobytes() if few else None, None if few else sums.tobytes())], columns=[*by, "n", "series", "sums"])


def group_models(df: DataFrame, by: Sequence[str], row_keys: Sequence[str], k: int, d: int = N_DAYS) -> DataFrame:
    """One row per group: ``n_series, mean, variance, eigenvalues, vectors, covariance, series``.

    ``df`` has the string columns ``by``, the ``row_keys`` that tell its rows apart, and ``values`` of ``d`` days (null: missing) that
    fit in 16-bit floats. Covariance is that of days both present, less the product of day means, and 0 where no
    series has both. ``variance`` is the sum of all eigenvalues; the ``k`` largest are kept with their vectors. For later
    jobs, ``covariance`` has the matrix of a group as doubles or, if the group is small, ``series`` has its series as 16-bit floats.
    """
    parts = df.groupBy(*by).agg(F.least(F.ceil(F.count(F.lit(1)) / PART_ROWS), F.lit(MOST_PARTS)).alias("parts"))
    dealt = pack_series(df.where(F.size("values") == d).select(*by, *row_keys, "values")).join(parts, list(by)) \
        .select(*by, F.pmod(F.xxhash64(*row_keys), F.col("parts")).cast("int").alias("part"), "vector") \
        .repartition(*by, "part").sortWithinPartitions(*by, "part")
    names = ", ".join(f"{name} string" for name in by)
    sums = dealt.mapInPandas(lambda batches: partial_sums(batches, by, d), f"{names}, n long, series binary, sums binary")

    def model(part: pd.DataFrame) -> pd.DataFrame:
        few = [np.frombuffer(held, "<f2").reshape(-1, d) for held in part["series"] if held is not None]
        total = sum(np.frombuffer(held).reshape(-1, d) for held in part["sums"] if held is not None)
        if few:
            total = total + sums_of(np.concatenate(few).astype(float))
        mean, matrix = covariance(total)
        matrix = np.nan_to_num((matrix + matrix.T) / 2)
        values, vectors = np.linalg.eigh(matrix)
        vectors = _sign_fix(vectors[:, ::-1][:, :k])
        small = part["n"].sum() <= FEW
        return part[list(by)].head(1).assign(
            n_series=part["n"].sum(), mean=[[None if np.isnan(x) else x for x in mean]], variance=np.trace(matrix), eigenvalues=[values[::-1][:k]], vectors=[list(vectors.T)],
            covariance=[None if small else matrix.tobytes()], series=[np.concatenate(few).tobytes() if small else None])

    return sums.groupBy(*by).applyInPandas(model, f"{names}, n_series long, mean array<double>, variance double, eigenvalues array<double>, "
                                                  "vectors array<array<double>>, covariance binary, series binary")
