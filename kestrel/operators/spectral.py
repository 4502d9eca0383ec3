"""Leading components of a large symmetric table of scores, found by block power iteration.

The table is only ever multiplied with a few dozen numbers per name, by a join and grouped sums. All products so far are kept
and searched together for the components, which takes far fewer rounds than keeping the last one. What reaches the driver
are the dot products between those columns, a small matrix whatever the number of names.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import stored

# Columns multiplied in one round, and the most that are kept; then the best ones are carried on alone.
WIDTH, KEPT = 16, 256
# A component is settled when it is known to this accuracy. One that cannot be told from its neighbour is settled with the space both span.
SETTLED, SPACE_SETTLED = 1e-6, 1e-10
# Rows of the small matrix that are added up in one task.
ROWS = 128


def orthonormal(gram: np.ndarray) -> np.ndarray:
    """Combinations of columns with these dot products that are orthonormal; dependent columns are left out."""
    scale = np.sqrt(np.maximum(np.diag(gram), 1e-300))
    sizes, turn = np.linalg.eigh(gram / np.outer(scale, scale))
    held = sizes > 1e-12 * sizes[-1]
    return turn[:, held] / np.sqrt(sizes[held]) / scale[:, None]


def columns_of(batch: pd.DataFrame) -> np.ndarray:
    """Columns tried (``v``) and their products (``z``, then the newest), side by side."""
    return np.concatenate([np.stack(batch[c].to_numpy()) for c in ("v", "z", "newest")], 1)


def dot_products(table: DataFrame) -> np.ndarray:
    """All dot products between the columns and, last, the number ``total``."""

    def run(batches):
        parts = (np.column_stack([columns_of(batch), batch["total"]]) for batch in batches if len(batch))
        products = sum(part.T @ part for part in parts)
        if np.ndim(products):
            starts = range(0, len(products), ROWS)
            yield pd.DataFrame({"row": starts, "part": [products[k:k + ROWS].tobytes() for k in starts]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": part["row"].iloc[:1], "part": [sum(np.frombuffer(row) for row in part["part"]).tobytes()]})

    sums = table.mapInPandas(run, "row int, part binary").groupBy("row").applyInPandas(add, "row int, part binary").orderBy("row").collect()
    flat = np.concatenate([np.frombuffer(row.part) for row in sums])
    return flat.reshape(int(len(flat) ** 0.5), -1)


def combined(table: DataFrame, **weights: np.ndarray) -> DataFrame:
    """``name, total`` and an array of combinations of the columns for each of the ``weights``."""

    def run(batches):
        for batch in batches:
            if len(batch):
                columns = columns_of(batch)
                yield batch[["name", "total"]].assign(**{name: list(columns @ w) for name, w in weights.items()})

    return table.mapInPandas(run, "name string, total double" + "".join(f", {name} array<double>" for name in weights))


def settled(values: np.ndarray, newest: np.ndarray, k: int) -> bool:
    """Whether ``k`` components will not change: ``newest`` has the parts of them that lie in the last two rounds' columns.

    Such a part, over the distance to the nearest other eigenvalue, bounds the error of a component.
    """
    near = np.abs(values[:k, None] - values[:k + 1]) / max(values[0], 1e-300)
    near[np.arange(k), np.arange(k)] = np.inf
    return bool((np.linalg.norm(newest[:, :k], axis=0) <= np.maximum(SETTLED * np.minimum(near.min(1), 1), SPACE_SETTLED)).all())


def leading_components(scores: DataFrame, k: int, diagonal: float, a: str = "station_a", b: str = "station_b", score: str = "score") -> DataFrame:
    """``component, name, loading, share`` of the symmetric matrix of ``scores``, its columns centred by their means.

    ``scores`` has each unordered pair once; missing and null scores are 0, and the diagonal is fixed. Loadings are unit
    eigenvectors of the centred matrix times itself, their largest entry positive; shares are of all its eigenvalues.
    """
    ways = F.array(F.struct(F.col(a).alias("name"), F.col(b).alias("other")), F.struct(F.col(b).alias("name"), F.col(a).alias("other")))
    cells = scores.select(F.coalesce(F.col(score), F.lit(0.0)).alias("score"), F.inline(ways))
    cells = stored(cells.unionByName(cells.select("name").distinct().select("name", F.col("name").alias("other"), F.lit(diagonal).alias("score"))), "score-cells")
    sums = cells.groupBy("name").agg(F.sum("score").alias("total"), F.sum(F.col("score") * F.col("score")).alias("squares"))

    def times(vectors: DataFrame, width: int) -> DataFrame:
        products = cells.join(vectors.withColumnRenamed("name", "other"), "other").groupBy("name") \
            .agg(*(F.sum(F.col("score") * F.col("newest")[i]).alias(f"s{i}") for i in range(width)))
        return products.select("name", F.array(*(f"s{i}" for i in range(width))).alias("newest"))

    return components_of_products(sums, times, k)


def components_of_products(sums: DataFrame, times: Callable[[DataFrame, int], DataFrame], k: int) -> DataFrame:
    """The same for a matrix that is only known by its products: ``times`` multiplies it with ``name, newest``, an array of so many columns.

    ``sums`` has ``name, total, squares``: the sum of each row and of its squares.
    """
    spark, sums = sums.sparkSession, stored(sums, "score-sums")
    n, squares, totals = sums.agg(F.count(F.lit(1)), F.sum("squares"), F.sum(F.col("total") * F.col("total"))).first()
    if not n:
        return spark.createDataFrame([], "component int, name string, loading double, share double")
    k, all_values = min(k, n), squares - totals / n
    # With the constant column among the first ones, products of the matrix itself also hold those of its centred form.
    first = F.array(F.lit(1.0), *(F.xxhash64("name", F.lit(i)) / F.lit(2.0 ** 63) for i in range(1, WIDTH)))
    table = sums.select("name", "total", first.alias("v"), F.array().cast("array<double>").alias("z"))
    tried, width, before = WIDTH, WIDTH, 0
    while True:
        last = table.select("name", F.slice("v", tried - width + 1, width).alias("newest"))
        table = stored(table.join(times(last, width), "name"), "score-products")
        gram = dot_products(table)
        vv, vz, zz = gram[:tried, :tried], gram[:tried, tried:-1], gram[tried:-1, tried:-1]
        basis, sizes = orthonormal(vv), gram[:tried, -1]
        values, turn = np.linalg.eigh(basis.T @ (zz - np.outer(sizes, sizes) / n) @ basis)
        values, turn = values[::-1], (basis @ turn)[:, ::-1]
        if n <= WIDTH or tried > width + before and settled(values, turn[-width - before:], k):
            break
        # The newest products, less what earlier columns already hold of them, are tried next.
        held, source = np.eye(tried), np.eye(tried)[:, -width:]
        if tried + width > KEPT:
            held = source = np.column_stack([held[:, 0], turn[:, :WIDTH - 1]])
            basis = held @ orthonormal(held.T @ vv @ held)
        fresh = np.vstack([-basis @ (basis.T @ vz @ source), source])
        sizes = np.einsum("ij,ik,kj->j", fresh, gram[:-1, :-1], fresh)
        fresh = fresh[:, sizes > 1e-14 * np.einsum("ij,ik,kj->j", source, zz, source)]
        if not fresh.shape[1]:
            break
        fresh = fresh @ orthonormal(fresh.T @ gram[:-1, :-1] @ fresh)
        none = np.zeros_like(held)
        table = combined(table, v=np.hstack([np.vstack([held, none]), fresh]), z=np.vstack([none, held]))
        before, width = source.shape[1], fresh.shape[1]
        tried = held.shape[1] + width
    loadings = np.vstack([turn[:, :k], np.zeros((tried, k))])
    found = stored(combined(table, v=loadings).select("name", F.posexplode("v").alias("place", "loading")), "loadings")
    signs = {row.place: -1.0 if row.largest < 0 else 1.0 for row in found.groupBy("place").agg(F.max_by("loading", F.abs("loading")).alias("largest")).collect()}
    shares = [(i, i + 1, signs[i], float(max(values[i], 0.0) / all_values) if all_values else None) for i in range(k)]
    shares = spark.createDataFrame(shares, "place int, component int, sign double, share double")
    return found.join(F.broadcast(shares), "place").select("component", "name", (F.col("loading") * F.col("sign")).alias("loading"), "share")
