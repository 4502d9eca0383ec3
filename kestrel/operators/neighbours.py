"""Exact nearest neighbours that leave most pairs uncompared.

Points are dealt to the nearest of a few pivots. How far a cell reaches, and how near its innermost points lie to its pivot,
bounds the distance within which all points of another cell find enough neighbours. By the triangle inequality a point goes
only to the cells that it could matter to, and is compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import stored

# Distinct points for each pivot, and the most pivots: their distances to each other are sent to every task.
CELL, MOST_PIVOTS = 64, 512
# Numbers in one block of coordinate differences.
BLOCK_NUMBERS = 4_000_000


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows, from their differences, so that equal differences give equal distances."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(2)


def reach(pivots: np.ndarray, radius: np.ndarray, inner: np.ndarray, k: int) -> np.ndarray:
    """For points of cell i, the largest distance to their pivot at which points of cell j can be left out.

    ``inner`` has the distances of each cell's ``k`` innermost points to their pivot, infinite where there are fewer.
    A point of cell i finds ``k`` others within ``enough``, whichever it is.
    """
    apart = np.sqrt(distances(pivots, pivots))
    enough = np.array([np.partition((apart[i][:, None] + inner + radius[i]).ravel(), k - 1)[k - 1] for i in range(len(pivots))])
    return (apart - radius[:, None] - enough[:, None]) * (1 - 1e-9) - 1e-12


def nearest_neighbours(points: DataFrame, key: str, vector: str, k: int, include_self: bool = True) -> DataFrame:
    """``query, rank, neighbor, distance``: the ``k`` nearest points of every point by squared distance, ties by name.

    ``points`` has a name and a vector of equal lengths. Equal vectors are searched as one, so very many copies do no harm.
    """
    rows = stored(points.select(F.col(key).alias("query"), F.col(vector).alias("point")), "points")
    wanted = k + (not include_self)
    first = F.row_number().over(Window.partitionBy("point").orderBy("query"))
    classes = rows.withColumn("place", first).where(F.col("place") <= wanted).groupBy("point").agg(F.array_sort(F.collect_list("query")).alias("names"))
    classes = stored(classes.withColumn("class", F.xxhash64("point")), "distinct-points")
    n = classes.count()
    if not n:
        return points.sparkSession.createDataFrame([], "query string, rank int, neighbor string, distance double")
    held = classes.orderBy(F.xxhash64("class"), "class").select("point").limit(min(MOST_PIVOTS, 1 + n // CELL)).collect()
    pivots = np.array([row.point for row in held], float)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = np.concatenate([distances(part, pivots) for part in np.array_split(np.stack(batch["point"]).astype(float), 1 + len(batch) * pivots.size // BLOCK_NUMBERS)])
                yield batch.assign(cell=away.argmin(1), away=np.sqrt(away.min(1)))

    fields = "class long, names array<string>, point array<double>"
    dealt = stored(classes.select("class", "names", "point").mapInPandas(deal, f"{fields}, cell int, away double"), "dealt-points")
    innermost = F.row_number().over(Window.partitionBy("cell").orderBy("away"))
    inner, radius = np.full((len(pivots), wanted), np.inf), np.zeros(len(pivots))
    for row in dealt.withColumn("place", innermost).where(F.col("place") <= wanted).collect():
        inner[row.cell, row.place - 1] = row.away
    for row in dealt.groupBy("cell").agg(F.max("away").alias("radius")).collect():
        radius[row.cell] = row.radius
    least = reach(pivots, radius, inner, min(wanted, n))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each point once for its own cell's searches and for every other cell it could matter to."""
        for batch in batches:
            point, to = np.nonzero(least[:, batch["cell"]].T <= batch["away"].to_numpy()[:, None])
            yield batch.iloc[point].assign(own=batch["cell"].to_numpy()[point] == to, cell=to)

    def search(part: pd.DataFrame) -> pd.DataFrame:
        asked = part[part["own"]]
        if not len(asked):
            return pd.DataFrame({"class": [], "neighbor": [], "distance": []})
        others, names, searching = np.stack(part["point"]), part["names"].to_numpy(), np.stack(asked["point"])
        step, last, out = max(BLOCK_NUMBERS // others.size, 1), min(wanted, len(part)) - 1, []
        for start in range(0, len(asked), step):
            for own, away in zip(asked["class"].iloc[start:start + step], distances(searching[start:start + step], others)):
                limit = np.partition(away, last)[last]
                near = sorted((away[i], name) for i in np.flatnonzero(away <= limit) for name in names[i])
                out += [(own, name, distance) for distance, name in near[:wanted]]
        return pd.DataFrame(out, columns=["class", "neighbor", "distance"])

    sent = dealt.mapInPandas(send, f"{fields}, cell int, away double, own boolean")
    found = sent.groupBy("cell").applyInPandas(search, "class long, neighbor string, distance double")
    pairs = rows.select("query", F.xxhash64("point").alias("class")).join(found, "class")
    if not include_self:
        pairs = pairs.where("query <> neighbor")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "neighbor")).cast("int")
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "neighbor", "distance")
