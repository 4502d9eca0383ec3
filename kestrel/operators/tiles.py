"""A map cut into rectangles that hold similar numbers of rows.

Every rectangle is cut in two again and again, by latitude and longitude in turn. Where to cut is read from histograms that each
task makes of its own positions and that are then added up, so no task sorts all positions. A histogram is refined between
two of its bins only where its own bins are too coarse for a balanced cut.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import stored

DEPTH = 8
BINS = 256
AXES = ("latitude", "longitude")


def tile_name(cuts: np.ndarray, latitude: Column, longitude: Column) -> Column:
    """Letters for the way to a position's rectangle: S below a cut, B from the cut on.

    ``cuts[i]`` divides rectangle ``i``; its parts are ``2 * i`` and ``2 * i + 1``, and the whole map is 1.
    """
    table = F.lit([float(cut) for cut in cuts[1:]])
    depth = len(cuts).bit_length() - 1
    way = F.array(*((latitude, longitude)[level % 2] for level in range(depth)))
    node = F.aggregate(way, F.lit(1), lambda node, x: node * 2 + (x >= F.element_at(table, node)).cast("int"))
    return F.translate(F.substring(F.bin(node), 2, depth), "01", "SB")


def nodes_of(cuts: np.ndarray, places: np.ndarray, level: int) -> np.ndarray:
    node = np.ones(len(places), int)
    for k in range(level):
        node = 2 * node + (places[:, k % 2] >= cuts[node])
    return node


def histograms(positions: DataFrame, cuts: np.ndarray, level: int, span: dict[int, tuple[float, float]] | None) -> pd.DataFrame:
    """``node, bin, n, low, high``: rows and extreme coordinates in each bin of the rectangles of a level.

    ``span`` limits a rectangle to part of its width; None takes all rectangles whole, as one bin.
    """

    def run(batches):
        for batch in batches:
            places = batch[list(AXES)].to_numpy()
            part = pd.DataFrame({"node": nodes_of(cuts, places, level), "bin": 0, "n": batch["n"], "low": places[:, level % 2], "high": places[:, level % 2]})
            if span is not None:
                part = part[part["node"].isin(span)]
                low, high = np.array([span[node] for node in part["node"]]).reshape(-1, 2).T
                part["bin"] = np.minimum((part["low"] - low) / np.where(high > low, high - low, 1) * BINS, BINS - 1).astype(int)
                part = part[(part["low"] >= low) & (part["low"] <= high)]
            yield part.groupby(["node", "bin"], as_index=False).agg({"n": "sum", "low": "min", "high": "max"})

    found = positions.mapInPandas(run, "node int, bin int, n long, low double, high double")
    return found.groupBy("node", "bin").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).orderBy("node", "bin").toPandas()


def balanced_cuts(rows: DataFrame, depth: int = DEPTH) -> np.ndarray:
    """Cuts for ``2 ** depth`` rectangles of the positions in ``rows`` (``latitude, longitude, n``: rows at that position).

    A cut is off the middle by no more rows than lie at one latitude or longitude, so no rectangle has more than its share
    and twice that number. At most ``2 ** depth`` times ``BINS`` counts reach the driver.
    """
    positions = stored(rows.groupBy(*AXES).agg(F.sum("n").alias("n")), "positions")
    slack = max(positions.groupBy(axis).agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0 for axis in AXES)
    cuts = np.full(2 ** depth, -np.inf)
    for level in range(depth):
        whole = histograms(positions, cuts, level, None).set_index("node")
        half, best = whole["n"] / 2, {}
        span, before = {node: (row.low, row.high) for node, row in whole.iterrows()}, dict.fromkeys(whole.index, 0)
        while span:
            again = {}
            for node, bins in histograms(positions, cuts, level, span).groupby("node"):
                left = before[node] + bins["n"].cumsum().to_numpy() - bins["n"].to_numpy()
                off = np.abs(left - half[node])
                k = int(off.argmin())
                best[node] = min(best.get(node, (np.inf, 0.0)), (off[k], bins["low"].iloc[k]))
                middle = int(np.searchsorted(left, half[node], "right")) - 1
                if best[node][0] > slack and bins["low"].iloc[middle] < bins["high"].iloc[middle]:
                    again[node] = (bins["low"].iloc[middle], bins["high"].iloc[middle])
                    before[node] = left[middle]
            span = again
        for node, (_, cut) in best.items():
            cuts[node] = cut
    return cuts
