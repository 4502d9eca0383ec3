"""Nearest vectors through directed graphs with pruned neighbour lists.

Distinct vectors are dealt into shards by a hash. One task builds the graph of a shard: a greedy search proposes neighbours
for each vector, and a proposal is dropped if it lies much nearer to a neighbour already taken than to the vector itself, so
the few edges kept lead in all directions. Each query then walks the graph of every shard, always from the nearest vectors
seen so far, and the best finds of all shards are merged. Queries stream through a task behind its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import through_table
from kestrel.sources.files import read_table

# Distinct vectors that share a graph, on average. Fewer and larger graphs cost each query less but build in fewer tasks.
SHARD = 8192
DEGREE = 32
# Vectors kept in view by a search, when building and when answering.
BUILD_WIDTH, QUERY_WIDTH = 40, 96
# A neighbour makes others superfluous that are this much nearer to it (in squared distance) than to the vector.
RELAXED = 1.44
# Searches done at once.
TOGETHER = 1024
SEED = 12


class Graph:
    """Directed graph over unit vectors, grown by groups that double in size."""

    def __init__(self, unit: np.ndarray) -> None:
        self.unit = unit.astype(np.float32)
        self.links = np.full((len(unit), DEGREE), -1)
        order = np.random.default_rng(SEED).permutation(len(unit))
        self.entry, done = order[0], 1
        while done < len(order):
            group = order[done:done + min(done, TOGETHER)]
            self.links[group] = self.pruned(group, self.search(self.unit[group], BUILD_WIDTH)[1])
            self.link_back(group)
            done += len(group)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ``width`` nearest vectors met (-1: none), nearest first, and all vectors the walk went through."""
        n = len(queries)
        near, gap = np.full((n, width), -1), np.full((n, width), np.inf, np.float32)
        near[:, 0], gap[:, 0] = self.entry, -1e-3 - queries @ self.unit[self.entry]
        fresh, steps, rows = near >= 0, [], np.arange(n)
        while len(rows):
            place = fresh[rows].argmax(1)
            node = near[rows, place]
            fresh[rows, place] = False
            steps.append(np.full(n, -1))
            steps[-1][rows] = node
            new = self.links[node]
            known = (new < 0) | (new[:, :, None] == near[rows][:, None]).any(2)
            away = np.where(known, np.inf, -np.einsum("qnd,qd->qn", self.unit[new], queries[rows]))
            both = np.concatenate([gap[rows], away], 1)
            best = np.argsort(both, 1, kind="stable")[:, :width]
            gap[rows] = np.take_along_axis(both, best, 1)
            near[rows] = np.where(np.isinf(gap[rows]), -1, np.take_along_axis(np.concatenate([near[rows], new], 1), best, 1))
            fresh[rows] = np.take_along_axis(np.concatenate([fresh[rows], ~known], 1), best, 1) & (near[rows] >= 0)
            rows = rows[fresh[rows].any(1)]
        return near, np.stack(steps, 1)

    def pruned(self, nodes: np.ndarray, offered: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` of the vectors offered to each node (-1: none), nearest first and in different directions."""
        away = 2 - 2 * np.einsum("qnd,qd->qn", self.unit[offered], self.unit[nodes])
        away[(offered < 0) | (offered == nodes[:, None])] = np.inf
        order = np.argsort(away, 1, kind="stable")
        offered, away = np.take_along_axis(offered, order, 1), np.take_along_axis(away, order, 1)
        points = self.unit[offered]
        apart = 2 - 2 * points @ points.transpose(0, 2, 1)
        left, rows, taken = np.isfinite(away), np.arange(len(nodes)), np.full((len(nodes), DEGREE), -1)
        for k in range(DEGREE):
            first = left.argmax(1)
            held = left[rows, first]
            if not held.any():
                break
            taken[:, k] = np.where(held, offered[rows, first], -1)
            left &= RELAXED * apart[rows, first] > away
            left[rows, first] = False
        return taken

    def link_back(self, group: np.ndarray) -> None:
        """Offer each new vector to its neighbours, a few at a time, so that a much linked one needs no more memory."""
        target, source = self.links[group].ravel(), np.repeat(group, DEGREE)
        order = np.argsort(target, kind="stable")
        order = order[target[order] >= 0]
        target, source = target[order], source[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        for start in range(0, place.max(initial=-1) + 1, DEGREE):
            now = (place >= start) & (place < start + DEGREE)
            nodes, row = np.unique(target[now], return_inverse=True)
            offered = np.full((len(nodes), DEGREE), -1)
            offered[row, place[now] - start] = source[now]
            offered = np.concatenate([self.links[nodes], offered], 1)
            for k in range(0, len(nodes), TOGETHER):
                self.links[nodes[k:k + TOGETHER]] = self.pruned(nodes[k:k + TOGETHER], offered[k:k + TOGETHER])


def units(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, empty or zero, and all numbers finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def answers(shards: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest of each query in each shard; the vectors of a shard arrive before its queries."""
    shard, parts, graph = None, [], None
    for batch in shards:
        for (size, number, asked), part in batch.groupby(["size", "shard", "asked"]):
            if shard != (size, number):
                shard, parts, graph = (size, number), [], None
            if not asked:
                parts.append(part)
                continue
            if not parts and graph is None:
                continue  # no vector fell into this shard
            if graph is None:
                held = pd.concat(parts)
                exact, ids, parts = units(held["vector"]), held["ids"].to_numpy(), []
                graph = Graph(exact)
            for start in range(0, len(part), TOGETHER):
                queries = part.iloc[start:start + TOGETHER]
                exact_queries = units(queries["vector"])
                near = graph.search(exact_queries.astype(np.float32), QUERY_WIDTH)[0]
                score = np.einsum("qnd,qd->qn", exact[near], exact_queries)
                out = []
                for own, found, cosines in zip((i[0] for i in queries["ids"]), near, score):
                    best = [(-c, i) for c, v in zip(cosines, found) if v >= 0 for i in ids[v] if i != own]
                    out += [(own, i, -c) for c, i in sorted(best)[:k]]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the ``k`` nearest ``vectors`` found, by cosine.

    Both tables have an id and a vector; other columns are left out. A query does not find its own id. Equal scores are
    ranked by id. Vectors that are null, empty, zero or hold null or non-finite numbers, and rows without an id, take no
    part; vectors of another length are not compared. Equal vectors are searched as one and all count as finds; repeated rows count
    once. With fewer than ``k`` others, all are returned; without rows there is no result. The search is approximate:
    with the settings above it finds over nine tenths of the true neighbours.
    """
    zero = F.lit(0).cast(vectors.schema[vector_col].dataType.elementType)
    rows, asked = (t.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x + zero).alias("vector"))
                   for t in (vectors, queries))
    # Of equal vectors no answer needs more than the first k + 1 ids, so a very common one stays a small row.
    firsts = rows.withColumn("place", F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("place") <= k + 1)
    classes = through_table(firsts.groupBy("vector").agg(F.collect_set("id").alias("ids")), "distinct-vectors")
    shards = 1 + classes.count() // SHARD
    held = classes.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), F.lit(False).alias("asked"), "ids", "vector")
    sent = asked.distinct().select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(True).alias("asked"), F.array("id").alias("ids"), "vector")
    dealt = held.union(sent).withColumn("size", F.size("vector")).repartition("size", "shard").sortWithinPartitions("size", "shard", "asked")
    kind = vectors.schema[id_col].dataType.simpleString()
    found = dealt.mapInPandas(lambda batches: answers(batches, k), f"query_id {kind}, vec_id {kind}, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest of all ``embeddings`` for every fiftieth id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
