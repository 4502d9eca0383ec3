"""Scores of linked nodes, where a link from a high-scoring node counts more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import stored

# Rounds of passing scores along the links between two written tables.
ROUNDS_PER_TABLE = 8


def link_scores(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """``node, n_sources, score`` of every node at either end of the distinct links ``source, target``.

    The scores solve score(u) = (1 - d) / n + d (D / n + sum of score(v) / out(v) over v that link to u), with D the
    scores of nodes without links of their own; they add up to 1. Everything but that sum is the same for all nodes, so the
    sums are found for a base of 1 and scaled at the end. A node without outgoing links then ends its chains, and the rounds
    needed follow the length of the chains rather than the damping. What is still missing from the total is below
    ``tolerance`` of it. The joins are sorted ones, so that no round sends the scores through the driver.
    """
    out = links.groupBy("source").agg(F.count(F.lit(1)).alias("n_out"))
    links = stored(links.join(out.hint("merge"), "source").select("source", "target", (damping / F.col("n_out")).alias("weight")), "weighted-links")
    base = stored(links.select(F.explode(F.array("source", "target")).alias("node")).distinct().withColumn("score", F.lit(1.0)), "linked-nodes")
    scores, total = base, float(base.count())
    while total:
        for _ in range(ROUNDS_PER_TABLE):
            passed = links.join(scores.withColumnRenamed("node", "source").hint("merge"), "source").select(
                F.col("target").alias("node"), (F.col("score") * F.col("weight")).alias("score"))
            scores = base.unionByName(passed).groupBy("node").agg(F.sum("score").alias("score"))
        scores = stored(scores, "link-scores")
        before, total = total, scores.agg(F.sum("score")).first()[0]
        # The next tables add less than this one by the factor damping ** ROUNDS_PER_TABLE, so all of them together add less than this.
        if (total - before) * damping ** ROUNDS_PER_TABLE / (1 - damping ** ROUNDS_PER_TABLE) <= tolerance * total:
            break
    sources = links.groupBy(F.col("target").alias("node")).agg(F.count(F.lit(1)).alias("n_sources"))
    return scores.join(sources.hint("merge"), "node", "left").select("node", F.coalesce("n_sources", F.lit(0)).cast("bigint").alias("n_sources"),
                                                       (F.col("score") / F.lit(total or 1.0)).alias("score"))
