"""Toxicity scores from character n-grams.

A linear classifier in the manner of NB-SVM: each n-gram counts once per text, scaled by the
logarithm of how much more often toxic texts hold it than others do (naive Bayes), and a logistic
regression weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import in_fold, text_rows, utf8_blocks
from kestrel.sources.files import read_table

LENGTHS = (4, 5)
HASH_BITS = 22
# The classifier is fitted on at most this many labelled texts, chosen by a hash of their ids.
LABELLED_ROWS = 20_000
# N-grams kept by the classifier, and the least number of labelled texts that must hold one.
FEATURES = 8_192
LEAST_TEXTS = 5
# Strength of the pull towards zero weights.
RIDGE = 1e-4
HELD_OUT_FOLD = 0


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first, last, owner, feature`` of each run of texts: hashed lower-case n-grams, repeats included."""
    column = pc.utf8_lower(column.cast(pa.large_string()))
    sizes = pc.utf8_length(column).to_numpy(zero_copy_only=False)
    for first, last, data, _ in utf8_blocks(column):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
        owner = np.repeat(np.arange(last - first, dtype=np.int32), sizes[first:last])
        owners, found, rolled = [], [], np.zeros(len(points), np.uint64)
        for n in range(1, max(LENGTHS) + 1):
            if len(points) < n:
                break
            rolled = rolled[:len(points) - n + 1] * np.uint64(0x100000001B3) + points[n - 1:]
            if n in LENGTHS:
                inside = owner[:len(rolled)] == owner[n - 1:]
                mixed = (rolled[inside] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
                owners.append(owner[:len(rolled)][inside])
                found.append((mixed >> np.uint64(64 - HASH_BITS)).astype(np.int32))
        none = np.zeros(0, np.int32)
        yield first, last, np.concatenate([none, *owners]), np.concatenate([none, *found])


def once(owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature of a text once."""
    key = np.unique((owner.astype(np.int64) << 32) | feature)
    return (key >> 32).astype(np.int64), (key & 0xFFFFFFFF).astype(np.int64)


def class_counts(labelled: DataFrame) -> DataFrame:
    """``feature, toxic, other``: how many texts of either class hold each n-gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in batches:
            label = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, last, owner, feature in features(batch.column("text")):
                owner, feature = once(owner, feature)
                for k in (0, 1):
                    counts[k] += np.bincount(feature[label[first:last][owner] == k], minlength=1 << HASH_BITS).astype(np.int32)
        held = np.flatnonzero(counts.any(0))
        for at in range(0, len(held), 100_000):
            part = held[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[1, part]), pa.array(counts[0, part])], names=["feature", "toxic", "other"])

    partial = labelled.mapInArrow(run, "feature long, toxic int, other int")
    return partial.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def held_features(labelled: DataFrame, kept: np.ndarray) -> DataFrame:
    """``toxic, found``: the places in ``kept`` of the n-grams that each text holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places(kept)
        for batch in batches:
            for first, last, owner, feature in features(batch.column("text")):
                feature = place[feature]
                owner, feature = once(owner[feature > 0], feature[feature > 0])
                ends = np.searchsorted(owner, np.arange(last - first + 1))
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(first, last - first),
                                                  pa.ListArray.from_arrays(ends.astype(np.int32), (feature - 1).astype(np.int32))], names=["toxic", "found"])

    return labelled.mapInArrow(run, "toxic int, found array<int>")


def places(kept: np.ndarray) -> np.ndarray:
    """For every hash value, one more than its place in ``kept``, or 0."""
    place = np.zeros(1 << HASH_BITS, np.int16)
    place[kept] = np.arange(1, len(kept) + 1)
    return place


def logistic_weights(rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, label: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression, by accelerated gradient steps.

    Text ``rows[i]`` holds feature ``columns[i]``, whose value is ``scale`` of it.
    """
    n, value = len(label), scale[columns]
    along = np.ones(len(scale) + 1)
    for _ in range(20):  # the largest curvature, by power iteration
        along /= np.linalg.norm(along)
        seen = (np.bincount(rows, value * along[columns], minlength=n) + along[-1]) / n
        along = np.append(np.bincount(columns, value * seen[rows], minlength=len(scale)), seen.sum())
    step = 3.6 / np.linalg.norm(along)
    weight = np.zeros(len(scale) + 1)
    ahead, before = weight.copy(), weight.copy()
    for k in range(steps):
        margin = np.bincount(rows, value * ahead[columns], minlength=n) + ahead[-1]
        error = (1 / (1 + np.exp(-margin)) - label) / n
        slope = np.append(np.bincount(columns, value * error[rows], minlength=len(scale)), error.sum()) + RIDGE * np.append(ahead[:-1], 0)
        weight = ahead - step * slope
        ahead, before = weight + k / (k + 3) * (weight - before), weight
    return weight[:-1] * scale, float(weight[-1])


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Kept n-grams, their weights and the intercept, learnt from at most ``most`` labelled texts.

    Labels that are null or neither 0 nor 1 are left out; of repeated ids the higher label counts.
    With no labelled text every score is 0.5.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id") \
        .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    labelled = text_rows(docs).join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    total = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, other = total.get(1, 0), total.get(0, 0)
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    best = class_counts(labelled).where(F.col("toxic") + F.col("other") >= LEAST_TEXTS).withColumn("ratio", ratio) \
        .orderBy(F.desc(F.abs("ratio") * F.sqrt(F.col("toxic") + F.col("other"))), "feature").limit(FEATURES).toPandas()
    kept, scale = best["feature"].to_numpy(np.int64), best["ratio"].to_numpy(float)
    held = held_features(labelled, kept).toArrow()
    found = held.column("found").combine_chunks()
    if not len(held):
        return kept, np.zeros(len(kept)), 0.0
    sizes = pc.list_value_length(found).to_numpy(zero_copy_only=False)
    columns = found.flatten().to_numpy(zero_copy_only=False) if len(found) else np.zeros(0, int)
    weight, start = logistic_weights(np.repeat(np.arange(len(held)), sizes), columns, scale, held.column("toxic").to_numpy().astype(float))
    return kept, weight, start


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted, text_hash`` for every whole text.

    A fifth of the ids (``held_out``) is never learnt from. Null text counts as empty; an empty text
    gets the score of a text without any known n-gram. Repeated rows give repeated results, an empty table none.
    ``text_hash`` (xxhash64 of the text) tells rows of one id apart. Texts may have any length.
    """
    kept, weight, start = train(docs.where(~in_fold(F.col("doc_id"), HELD_OUT_FOLD)), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = places(kept)
        for batch in batches:
            for first, last, owner, feature in features(batch.column("text")):
                feature = place[feature]
                owner, feature = once(owner[feature > 0], feature[feature > 0])
                margin = np.bincount(owner, weight[feature - 1], minlength=last - first) + start
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), pa.array(1 / (1 + np.exp(-margin))),
                                                  batch.column("text_hash").slice(first, last - first)], names=["doc_id", "score", "text_hash"])

    scored = text_rows(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash")) \
        .mapInArrow(run, "doc_id long, score double, text_hash long")
    return scored.select("doc_id", in_fold(F.col("doc_id"), HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_hash")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels``."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
