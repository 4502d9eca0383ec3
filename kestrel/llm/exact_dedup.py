"""Exact deduplication that treats very frequent texts apart.

A Misra-Gries summary of the digests names every text that may hold more than a given share of
the rows. Those few are counted exactly; the winners are broadcast, so their copies are settled
where they are read. Only the other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import text_rows, through_table
from kestrel.sources.files import read_table

# A text held by more than this share of all rows is settled without a shuffle. The summary keeps
# 1 / share digests, which also bounds what is broadcast.
FREQUENT_SHARE = 0.002


def normalised(text: Column) -> Column:
    """Every run of ASCII white space becomes one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    return F.sha2(normalised(text).cast("binary"), 256)


def frequent_digests(digests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """``text_sha256, keep_id, group_size`` of the digests held by more than ``share`` of the rows.

    ``freqItems`` is the Misra-Gries summary: it misses no frequent digest but may name others,
    so the candidates are counted exactly before any of them wins.
    """
    candidates = digests.stat.freqItems(["text_sha256"], share) \
        .select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    counted = digests.join(F.broadcast(candidates), "text_sha256", "left_semi") \
        .groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return counted.where(F.col("group_size") > digests.count() * share)


def exact_duplicates(docs: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after white space is normalised; null text counts as empty.
    The smallest ``doc_id`` of a group stays (null ids are never chosen over others). Repeated rows
    of one id are all marked kept; :func:`without_duplicates` leaves one of them. An empty table
    gives an empty result.
    """
    digests = through_table(text_rows(docs).select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")
    frequent = F.broadcast(through_table(frequent_digests(digests, share), "frequent-digests"))
    settled = digests.join(frequent, "text_sha256")
    others = digests.join(frequent, "text_sha256", "left_anti")
    groups = others.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return settled.unionByName(others.join(groups, "text_sha256")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each group of equal texts."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_keep_id"), F.col("text_sha256").alias("_keep_text"))
    marked = docs.withColumn("_text", text_digest(F.coalesce(F.col("text"), F.lit(""))))
    same = F.col("doc_id").eqNullSafe(F.col("_keep_id")) & (F.col("_text") == F.col("_keep_text"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
