"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with all their columns; the last one
returns token pieces with their place in the sequences. :func:`run` writes every stage as a table.

Null texts count as empty, texts may have any length, and an empty table gives an empty table. Extra columns stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import exact_dedup, packing, private_data, similar_sets, toxicity
from kestrel.llm.common import through_table
from kestrel.sources.files import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents scored as toxic. The text alone decides, so null and repeated ids do no harm."""
    scores = toxicity.toxicity_scores(docs, read_table(spark, data_dir, "labels"))
    toxic = through_table(scores.where("predicted = 1").select("text_hash").distinct(), "toxic")
    return docs.join(toxic, F.xxhash64(F.coalesce("text", F.lit(""))) == toxic["text_hash"], "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    A repeated id goes only if all its texts are copies; documents without an id stay.
    """
    groups = similar_sets.near_duplicate_texts(docs)
    copies = groups.where("doc_id is not null").groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the text."""
    masked = private_data.redacted(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return packing.packed_documents(docs, packing.word_tokenizer(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("private_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = through_table(stage(spark, docs, data_dir), name)
    return docs
