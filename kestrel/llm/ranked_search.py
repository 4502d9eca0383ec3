"""The best documents for each query text, ranked by rare and frequent shared words.

Documents are read once to count the words that any query holds. Then they are searched in windows, in the order they are
stored. In a window the short lists (rare words) of a query are added up first, word by word. Their sums then count as one
more list, with its largest sum as its bound, among the long lists of frequent words. Lists that together cannot lift a document over
the worst of the best found so far propose no documents; they are only looked up for documents that others propose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import through_table, utf8_blocks
from kestrel.llm.words import IS_MARK, word_hashes
from kestrel.sources.files import read_table

TOP = 50
# Characters of query texts that are searched at once; more are searched in several passes over the documents.
QUERY_CHARS = 4_000_000
# Documents in a window, and the share of them up to which a word's list is short.
WINDOW = 4096
SHORT = 1 / 64
# Groups in which the finds of all tasks are merged before the last merge.
MERGES = 64

Lists = list[tuple[np.ndarray, np.ndarray]]


def query_terms(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct words of each text, as hashes."""
    terms = [np.zeros(0, np.uint64)] * len(texts)
    for first, last, data, bounds in utf8_blocks(pa.array([text or "" for text in texts], pa.string())):
        owner, names = word_hashes(data, bounds, IS_MARK)
        for k in range(first, last):
            terms[k] = np.unique(names[owner == k - first])
    return terms


def counted_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, counts``: the number of words, and how often each word of the sorted ``vocabulary`` (by place) occurs."""

    def run(batches):
        for batch in batches:
            for first, last, data, bounds in utf8_blocks(batch.column(1)):
                owner, names = word_hashes(data, bounds, IS_MARK)
                place = np.minimum(np.searchsorted(vocabulary, names), len(vocabulary) - 1)
                known = vocabulary[place] == names
                found, counts = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(found, np.arange(last - first + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (found % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(np.bincount(owner, minlength=last - first)), *lists],
                                                 names=["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def added(lists: Lists, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents on any of the lists, in order, with the sums of their scores."""
    sums = np.zeros(size, np.int64)
    for docs, scores in lists:
        sums[docs] += scores  # a list holds a document once
    docs = np.flatnonzero(sums)
    return docs, sums[docs]


def contenders(lists: Lists, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a window of ``size`` with a score of at least ``least``, and their scores."""
    short = [one for one in lists if len(one[0]) <= SHORT * size]
    lists = [one for one in lists if len(one[0]) > SHORT * size] + ([added(short, size)] if short else [])
    lists = sorted((one for one in lists if len(one[0])), key=lambda one: one[1].max())
    reach = np.cumsum([scores.max() for _, scores in lists])
    first = int(np.searchsorted(reach, least))
    docs, sums = added(lists[first:], size)
    for k in reversed(range(first)):
        able = sums + reach[k] >= least
        docs, sums = docs[able], sums[able]
        on, scores = lists[k]
        place = np.minimum(np.searchsorted(on, docs), len(on) - 1)
        sums += np.where(on[place] == docs, scores[place], 0)
    able = sums >= least
    return docs[able], sums[able]


def best_documents(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_words: int, top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``query, doc_ids, scores`` of the ``top`` best documents among the batches, for each query (places in the vocabulary)."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    for window in (batch.slice(start, WINDOW) for batch in batches for start in range(0, batch.num_rows, WINDOW)):
        ids, n = (window.column(k).to_numpy() for k in (0, 1))
        owner = np.repeat(np.arange(len(ids)), np.diff(window.column(2).offsets.to_numpy()))
        terms, counts = (window.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
        length = 50 + 50 * n * n_docs // n_words
        scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length[owner]))
        order = np.argsort(terms, kind="stable")
        order = order[scores[order] > 0]
        starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        on, scores = owner[order], scores[order]
        for k, query in enumerate(queries):
            ids_before, scores_before = best[k]
            least = int(scores_before[-1]) if len(scores_before) == top else 1
            docs, sums = contenders([(on[starts[t]:starts[t + 1]], scores[starts[t]:starts[t + 1]]) for t in query], len(ids), least)
            if len(docs):
                all_ids, all_scores = np.concatenate([ids_before, ids[docs]]), np.concatenate([scores_before, sums])
                first = np.lexsort([all_ids, -all_scores])[:top]
                best[k] = all_ids[first], all_scores[first]
    for k, (ids, scores) in enumerate(best):
        yield k, ids, scores


def ranked_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", query_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``query_col, rank, doc_id, score``: the ``top`` documents with the highest score above 0 for each query text.

    Words are runs of ASCII letters, digits and all other non-ASCII characters; only A-Z count as a-z. A word adds its
    weight, which falls with the documents that hold it, times a share that rises with its occurrences and falls with
    the document's length; both are whole numbers. Equal scores are ranked by id, which must be a whole number.

    Null and empty texts have no words. Rows of one query id make one query. Documents without an id are left out; repeated
    documents are ranked separately. Texts may have any length; other columns are left out. Without words on either side
    there is no result.
    """
    spark, kind = docs.sparkSession, queries.schema[query_col].dataType
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    queries = queries.select(F.col(query_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    passes = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    found = [spark.createDataFrame([], "id string, doc_id long, score long")]
    for number in range(passes):
        texts: dict[str | None, str] = {}
        for row in queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toLocalIterator():
            texts[row.id] = f"{texts.get(row.id, '')} {row.text or ''}"
        names, terms = list(texts), query_terms(list(texts.values()))
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
        if len(vocabulary):
            found.append(searched(docs, names, [np.searchsorted(vocabulary, own) for own in terms], vocabulary, top))
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    # Many tasks find documents for a query: merged in groups first, no task gets all of them.
    order = [F.desc("score"), "doc_id"]
    rows = rows.withColumn("part", F.spark_partition_id() % MERGES)
    for keys in (["id", "part"], ["id"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return rows.select(F.col("id").cast(kind).alias(query_col), "rank", "doc_id", "score")


def searched(docs: DataFrame, names: list[str | None], queries: list[np.ndarray], vocabulary: np.ndarray, top: int) -> DataFrame:
    """``id, doc_id, score``: the best documents for each query in every task."""
    counted = through_table(counted_terms(docs, vocabulary), "query-terms")
    n_docs, n_words = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary))
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = count
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)

    def run(batches):
        for k, ids, scores in best_documents(batches, queries, weights, n_docs, max(n_words, 1), top):
            yield pa.RecordBatch.from_arrays([pa.array([names[k]] * len(ids), pa.string()), pa.array(ids), pa.array(scores)], names=["id", "doc_id", "score"])

    return counted.mapInArrow(run, "id string, doc_id long, score long")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best of all ``documents`` for every ``benchmark`` item."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
