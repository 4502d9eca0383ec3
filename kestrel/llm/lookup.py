"""Corpus-wide answers about the keys (n-grams, words, shingles) that documents hold, without a row per key.

Documents are dealt into groups of bounded size. Each group asks once about every distinct key it holds,
as packed sorted arrays per bucket of keys. A bucket sees how often every group holds each of its keys,
works out one value per key and sends each group its own values back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import text_rows, through_table

GROUP_BYTES = 12_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)

# One array of distinct sorted keys with a count each, of a kind that tells key spaces apart.
Keys = tuple[int, np.ndarray, np.ndarray]


def in_groups(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id, text, group`` with about ``GROUP_BYTES`` of text to a group, and the number of groups."""
    rows = text_rows(docs)
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n = int(size // GROUP_BYTES) + 1
    return rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")), n


def mixed(keys: np.ndarray) -> np.ndarray:
    """Well spread 64-bit values, one for each key."""
    keys = (keys ^ (keys >> np.uint64(31))) * MIX
    return keys ^ (keys >> np.uint64(29))


def counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys of several arrays and their summed counts."""
    keys = np.concatenate([np.zeros(0, np.uint64), *[k for k, _ in parts]])
    counts = np.concatenate([np.zeros(0, np.int64), *[c for _, c in parts]])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def tally(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys and how often each occurs (or 0, where ``weights`` is False for all its occurrences)."""
    if weights is None or weights.all():
        return np.unique(keys, return_counts=True)
    return counted([np.unique(keys[weights], return_counts=True), ((u := np.unique(keys[~weights])), np.zeros(len(u), np.int64))])


class Values:
    """Finds the value of each of many keys; ``keys`` are sorted and hold every key asked for."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self.shift = np.uint64(64 - max(10, int(np.ceil(np.log2(8 * len(keys) + 1)))))
        self.table = np.zeros(1 << int(64 - int(self.shift)), np.int32)
        self.table[(keys * MIX) >> self.shift] = np.arange(len(keys), dtype=np.int32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.table[(keys * MIX) >> self.shift]
        other = np.flatnonzero(self.keys[at] != keys) if len(keys) else at
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, all lowest bytes first, then all second bytes and so on: mostly zeros at the end."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: pa.BinaryScalar) -> np.ndarray:
    parts = np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(parts).view(np.uint64).ravel(), dtype=np.uint64)


def dealt(kind: int, keys: np.ndarray, bucket_of: Callable[[int, np.ndarray], np.ndarray], n: int):
    """``bucket, places`` of the keys of each bucket that any key falls into, in order of the keys.

    ``bucket_of`` gives evenly spread 64-bit numbers; equal shares of their range are the ``n`` buckets.
    """
    bucket = (((bucket_of(kind, keys) >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.flatnonzero(np.append(bucket[order][1:] != bucket[order][:-1], True)[:len(order)]) + 1
    for a, b in zip([0, *ends[:-1]], ends):
        yield int(bucket[order[a]]), order[a:b]


def ask(docs: DataFrame, n: int, keys_of: Callable[..., Iterable[Keys]], bucket_of, answer: Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, int, int]]) -> DataFrame:
    """``group, kind, bucket, values, distinct, total``: the answers to every group, kept as a table.

    ``keys_of(table, count=True)`` gives the keys of a group; where their counts are not needed, ``count`` is False.

    ``answer`` gets the distinct keys of one kind in one bucket with their counts over all documents and
    returns a value per key and two numbers about the bucket.
    """

    def request(group, table):
        rows = []
        for kind, keys, counts in keys_of(table):
            for bucket, places in dealt(kind, keys, bucket_of, n):
                rows.append((group[0].as_py(), kind, bucket, packed(keys[places]), counts[places].astype(np.uint32).tobytes()))
        columns = list(zip(*rows)) or [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                        names=["group", "kind", "bucket", "keys", "counts"])

    def reply(_, table):
        keys = [unpacked(k) for k in table.column("keys")]
        counts = [np.frombuffer(c.as_buffer(), np.uint32).astype(np.int64) for c in table.column("counts")]
        every, number = counted(list(zip(keys, counts)))
        values, distinct, total = answer(table.column("kind")[0].as_py(), every, number)
        sent = [values[np.searchsorted(every, k)].tobytes() for k in keys]
        return table.select(["group", "kind", "bucket"]).append_column("values", pa.array(sent, pa.binary())) \
            .append_column("distinct", pa.array([distinct] * len(sent), pa.int64())).append_column("total", pa.array([total] * len(sent), pa.int64()))

    requests = docs.groupBy("group").applyInArrow(request, "group int, kind int, bucket int, keys binary, counts binary")
    answers = requests.groupBy("kind", "bucket").applyInArrow(reply, "group int, kind int, bucket int, values binary, distinct long, total long")
    return through_table(answers, "answers")


def tell(docs: DataFrame, answers: DataFrame, n: int, keys_of, bucket_of, kinds: dict[int, type], finish: Callable[[pa.Table, dict[int, Values]], pa.Table], schema: str) -> DataFrame:
    """Hand every group its documents and a :class:`Values` for each kind of key."""

    def run(table, replies):
        sent = {(k, b): v for k, b, v in zip(*(replies.column(c).to_pylist() for c in ("kind", "bucket", "values")))}
        known = {}
        for kind, keys, _ in keys_of(table, False) if len(table) else ():
            values = np.zeros(len(keys), kinds[kind])
            for bucket, places in dealt(kind, keys, bucket_of, n):
                values[places] = np.frombuffer(sent[kind, bucket], kinds[kind])
            known[kind] = Values(keys, values)
        return finish(table, known)

    replies = answers.select("group", "kind", "bucket", "values")
    return docs.groupBy("group").cogroup(replies.groupBy("group")).applyInArrow(run, schema)
