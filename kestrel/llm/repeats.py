"""Removal of long repeated byte strings with longest-previous-factor arrays.

Every ``LENGTH``-byte string holds an anchor: the short piece with the smallest hash in it. Equal strings have
equal anchors, so only stretches around anchors found more than once can hold repeats. Stretches that are equal as
a whole are settled by counting. The others are dealt out by anchor; each task sorts their suffixes and reads from the
previous and next smaller positions in suffix order which strings occur earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import through_table, utf8_blocks
from kestrel.llm.lookup import mixed
from kestrel.llm.words import running_hash
from kestrel.sources.files import read_table

LENGTH = 400
PIECE = 32
# Different stretches around one anchor that are sorted together. Those of more common anchors are told apart
# string by string, which Spark can spread over any number of tasks.
TOGETHER = 2_000
TASK_BYTES = 6_000_000
# A text is found again by two hashes of its id and content.
KEY = ["key", "check"]


def keyed(docs: DataFrame) -> DataFrame:
    rows = docs.select(F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return rows.select(F.xxhash64("doc_id", "text").alias("key"), F.hash("text", "doc_id").alias("check"), "doc_id", "text")


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """``owner, anchor, content, low, high``: strings starting at ``low..high`` of a text share an anchor.

    ``content`` is a hash of all bytes that these strings cover.
    """
    span = LENGTH - PIECE + 1
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    sums, back = running_hash(data)
    pieces = mixed((sums[PIECE:] - sums[:-PIECE]) * back[:len(data) - PIECE + 1])
    # The hash above, the position below: the smallest value names the leftmost smallest piece.
    bits = np.uint64(int(len(data)).bit_length())
    ranked = ((pieces >> bits) << bits) | np.arange(len(pieces), dtype=np.uint64)
    full = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    full[:len(ranked)] = ranked
    rows = full.reshape(-1, span)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.ascontiguousarray(np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1]).ravel()
    n = len(data) - LENGTH + 1
    place = (np.minimum(behind[:n], ahead[span - 1:span - 1 + n]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    within = owner[:n] == owner[LENGTH - 1:]
    start = np.append(True, (place[1:] != place[:-1]) | (owner[1:n] != owner[:n - 1])) & within
    stop = np.append(start[1:] | ~within[1:], True) & within
    low, high = np.flatnonzero(start), np.flatnonzero(stop)
    anchor = pieces[place[low]]
    offset = (place[low] - low).astype(np.uint64)
    content = mixed((sums[high + LENGTH] - sums[low]) * back[low] + ((high - low).astype(np.uint64) << np.uint64(32)) + offset)
    text = owner[low]
    return text, anchor.view(np.int64), content.view(np.int64), low - bounds[text], high - bounds[text]


def anchored(rows: DataFrame) -> DataFrame:
    """One row per stretch of every text: ``key, check, doc_id, anchor, content, low, high``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in utf8_blocks(batch.column("text")):
                owner, *columns = stretches(data, bounds)
                taken = batch.select([*KEY, "doc_id"]).slice(first, last - first).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([*taken.columns, *map(pa.array, columns)], names=[*KEY, "doc_id", "anchor", "content", "low", "high"])

    return rows.mapInArrow(run, "key long, check int, doc_id long, anchor long, content long, low long, high long")


def cut_out(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` stretches with their ``bytes``."""
    listed = wanted.groupBy(KEY).agg(F.collect_list(F.struct("anchor", "order", "low", "high")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data, asked = batch.column("text")[i].as_buffer().to_pybytes(), batch.column("wanted")[i].values
                low, high = asked.field("low").to_pylist(), asked.field("high").to_pylist()
                keys = [pa.array([batch.column(c)[i].as_py()] * len(low), t) for c, t in zip(KEY, (pa.int64(), pa.int32()))]
                yield pa.RecordBatch.from_arrays([*keys, *asked.flatten(), pa.array([data[a:b + LENGTH] for a, b in zip(low, high)], pa.binary())],
                                                 names=[*KEY, "anchor", "order", "low", "high", "bytes"])

    # A copy of a row is as good as the row: its text is read once.
    return texts.join(listed, KEY).dropDuplicates(KEY).select(*KEY, "text", "wanted") \
        .mapInArrow(run, "key long, check int, anchor long, order struct<doc_id:long,key:long,low:long>, low long, high long, bytes binary")


def prefix_ranks(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A rank for the suffix at each start, the same for those that agree in their first ``LENGTH`` bytes.

    Suffixes are ordered by a hash of these bytes instead of the bytes themselves. That keeps equal ones together,
    as true suffix order does, and all that is asked of the order is whether neighbours agree that far.
    """
    sums, back = running_hash(text)
    return mixed((sums[starts + LENGTH] - sums[starts]) * back[starts]).view(np.int64)


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before it with a smaller value, or -1."""
    found = np.arange(-1, len(values) - 1)
    extended = np.append(values, np.iinfo(np.int64).min)  # place -1 ends every search
    while True:
        larger = np.flatnonzero(extended[found] >= values)
        if not len(larger):
            return found
        found[larger] = found[found[larger]]


def has_earlier(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Whether the longest previous factor at each suffix covers ``LENGTH`` bytes.

    Of all earlier suffixes, those at the previous and the next smaller position in suffix order share the longest
    prefix with a suffix, so only these two are looked at.
    """
    order = np.lexsort((position, rank))
    sorted_rank, sorted_position = rank[order], position[order]
    before = previous_smaller(sorted_position)
    after = len(order) - 1 - previous_smaller(sorted_position[::-1])[::-1]
    same = lambda other: (other >= 0) & (other < len(order)) & (sorted_rank[np.clip(other, 0, len(order) - 1)] == sorted_rank)
    result = np.zeros(len(order), bool)
    result[order] = same(before) | same(after)
    return result


def runs(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of every run of True."""
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def repeated_in_blocks(cut: DataFrame, keep_first: bool) -> DataFrame:
    """Repeated strings among different stretches with the same anchor, as ``key, check, low, end``."""
    size = cut.agg(F.sum(F.length("bytes").cast("long"))).first()[0] or 0
    part = F.pmod(F.xxhash64("anchor"), F.lit(int(size // TASK_BYTES) + 1))

    def run(table):
        order = table.column("order").combine_chunks()
        keys = [(c, "ascending") for c in ("doc_id", "key", "low")]
        table = table.take(pc.sort_indices(pa.table(order.flatten(), names=[c for c, _ in keys]), sort_keys=keys, null_placement="at_start"))
        chunks = [np.frombuffer(b.as_buffer(), np.uint8) for b in table.column("bytes")]
        sizes = np.array([len(c) for c in chunks])
        begin = np.append(0, np.cumsum(sizes))[:-1]
        text = np.concatenate(chunks)
        starts = np.concatenate([np.arange(b, b + s - LENGTH + 1) for b, s in zip(begin, sizes)])
        rank = prefix_ranks(text, starts)
        hit = has_earlier(rank, starts)
        if not keep_first:
            hit |= has_earlier(rank, -starts)
        marked = np.zeros(len(text), bool)
        marked[starts[hit]] = True
        first, last = runs(marked)
        owner = np.searchsorted(begin, first, "right") - 1
        low = table.column("low").to_numpy()[owner] + first - begin[owner]
        return pa.table([*[table.column(c).take(pa.array(owner)) for c in KEY], pa.array(low), pa.array(low + last - first + LENGTH)], names=[*KEY, "low", "end"])

    return cut.groupBy(part.alias("part")).applyInArrow(run, "key long, check int, low long, end long")


def repeated_one_by_one(cut: DataFrame, keep_first: bool) -> DataFrame:
    """The same for anchors with very many different stretches: suffixes are grouped by a hash of their first ``LENGTH`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data in enumerate(batch.column("bytes")):
                sums, back = running_hash(np.frombuffer(data.as_buffer(), np.uint8))
                n = len(sums) - LENGTH
                string = mixed((sums[LENGTH:] - sums[:-LENGTH]) * back[:n]).view(np.int64)
                row = batch.select([*KEY, "order", "low"]).take(pa.array(np.full(n, i)))
                yield pa.RecordBatch.from_arrays([*row.columns[:3], pa.array(row.column("low").to_numpy() + np.arange(n)), pa.array(string)], names=[*KEY, "order", "low", "string"])

    strings = cut.mapInArrow(run, "key long, check int, order struct<doc_id:long,key:long,low:long>, low long, string long")
    own = F.struct("order", "low")
    groups = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n"), F.min(own).alias("first")).where("n > 1")
    found = strings.join(groups, "string")
    return (found.where(own != F.col("first")) if keep_first else found).select(*KEY, "low", (F.col("low") + LENGTH).alias("end"))


def repeated_spans(docs: DataFrame, keep_first: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(rows, spans)``: the keyed texts, and ``key, check, low, end`` of their repeated strings, which may overlap."""
    rows = keyed(docs)
    found = through_table(anchored(rows), "anchors")
    order = F.struct("doc_id", "key", "low").alias("order")
    groups = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b")).where("n > 1")
    shared = through_table(found.join(groups.select("anchor", (F.col("a") != F.col("b")).alias("mixed")), "anchor").withColumn("order", order), "shared-anchors")
    contents = shared.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.first("mixed").alias("mixed"),
                                                       F.min(F.struct("order", *KEY, "low", "high")).alias("one"))
    contents = through_table(contents, "stretches")
    whole = shared.join(contents.where("copies > 1").select("anchor", "content", F.col("one.order").alias("kept")), ["anchor", "content"])
    whole = whole.where(F.col("order") != F.col("kept")) if keep_first else whole
    whole = whole.select(*KEY, "low", (F.col("high") + LENGTH).alias("end"))
    open_ = contents.where("mixed").select("anchor", "one.*")
    crowded = open_.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TOGETHER).select("anchor")
    cut = through_table(cut_out(rows, open_), "open-stretches")
    few, many = cut.join(crowded, "anchor", "left_anti"), cut.join(crowded, "anchor", "left_semi")
    return rows, whole.unionByName(repeated_in_blocks(few, keep_first)).unionByName(repeated_one_by_one(many, keep_first))


def without_repeats(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (the bytes left) of every text.

    Removes each byte covered by a string of 400 bytes that also starts elsewhere, in the same text or another;
    with ``keep_first`` the first copy stays (by id, then place). Strings are judged on the input.
    Null text counts as empty. Repeated rows are copies of each other.
    """
    rows, spans = repeated_spans(docs, keep_first)
    listed = spans.distinct().groupBy(KEY).agg(F.array_sort(F.collect_list(F.struct("low", "end"))).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text = np.frombuffer(batch.column("text")[i].as_buffer() or b"", np.uint8)
                gone = np.zeros(len(text) + 1, np.int64)
                if batch.column("spans")[i].is_valid:
                    spans = batch.column("spans")[i].values
                    np.add.at(gone, spans.field("low").to_numpy(), 1)
                    np.add.at(gone, spans.field("end").to_numpy(), -1)
                gone = np.cumsum(gone)[:-1] > 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, 1), *[pa.array([v], pa.int64()) for v in (len(text), int(gone.sum()), len(runs(gone)[0]))],
                     pa.array([text[~gone].tobytes()], pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(listed, KEY, "left").select("doc_id", "text", "spans") \
        .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` once every copy of a repeated string is gone."""
    left = without_repeats(read_table(spark, data_dir, "documents"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
