"""Text probabilities by prediction by partial matching.

The model is a trie of byte contexts. A byte is predicted from the longest context seen in training; where the
byte never followed it, the model escapes to the next shorter context and leaves out all bytes that the longer
one had offered. Every distinct context of the corpus takes part: the trie lies in buckets by the last three
bytes of the context, and groups of documents ask the buckets for the code lengths of what they hold. Contexts
of up to two bytes are counted beforehand, for all buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import lookup
from kestrel.llm.common import in_fold, text_rows, utf8_blocks
from kestrel.llm.words import LOWER, word_hashes
from kestrel.sources.files import read_table

ORDER = 5
# Contexts of up to this many bytes are known to every task: at most 2 ** 24 of them with their symbol.
SHORT = 2
# These bytes never occur in UTF-8: what stands before a text, and its end.
START, END = 0xFE, 0xFF
SYMBOLS = 255
HELD_OUT_FOLD = 1
CONTEXT, WORD = 0, 1
END_WORD = np.uint64(1)


def byte_contexts(data: np.ndarray, bounds: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """``sizes, keys``: for each text its bytes and its end, each with the bytes before it (nearest highest) above the byte itself."""
    sizes = np.diff(bounds)
    line = np.full(len(data) + len(sizes) * (order + 1), START, np.uint8)
    line[np.arange(len(data)) + np.repeat(np.arange(len(sizes)) * (order + 1) + order, sizes)] = LOWER[data]
    line[bounds[1:] + np.arange(1, len(sizes) + 1) * (order + 1) - 1] = END
    key = np.zeros(max(len(line) - order, 0), np.uint64)
    for back in range(1, order + 1):
        key |= line[order - back:len(line) - back]
        key <<= np.uint64(8)
    key |= line[order:]
    return sizes + 1, key[line[order:] != START]


def shorter(keys: np.ndarray, order: int) -> np.ndarray:
    """The same symbols after only the nearest ``order`` bytes."""
    return ((keys >> np.uint64(8 * (ORDER - order + 1))) << np.uint64(8)) | (keys & np.uint64(0xFF))


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sorted keys, the sum of their values and how many rows each has."""
    keys, at, rows = np.unique(keys, return_inverse=True, return_counts=True)
    return keys, np.bincount(at, values, len(keys)), rows


def found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 where it is missing."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def code_lengths(keys: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 of the probability of every key's symbol in its context.

    ``counts`` are 0 for keys that training lacks. ``short`` has the sorted symbols after ``SHORT`` bytes of all training
    texts with their counts and serves the contexts up to that length. Escapes are estimated by method D: each distinct
    symbol lends half a count to the escape.
    """
    byte, trained = np.uint64(8), counts > 0
    model = []
    for order in range(ORDER, -1, -1):
        if order > SHORT:
            grams, n, _ = summed(shorter(keys[trained], order), counts[trained].astype(float))
        elif order == SHORT:  # only what follows the contexts asked for
            asked = np.isin(short[0] >> byte, shorter(keys, order) >> byte)
            grams, n = short[0][asked], short[1][asked].astype(float)
        else:
            grams, n, _ = summed(((short[0] >> np.uint64(8 * (SHORT - order + 1))) << byte) | (short[0] & np.uint64(0xFF)), short[1].astype(float))
        model.append((order, grams, n))
    result, open_, gone, gone_symbols = np.zeros(len(keys)), np.full(len(keys), True), np.zeros(len(keys)), np.zeros(len(keys))
    for place, (order, grams, n) in enumerate(model):
        mine = shorter(keys, order)
        contexts, total, symbols = summed(grams >> byte, n)
        total = found(contexts, total, mine >> byte) - gone
        left = found(contexts, symbols.astype(float), mine >> byte) - gone_symbols
        seen = found(grams, n, mine)
        with np.errstate(divide="ignore", invalid="ignore"):
            hit, miss = np.log10((2 * seen - 1) / (2 * total)), np.log10(left / (2 * total))
        result += np.where(open_ & (seen > 0), hit, 0) + np.where(open_ & (seen == 0) & (left > 0), miss, 0)
        open_ &= seen == 0
        if place + 1 < len(model):  # what this context offered is left out of the next shorter one
            _, next_grams, next_n = model[place + 1]
            below = nearest(grams)
            contexts, offered, _ = summed(grams >> byte, found(next_grams, next_n, below))
            gone, gone_symbols = found(contexts, offered, mine >> byte), found(contexts, symbols.astype(float), mine >> byte)
        else:
            result -= np.where(open_, np.log10(np.maximum(SYMBOLS - len(grams), 1)), 0)
    return result


def nearest(grams: np.ndarray) -> np.ndarray:
    """Grams without the farthest byte of their context."""
    return ((grams >> np.uint64(16)) << np.uint64(8)) | (grams & np.uint64(0xFF))


def short_contexts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol after ``SHORT`` bytes that ``docs`` hold, sorted, and how often it occurs.

    The table cannot outgrow ``2 ** 24`` rows, and UTF-8 allows few of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << 8 * (SHORT + 1), np.int64)
        for batch in batches:
            for _, _, data, bounds in utf8_blocks(batch.column("text")):
                np.add.at(seen, byte_contexts(data, bounds, SHORT)[1].view(np.int64), 1)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], names=["gram", "n"])

    table = text_rows(docs).select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow().sort_by("gram")
    return table.column("gram").to_numpy().astype(np.uint64), table.column("n").to_numpy()


def held_keys(table: pa.Table, count: bool = True) -> Iterable[lookup.Keys]:
    """Contexts and words of a group of documents; texts that are held out count 0."""
    parts, trained = {CONTEXT: [], WORD: []}, ~(table.column("held_out").to_numpy() & count)
    for first, last, data, bounds in utf8_blocks(table.column("text")):
        learn = trained[first:last]
        sizes, key = byte_contexts(data, bounds)
        parts[CONTEXT].append(lookup.tally(key, np.repeat(learn, sizes)))
        owner, key = word_hashes(data, bounds)
        parts[WORD] += [lookup.tally(key, learn[owner]), (np.array([END_WORD]), np.array([learn.sum()]))]
    return [(kind, *lookup.counted(some)) for kind, some in parts.items()]


def bucket_of(kind: int, keys: np.ndarray) -> np.ndarray:
    """Contexts go by their nearest bytes, so that those of a key that are longer than ``SHORT`` lie together; words by themselves."""
    return lookup.mixed(keys >> np.uint64(8 * (ORDER - SHORT)) if kind == CONTEXT else keys)


def scored_texts(docs: DataFrame, held_out_fold: int = HELD_OUT_FOLD) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every whole text.

    ``score`` is the log10 probability of the text and its end, A-Z taken as a-z, under a model of the texts that are
    not held out; ``base_score`` is that of its words under smoothed word frequencies. Null text counts as empty.
    Repeated rows give repeated results; without any training text all bytes are equally likely.
    """
    rows, n = lookup.in_groups(docs)
    rows = rows.withColumn("held_out", in_fold(F.col("doc_id"), held_out_fold))
    short = short_contexts(rows.where("not held_out"))

    def answer(kind: int, keys: np.ndarray, counts: np.ndarray):
        if kind == CONTEXT:
            return code_lengths(keys, counts, short).astype(np.float32), 0, 0
        return counts, int((counts > 0).sum()), int(counts.sum())

    answers = lookup.ask(rows, n, held_keys, bucket_of, answer)
    size = answers.where(F.col("kind") == WORD).select("bucket", "distinct", "total").distinct().agg(F.sum("distinct"), F.sum("total")).first()
    distinct, total = (int(x or 0) for x in size)

    def finish(table: pa.Table, known: dict[int, lookup.Values]) -> pa.Table:
        columns = [[np.zeros(0)] for _ in range(4)]
        for first, last, data, bounds in utf8_blocks(table.column("text")):
            texts = last - first
            sizes, key = byte_contexts(data, bounds)
            score = np.add.reduceat(known[CONTEXT](key).astype(float), np.cumsum(sizes) - sizes)
            owner, key = word_hashes(data, bounds)
            owner, key = np.append(owner, np.arange(texts)), np.append(key, np.full(texts, END_WORD))
            c = known[WORD](key)
            base = np.bincount(owner, np.log10((c + 0.5) / (total + 0.5 * (distinct + 1))), texts)
            for column, part in zip(columns, (np.bincount(owner, minlength=texts), np.bincount(owner, c > 0, texts), base, score)):
                column.append(part)
        tokens, seen, base, score = map(np.concatenate, columns)
        return pa.table([table.column("doc_id"), table.column("held_out"), pa.array(tokens.astype(np.int64)), pa.array(seen.astype(np.int64)),
                         pa.array(np.full(len(table), total, np.int64)), pa.array(base), pa.array(score)],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return lookup.tell(rows, answers, n, held_keys, bucket_of, {CONTEXT: np.float32, WORD: np.int64}, finish,
                       "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of all ``documents`` under a model of four fifths of them."""
    return scored_texts(read_table(spark, data_dir, "documents"))
