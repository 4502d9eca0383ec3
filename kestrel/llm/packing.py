"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only lengths matter for packing, so the plan is made on how many pieces have each length: at most
``capacity`` numbers, whatever the size of the corpus. Sequences are filled by bin completion and the
plan is then carried out in parallel, each piece finding its place from its rank among equal lengths.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from operator import neg

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import text_rows, through_table, utf8_blocks
from kestrel.sources.files import read_table

CAPACITY = 4096
END_ID = 1
# Search steps after the first filling around one largest piece, before the best one so far is taken.
SEARCH_STEPS = 2_000
# Words remembered by one task before it starts anew; a bound on memory only.
REMEMBERED = 600_000
# Longer words, such as whole texts without blanks, seldom come again and are not remembered.
LONGEST = 256
# Groups that the pieces of one length are ranked in, so that a common length is no single task.
RANK_GROUPS = 1024

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


# Words of ASCII signs and Latin-1 letters, and the parts that the tokenizer's own pattern makes of them in lower case.
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PLAIN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
# Byte-level vocabularies write bytes that are no visible Latin-1 sign as the letters from U+0100 on.
HIDDEN_BYTES = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}


class WordCoder(dict):
    """Ids of words as packed uint32, by a tokenizer that drops white space: each distinct word is encoded once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        """Plain words go straight to the merges, since normalising only lower-cases them; all others take the whole way."""
        text = word.decode()
        if PLAIN_WORD.fullmatch(text) and "<|" not in text:
            parts = PLAIN_PARTS.findall(text.lower())
            ids = [t.id for p in parts for t in self.model.tokenize(p if p.isascii() else p.encode().decode("latin-1").translate(HIDDEN_BYTES))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST:
            self[word] = packed
        return packed

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text. Case is folded first where no special token, which minds it, can occur."""
        for text in texts:
            if len(self) > REMEMBERED:
                self.clear()
            yield b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Token pieces of every whole text, ended by id 1; only texts over ``capacity`` ids are cut.

    Columns ``doc_id, piece, start, length, ids_crc32`` and, with ``with_ids``, ``ids`` (little-endian
    uint32). Null text counts as empty and gives one piece that holds the end id alone.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(tokenizer_json)
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, last, data, bounds in utf8_blocks(batch.column("text")):
                raw, rows = data.tobytes(), []
                texts = [raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                for doc_id, ids in zip(names[first:last], coder.encode(texts)):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), *[part] * with_ids))
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * with_ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    return text_rows(docs).mapInArrow(run, PIECES + ", ids binary" * with_ids)


def complete(free: int, sizes: list[int], left: Counter, steps: int = SEARCH_STEPS) -> list[int]:
    """The sizes that best fill ``free``, by branch and bound.

    ``sizes`` run from large to small. The first filling is the best-fit one: as many as fit of the largest size that
    still fits, and so on. It is always finished; only the search after it, which takes fewer of a size to make room
    for smaller ones, ends after ``steps``. A branch ends where all pieces still allowed could not beat the best filling,
    or would leave room to put a larger unused piece in the place of a chosen one.
    """
    best: tuple[tuple[int, int], ...] = ()
    waste = free + 1
    # Ids in all pieces from each place in ``sizes`` on.
    rest = [*accumulate((size * left[size] for size in reversed(sizes)), initial=0)][::-1]
    # Where to go on in ``sizes``, how many of that size at most, the room left, the smallest larger size with an unused
    # piece, the room that a filling must stay below, and the (size, number) pairs so far.
    stack: list[tuple[int, int, int, int, int, tuple[tuple[int, int], ...]]] = [(0, free, free, 2 * free + 1, waste, ())]
    while stack and waste and steps:
        steps -= waste <= free
        at, most, room, spare, below, chosen = stack.pop()
        low = bisect_left(sizes, -room, at, key=neg)  # the first size that fits
        if low > at:  # the sizes passed over are unused
            most, spare = free, sizes[low - 1]
        if low == len(sizes):
            if room < min(waste, below):
                best, waste = chosen, room
            continue
        size = sizes[low]
        most = min(most, left[size])
        if room - most * size - rest[low + 1] >= min(waste, below):
            continue
        number = min(most, room // size)
        if number:
            stack.append((low, number - 1, room, spare, below, chosen))
            below, chosen = min(below, spare - size), (*chosen, (size, number))
        if number < left[size]:
            spare, below = size, min(below, size)
        stack.append((low + 1, free, room - number * size, spare, below, chosen))
    return [size for size, number in best for _ in range(number)]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """``(how many, sizes)`` of the sequences that hold ``counts[size]`` pieces of each size.

    Every step fills a sequence around the largest piece left and repeats that filling as often as the
    pieces allow. A step uses up at least one size, so there are never more steps than sizes.
    """
    left, plan = Counter({s: n for s, n in counts.items() if n > 0}), []
    sizes = sorted(left, reverse=True)
    while sizes:
        largest = sizes[0]
        left[largest] -= 1
        filling = [largest, *complete(capacity - largest, sizes if left[largest] else sizes[1:], left)]
        left[largest] += 1
        need = Counter(filling)
        times = min(left[s] // n for s, n in need.items())
        plan.append((times, filling))
        left.subtract({s: n * times for s, n in need.items()})
        sizes = [s for s in sizes if left[s]]
    return plan


def places(plan: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """Where the pieces of each size go: from rank ``first`` on, ``each`` to a sequence from ``sequence`` on, at ``offset``."""
    rows, ranks, sequence = [], Counter(), 0
    for times, filling in plan:
        offset = 0
        for size, each in Counter(filling).items():
            rows.append((size, ranks[size], each, sequence, offset))
            ranks[size] += each * times
            offset += each * size
        sequence += times
    return pd.DataFrame(rows, columns=["size", "first", "each", "sequence", "offset"]).sort_values(["size", "first"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (the place in the sequence, without gaps) to pieces of 1 to ``capacity`` ids.

    Repeated pieces are packed like others. An empty table gives an empty result.
    """
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)))
    groups = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = places(plan_sequences(counts, capacity))
    keys = (table["size"].to_numpy(np.int64) << 44) | table["first"].to_numpy(np.int64)
    first, each, sequence, offset = (table[c].to_numpy(np.int64) for c in ("first", "each", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 44) | rank.to_numpy(np.int64), "right") - 1
        nth = rank.to_numpy(np.int64) - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // each[at],
                             "offset": offset[at] + nth % each[at] * length.to_numpy(np.int64)})

    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("_rank", rank).join(groups, ["length", "_group"])
    kept = [c for c in pieces.columns if c != "_group"]
    return ranked.withColumn("_place", place("length", F.col("_before") + F.col("_rank"))).select(*kept, "_place.*")


def packed_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` and pack all pieces into as few sequences as the search finds."""
    return pack(through_table(token_pieces(docs, tokenizer_json, capacity, with_ids), "pieces"), capacity)


def word_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The content of the word-level BPE file in ``tokenizer_dir`` (default: the folder in TOKENIZER_DIR)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` packed into sequences of 4096 ids."""
    return packed_documents(read_table(spark, data_dir, "documents"), word_tokenizer())
