"""Byte-level BPE by forced boundaries.

Two neighbouring bytes that no vocabulary token contains side by side can never be merged, so a
text may be cut between them. Fragments repeat far more than texts do: each is encoded once per
task and the results are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.common import text_rows, utf8_blocks
from kestrel.sources.files import read_table

# Fragments remembered by one task before it starts anew; a bound on memory only.
REMEMBERED = 600_000
# Longer fragments, such as whole texts without blanks, seldom come again and are not remembered.
LONGEST = 256


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, for U+0100 onwards.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def forced_boundaries(vocabulary: list[str]) -> np.ndarray:
    """``table[left, right]``: a text may always be cut between these two bytes.

    True when no token holds the pair and the right byte is ASCII white space. The second condition
    keeps the word splitter, which looks ahead from white space, in agreement with the whole text.
    """
    alphabet, inside = byte_alphabet(), np.zeros((256, 256), bool)
    for token in vocabulary:
        codes = [alphabet.get(c, 0) for c in token]
        inside[codes[:-1], codes[1:]] = True
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return ~inside & space[None, :]


def fragments(data: np.ndarray, table: np.ndarray) -> list[bytes]:
    """The pieces of one text between its forced boundaries."""
    raw = data.tobytes()
    cuts = (np.flatnonzero(table[data[:-1], data[1:]]) + 1).tolist() if len(data) else []
    return [raw[a:b] for a, b in zip([0, *cuts], [*cuts, len(raw)])] if raw else []


class FragmentCoder:
    """Encodes and decodes fragments, each distinct one once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.table = forced_boundaries(list(json.loads(tokenizer_json)["model"]["vocab"]))
        self.known: dict[bytes, tuple[str, int, str]] = {}
        self.long: list[bytes] = []

    def learn(self, parts: set[bytes]) -> None:
        """Encode the fragments not met before."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in parts if p not in self.known]
        coded = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)]
        back = self.tokenizer.decode_batch(coded, skip_special_tokens=False)
        self.long += [p for p in new if len(p) > LONGEST]
        self.known.update((p, (",".join(map(str, ids)), len(ids), text)) for p, ids, text in zip(new, coded, back))

    def encode(self, data: np.ndarray) -> tuple[str, int, str]:
        """Ids as comma-joined text, their number, and the decoded text."""
        parts = fragments(data, self.table)
        if not self.known.keys() >= (distinct := set(parts)):
            self.learn(distinct)
        found = [self.known[p] for p in parts]
        while self.long:
            del self.known[self.long.pop()]
        return ",".join([f[0] for f in found if f[1]]), sum([f[1] for f in found]), "".join([f[2] for f in found])


ENCODED = "doc_id long, n_tokens long, ids string, decoded string"
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def encode_texts(docs: DataFrame, tokenizer_json: str, digests: bool = False) -> DataFrame:
    """Token ids of every whole text and the text they decode to; with ``digests``, their SHA-256 instead.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers library. Null text
    counts as empty and has no tokens. Repeated rows give repeated results, an empty table none. Texts may have
    any length.
    """
    names = DIGESTS if digests else ENCODED

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = FragmentCoder(tokenizer_json)
        for batch in batches:
            for first, last, data, bounds in utf8_blocks(batch.column("text")):
                rows = []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    ids, n, back = coder.encode(data[a:b])
                    rows.append((n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(back.encode()).hexdigest())
                                if digests else (n, ids, back))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first).cast(pa.int64()), *map(pa.array, zip(*rows))],
                    names=[c.split()[0] for c in names.split(", ")])

    return text_rows(docs).mapInArrow(run, names)


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the byte-level ids of ``documents`` and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return encode_texts(read_table(spark, data_dir, "documents"), file.read(), digests=True)
