"""Repeated strings against a plain table of all strings."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kestrel.llm import repeats


def plain(texts, keep_first):
    places, size = defaultdict(list), repeats.LENGTH
    for k, (_, t) in enumerate(texts):
        data = (t or "").encode()
        for i in range(len(data) - size + 1):
            places[data[i:i + size]].append((k, i))
    gone = [np.zeros(len((t or "").encode()), bool) for _, t in texts]
    for found in places.values():
        for k, i in found[1 if keep_first else 0:] if len(found) > 1 else ():
            gone[k][i:i + size] = True
    return Counter((d, len(g), int(g.sum()), len(repeats.runs(g)[0]), np.frombuffer((t or "").encode(), np.uint8)[~g].tobytes()) for (d, t), g in zip(texts, gone))


@pytest.mark.parametrize("keep_first", [False, True])
def test_removed_bytes_equal_plain_table(spark, odd_docs, no_docs, keep_first, monkeypatch):
    random.seed(2)
    word = lambda: "".join(random.choices("abcdeéf", k=random.randrange(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(90), text(70), text(400)]
    # Made-up texts with shared passages, near copies and repeats within one text.
    texts = [text(random.randrange(100)) + random.choice(passages) + text(random.randrange(60)) + random.choice(["", *passages]) for _ in range(60)]
    texts += [texts[0][:k] + "X" + texts[0][k:] for k in (50, 399, 400, 401, 900)] + [texts[1], texts[1], "ab" * 700, "x" * 401, "x" * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for together in (2_000, 3):
        monkeypatch.setattr(repeats, "TOGETHER", together)
        got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs, keep_first).collect())
        assert got == plain(list(enumerate(texts)), keep_first)
    if not keep_first:
        rows = [(r.doc_id, r.text) for r in odd_docs.collect() if len(r.text or "") < 40_000]
        got = repeats.without_repeats(odd_docs.where("length(coalesce(text, '')) < 40000"), keep_first).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == plain(rows, keep_first)
        assert repeats.without_repeats(no_docs).count() == 0


def test_previous_smaller():
    values = np.random.default_rng(1).permutation(200)
    want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(200)]
    assert repeats.previous_smaller(values).tolist() == want


def test_kept_text_of_all_documents(spark, sf01):
    docs = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    size = repeats.LENGTH
    starts = [np.fromiter((hash(data[i:i + size]) for i in range(len(data) - size + 1)), np.int64) for _, data in docs]
    names, counts = np.unique(np.concatenate(starts), return_counts=True)
    want, often = {}, names[counts > 1]
    for (doc_id, data), found in zip(docs, starts):
        gone = np.zeros(len(data) + 1, int)
        for i in np.flatnonzero(often[np.minimum(np.searchsorted(often, found), len(often) - 1)] == found):
            gone[i] += 1
            gone[i + size] -= 1
        want[doc_id] = np.frombuffer(data, np.uint8)[np.cumsum(gone[:-1]) == 0].tobytes()
    got = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(spark.read.parquet(f"{sf01}/documents.parquet"), False).collect()}
    assert got == want
