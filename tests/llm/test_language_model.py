"""Code lengths against a plain trie, word scores against plain counts."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from kestrel.llm import language_model as lm


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def trie(texts):
    follows = defaultdict(Counter)
    for text in texts:
        line = [lm.START] * lm.ORDER + [*lower(text).encode(), lm.END]
        for i in range(lm.ORDER, len(line)):
            for k in range(lm.ORDER + 1):
                follows[tuple(line[i - k:i])][line[i]] += 1
    return follows


def log_probability(follows, text):
    line, result = [lm.START] * lm.ORDER + [*lower(text).encode(), lm.END], 0.0
    for i in range(lm.ORDER, len(line)):
        gone = set()
        for k in range(lm.ORDER, -1, -1):
            offered = {s: n for s, n in follows.get(tuple(line[i - k:i]), {}).items() if s not in gone}
            total = sum(offered.values())
            if line[i] in offered:
                result += math.log10((2 * offered[line[i]] - 1) / (2 * total))
                break
            if offered:
                result += math.log10(len(offered) / (2 * total))
                gone |= set(offered)
        else:
            result -= math.log10(lm.SYMBOLS - len(gone))
    return result


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def check(rows, texts):
    follows = trie([t for i, t in texts if not held_out(i)])
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None]
    counts = Counter(w for i, t in texts if not held_out(i) for w in words(t))
    size = sum(counts.values())
    got = defaultdict(list)
    for r in rows:
        got[r.doc_id].append(r)
    assert len(rows) == len(texts)
    for i, t in texts:
        base = sum(math.log10((counts[w] + 0.5) / (size + 0.5 * (len(counts) + 1))) for w in words(t))
        score = log_probability(follows, t)
        assert any((r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), size)
                   and r.base_score == pytest.approx(base) and r.score == pytest.approx(score, rel=1e-5) for r in got[i])


def test_scores_equal_plain_trie(spark, odd_docs, no_docs, sf001, monkeypatch):
    monkeypatch.setattr(lm.lookup, "GROUP_BYTES", 40_000)
    check(lm.scored_texts(odd_docs).collect(), [(r.doc_id, r.text) for r in odd_docs.collect()])
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(60)
    check(lm.scored_texts(docs).collect(), docs.select("doc_id", "text").collect())
    assert lm.scored_texts(no_docs).count() == 0


def test_probabilities_sum_to_one():
    follows = trie(["abracadabra", "abab", "zé"])
    import numpy as np
    number = lambda context, symbol: int.from_bytes(bytes(reversed(context)) + bytes([symbol]), "big")
    triples = sorted((number(c, s), m) for c, n in follows.items() if len(c) == lm.SHORT for s, m in n.items())
    short = np.array([k for k, _ in triples], np.uint64), np.array([m for _, m in triples])
    for context in (b"abrac", b"xxxab", b"zzzzz"):
        key = lambda s: number(context, s)
        grams = {number(c, s): m for c, n in follows.items() if len(c) == lm.ORDER for s, m in n.items()}
        wanted = {key(s): 0 for s in range(256) if s != lm.START} | grams
        keys = np.array(sorted(wanted), np.uint64)
        lengths = dict(zip(keys.tolist(), lm.code_lengths(keys, np.array([wanted[int(k)] for k in keys]), short)))
        assert sum(10 ** lengths[key(s)] for s in range(256) if s != lm.START) == pytest.approx(1)
