"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import pytest

from kestrel.llm import ranked_search
from kestrel.llm.ranked_search import benchmark_matches, ranked_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute(docs, queries, top):
    bags = [(i, Counter(words(text))) for i, text in docs if i is not None]
    bags = [(i, bag) for i, bag in bags if bag]
    count, total = len(bags), sum(bag.total() for _, bag in bags)
    holders = Counter(word for _, bag in bags for word in bag)
    out = {}
    for item, text in queries:
        weight = {w: math.floor(1000 * math.log((2 * count + 2) / (2 * holders[w] + 1))) for w in set(words(text))}
        rows = []
        for i, bag in bags:
            m = 50 + 50 * bag.total() * count // total
            score = sum(v * (1_000_000_000 * bag[w] // (1000 * bag[w] + 20 * m)) for w, v in weight.items() if bag[w])
            if score > 0:
                rows.append((-score, i))
        out |= {(item, k + 1): (i, -s) for k, (s, i) in enumerate(sorted(rows)[:top])}
    return out


def found(result, name="item_id"):
    rows = result.collect()
    out = {(r[name], r.rank): (r.doc_id, r.score) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("window, short", [(4096, 1 / 64), (50, 0.2), (7, 1.0), (16, 0.0)])
def test_ranks_equal_brute_force(spark, sf01, monkeypatch, window, short):
    monkeypatch.setattr(ranked_search, "WINDOW", window)
    monkeypatch.setattr(ranked_search, "SHORT", short)
    docs, queries = ([tuple(r) for r in spark.read.parquet(f"{sf01}/{table}.parquet").select(key, "text").collect()] for table, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert found(benchmark_matches(spark, sf01)) == brute(docs, queries, 50)


def test_odd_rows_and_several_passes(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 20)
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    # Made-up queries: a repeated id, null and empty texts, ties and words beyond ASCII.
    asked = [("a", "A b-two"), ("b", None), ("c", ""), ("d", "é É"), ("e", "ab;cd"), (None, "two")]
    queries = spark.createDataFrame([*((i, t, 1) for i, t in asked), ("a", "more", 1)], "item_id string, text string, doc_id long")
    want = brute(rows, [("a", "A b-two more"), *asked[1:]], 50)
    assert found(ranked_documents(odd_docs, queries)) == want and len({i for i, _ in want}) == 4
    assert ranked_documents(no_docs, queries).count() == 0 and ranked_documents(odd_docs, queries.limit(0)).count() == 0
