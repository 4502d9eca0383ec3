"""Near-duplicate texts against a comparison of all pairs."""

import random
import re
from collections import Counter, defaultdict

from kestrel.llm import similar_sets
from tests.llm.test_near_vectors import roots


def token_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def check(rows, texts):
    sets, held = [token_set(t) for _, t in texts], defaultdict(set)
    for i, s in enumerate(sets):
        for t in s:
            held[t].add(i)
    links = []
    for i, s in enumerate(sets):
        for j, common in Counter(j for t in s for j in held[t] if j > i).items():
            if 100 * common >= 80 * (len(s) + len(sets[j]) - common):
                links.append((i, j))
    found = roots(range(len(texts)), links)
    least = {}
    for i, r in found.items():
        if texts[i][0] is not None:
            least[r] = min(least.get(r, texts[i][0]), texts[i][0])
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == Counter((texts[i][0], len(s), least.get(found[i])) for i, s in enumerate(sets))
    return len(links)


def test_groups_equal_all_pairs(spark, odd_docs, no_docs, sf01, monkeypatch):
    monkeypatch.setattr(similar_sets.lookup, "GROUP_BYTES", 300_000)
    check(similar_sets.near_duplicate_texts(odd_docs).collect(), [(r.doc_id, r.text) for r in odd_docs.collect()])
    # Made-up texts: a large family of copies with few or many words changed, and many texts around one common passage.
    random.seed(5)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    base, passage = [word() for _ in range(120)], [word() for _ in range(40)]
    texts = [" ".join(word() if random.random() < random.choice((0.005, 0.02, 0.05)) else w for w in base) for _ in range(150)]
    texts += [" ".join([word() for _ in range(random.randrange(12))] + passage) for _ in range(80)]
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    more = spark.createDataFrame([(100_000 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    both = docs.unionByName(more)
    assert check(similar_sets.near_duplicate_texts(both).collect(), both.collect()) > 500
    assert similar_sets.near_duplicate_texts(no_docs).count() == 0
