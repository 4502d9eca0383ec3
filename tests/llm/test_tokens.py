"""Exact copies, token ids and packing against plain one-machine versions."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kestrel.llm import bpe, exact_dedup, packing


def read(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_copies_equal_grouping(spark, odd_docs, no_docs):
    rows = odd_docs.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    want = Counter((i, min(x for x in ids if x is not None), len(ids), sha(t)) for t, ids in groups.items() for i in ids)
    for share in (0.002, 0.2):
        got = exact_dedup.exact_duplicates(odd_docs, share).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    left = exact_dedup.without_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len(groups)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_ids_equal_the_library(odd_docs, no_docs):
    content = read("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(content)
    got = {(r.doc_id, r.decoded): r for r in bpe.encode_texts(odd_docs, content).collect()}
    for r in odd_docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        row = got[r.doc_id, tokenizer.decode(ids, skip_special_tokens=False)]
        assert row.ids == ",".join(map(str, ids)) and row.n_tokens == len(ids)
    assert bpe.encode_texts(no_docs, content).count() == 0


CODERS = {}


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("abT's  \n\n\t.'  é1,<|>\x01Σ\ŕİ")) | st.characters(codec="utf-8"), max_size=40))
def test_any_text_encodes_like_the_library(text):
    for name, kind in (("byte_bpe_50k.json", bpe.FragmentCoder), ("word_bpe_49k.json", packing.WordCoder)):
        if name not in CODERS:
            CODERS[name] = kind(read(name)), Tokenizer.from_str(read(name))
        coder, library = CODERS[name]
        for t in (text, f"{text}<|endoftext|> {text}"):
            want = library.encode(t, add_special_tokens=False).ids
            if kind is bpe.FragmentCoder:
                assert coder.encode(np.frombuffer(t.encode(), np.uint8)) == (",".join(map(str, want)), len(want), library.decode(want, skip_special_tokens=False))
            else:
                assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode([t.encode(), b"a"])] == [want, [320]]


def check_packing(rows, texts, capacity):
    tokenizer = Tokenizer.from_str(read("word_bpe_49k.json"))
    want = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k, a in enumerate(range(0, len(ids), capacity)):
            part = ids[a:a + capacity]
            want.append((doc_id, k, a, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == Counter(want)
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence), -(-sum(w[3] for w in want) // capacity)


def test_packing_is_whole_and_tight(spark, odd_docs, no_docs, sf01):
    content = packing.word_tokenizer()
    rows = packing.packed_documents(odd_docs, content, 64).collect()
    used, least = check_packing(rows, [(r.doc_id, r.text) for r in odd_docs.collect()], 64)
    assert used <= least + 1
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    used, least = check_packing(packing.packed_documents(docs, content).collect(), docs.select("doc_id", "text").collect(), 4096)
    assert used <= least + 1
    assert packing.packed_documents(no_docs, content).count() == 0


def test_plan_uses_every_piece_and_few_sequences():
    counts = {6: 4, 5: 4, 4: 3, 3: 2, 1: 1}
    plan = packing.plan_sequences(counts, 10)
    assert sum((Counter({s: n * t for s, n in Counter(f).items()}) for t, f in plan), Counter()) == Counter(counts)
    assert all(sum(f) <= 10 for _, f in plan) and sum(t for t, _ in plan) == 7


def test_many_tiny_pieces_share_sequences(spark):
    # Made-up documents without text: each is one piece that holds the end id alone.
    empty = spark.range(10_000).selectExpr("id AS doc_id", "CAST(NULL AS string) AS text")
    rows = packing.packed_documents(empty, packing.word_tokenizer()).collect()
    assert check_packing(rows, [(i, None) for i in range(10_000)], 4096) == (3, 3)
    assert sum(t for t, _ in packing.plan_sequences({4096: 1, 2: 5_000, 1: 100_000})) == 28


def test_search_leaves_hopeless_fillings():
    # 700 and all small sizes leave 90 free, whatever small ones are left out; only 500 twice is exact.
    left = Counter({700: 1, 500: 2} | {size: 1 for size in range(1, 21)})
    assert packing.complete(1000, sorted(left, reverse=True), left) == [500, 500]


def test_long_unbroken_texts_are_not_remembered():
    # Made-up texts without blanks, as Chinese or Japanese pages have them.
    texts = ["语言模型" * 200 + str(k) + "。" for k in range(5)]
    coder, words = bpe.FragmentCoder(read("byte_bpe_50k.json")), packing.WordCoder(read("word_bpe_49k.json"))
    plain = [Tokenizer.from_str(read(name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")]
    for text in texts:
        data = text.encode()
        assert coder.encode(np.frombuffer(data, np.uint8))[0] == ",".join(map(str, plain[0].encode(text, add_special_tokens=False).ids))
        assert np.frombuffer(next(iter(words.encode([data]))), "<u4").tolist() == plain[1].encode(text, add_special_tokens=False).ids
    assert not coder.known and not words
