"""Personal-data spans against a plain version of the strict patterns, and made-up cases for the wide ones."""

import hashlib
import re
import time

from kestrel.llm import private_data

KINDS = ("email", "ip", "card", "phone")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def strict_spans(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    spans = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(patterns[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else None,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                spans.append((m.start(), k, m.end()))
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


# Invented contact data for the test.
CASES = ["mail ann.b@mail.example.com, or x@y@z.org", "1.2.3.4.5 and 300.1.1.1 and 001.002.003.255", "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
         "+1 (988) 555-2485 or +123", "🙂é +49 30 1234567 a@b.c", "9" * 20_000, "1 " * 9_000, "a@b.co" * 300, "@", "+", "4111111111111111 192.168.0.1"]


def check(rows, texts):
    left = {(i, hashlib.sha256(strict_spans(t or "").encode()).hexdigest()) for i, t in texts}
    assert {(r.doc_id, r.base_sha256) for r in rows} == left and len(rows) == len(texts)


def test_strict_spans_equal_plain_version(spark, odd_docs, no_docs, sf01):
    cases = spark.createDataFrame(list(enumerate(CASES)), "doc_id long, text string")
    rows = private_data.span_digests(cases).collect()
    check(rows, list(enumerate(CASES)))
    row = next(r for r in rows if r.doc_id == 10)
    assert (row.n_card, row.n_ip, row.spans) == (0, 1, "card:0:16,ip:17:28")
    check(private_data.span_digests(odd_docs).collect(), [(r.doc_id, r.text) for r in odd_docs.collect()])
    assert private_data.span_digests(no_docs).count() == 0
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = private_data.span_digests(docs).collect()
    by_id = {r.doc_id: r.spans for r in rows}
    check(rows, docs.select("doc_id", "text").collect())
    assert all(set(strict_spans(t).split(",")) <= {*by_id[i].split(","), ""} for i, t in docs.select("doc_id", "text").collect())


def test_time_follows_the_length_of_unbroken_runs(spark):
    # Made-up texts as embedded data leaves them: tried again from each character, they would take hours.
    texts = ["x" * 1_000_000 + " a@b.org " + "y" * 1_000_000, "@" + "z" * 1_000_000, "1.2 " + "7" * 1_000_000 + ".5"]
    started = time.monotonic()
    rows = {r.doc_id: r for r in private_data.span_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows[0].spans == "email:1000001:1000008" and (rows[1].spans, rows[2].spans) == ("", "")
    assert time.monotonic() - started < 60


def test_labelers_add_wide_spans_and_redaction_removes_all(spark):
    # Invented contact data for the test.
    texts = ["please call (212) 555-0187 today", "mail to ann (at) host (dot) com now", "order 212-555-0187x is late", "ip a@b.org, 5",
             "or +1 (269) 555-3296 4524132264652876 here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in private_data.span_digests(docs).collect()}
    assert found == {0: "phone:12:26", 1: "email:8:31", 2: "", 3: "email:3:10", 4: "phone:3:20,card:21:37"}
    clean = {r.doc_id: r.text for r in private_data.redacted(docs).collect()}
    assert clean == {0: "please call [phone] today", 1: "mail to [email] now", 2: texts[2], 3: "ip [email], 5", 4: "or [phone] [card] here"}


def test_reliable_labelers_outweigh_a_noisy_one():
    patterns = [((True, True, True, False), 400), ((False, False, False, True), 400), ((True, True, True, True), 400), ((False, False, False, False), 400)]
    belief = private_data.estimate_reliability(patterns)
    assert belief[True, True, True, False] > 0.99 and belief[False, False, False, True] < 0.01
