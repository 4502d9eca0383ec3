"""Personal data in text by weak supervision, with DataFrame functions only.

Strict patterns give the certain spans. Wider patterns (written-out e-mail addresses, local phone
numbers, long IP addresses, numbers that run into others beside them) only propose: labelers for format, known
prefixes and endings, nearby words and clean edges vote on every proposal, expectation-maximisation
estimates how far each labeler can be trusted, and a span classifier trained on the resulting
probabilities decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import text_rows, through_table
from kestrel.sources.files import read_table

KINDS = ("email", "ip", "card", "phone")

# Possessive groups match what the plain ones do, without a stack that grows with the match. A match starts only where a run
# of its characters does, or right behind the last match (``\G``), so that a long run is not tried again from each character.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63})++",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9])[0-9]{4}([-./_ ]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\1?[0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"
             r"|(?<![0-9+().-])(?<!\) |[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9.-])",
}
# What a text must hold for a pattern to be worth running.
NEEDS = {"email": "@", "phone": "+"}
DIGITS = r"[0-9][0-9.\x20-]{5}"
WIDE_HINT = r"[\[(](?:at|[0-9]{3})[\])]|[0-9][-. /_][0-9]{3}|[0-9]{16}|[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:"

# Gazetteers: common endings of host names, first digits of card issuers, area code forms, address ranges in use.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|io|info|de|fr|es|it|uk|eu|example)$",
    "ip": r"^(?i:2[0-9a-f]{3}|f[cde][0-9a-f]{2}):",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+|\(?[2-9])",
}
# Words that announce each kind shortly before it.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|address)\b",
    "ip": r"(?i)\b(?:ip|ipv6|host|server|address|login|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|debit|payment|pay)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|text|number)\b",
}
NEAR = 32
VOTES = ("format", "known", "context", "edges")
ROUNDS = 30
# A proposal is taken from this probability on.
ACCEPT = 0.9


def matches(text: Column, pattern: str, kind: str, strict: bool) -> Column:
    """Every match with the length of the text since the match before it and the last characters of that text."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    # Zipped before the lambda, which would otherwise split the whole text again for every match.
    zipped = F.filter(F.arrays_zip(found, gaps, F.slice(gaps, F.lit(2), F.size(gaps))), lambda m: m["0"].isNotNull())
    return F.transform(zipped, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), i.alias("nth"), F.char_length(m["1"]).alias("gap"),
        m["0"].alias("found"), F.right(m["1"], F.lit(NEAR)).alias("before"), F.left(m["2"], F.lit(1)).alias("after")))


def by_kind(patterns: dict[str, Column]) -> Column:
    """The value for the row's kind."""
    first, *others = KINDS
    value = F.when(F.col("kind") == first, patterns[first])
    for kind in others:
        value = value.when(F.col("kind") == kind, patterns[kind])
    return value


def luhn(digits: Column) -> Column:
    """True when a string of digits has a right check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10 == 0


def well_formed(found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.length(digits)
    small = F.forall(F.split(found, r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return by_kind({"email": F.lit(True), "ip": ~F.col("strict") | small, "phone": F.when(found.startswith("+"), n.between(9, 15)).otherwise(n == 10),
                    "card": F.when(n.between(12, 19), luhn(digits)).otherwise(False)})


def candidate_spans(docs: DataFrame) -> DataFrame:
    """One row per match, and one without a match for texts that have none.

    ``row, doc_id, kind, strict, start, end, found, before, after, format``: positions in code points, end exclusive.
    """
    text, found = F.col("text"), []
    none = matches(F.lit(""), "x", "email", True)
    for kind in KINDS:
        hint = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike(DIGITS)
        found.append(F.when(hint if kind != "ip" else text.rlike(r"[0-9]\.[0-9]"), matches(text, STRICT[kind], kind, True)).otherwise(none))
    found += [F.when(text.rlike(WIDE_HINT), matches(text, WIDE[kind], kind, False)).otherwise(none) for kind in KINDS]
    rows = text_rows(docs).withColumn("row", F.monotonically_increasing_id()) \
        .select("row", "doc_id", F.explode_outer(F.concat(*found)).alias("m")).select("row", "doc_id", "m.*")
    earlier = Window.partitionBy("row", "kind", "strict").orderBy("nth")
    end = F.sum(F.col("gap") + F.char_length("found")).over(earlier)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.char_length("found")).withColumn("format", well_formed(F.col("found"))) \
        .drop("gap", "nth")


def proposals(spans: DataFrame) -> DataFrame:
    """The spans of the wide patterns that no strict span overlaps, with the labelers' votes."""
    # Two running frames, one from each end: a frame that reaches forward is computed anew for every row.
    onward = Window.partitionBy("row").orderBy("start", "end", F.desc("strict")).rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end"), "strict").rowsBetween(Window.unboundedPreceding, -1)
    certain = F.col("strict") & F.col("format")
    reach = F.max(F.when(certain, F.col("end"))).over(onward)
    following = F.min(F.when(certain, F.col("start"))).over(back)
    free = (F.coalesce(reach, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    voted = spans.where("kind is not null").withColumn("free", free).where("free and not strict")
    return voted.withColumns({
        "known": by_kind({k: F.col("found").rlike(KNOWN[k]) for k in KINDS}),
        "context": by_kind({k: F.col("before").rlike(CONTEXT[k]) for k in KINDS}),
        "edges": ~F.col("before").rlike(r"[\p{L}\p{N}_/=-]$") & ~F.col("after").rlike(r"[\p{L}\p{N}_/=-]"),
        "shape": F.substring(F.regexp_replace(F.regexp_replace("found", "[0-9]+", "9"), "[A-Za-z]+", "a"), 1, 12),
    })


def estimate_reliability(patterns: list[tuple[tuple[bool, ...], int]]) -> dict[tuple[bool, ...], float]:
    """Probability that a span is personal data, for each pattern of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth. Counts are smoothed, so that a few spans keep
    close to the starting belief: a labeler says yes for 4 in 5 true spans and 1 in 5 others.
    """
    n = len(VOTES)
    share, right, wrong = 0.5, [0.8] * n, [0.2] * n
    belief: dict[tuple[bool, ...], float] = {}
    for _ in range(ROUNDS):
        for votes, _ in patterns:
            yes = math.log(share) + sum(math.log(p if v else 1 - p) for v, p in zip(votes, right))
            no = math.log(1 - share) + sum(math.log(p if v else 1 - p) for v, p in zip(votes, wrong))
            belief[votes] = 1 / (1 + math.exp(min(no - yes, 500)))
        true = sum(c * belief[v] for v, c in patterns)
        false = sum(c * (1 - belief[v]) for v, c in patterns)
        share = (true + 5) / (true + false + 10)
        right = [(sum(c * belief[v] for v, c in patterns if v[k]) + 8) / (true + 10) for k in range(n)]
        wrong = [(sum(c * (1 - belief[v]) for v, c in patterns if v[k]) + 2) / (false + 10) for k in range(n)]
    return belief


def classify(proposed: DataFrame) -> DataFrame:
    """Adds ``probability``: a naive Bayes span classifier over kind, votes and shape, fitted to the estimated beliefs."""
    counted = proposed.groupBy("kind", *VOTES).agg(F.count(F.lit(1)).alias("n")).collect()
    beliefs = [(kind, *votes, p) for kind in KINDS for votes, p in estimate_reliability(
        [(tuple(bool(r[v]) for v in VOTES), r["n"]) for r in counted if r["kind"] == kind]).items()]
    schema = "kind string, " + ", ".join(f"{v} boolean" for v in VOTES) + ", belief double"
    believed = proposed.join(F.broadcast(proposed.sparkSession.createDataFrame(beliefs, schema)), ["kind", *VOTES])
    # A shape has at most 12 signs out of a small set; only those seen often enough to matter are told apart.
    shapes = believed.groupBy("kind", "shape").agg(F.sum("belief").alias("yes"), F.sum(1 - F.col("belief")).alias("no"))
    lift = F.log((F.col("yes") + 2) / (F.col("no") + 2))
    overall = Window.partitionBy("kind")
    base = F.log((F.sum("yes").over(overall) + 2) / (F.sum("no").over(overall) + 2))
    weights = shapes.select("kind", "shape", (lift - base).alias("weight"))
    odds = F.log(F.col("belief") / (1 - F.col("belief"))) + F.col("weight")
    return believed.join(weights, ["kind", "shape"]).withColumn("probability", 1 / (1 + F.exp(-odds)))


def personal_data(docs: DataFrame) -> DataFrame:
    """Every personal-data span: ``row, doc_id, kind, start, end, strict``; texts without any give one row without a kind.

    Null text counts as empty. ``row`` tells input rows apart, so repeated rows and ids do no harm.
    """
    spans = through_table(candidate_spans(docs), "spans")
    accepted = classify(through_table(proposals(spans), "proposals")).where(F.col("probability") >= ACCEPT)
    columns = ["row", "doc_id", "kind", "start", "end", "strict"]
    rows = spans.select("row", "doc_id").distinct().select("row", "doc_id", *[F.lit(None).cast(t).alias(c) for c, t in
                                                           (("kind", "string"), ("start", "long"), ("end", "long"), ("strict", "boolean"))])
    return rows.unionByName(spans.where("strict and format").select(columns)).unionByName(accepted.select(columns))


def span_lists(spans: DataFrame) -> DataFrame:
    """Per input row the spans in order, ``all`` and only the strict ones, ``base``."""
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", order.alias("order"), "end", "kind", "strict"))
    listed = spans.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("all"))
    return listed.withColumn("base", F.filter("all", lambda s: s["strict"]))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; all other columns stay as they are."""
    row = F.xxhash64("doc_id", "text")
    spans = personal_data(docs.select(row.alias("doc_id"), "text")).where("kind is not null")
    found = span_lists(spans).select(F.col("doc_id").alias("_id"), F.col("all").alias("_spans")).dropDuplicates(["_id"])
    # Of overlapping spans the earlier one is replaced and the later one's rest goes with it.
    text = F.aggregate(
        "_spans", F.struct(F.lit(1).cast("long").alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda a, s: F.when(s["end"] < a["at"], a).otherwise(F.struct(
            (s["end"] + 1).alias("at"), F.when(s["start"] + 1 < a["at"], a["parts"]).otherwise(F.concat(a["parts"], F.array(
                F.substring(F.col("text"), a["at"].cast("int"), (s["start"] + 1 - a["at"]).cast("int")), F.concat(F.lit("["), s["kind"], F.lit("]"))))).alias("parts"))),
        lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(F.col("text"), a["at"].cast("int"), F.lit(2**31 - 1))))
    joined = docs.join(found, row == F.col("_id"), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(text)).select(docs.columns)


def span_digests(docs: DataFrame) -> DataFrame:
    """Per text the number of strict spans of each kind, a digest of them, and all spans as ``kind:start:end``."""
    text = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind))
    return span_lists(personal_data(docs)).select(
        "doc_id", *[number(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(text("base").cast("binary"), 256).alias("base_sha256"), text("all").alias("spans"))


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return span_digests(read_table(spark, data_dir, "documents"))
