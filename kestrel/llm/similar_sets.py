"""Near-duplicate texts: an exact Jaccard join of word n-grams under several global orders.

Two sets this similar must share a token among the first few of each, whatever order of tokens is
used. The orders here put rare tokens first and break ties in different ways; a pair is compared only
if every order finds it. Texts with too many tokens found nowhere else drop out before any pair is made.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import lookup
from kestrel.llm.common import through_table, utf8_blocks
from kestrel.llm.components import components
from kestrel.llm.words import word_hashes
from kestrel.sources.files import read_table

WORDS = 5
PERCENT = 80
TOKEN = 0
ORDERS = 3
# Rounds that compare the members of a token group with one of them before all remaining pairs.
STAR_ROUNDS = 2


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``owner, token`` of the distinct word n-grams of each text, sorted; a shorter text is one n-gram."""
    owner, words = word_hashes(data, bounds)
    rolled, parts = words, []
    for n in range(1, WORDS + 1):
        if n > 1:
            rolled = lookup.mixed(rolled[:-1]) + words[n - 1:] if len(rolled) else rolled
        whole = owner[:len(rolled)] == owner[n - 1:] if len(rolled) else np.zeros(0, bool)
        if n < WORDS:  # only texts of exactly n words
            size = np.bincount(owner, minlength=len(bounds) - 1)
            whole = whole & (size[owner[:len(rolled)]] == n)
        parts.append((owner[:len(rolled)][whole], lookup.mixed(rolled[whole] + np.uint64(n))))
    owner, token = (np.concatenate(p) for p in zip(*parts))
    order = np.lexsort((token, owner))
    owner, token = owner[order], token[order]
    first = np.append(True, (owner[1:] != owner[:-1]) | (token[1:] != token[:-1]))[:len(owner)]
    return owner[first], token[first]


def short(tokens: np.ndarray) -> np.ndarray:
    """48 bits of each token, enough to tell how common it is."""
    return tokens >> np.uint64(16)


def held_tokens(table: pa.Table, count: bool = True) -> Iterable[lookup.Keys]:
    parts = [lookup.tally(short(shingles(data, bounds)[1])) for _, _, data, bounds in utf8_blocks(table.column("text"))]
    return [(TOKEN, *lookup.counted(parts))]


def bucket_of(kind: int, keys: np.ndarray) -> np.ndarray:
    return keys << np.uint64(16)


def texts_held(kind: int, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int, int]:
    """In how many texts each token is found; all beyond 254 are equally common."""
    return np.minimum(counts, 255).astype(np.uint8), 0, 0


SETS = "doc_id long, n_shingles long, shared long, class long, tokens array<long>, " + ", ".join(f"first_{k} array<long>" for k in range(ORDERS))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles`` of every text, and for those that may have a partner their set and its first tokens by each order.

    ``class`` is the same for equal sets, ``shared`` the number of tokens also found in other texts.
    """
    rows, n = lookup.in_groups(docs)
    answers = lookup.ask(rows, n, held_tokens, bucket_of, texts_held)

    def finish(table: pa.Table, known: dict[int, lookup.Values]) -> pa.Table:
        result = []
        for first, last, data, bounds in utf8_blocks(table.column("text")):
            owner, token = shingles(data, bounds)
            common = known[TOKEN](short(token))
            ends = np.searchsorted(owner, np.arange(last - first + 1))
            shared = np.append(0, np.cumsum(common > 1))[ends]
            for a, b, s in zip(ends[:-1].tolist(), ends[1:].tolist(), np.diff(shared).tolist()):
                size = b - a
                if not size or 100 * s < PERCENT * size:  # too few tokens are found elsewhere
                    result.append((size, s, *[None] * (2 + ORDERS)))
                    continue
                own, seen = token[a:b], common[a:b]
                most, prefixes, tie = size + (-PERCENT * size) // 100 + 1, [], own
                for _ in range(ORDERS):
                    order = np.lexsort((tie, seen))[:most]
                    prefixes.append(own[order][seen[order] > 1].view(np.int64))
                    tie = lookup.mixed(tie)
                name = int(lookup.mixed(own).sum(dtype=np.uint64).view(np.int64))
                result.append((size, s, name, own.view(np.int64), *prefixes))
        columns = list(zip(*result)) or [[]] * (4 + ORDERS)
        kinds = [pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * (1 + ORDERS)]
        return pa.table([table.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, kinds)]], names=[c.split()[0] for c in SETS.split(", ")])

    return through_table(lookup.tell(rows, answers, n, held_tokens, bucket_of, {TOKEN: np.uint8}, finish, SETS), "shingle-sets")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of classes that every order finds and whose sets are similar enough."""
    side = lambda x: sets.select(*[F.col(c).alias(x if c == "class" else f"{x}_{c}") for c in ("class", "tokens", *[f"first_{k}" for k in range(1, ORDERS)])])
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    for k in range(1, ORDERS):
        both = both.where(F.arrays_overlap(f"a_first_{k}", f"b_first_{k}"))
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return both.withColumn("common", common).where(100 * F.col("common") >= PERCENT * (F.size("a_tokens") + F.size("b_tokens") - F.col("common"))).select("a", "b")


def similar_classes(sets: DataFrame) -> DataFrame:
    """``node, root``: the classes that are linked to others, directly or through others.

    All pairs of a token group could be links, but pairs already joined need no comparison. So a few rounds
    compare every member with one of its group; then the members outside the main component of a group are
    compared with all others there. No link between two components can be missed.

    Of the tokens that two sets have in common, the first by the global order tells most: all others stand
    behind it in both sets. ``ahead`` counts what is left from a token on and so bounds the overlap.
    """
    members = through_table(sets.select("class", "shared", F.size("tokens").alias("n"), F.posexplode("first_0").alias("place", "token"))
                            .select("class", "token", F.struct("n", "shared", (F.col("shared") - F.col("place")).alias("ahead")).alias("size")), "first-tokens")
    links, roots = None, None
    central = F.col("size.n") - F.col("size.shared")  # what others copied has few tokens of its own
    for turn in range(STAR_ROUNDS + 1):
        placed = members.withColumn("root", F.col("class")) if roots is None else \
            members.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
        groups = placed.groupBy("token").agg(F.min_by(F.struct("class", "root", "size"), F.struct(central if turn == 0 else F.lit(0), F.xxhash64("class", F.lit(turn)))).alias("hub"), F.min("root").alias("low"), F.max("root").alias("high")) \
            .where("low <> high").select("token", "hub")
        outside = placed.join(groups, "token").where(F.col("root") != F.col("hub.root"))
        if turn < STAR_ROUNDS:
            pairs = outside.select("class", "size", F.col("hub.class").alias("other"), F.col("hub.size").alias("other_size"))
        else:
            others = placed.select("token", F.col("class").alias("other"), F.col("size").alias("other_size"), F.col("root").alias("other_root"))
            pairs = outside.join(others, "token").where("root <> other_root")
        most = F.least("size.ahead", "other_size.ahead")
        alike = 100 * most >= PERCENT * (F.col("size.n") + F.col("other_size.n") - most)
        pairs = through_table(pairs.where(alike).select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct(), "set-pairs")
        found = through_table(verified(pairs, sets), "set-links")
        links = found if links is None else links.unionByName(found)
        roots = components(links)
    return roots


def near_duplicate_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every text.

    Texts link when their sets of five-word sequences (A-Z as a-z) have a Jaccard similarity of 0.8 or more;
    ``component_id`` is the smallest id that links lead to. Null, empty and blank texts have no set and link with
    nothing. Repeated rows and ids count as texts of their own.
    """
    every = shingle_sets(docs)
    sets = through_table(every.where("class is not null").groupBy("class").agg(
        *[F.first(c).alias(c) for c in ("tokens", *[f"first_{k}" for k in range(ORDERS)])], F.first("shared").alias("shared"), F.min("doc_id").alias("least")), "distinct-sets")
    known = sets.select("class", "least").join(similar_classes(sets).withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = known.groupBy("root").agg(F.min("least").alias("component_id"))
    return every.select("doc_id", "n_shingles", "class").join(known.join(smallest, "root").select("class", "component_id"), "class", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_texts(read_table(spark, data_dir, "documents"))
