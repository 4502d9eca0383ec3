"""Text analytics over Spark: words, n-grams, tokens and group-distinctive terms.

Skew: a few users write a large share of all posts. Every operator here
reduces to distinct (token, user) pairs before any join, so one user's
contribution is bounded by the vocabulary, not by how much they write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import text as T
from kestrel.operators.relational import assign_groups, rank_top_n, top_k_per_group


def word_occurrences(df: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """One row per word occurrence: ``keys``, position (from 0) and word."""
    return df.select(*keys, F.posexplode(T.words(text)).alias("position", "word")) \
        .withColumn("position", F.col("position").cast("int"))


def word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of each word, ranked by count descending then word."""
    counts = (lines.select(F.explode(T.words(text)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return counts


def ngram_counts(lines: DataFrame, k: int, text: str = "value") -> DataFrame:
    """Frequency of every run of ``k`` words within a line (normalised text)."""
    grams = lines.select(F.explode(T.ngrams(T.nonempty_words(T.normalize_ascii(text)), k)).alias("ngram"))
    return grams.groupBy("ngram").agg(F.count(F.lit(1)).alias("n"))


def top_ngrams(lines: DataFrame, k: int, n: int, text: str = "value") -> DataFrame:
    """The ``n`` most frequent k-grams, ties by the words joined with a space."""
    counts = ngram_counts(lines, k, text).withColumn("_key", F.array_join("ngram", " "))
    return rank_top_n(counts, [F.desc("n"), F.asc("_key")], n).select("rank", "ngram", "n")


def token_users(posts: DataFrame, text: str = "text", user: str = "user_id") -> DataFrame:
    """Distinct (user_id, token) pairs; tokens are lower-cased words."""
    return (posts.select(F.col(user).alias("user_id"), F.explode(F.array_distinct(T.words(text))).alias("token"))
            .distinct())


def token_user_counts(pairs: DataFrame) -> DataFrame:
    """Distinct users per token from (user_id, token) pairs."""
    return pairs.groupBy("token").agg(F.count(F.lit(1)).alias("n_users"))


def frequent_tokens(counts: DataFrame, min_users: int = 100, n: int = 20) -> DataFrame:
    """Top ``n`` tokens by users among those with at least ``min_users``."""
    kept = counts.where(F.col("n_users") >= min_users)
    return rank_top_n(kept, [F.desc("n_users"), F.asc("token")], n).select("rank", "token", "n_users")


def relative_popularity(pairs: DataFrame, user_groups: DataFrame, min_users: int = 100,
                        default_group: int = 7) -> DataFrame:
    """log2(users of a group using a token / all users using it), frequent tokens only.

    Both counts are aggregated before they meet: users per (group, token)
    and users per token, each partially aggregated in the map tasks. The
    final join is between two tables bounded by groups x vocabulary, so a
    token that every user writes never gathers its users in one task.
    """
    totals = token_user_counts(pairs).where(F.col("n_users") >= min_users)
    grouped = assign_groups(pairs, user_groups, "user_id", "group_id", default_group)
    per_group = grouped.groupBy("group_id", "token").agg(F.count(F.lit(1)).alias("n_group_users"))
    return (per_group.join(totals, "token")
            .withColumn("score", F.log2(F.col("n_group_users") / F.col("n_users")))
            .select("group_id", "token", "n_group_users", "n_users", "score"))


def distinctive_tokens(popularity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring tokens per group, ties by token."""
    return top_k_per_group(popularity, ["group_id"], [F.desc("score"), F.asc("token")], k) \
        .select("group_id", "rank", "token", "score")


def tokenize(posts: DataFrame, text: str = "text", keys: tuple[str, ...] = ("line_id",),
             preserve_case: bool = False) -> DataFrame:
    """Typed tokens of post text after decoding HTML entities.

    One row per token: ``keys``, position, token and kind (phone, url,
    emoticon, html_tag, mention, hashtag, word, number, plain, ellipsis,
    other). Unless ``preserve_case``, tokens are lower-cased except URLs and
    emoticons, whose case carries meaning.
    """
    decoded = T.decode_entities(F.col(text))
    toks = posts.select(*keys, F.posexplode(F.regexp_extract_all(decoded, F.lit(T.TOKEN_PATTERN), 0)).alias("position", "token"))
    toks = toks.withColumn("kind", T.token_class(F.col("token"))).withColumn("position", F.col("position").cast("int"))
    if not preserve_case:
        toks = toks.withColumn("token", F.when(F.col("kind").isin(*T.CASE_KEPT), F.col("token")).otherwise(F.lower("token")))
    return toks
