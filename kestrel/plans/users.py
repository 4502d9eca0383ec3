"""What posts tell about their authors: who is reposted by whom, and which group a user's words suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.links import link_scores
from kestrel.operators.text import token_users
from kestrel.plans.posts import UNLISTED_GROUP, VALID_POSTS_SQL
from kestrel.session import cut_lineage
from kestrel.sources.files import read_table
from kestrel.sources.posts import valid_posts

# Scores that differ by less are a tie.
TIE = 1e-6


def repost_links(lines: DataFrame) -> DataFrame:
    """Distinct ``source, target``: authors of valid posts and the users they repost, themselves left out."""
    reposted = F.from_json("value", "retweeted_status struct<user:struct<id_str:variant>>")["retweeted_status"]["user"]["id_str"]
    # The one-element explode keeps the parse from being repeated for each use.
    rows = valid_posts(lines, keep=("value",)).select(F.col("user_id").alias("source"), F.explode(F.array(reposted)).alias("id"))
    target = F.expr("CASE WHEN schema_of_variant(id) = 'STRING' THEN variant_get(id, '$', 'string') END")
    return rows.select("source", target.alias("target")).where(F.col("source") != F.col("target")).distinct()


def repost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by how much others repost them, where a repost by a much reposted user weighs more."""
    lines = read_table(spark, data_dir, "post_lines").select("line_id", "value")
    return link_scores(repost_links(lines)).select(F.col("node").alias("user_id"), F.col("n_sources").alias("n_reposters"), "score")


def forecast_groups(users: DataFrame, pairs: DataFrame, unlisted: int = UNLISTED_GROUP) -> DataFrame:
    """The group that each user's tokens suggest, judged from all other listed users: user_id, group_id, n_tokens, predicted.

    ``users`` has user_id and group_id (null if unlisted), ``pairs`` the distinct user_id and token; both are read
    several times, so they should be written tables. Groups are few: their totals are one short list in every task. A user's
    own tokens are taken out of the counts instead of counting anew for each user. A group's score is its log share of the
    users plus, for every token that others use, ln((users of the group with it + 1) / (tokens of the group + distinct tokens)).
    Users and tokens grow with the posts, so the joins on them are sorted ones, which send no table through the driver.
    """
    users, listed = users.hint("merge"), users.where(F.col("group_id").isNotNull()).hint("merge")
    by_group = pairs.join(listed, "user_id").groupBy("token", "group_id").agg(F.count(F.lit(1)).alias("n"))
    tokens = cut_lineage(by_group.groupBy("token").agg(F.map_from_entries(F.collect_list(F.struct("group_id", "n"))).alias("groups"), F.sum("n").alias("n_all")))
    n_distinct = tokens.count()
    sizes = {r["group_id"]: r["n"] for r in listed.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    sums = {r["g"]: r["n"] for r in tokens.select(F.explode("groups").alias("g", "n")).groupBy("g").agg(F.sum("n").alias("n")).collect()}
    totals = F.array(*(F.struct(F.lit(g).cast("int").alias("group"), F.lit(n).cast("bigint").alias("users"), F.lit(sums.get(g, 0)).cast("bigint").alias("tokens"))
                       for g, n in sorted(sizes.items())))

    own = F.when(F.col("group_id").isNotNull(), 1).otherwise(0)
    uses = pairs.join(users, "user_id").join(tokens.hint("merge"), "token", "left")
    others = F.coalesce(F.col("n_all"), F.lit(0)) - own
    # A group without the token adds ln(1) = 0, so only the groups in the token's map count.
    weights = F.explode_outer(F.when(others > 0, F.col("groups"))).alias("g", "n")
    known = F.when(others > 0, 1).otherwise(0)
    counts = uses.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_own"), F.sum(known).alias("n_tokens"))
    logs = (uses.select("user_id", "group_id", weights).where(F.col("g").isNotNull())
            .groupBy("user_id", "g").agg(F.sum(F.log(F.col("n") + 1 - F.when(F.col("g") == F.col("group_id"), 1).otherwise(0))).alias("s"))
            .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("g", "s"))).alias("logs")))
    rows = users.join(counts.hint("merge"), "user_id", "left").join(logs.hint("merge"), "user_id", "left").fillna(0, ["n_own", "n_tokens"])
    if not sizes:
        return rows.select("user_id", F.lit(unlisted).alias("group_id"), "n_tokens", F.lit(None).cast("int").alias("predicted"))
    # Of a listed user's tokens, those that no other listed user has are not among the distinct ones.
    distinct = F.lit(n_distinct) - F.when(F.col("group_id").isNotNull(), F.col("n_own") - F.col("n_tokens")).otherwise(0)

    def score(t):
        mine = F.when(t["group"] == F.col("group_id"), 1).otherwise(0)
        fit = F.coalesce(F.try_element_at("logs", t["group"]), F.lit(0.0)) - F.col("n_tokens") * F.log(t["tokens"] - mine * F.col("n_own") + distinct)
        share = F.log((t["users"] - mine) / F.when(F.lit(sum(sizes.values())) > own, F.lit(sum(sizes.values())) - own))
        return F.struct(t["group"].alias("group"), (share + F.when(F.col("n_tokens") > 0, fit).otherwise(0.0)).alias("score"))

    # The logarithm of an empty group is null, which leaves the group out.
    scored = rows.withColumn("scores", F.filter(F.transform(totals, score), lambda s: s["score"].isNotNull()))
    best = F.array_max(F.transform("scores", lambda s: s["score"]))
    scored = scored.withColumn("best", best)
    near = F.filter("scores", lambda s: s["score"] >= F.col("best") - TIE)
    return scored.select("user_id", F.coalesce("group_id", F.lit(unlisted)).alias("group_id"), "n_tokens",
                         F.array_min(F.transform(near, lambda s: s["group"])).alias("predicted"))


def group_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A group for every posting user from the words they use; listed users show how well this works."""
    posts = cut_lineage(valid_posts(read_table(spark, data_dir, "post_lines").select("line_id", "value")).select("user_id", "text"))
    groups = read_table(spark, data_dir, "user_groups").select("user_id", "group_id")
    users = cut_lineage(posts.select("user_id").distinct().join(groups.hint("merge"), "user_id", "left"))
    return forecast_groups(users, cut_lineage(token_users(posts)))


# ---- reference SQL (DuckDB) ----------------------------------------------------

GROUP_FORECAST_SQL = f"""
WITH posts AS ({VALID_POSTS_SQL}),
     u AS (SELECT DISTINCT p.user_id, g.group_id FROM posts p LEFT JOIN user_groups g ON p.user_id = g.user_id),
     t AS (SELECT DISTINCT user_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+')) AS token FROM posts),
     o AS (SELECT a.user_id, b.user_id AS other, b.group_id AS g FROM u a JOIN u b ON a.user_id <> b.user_id AND b.group_id IS NOT NULL),
     size AS (SELECT user_id, g, count(*) AS n, sum(count(*)) OVER (PARTITION BY user_id) AS n_all FROM o GROUP BY 1, 2),
     cells AS (SELECT o.user_id, o.g, t.token, count(*) AS n FROM o JOIN t ON t.user_id = o.other GROUP BY 1, 2, 3),
     sums AS (SELECT user_id, g, sum(n) AS tg FROM cells GROUP BY 1, 2),
     vocabulary AS (SELECT DISTINCT user_id, token FROM cells),
     v AS (SELECT user_id, count(*) AS v FROM vocabulary GROUP BY 1),
     seen AS (SELECT user_id, token FROM t SEMI JOIN vocabulary USING (user_id, token)),
     score AS (SELECT s.user_id, s.g, ln(any_value(s.n) / any_value(s.n_all))
                      + coalesce(sum(CASE WHEN seen.token IS NOT NULL THEN ln((coalesce(c.n, 0) + 1) / (coalesce(tg, 0) + v)) END), 0) AS score
               FROM size s LEFT JOIN sums USING (user_id, g) LEFT JOIN v USING (user_id) LEFT JOIN seen USING (user_id)
               LEFT JOIN cells c ON c.user_id = s.user_id AND c.g = s.g AND c.token = seen.token GROUP BY 1, 2),
     top AS (SELECT user_id, min(g) AS predicted FROM (SELECT *, max(score) OVER (PARTITION BY user_id) AS best FROM score)
             WHERE score >= best - 1e-6 GROUP BY 1)
SELECT u.user_id, coalesce(u.group_id, 7)::INT AS group_id, (SELECT count(*) FROM seen WHERE seen.user_id = u.user_id)::BIGINT AS n_tokens,
       predicted::INT AS predicted
FROM u LEFT JOIN top USING (user_id)
"""
