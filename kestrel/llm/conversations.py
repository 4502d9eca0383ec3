"""Conversations rebuilt from messages that quote each other, with DataFrame functions only.

Every line's quote level is the number of ``>`` signs before it. Unquoted lines are a message's own text. What a message
quotes at one level is looked up among the own texts of earlier messages, together with what is quoted one level deeper:
the same short answer occurs in many conversations, but seldom after the same question. Whole passages are compared
first, then lines, so that a shortened quote is found too. Where messages are still alike, the nearest earlier one is
the one replied to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import through_table

QUOTE = r"^\s*(?:>[ \t]?)+"


# What a clue held by one message counts; one held by n messages counts an n-th of it.
UNIQUE = 1 << 40


def line_hash(line: Column) -> Column:
    """The same for lines that differ only in quote signs, case and white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, QUOTE, ""), r"\s+", " "))))


def level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", ""))


def clues(messages: DataFrame) -> DataFrame:
    """``message_id, level, whole, clue``: hashes that tell what a message says (level 0) or quotes (other levels).

    A clue with ``whole`` stands for all lines of a level and of the next deeper one. The others stand for all lines of
    the level, for one line, for two lines in a row, and for a line with the first or last line of the deeper level.
    """
    lines = F.transform(F.split("text", "\r?\n"), lambda line: F.struct(level(line).alias("level"), line_hash(line).alias("hash")))
    lines = messages.select("message_id", F.filter(lines, lambda line: line["hash"] != line_hash(F.lit(""))).alias("lines"))
    lines = through_table(lines, "message-lines")
    # Ranges of ids, so that a clue found in very many messages is looked up in many tasks.
    lines = lines.repartitionByRange("message_id").withColumn("span", F.spark_partition_id())
    at = lambda depth: F.transform(F.filter("lines", lambda line: line["level"] == depth), lambda line: line["hash"])
    levels = lines.select("message_id", "span", "lines", F.explode(F.array_distinct("lines.level")).alias("level")) \
        .select("message_id", "span", "level", at(F.col("level")).alias("said"), at(F.col("level") + 1).alias("deeper"))
    kind = lambda name, *parts: F.xxhash64(F.lit(name), *parts)
    ends = F.array_distinct(F.filter(F.array(F.get("deeper", F.lit(0)), F.get("deeper", F.size("deeper") - 1)), lambda line: line.isNotNull()))
    parts = F.concat(
        F.array(kind("all", "said")),
        F.transform("said", lambda line: kind("line", line)),
        F.transform(F.slice("said", 2, F.size("said")), lambda line, k: kind("two", F.get("said", k), line)),
        F.flatten(F.transform(ends, lambda end: F.transform("said", lambda line: kind("after", line, end)))))
    whole = F.array(F.struct(F.lit(True).alias("whole"), kind("whole", "said", F.lit(0), "deeper").alias("clue")))
    rest = F.transform(F.array_distinct(parts), lambda clue: F.struct(F.lit(False).alias("whole"), clue.alias("clue")))
    return levels.select("message_id", "span", "level", F.inline(F.concat(whole, rest)))


def reply_links(messages: DataFrame) -> DataFrame:
    """``message_id, parent_id`` of the messages whose quotes are found in an earlier message.

    The least quoted level with a find decides. There a message that says and quotes all the same comes first, then the
    one with the rarest clues, then the nearest.
    """
    found = through_table(clues(messages), "clues")
    own = F.when(F.col("level") == 0, F.col("message_id"))
    spans = found.groupBy("clue", "span").agg(F.max(own).alias("last"), F.count(own).alias("n"), F.max("level").alias("level"))
    by_clue = Window.partitionBy("clue")
    spans = spans.select("clue", "span", F.max("last").over(by_clue.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                         F.sum("n").over(by_clue).alias("owners"), F.max("level").over(by_clue).alias("level")).where("owners > 0 and level > 0").drop("level")
    earlier = Window.partitionBy("clue", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    nearest = found.withColumn("near", F.max(own).over(earlier)).where("level > 0").join(spans, ["clue", "span"]) \
        .withColumn("parent_id", F.coalesce("near", "before")).where("parent_id is not null")
    votes = nearest.groupBy("message_id", "level", "parent_id").agg(F.max("whole").alias("whole"), F.sum(F.floor(F.lit(UNIQUE) / F.col("owners"))).alias("weight"))
    return votes.groupBy("message_id").agg(F.max_by("parent_id", F.struct(-F.col("level"), "whole", "weight", "parent_id")).alias("parent_id"))


def threads(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """``message_id, thread_id, parent_id, depth, text``: one row per message, without its quotes.

    Ordered by ``depth`` and ``message_id``, the rows of a ``thread_id`` (its first message) are the conversation in
    reply order. Ids rise with time. Null text counts as empty; a message without a known original starts a thread.
    Rows with a null id stand alone; repeated rows are kept and do not change links.
    """
    rows = messages.select(F.col(id_col).alias("message_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    links = through_table(reply_links(rows.where("message_id is not null").distinct()), "replies")
    # Each message points to an ancestor; following two pointers at once halves the way left to the first message.
    # Messages that have arrived are only looked up, so a few long threads do not make all others go on.
    after = through_table(links.select("message_id", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("arrived")), "ancestors")
    ahead, moving = after.where("arrived"), after.where("NOT arrived")
    while moving.limit(1).count():
        above = ahead.union(moving).select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("arrived").alias("last"))
        after = through_table(moving.join(above, "up", "left").select(
            "message_id", F.coalesce("next", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.coalesce("last", F.lit(True)).alias("arrived")), "ancestors")
        ahead, moving = ahead.union(after.where("arrived")), after.where("NOT arrived")
    own = F.array_join(F.filter(F.split("text", "\r?\n"), lambda line: ~line.rlike(QUOTE)), "\n")
    return rows.join(links, "message_id", "left").join(ahead.drop("arrived"), "message_id", "left").select(
        "message_id", F.coalesce("up", "message_id").alias("thread_id"), "parent_id", F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), F.trim(own).alias("text"))
