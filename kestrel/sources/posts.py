"""Raw post lines (one JSON object per line) to valid posts and a quarantine.

The parse uses one narrow explicit schema. ``text`` and ``user`` are
read as VARIANT so the job can require real JSON strings: numbers, nulls and
objects in those fields are rejected instead of being coerced to text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POST_SCHEMA = "array<struct<id_str:string, text:variant, created_at:string, user:variant, end:string>>"

_MONTHS = "array('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')"
_CREATED_AT = (r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
               r"(\d{2}) (\d{2}):(\d{2}):(\d{2}) \+0000 (\d{4})$")

# Reasons a line is set aside, checked in this order.
REASONS = ("unparsable", "no_user_id", "no_text")


def parse_created_at(c: Column) -> Column:
    """'Www Mmm dd HH:mm:ss +0000 yyyy' as a UTC TIMESTAMP_NTZ; NULL if unreadable."""

    def part(i: int) -> Column:
        return F.regexp_extract(c, _CREATED_AT, i).cast("int")

    month = F.array_position(F.expr(_MONTHS), F.regexp_extract(c, _CREATED_AT, 1)).cast("int")
    ts = F.try_make_timestamp_ntz(part(6), month, part(2), part(3), part(4), part(5))
    return F.when(c.rlike(_CREATED_AT), ts)


def parse_post_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with ``reason`` (NULL when valid) and the post fields.

    Output: line_id, reason, post_id, user_id, text, created_at, then any
    ``keep`` columns of the input carried along unchanged.
    """
    # Read as a list with a mark behind it: the mark is in second place only if the line is one object and nothing
    # else. It depends on the line, so no line can hold its own.
    mark = F.xxhash64(value).cast("string")
    found = F.from_json(F.concat(F.lit("["), F.col(value), F.lit(',{"end":"'), mark, F.lit('"}]')), POST_SCHEMA,
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size(found) == 2) & (found[1]["end"] == mark) & F.ltrim(F.col(value), F.lit(" \t\r\n")).startswith("{")
    j = F.when(whole, found[0])
    # The one-element explode is a barrier: filters on parsed fields cannot be
    # pushed below it, so each line is parsed exactly once (the parse is not
    # code-generated, and a pushed filter would repeat it per referenced field).
    parsed = lines.select("line_id", *keep, F.explode(F.array(j)).alias("j"))
    text_type = F.expr("schema_of_variant(j.text)")
    user_type = F.expr("schema_of_variant(try_variant_get(j.user, '$.id_str', 'variant'))")
    reason = (F.when(F.col("j").isNull(), F.lit("unparsable"))
              .when(F.coalesce(user_type, F.lit("")) != "STRING", F.lit("no_user_id"))
              .when(F.coalesce(text_type, F.lit("")) != "STRING", F.lit("no_text")))
    out = parsed.select(
        "line_id",
        *keep,
        reason.alias("reason"),
        F.col("j.id_str").alias("post_id"),
        F.expr("try_variant_get(j.user, '$.id_str', 'string')").alias("user_id"),
        F.expr("try_variant_get(j.text, '$', 'string')").alias("text"),
        F.col("j.created_at").alias("created_at_raw"),
    )
    out = out.withColumn("created_at", parse_created_at(F.col("created_at_raw"))).drop("created_at_raw")
    return out.select("line_id", "reason", "post_id", "user_id", "text", "created_at", *keep)


VALID_COLUMNS = ["line_id", "post_id", "user_id", "text", "created_at"]


def valid_posts(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed posts: line_id, post_id, user_id, text, created_at (and ``keep``)."""
    return parse_post_lines(lines, keep=keep).where(F.col("reason").isNull()).select(*VALID_COLUMNS, *keep)


def quarantined_posts(lines: DataFrame) -> DataFrame:
    """Lines set aside: line_id and reason."""
    return parse_post_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "reason")
