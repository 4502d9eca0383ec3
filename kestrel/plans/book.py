"""Word and n-gram statistics of a book, and word bags shared with posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import text as T
from kestrel.operators import text as TX
from kestrel.operators.relational import filter_min_length, number_rows, subtract_values
from kestrel.sources.files import read_table
from kestrel.sources.posts import valid_posts

NGRAM_K = 2
TOP_N = 5
MIN_LENGTH = 4


def _book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines").select("line_id", "value")


def _post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "post_lines").select("line_id", "value")
    return valid_posts(lines).select("line_id", "text")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word with its count; rank by count descending, then word."""
    return number_rows(TX.word_counts(_book(spark, data_dir)), [F.desc("n"), F.asc("word")]).select("rank", "word", "n")


def top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.top_ngrams(_book(spark, data_dir), NGRAM_K, TOP_N)


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.ngram_counts(_book(spark, data_dir), NGRAM_K)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).select("line_id", T.normalize_ascii("value").alias("value"))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book(spark, data_dir).select(
        "line_id", F.posexplode(T.split_spaces("value")).alias("position", "word")
    ).withColumn("position", F.col("position").cast("int"))


def long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_min_length(split_words(spark, data_dir), "word", MIN_LENGTH)


def _book_words(spark, data_dir):
    return TX.word_occurrences(_book(spark, data_dir), "value", ["line_id"])


def _post_words(spark, data_dir):
    return TX.word_occurrences(_post_texts(spark, data_dir), "text", ["line_id"])


def common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words found in both the book and the valid posts."""
    words = _book_words(spark, data_dir).select("word").distinct()
    return words.join(_post_words(spark, data_dir).select("word").distinct(), "word", "left_semi")


def book_words_not_in_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book word occurrences whose word never occurs in a valid post."""
    return subtract_values(_book_words(spark, data_dir), _post_words(spark, data_dir), "word") \
        .select("line_id", "position", "word")


def union_words(spark: SparkSession, data_dir: str) -> DataFrame:
    book = _book_words(spark, data_dir).select(F.lit("book").alias("source"), "line_id", "position", "word")
    post = _post_words(spark, data_dir).select(F.lit("post").alias("source"), "line_id", "position", "word")
    return book.unionByName(post)


# ---- reference SQL (DuckDB) ----------------------------------------------------

_WORDS = r"regexp_extract_all(lower(value), '[\p{L}\p{N}_]+')"

WORD_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::BIGINT AS rank, word, count(*)::BIGINT AS n
FROM (SELECT unnest({_WORDS}) AS word FROM book_lines) GROUP BY word
"""

_NORM = "lower(regexp_replace(value, '[^A-Za-z0-9 ]', ' ', 'g'))"
_GRAMS = f"""
SELECT list_slice(w, i, i + 1) AS ngram
FROM (SELECT list_filter(string_split({_NORM}, ' '), lambda x: x <> '') AS w FROM book_lines),
     LATERAL (SELECT unnest(range(1, len(w))) AS i)
"""

NGRAM_COUNTS_SQL = f"SELECT ngram, count(*)::BIGINT AS n FROM ({_GRAMS}) GROUP BY ngram"

TOP_NGRAMS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, array_to_string(ngram, ' '))::INT AS rank, ngram, n
FROM ({NGRAM_COUNTS_SQL}) ORDER BY n DESC, array_to_string(ngram, ' ') LIMIT 5
"""

NORMALIZE_TEXT_SQL = f"SELECT line_id, {_NORM} AS value FROM book_lines"

SPLIT_WORDS_SQL = """
SELECT line_id, (generate_subscripts(string_split(value, ' '), 1) - 1)::INT AS position,
       unnest(string_split(value, ' ')) AS word
FROM book_lines
"""

LONG_WORDS_SQL = f"SELECT * FROM ({SPLIT_WORDS_SQL}) WHERE length(word) >= 4"
