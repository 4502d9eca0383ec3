"""Results do not depend on the number of shuffle partitions."""

import pytest

from kestrel.plans import book, connections, posts, stocks, weather

from .oracle import canon

QUERIES = [posts.distinctive_tokens, posts.user_post_text, book.word_counts, connections.duration_profile_by_label,
           weather.weather_value_stats, weather.decompose_series,
           stocks.nearest_tickers, stocks.fractal_dimension]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_on_1_and_7_partitions(spark, sf01, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = canon(query(spark, sf01).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = canon(query(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven
