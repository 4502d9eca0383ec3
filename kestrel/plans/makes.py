"""Lookup-table SQL jobs over car makes and cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import count_containing, keys_above_count, top_keys
from kestrel.sources.files import read_table, sql_query

COMMON_ABOVE = 1
TOP_COUNTRIES = 5
CITY_TEXT = "city"


def _makes(spark, data_dir):
    return read_table(spark, data_dir, "car_makes").select("make_id", "make_display", "make_is_common", "make_country")


def common_make_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries (as stored) with more than ``COMMON_ABOVE`` common makes."""
    return keys_above_count(_makes(spark, data_dir), "make_country", COMMON_ABOVE,
                            where=F.col("make_is_common") == "1", alias="n_common")


def top_make_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_keys(_makes(spark, data_dir), "make_country", TOP_COUNTRIES, alias="n_makes") \
        .select("rank", "make_country", "n_makes")


def city_name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_containing(read_table(spark, data_dir, "cities"), "name", CITY_TEXT, "n")


# Example user SQL over the two lookups: makes and cities per country name.
MAKES_AND_CITIES_BY_COUNTRY = """
SELECT m.country, m.n_makes, coalesce(c.n_cities, 0) AS n_cities
FROM (SELECT make_country AS country, count(*) AS n_makes FROM car_makes
      WHERE make_country IS NOT NULL GROUP BY make_country) m
LEFT JOIN (SELECT country, count(*) AS n_cities FROM cities GROUP BY country) c
  ON m.country = c.country
"""


def sql_over_tables(spark: SparkSession, data_dir: str, text: str = MAKES_AND_CITIES_BY_COUNTRY) -> DataFrame:
    """Run SQL text with ``car_makes`` and ``cities`` registered as views."""
    return sql_query(spark, text, car_makes=read_table(spark, data_dir, "car_makes"),
                     cities=read_table(spark, data_dir, "cities"))


def read_cities_csv(spark: SparkSession, path: str) -> DataFrame:
    """City CSV with a header and inferred types, in the city table's shape."""
    from kestrel.sources.files import scan_csv

    df = scan_csv(spark, path)
    return df.select(F.col("name").cast("string"), F.col("country").cast("string"),
                     F.col("subcountry").cast("string"), F.col("geonameid").cast("bigint"))


MAKE_SCHEMA = "make_id string, make_display string, make_is_common string, make_country string"


def read_makes_json(spark: SparkSession, path: str) -> DataFrame:
    from kestrel.sources.files import scan_json

    return scan_json(spark, path, MAKE_SCHEMA).select("make_id", "make_display", "make_is_common", "make_country")


# ---- reference SQL (DuckDB) ----------------------------------------------------

COMMON_MAKE_COUNTRIES_SQL = """
SELECT make_country, count(*)::BIGINT AS n_common FROM car_makes
WHERE make_is_common = '1' AND make_country IS NOT NULL GROUP BY make_country HAVING count(*) > 1
"""

TOP_MAKE_COUNTRIES_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, make_country)::INT AS rank, make_country, count(*)::BIGINT AS n_makes
FROM car_makes WHERE make_country IS NOT NULL GROUP BY make_country
ORDER BY n_makes DESC, make_country LIMIT 5
"""

CITY_NAME_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM cities WHERE contains(name, 'city')"
