"""File sources and sinks expressed with Spark's DataFrame reader and writer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_text(spark: SparkSession, path) -> DataFrame:
    """One row per line: ``value STRING``."""
    return spark.read.text(path)


def scan_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """Read every file named in a list file, one path per line.

    Only the path list passes through the driver; the files themselves are
    read by the executors. Each row keeps its ``source_file``.
    """
    paths = [r.value.strip() for r in spark.read.text(manifest_path).collect() if r.value.strip()]
    if not paths:
        return spark.createDataFrame([], "value string, source_file string")
    return spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("source_file"))


def scan_csv(spark: SparkSession, path, schema: StructType | str | None = None, header: bool = True) -> DataFrame:
    """CSV with an explicit schema, or inferred types when none is given."""
    reader = spark.read.option("header", header).option("mode", "PERMISSIVE")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_json(spark: SparkSession, path, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines as a table; with a schema the reader skips inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path) -> DataFrame:
    return spark.read.parquet(path)


def from_rows(spark: SparkSession, rows: Iterable, schema) -> DataFrame:
    """A small table from in-memory rows (lookups and fixed bases)."""
    return spark.createDataFrame(list(rows), schema)


def scan_keyed_files(spark: SparkSession, path, schema: StructType | str,
                     include: DataFrame | None = None, exclude: DataFrame | None = None,
                     key: str = "key", suffix: str = ".csv") -> DataFrame:
    """One CSV per entity in a folder; the file name (less ``suffix``) is the key.

    Allow and deny lists are DataFrames with a ``key`` column, applied as
    semi and anti joins so they scale with the number of files.
    """
    df = (spark.read.option("header", True).schema(schema).csv(path)
          .withColumn(key, F.regexp_replace(F.col("_metadata.file_name"), _suffix_pattern(suffix), "")))
    return restrict_keys(df, key, include, exclude)


def _suffix_pattern(suffix: str) -> str:
    import re
    return re.escape(suffix) + "$"


def key_from_path(path_col, suffix: str = ".csv"):
    """The file name of a path without its folder and ``suffix``."""
    return F.regexp_replace(F.regexp_extract(path_col, r"([^/]*)$", 1), _suffix_pattern(suffix), "")


def restrict_keys(df: DataFrame, key: str, include: DataFrame | None = None,
                  exclude: DataFrame | None = None) -> DataFrame:
    if include is not None:
        df = df.join(include.select(key).distinct(), key, "left_semi")
    if exclude is not None:
        df = df.join(exclude.select(key).distinct(), key, "left_anti")
    return df


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace a Parquet dataset; optionally partitioned for later pruning."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Replace a CSV dataset with a header line; nulls become empty fields."""
    df.write.mode("overwrite").option("header", header) \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Replace a JSON-lines dataset; null fields keep their key with ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def sql_query(spark: SparkSession, text: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL text over named DataFrames, registered as temporary views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args) if args else spark.sql(text)


def ingest_wide_records(spark: SparkSession, path, spec: list[tuple[str, str, int]],
                        timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> DataFrame:
    """Positional CSV without header to a typed table, folding column runs into arrays.

    ``spec`` lists (name, type, width) in field order: width 1 is one column
    of that type (string, bigint, double, boolean, timestamp_ntz); a larger
    width folds that many consecutive fields into ARRAY<type>. Booleans are
    integers where non-zero is true; unreadable fields become NULL.
    """
    n = sum(w for _, _, w in spec)
    raw = spark.read.schema(", ".join(f"_c{i} string" for i in range(n))).option("header", False).csv(path)

    def typed(c, t: str):
        c = F.trim(c)
        if t == "timestamp_ntz":
            return F.try_to_timestamp(c, F.lit(timestamp_format)).cast("timestamp_ntz")
        if t == "boolean":
            return c.try_cast("bigint") != 0
        return c.try_cast(t)

    cols, pos = [], 0
    for name, t, width in spec:
        fields = [typed(F.col(f"_c{pos + k}"), t) for k in range(width)]
        cols.append((F.array(*fields) if width > 1 else fields[0]).alias(name))
        pos += width
    return raw.select(*cols)
