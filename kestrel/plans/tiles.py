"""Weather by map tile: balanced rectangles of stations, and a model of each measurement within every one.

Job: positions -> cuts -> value statistics, day means, covariance and components per tile and measurement -> every series
decomposed on the components of its own tile.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import group_models as G
from kestrel.operators import series as S
from kestrel.operators.tiles import balanced_cuts, tile_name
from kestrel.plans import weather as W
from kestrel.session import scratch_path
from kestrel.sources.files import read_table, write_parquet

GROUP = ["tile", "measurement"]


def _cuts(raw: DataFrame) -> np.ndarray:
    """Cuts that balance the distinct weather rows."""
    rows = W.distinct_rows(raw.select(*W.KEYS, *W.META, "vector"))
    return balanced_cuts(rows.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n")))


def geo_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tile of every station, also of those without readings, with its name and number of weather rows."""
    raw = W._raw(spark, data_dir)
    cuts = _cuts(raw)
    read = W.distinct_rows(raw).groupBy("station", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n_rows"))
    known = read_table(spark, data_dir, "stations").select("station", "name", "latitude", "longitude")
    idle = known.join(read, "station", "left_anti").withColumn("n_rows", F.lit(0).cast("long"))
    rows = read.join(known.select("station", "name"), "station", "left").unionByName(idle)
    return rows.select("station", "name", "latitude", "longitude", tile_name(cuts, F.col("latitude"), F.col("longitude")).alias("tile"), "n_rows")


def geo_tile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations, weather rows and extent of every tile."""
    raw = W._raw(spark, data_dir)
    tile = tile_name(_cuts(raw), F.col("latitude"), F.col("longitude"))
    return W.distinct_rows(raw).groupBy(tile.alias("tile")).agg(
        F.countDistinct("station").alias("n_stations"), F.count(F.lit(1)).alias("n_rows"),
        *(f(axis).alias(f"{name}_{axis}") for axis in ("latitude", "longitude") for name, f in (("min", F.min), ("max", F.max))))


def run_tile_job(spark: SparkSession, raw: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Every stage is a table in ``out_dir``: ``cuts``, ``kept``, ``value_stats``, ``models`` and ``decomposed``.

    Returns the three leading components of every tile and measurement with kept series.
    """
    out = (out_dir or scratch_path(spark, "tile-job")).rstrip("/")
    cuts = _cuts(raw)
    write_parquet(spark.createDataFrame([(node, float(cut)) for node, cut in enumerate(cuts) if node], "rectangle int, cut double"), f"{out}/cuts")
    kept = W.kept_from_raw(raw, places=("latitude", "longitude"))
    write_parquet(kept.select(tile_name(cuts, F.col("latitude"), F.col("longitude")).alias("tile"), *W.KEYS, "values"), f"{out}/kept")
    kept = spark.read.parquet(f"{out}/kept")
    write_parquet(S.value_stats(S.value_counts(kept, GROUP), GROUP), f"{out}/value_stats")
    write_parquet(G.group_models(kept, GROUP, ["station", "year"], W.N_COMPONENTS), f"{out}/models")
    models = spark.read.parquet(f"{out}/models")
    group = F.concat_ws("/", *GROUP).alias("group")
    # At most 256 tiles with six measurements: the bases are a small table whatever the number of series.
    basis = models.select(group, S.zero_fill(F.col("mean")).alias("mean"), F.col("vectors").alias("basis"))
    write_parquet(S.decompose_series(kept.select(group, "tile", *W.KEYS, "values"), basis, W.N_COMPONENTS, "group").drop("group"), f"{out}/decomposed")
    return spark.read.parquet(f"{out}/models").select(*GROUP, "n_series", "variance", F.posexplode("eigenvalues").alias("place", "eigenvalue"), "eigenvalues") \
        .select(*GROUP, (F.col("place") + 1).cast("int").alias("component"), "n_series", "eigenvalue",
                F.when(F.col("variance") != 0, F.aggregate(F.slice("eigenvalues", 1, F.col("place") + 1), F.lit(0.0), lambda a, b: a + b) / F.col("variance")).alias("cumulative_share"))


def tile_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_tile_job(spark, W._raw(spark, data_dir))


def main(argv: list[str] | None = None) -> None:
    """spark-submit entry: --input <weather Parquet> --out <folder>."""
    import argparse

    ap = argparse.ArgumentParser(description="Weather models per map tile")
    ap.add_argument("--input", required=True)
    ap.add_argument("--out", required=True)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    print(run_tile_job(spark, spark.read.parquet(args.input).select(*W.KEYS, *W.META, "vector"), args.out).count(), "components written")


if __name__ == "__main__":
    main()
