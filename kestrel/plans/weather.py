"""Weather: packed yearly series to profiles, components and decompositions.

Job: unpack -> keep near-complete series of six measurements in the main
region -> per-measurement value statistics -> masked covariance -> PCA ->
save the model -> decompose every kept series -> write the decomposed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import panel as P
from kestrel.operators import series as S
from kestrel.operators.relational import extreme_rows, filter_equals, minmax_scale
from kestrel.session import scratch_path, stored
from kestrel.sources.files import read_table, write_parquet
from kestrel.sources.packed import pack_series, unpack_series

KEYS = ["station", "measurement", "year"]
META = ["latitude", "longitude", "elevation"]
MODEL_MEASUREMENTS = ("TMAX", "SNOW", "SNWD", "TMIN", "PRCP", "TOBS")
TENTHS = ("TMAX", "TMIN", "TOBS", "PRCP")
MAX_MISSING = 50
LAT_RANGE = (24.0, 50.0)
LON_RANGE = (-125.0, -66.0)
N_COMPONENTS = 3
# Kept series are decoded, and those with too many gaps left out, where they are worked on.
PACKED = {"col": "vector", "gaps": MAX_MISSING}
# Stands for an unknown height in the station table.
MISSING_ELEVATION = -999.9


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_years").select(*KEYS, *META, "vector")


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Exact repeats removed. Whole rows are compared, by a hash of what follows the
    keys, so rows that share a key but differ both stay."""
    rest = [c for c in raw.columns if c not in KEYS]
    return raw.withColumn("_rest", F.xxhash64(*rest)).dropDuplicates([*KEYS, "_rest"]).drop("_rest")


def unpacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows with ``values ARRAY<DOUBLE>`` (dedup before decoding)."""
    return unpack_series(distinct_rows(_raw(spark, data_dir)))


def weather_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).distinct()


def weather_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its values as an array, stored as a table."""
    return stored(unpack_series(_raw(spark, data_dir)), "unpacked-series")


def weather_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_series(unpack_series(_raw(spark, data_dir)))


def snwd_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_equals(_raw(spark, data_dir), measurement="SNWD")


def observed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.observed_values(unpacked(spark, data_dir), KEYS)


def scale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.scale_series(unpacked(spark, data_dir), TENTHS, 10.0).select(*KEYS, "values")


def series_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.series_maxima(unpacked(spark, data_dir))


def value_stats_of(u: DataFrame) -> DataFrame:
    return S.value_stats(S.value_counts(u))


def weather_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_stats_of(unpacked(spark, data_dir))


def weather_tail_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tail_quantiles_approx(S.observed_values(unpacked(spark, data_dir), ["measurement"]))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.missing_profile(unpacked(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.seasonal_profile(unpacked(spark, data_dir))


def kept_series(u: DataFrame) -> DataFrame:
    """Series used for modelling, with their n_missing."""
    return (u.withColumn("n_missing", S.n_missing("values"))
            .where(F.col("measurement").isin(*MODEL_MEASUREMENTS) & (F.col("n_missing") <= MAX_MISSING)
                   & F.col("latitude").between(*LAT_RANGE) & F.col("longitude").between(*LON_RANGE)))


def filter_complete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir).select(*KEYS, "n_missing")


def region_filter(measurements=MODEL_MEASUREMENTS):
    return (F.col("measurement").isin(*measurements) & F.col("latitude").between(*LAT_RANGE)
            & F.col("longitude").between(*LON_RANGE))


def complete_series(packed: DataFrame) -> DataFrame:
    """Unpacked series with at most ``MAX_MISSING`` gaps, and their ``n_missing``."""
    return unpack_series(packed).withColumn("n_missing", S.n_missing("values")).where(F.col("n_missing") <= MAX_MISSING)


def kept_from_raw(raw: DataFrame, measurements=MODEL_MEASUREMENTS, places=()) -> DataFrame:
    """Kept series from packed rows: the key filters run on the Parquet scan
    (pushed down) before deduplication and decoding; the gap count after."""
    return complete_series(distinct_rows(raw.where(region_filter(measurements)).select(*KEYS, *places, "vector")))


def _kept(spark, data_dir):
    return kept_from_raw(_raw(spark, data_dir))


def _packed(spark, data_dir):
    """Packed rows of which those with few gaps are the kept series."""
    return distinct_rows(_raw(spark, data_dir).where(region_filter()).select(*KEYS, "vector"))


def masked_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.masked_covariance(_packed(spark, data_dir), **PACKED)


def means_of(rows: DataFrame) -> DataFrame:
    """Day means per measurement (as an array) from the covariance rows."""
    return rows.groupBy("measurement").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", "mean_i"))), lambda s: s["mean_i"]).alias("mean"))


def fitted_model(kept: DataFrame, **series) -> tuple[DataFrame, DataFrame]:
    """Covariance rows and components, each saved as a table and read back.

    Both are bounded by 365 x 365 per measurement whatever the data volume,
    so saving them is cheap and keeps every later use from re-reading the series.
    """
    rows = stored(S.covariance_rows(kept, **series), "covariance")
    return rows, stored(S.fit_pca(rows), "components")


def weather_pca_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_model(_packed(spark, data_dir), **PACKED)[1]


def variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.variance_explained(weather_pca_model(spark, data_dir))


def basis_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.gram_matrix(weather_pca_model(spark, data_dir), 10)


def _basis(rows: DataFrame, model: DataFrame) -> DataFrame:
    return S.basis_table(model, means_of(rows), N_COMPONENTS)


def decompose_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dozen numbers for each kept series, stored as a table."""
    packed = stored(_packed(spark, data_dir), "kept-rows")
    rows, model = fitted_model(packed, **PACKED)
    return stored(S.decompose_series(packed, _basis(rows, model), N_COMPONENTS, **PACKED), "decomposed-series")


def well_explained_of(dec: DataFrame) -> DataFrame:
    return dec.where((F.col("res_mean") < 1) & (F.col("res_2") < 0.8)) \
        .select(*KEYS, "res_mean", "res_2", "coeff_2")


def well_explained_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_explained_of(decompose_series(spark, data_dir))


def extreme_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    good = well_explained_series(spark, data_dir)
    return extreme_rows(good, ["measurement"], "coeff_2", 12, ["station", "year"]) \
        .select("measurement", "side", "rank", "station", "year", "coeff_2", "res_2")


def coefficient_map(spark: SparkSession, data_dir: str) -> DataFrame:
    dec = decompose_series(spark, data_dir)
    per = dec.groupBy("measurement", "station").agg(F.count(F.lit(1)).alias("n_years"),
                                                    F.avg("coeff_1").alias("mean_coeff_1"))
    meta = read_table(spark, data_dir, "stations").select("station", "name", "latitude", "longitude")
    out = per.join(meta, "station", "left")
    return minmax_scale(out, "mean_coeff_1", ["measurement"], "scaled") \
        .select("measurement", "station", "n_years", "mean_coeff_1", "name", "latitude", "longitude", "scaled")


def variance_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of each series that the day means explain and, of the rest, each component."""
    shares = {"by_mean": 1 - F.col("res_mean"), "by_1": 1 - F.col("res_1"), "by_2": F.col("res_1") - F.col("res_2"), "by_3": F.col("res_2") - F.col("res_3")}
    return decompose_series(spark, data_dir).select(*KEYS, *(share.alias(name) for name, share in shares.items()))


def elevation_effect_of(stations: DataFrame) -> DataFrame:
    """Correlation and slope of ``mean_coeff_1`` over ``elevation``, per measurement.

    Both are taken around the means, so heights in metres and small coefficients lose no digits.
    """
    group = Window.partitionBy("measurement")
    off = {name: F.col(name) - F.avg(name).over(group) for name in ("elevation", "mean_coeff_1")}
    rows = stations.select("measurement", off["elevation"].alias("x"), off["mean_coeff_1"].alias("y"), "elevation", "mean_coeff_1")
    sums = rows.groupBy("measurement").agg(F.count(F.lit(1)).alias("n_stations"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("y") * F.col("y")).alias("yy"),
                                           F.sum(F.col("x") * F.col("y")).alias("xy"), F.max(F.abs("mean_coeff_1")).alias("size"),
                                           (F.min("elevation") < F.max("elevation")).alias("heights"))
    varied = F.col("heights") & (F.col("yy") > F.col("n_stations") * F.pow(F.col("size") * 1e-12, 2))
    return sums.select("measurement", "n_stations", F.when(varied, F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("correlation"),
                       F.when(F.col("heights"), F.col("xy") / F.col("xx")).alias("slope"))


def elevation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a station's height explains its mean first coefficient."""
    heights = read_table(spark, data_dir, "stations").select("station", "elevation").where(F.col("elevation") != MISSING_ELEVATION)
    return elevation_effect_of(coefficient_map(spark, data_dir).join(heights, "station"))


def reconstruct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    packed = _packed(spark, data_dir)
    rows, model = fitted_model(packed, **PACKED)
    basis = _basis(rows, model)
    dec = S.decompose_series(packed, basis, N_COMPONENTS, **PACKED)
    return S.reconstruct_series(dec, basis, KEYS, N_COMPONENTS)


def harmonic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.harmonic_coefficients(_packed(spark, data_dir), KEYS, 4, **PACKED)


def approximation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approximation_error(_packed(spark, data_dir), KEYS, **PACKED)


def residual_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    dec = decompose_series(spark, data_dir).where(F.col("res_mean").isNotNull())
    return S.ecdf(dec, "res_mean", "measurement")


def _cells(dec: DataFrame) -> DataFrame:
    return dec.select("measurement", "year", "station", F.col("coeff_1").alias("value"))


def year_station_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.effect_rms(_cells(decompose_series(spark, data_dir)), "year", "station", "value") \
        .select("measurement", "n_cells", "rms_raw", "rms_less_year", "rms_less_station")


def alternating_demean(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.alternating_demean(_cells(decompose_series(spark, data_dir)), "year", "station", "value", 5)


def coefficient_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-station table of the first coefficient, one column per station."""
    return P.pivot_panel(_cells(decompose_series(spark, data_dir)), ["measurement", "year"], "station", "value")


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.daily_panel(observed_values(spark, data_dir), _raw(spark, data_dir))


# ---- the whole job --------------------------------------------------------------

def run_weather_job(spark: SparkSession, raw: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Unpack, keep, profile, fit, save and decompose; returns the decomposed table.

    Every stage is written to ``out_dir`` (default: a fresh folder under the
    shared checkpoint folder) and read back, so later stages start from
    stored tables and lost executors never replay the whole chain.
    """
    out = (out_dir or scratch_path(spark, "weather-job")).rstrip("/")
    write_parquet(unpack_series(distinct_rows(raw)), f"{out}/unpacked")
    u = spark.read.parquet(f"{out}/unpacked")
    write_parquet(value_stats_of(u), f"{out}/value_stats")
    write_parquet(kept_series(u), f"{out}/kept", ["measurement"])
    kept = spark.read.parquet(f"{out}/kept")
    write_parquet(S.covariance_rows(kept), f"{out}/model/covariance", ["measurement"])
    cov = spark.read.parquet(f"{out}/model/covariance")
    write_parquet(means_of(cov), f"{out}/model/means")
    write_parquet(S.fit_pca(cov), f"{out}/model/components")
    model = spark.read.parquet(f"{out}/model/components")
    basis = S.basis_table(model, spark.read.parquet(f"{out}/model/means"), N_COMPONENTS)
    write_parquet(S.decompose_series(kept.select(*KEYS, "values"), basis, N_COMPONENTS), f"{out}/decomposed")
    return spark.read.parquet(f"{out}/decomposed").select(
        *KEYS, "total_var", "res_mean", "res_1", "res_2", "res_3", "coeff_1", "coeff_2", "coeff_3")


def load_weather_model(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Reload a saved model: covariance (with counts), day means and components."""
    base = out_dir.rstrip("/") + "/model"
    return {name: spark.read.parquet(f"{base}/{name}") for name in ("covariance", "means", "components")}


def weather_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_weather_job(spark, _raw(spark, data_dir))


# ---- reference SQL (DuckDB) ----------------------------------------------------

def _f16(bits: str) -> str:
    return (f"CASE WHEN (({bits}) >> 10) & 31 = 31 THEN NULL "
            f"WHEN (({bits}) >> 10) & 31 = 0 THEN (1 - 2 * (({bits}) >> 15)) * (({bits}) & 1023) * pow(2, -24) "
            f"ELSE (1 - 2 * (({bits}) >> 15)) * (1024 + (({bits}) & 1023)) * pow(2, ((({bits}) >> 10) & 31) - 25) END")


_BITS = "('0x' || hex(vector)[4*i+3:4*i+4] || hex(vector)[4*i+1:4*i+2])::INTEGER"
_VALUES = f"CASE WHEN octet_length(vector) = 730 THEN list_transform(range(365), lambda i: {_f16(_BITS)}) END"

_DISTINCT = f"SELECT DISTINCT station, measurement, year, latitude, longitude, elevation, {_VALUES} AS vals FROM weather_years"

_OBSERVED = f"""
SELECT station, measurement, year, (generate_subscripts(vals, 1) - 1)::INT AS day, unnest(vals) AS value
FROM ({_DISTINCT})
"""

OBSERVED_VALUES_SQL = f"SELECT * FROM ({_OBSERVED}) WHERE value IS NOT NULL"

SNWD_ROWS_SQL = "SELECT * FROM weather_years WHERE measurement = 'SNWD'"

WEATHER_DEDUP_SQL = "SELECT DISTINCT * FROM weather_years"

SERIES_MAXIMA_SQL = f"""
SELECT measurement, max(list_max(vals)) AS max_value, sum(list_max(vals)) AS sum_of_row_max,
       count(list_max(vals))::BIGINT AS n_rows
FROM ({_DISTINCT}) GROUP BY measurement
"""

MISSING_PROFILE_SQL = f"""
SELECT measurement, (365 - len(list_filter(vals, lambda x: x IS NOT NULL)))::INT AS n_missing, count(*)::BIGINT AS n_rows
FROM ({_DISTINCT}) GROUP BY 1, 2
"""

SEASONAL_PROFILE_SQL = f"""
WITH obs AS ({OBSERVED_VALUES_SQL}),
     grid AS (SELECT m.measurement, d.day::INT AS day FROM (SELECT DISTINCT measurement FROM weather_years) m,
              (SELECT unnest(range(365)) AS day) d),
     st AS (SELECT measurement, day, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS sd FROM obs GROUP BY 1, 2)
SELECT g.measurement, g.day, coalesce(st.n, 0)::BIGINT AS n_valid, st.mean, st.sd AS std_pop,
       st.mean - st.sd AS lower, st.mean + st.sd AS upper
FROM grid g LEFT JOIN st USING (measurement, day)
"""

WEATHER_VALUE_STATS_SQL = f"""
WITH obs AS ({OBSERVED_VALUES_SQL}),
     r AS (SELECT measurement, value, row_number() OVER (PARTITION BY measurement ORDER BY value) AS rk,
                  count(*) OVER (PARTITION BY measurement) AS n FROM obs)
SELECT measurement, max(n)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS std_pop,
  max(CASE WHEN rk = n // 100 + 1 THEN value END) AS low100,
  max(CASE WHEN rk = least(n - n // 100 + 1, n) THEN value END) AS high100,
  max(CASE WHEN rk = n // 1000 + 1 THEN value END) AS low1000,
  max(CASE WHEN rk = least(n - n // 1000 + 1, n) THEN value END) AS high1000
FROM r GROUP BY measurement
"""

SCALE_SERIES_SQL = f"""
SELECT station, measurement, year,
       CASE WHEN measurement IN ('TMAX', 'TMIN', 'TOBS', 'PRCP') THEN list_transform(vals, lambda x: x / 10) ELSE vals END AS values
FROM ({_DISTINCT})
"""

_KEPT = f"""
SELECT *, (365 - len(list_filter(vals, lambda x: x IS NOT NULL)))::INT AS n_missing FROM ({_DISTINCT})
WHERE measurement IN ('TMAX', 'SNOW', 'SNWD', 'TMIN', 'PRCP', 'TOBS')
  AND latitude BETWEEN 24 AND 50 AND longitude BETWEEN -125 AND -66
  AND 365 - len(list_filter(vals, lambda x: x IS NOT NULL)) <= 50
"""

FILTER_COMPLETE_SERIES_SQL = f"SELECT station, measurement, year, n_missing FROM ({_KEPT})"

MASKED_COVARIANCE_SQL = f"""
WITH obs AS (SELECT station, measurement, year, (generate_subscripts(vals, 1) - 1)::INT AS day, unnest(vals) AS v FROM ({_KEPT})),
     o AS (SELECT * FROM obs WHERE v IS NOT NULL),
     mean AS (SELECT measurement, day, avg(v) AS m FROM o GROUP BY 1, 2),
     days AS (SELECT m.measurement, d.day::INT AS day FROM (SELECT DISTINCT measurement FROM ({_KEPT})) m, (SELECT unnest(range(365)) AS day) d),
     pairs AS (SELECT a.measurement, a.day AS i, b.day AS j, sum(a.v * b.v) AS sxx, count(*) AS nb
               FROM o a JOIN o b USING (station, measurement, year) GROUP BY 1, 2, 3)
SELECT di.measurement, di.day AS i, dj.day AS j, mi.m AS mean_i, coalesce(p.nb, 0)::BIGINT AS n_both,
       CASE WHEN p.nb > 0 THEN p.sxx / p.nb - mi.m * mj.m END AS cov
FROM days di JOIN days dj ON di.measurement = dj.measurement
LEFT JOIN pairs p ON p.measurement = di.measurement AND p.i = di.day AND p.j = dj.day
LEFT JOIN mean mi ON mi.measurement = di.measurement AND mi.day = di.day
LEFT JOIN mean mj ON mj.measurement = dj.measurement AND mj.day = dj.day
"""

DAILY_PANEL_SQL = f"""
WITH o AS ({OBSERVED_VALUES_SQL}), f AS (SELECT measurement, min(year) AS first FROM weather_years GROUP BY 1)
SELECT station, measurement, ((year - first) * 365 + day)::INT AS t,
       (make_date(year, 1, 1) + (day + CASE WHEN (year % 4 = 0 AND year % 100 <> 0 OR year % 400 = 0) AND day >= 59 THEN 1 ELSE 0 END)::INT) AS date,
       value
FROM o JOIN f USING (measurement)
"""


def main(argv: list[str] | None = None) -> None:
    """spark-submit entry: --input <weather Parquet> --out <folder>."""
    import argparse

    ap = argparse.ArgumentParser(description="Weather components and decomposition job")
    ap.add_argument("--input", required=True)
    ap.add_argument("--out", required=True)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    raw = spark.read.parquet(args.input).select(*KEYS, *META, "vector")
    print(run_weather_job(spark, raw, args.out).count(), "series decomposed")


if __name__ == "__main__":
    main()
