"""Yearly series are worked on a few at a time, with the same rows as when a batch is taken whole."""

import numpy as np
import pyarrow as pa
import pytest

from kestrel.operators import series
from kestrel.sources import packed


def test_pieces_hold_few_series_and_lose_none():
    batch = pa.RecordBatch.from_pydict({"n": np.arange(1300)})
    parts = list(packed.pieces(iter([batch, batch.slice(0, 0), batch.slice(7, 5)])))
    assert max(p.num_rows for p in parts) == packed.SERIES_AT_ONCE and [x for p in parts for x in p["n"].to_pylist()] == [*range(1300), *range(7, 12)]


def test_series_survive_packing_in_pieces(spark):
    # Made-up series: every seventh is missing, and every third day has no reading.
    rows = [(k, None if k % 7 == 0 else [None if (k + d) % 3 == 0 else float(k % 100 + d) for d in range(365)]) for k in range(1100)]
    wide = spark.createDataFrame(rows, "id int, values array<double>").coalesce(1)
    back = {r.id: r["values"] for r in packed.unpack_series(packed.pack_series(wide)).collect()}
    assert back == dict(rows)
    errors = series.approximation_error(wide, ["id"], (0, 2)).collect()
    assert len(errors) == 2 * sum(v is not None for _, v in rows)
    x = np.nan_to_num(np.array(rows[-2][1], float))
    assert errors[-2].id == rows[-2][0] and errors[-2].error == pytest.approx(np.linalg.norm(x - x.mean()), abs=1e-6)


def test_packed_series_give_the_same_rows_as_arrays(spark):
    # Made-up series: the k-th misses its first k days; one is null and one too short.
    rows = [(k, "PRCP", [None if d < k else float((k * d) % 50) for d in range(365)]) for k in range(0, 80, 7)]
    whole = packed_rows(spark, rows)
    few = spark.createDataFrame([r for r in rows if r[0] <= 50], "id int, measurement string, values array<double>")
    for run in (lambda df, **how: series.harmonic_coefficients(df, ["id"], 2, **how), lambda df, **how: series.approximation_error(df, ["id"], (0, 2), **how),
                lambda df, **how: series.masked_covariance(df, **how)):
        got = sorted(map(tuple, run(whole, col="vector", gaps=50).collect()))
        assert got == [pytest.approx(row) for row in sorted(map(tuple, run(few).collect()))]


def packed_rows(spark, rows):
    whole = packed.pack_series(spark.createDataFrame(rows, "id int, measurement string, values array<double>"))
    return whole.union(spark.createDataFrame([(900, "PRCP", None), (901, "PRCP", b"12")], whole.schema))
