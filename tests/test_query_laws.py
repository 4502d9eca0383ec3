"""Whole queries against plain one-machine versions, on small tables."""

from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from kestrel.plans import book, connections, cover, posts, weather
from kestrel.sources.files import from_rows, scan_parquet, scan_text, sql_query
from kestrel.operators import relational


@pytest.fixture(scope="module")
def parts(spark, sf001):
    """Kept series, the first components and the decomposed table, each computed once."""
    kept = weather._kept(spark, sf001)
    rows, model = weather.fitted_model(kept)
    held = {(r.station, r.measurement, r.year): np.array([np.nan if x is None else x for x in r["values"]], float) for r in kept.collect()}
    means = {r.measurement: np.nan_to_num(np.array(r.mean, float)) for r in weather.means_of(rows).collect()}
    vectors = {(r.measurement, r.component): (r.eigenvalue, np.array(r.vector)) for r in model.collect()}
    decomposed = {(r.station, r.measurement, r.year): r for r in weather.decompose_series(spark, sf001).collect()}
    return held, means, vectors, decomposed


def test_components_are_orthonormal_and_explain_all(spark, sf001, parts):
    _, means, vectors, _ = parts
    dots = {(r.measurement, r.a, r.b): r.dot for r in weather.basis_gram_matrix(spark, sf001).collect()}
    assert len(dots) == 100 * len(means) and all(v == pytest.approx(float(a == b), abs=1e-9) for (_, a, b), v in dots.items())
    for r in weather.variance_explained(spark, sf001).collect():
        values = [vectors[r.measurement, c][0] for c in range(1, 366)]
        assert r.cumulative_share is None or r.cumulative_share == pytest.approx(sum(values[:r.component]) / sum(values))


def test_series_are_rebuilt_from_their_coefficients(spark, sf001, parts):
    held, means, vectors, decomposed = parts
    rows = weather.reconstruct_series(spark, sf001).collect()
    assert len(rows) == 4 * len(held)
    for r in rows:
        own = decomposed[r.station, r.measurement, r.year]
        want = means[r.measurement] + sum(own[f"coeff_{c}"] * vectors[r.measurement, c][1] for c in range(1, r.k + 1))
        assert np.allclose(r["values"], want, atol=1e-6 * max(1, abs(want).max()))


def test_harmonic_coefficients(spark, sf001, parts):
    x = 2 * np.pi * np.arange(365) / 365
    basis = [np.full(365, 365 ** -0.5)] + [(2 / 365) ** 0.5 * f(k * x) for k in range(1, 5) for f in (np.sin, np.cos)]
    rows = weather.harmonic_coefficients(spark, sf001).collect()
    assert len(rows) == 9 * len(parts[0])
    for r in rows:
        assert r.coeff == pytest.approx(basis[r["index"]] @ np.nan_to_num(parts[0][r.station, r.measurement, r.year]), abs=1e-6)


def test_summaries_of_the_decomposed_table(spark, sf001, parts):
    decomposed = parts[3]
    good = {k: r for k, r in decomposed.items() if r.res_mean is not None and r.res_2 is not None and r.res_mean < 1 and r.res_2 < 0.8}
    assert {(r.station, r.measurement, r.year) for r in weather.well_explained_series(spark, sf001).collect()} == set(good)
    ends = defaultdict(dict)
    for r in weather.extreme_fits(spark, sf001).collect():
        ends[r.measurement, r.side][r.rank] = (r.station, r.year)
    for (measurement, side), found in ends.items():
        sign = 1 if side == "low" else -1
        order = sorted((sign * r.coeff_2, s, y) for (s, m, y), r in good.items() if m == measurement)
        assert [found[k] for k in sorted(found)] == [(s, y) for _, s, y in order[:12]]
    shares = defaultdict(list)
    for r in weather.residual_ecdf(spark, sf001).collect():
        shares[r.measurement].append((r.i, r.res_mean, r.cdf))
    for measurement, found in shares.items():
        values = sorted(r.res_mean for (_, m, _), r in decomposed.items() if m == measurement and r.res_mean is not None)
        assert sorted(found) == [(i, pytest.approx(v), pytest.approx(i / len(values))) for i, v in enumerate(values)]
    for r in weather.year_station_effects(spark, sf001).collect():
        cells = [(y, s, row.coeff_1) for (s, m, y), row in decomposed.items() if m == r.measurement]
        for place, got in ((0, r.rms_less_year), (1, r.rms_less_station)):
            groups = defaultdict(list)
            for cell in cells:
                groups[cell[place]].append(cell[2])
            off = [v - sum(g) / len(g) for g in groups.values() for v in g]
            assert got == pytest.approx(np.sqrt(np.mean(np.square(off))), abs=1e-6)
        assert r.n_cells == len(cells) and r.rms_raw == pytest.approx(np.sqrt(np.mean([v * v for *_, v in cells])))
    for r in weather.coefficient_map(spark, sf001).collect():
        own = [row.coeff_1 for (s, m, _), row in decomposed.items() if (s, m) == (r.station, r.measurement)]
        assert r.n_years == len(own) and r.mean_coeff_1 == pytest.approx(sum(own) / len(own)) and (r.scaled is None or -1e-9 <= r.scaled <= 1 + 1e-9)
    panel = weather.coefficient_panel(spark, sf001).collect()
    cells = {(name, r.measurement, r.year): r[name] for r in panel for name in r.asDict() if name not in ("measurement", "year") and r[name] is not None}
    assert cells == {k: pytest.approx(r.coeff_1) for k, r in decomposed.items()}


def test_packed_series_come_back_unchanged(spark, sf001):
    raw = {(r.station, r.measurement, r.year): np.frombuffer(r.vector, "<f2") for r in spark.read.parquet(f"{sf001}/weather_years.parquet").collect()}
    packed = weather.weather_pack(spark, sf001).collect()
    assert packed and all(np.array_equal(np.frombuffer(r.vector, "<f2"), raw[r.station, r.measurement, r.year], equal_nan=True) for r in packed)
    rows = weather.weather_unpack(spark, sf001).collect()
    assert all(np.array_equal(np.array([np.nan if x is None else x for x in r["values"]]), raw[r.station, r.measurement, r.year].astype(float), equal_nan=True) for r in rows)


def test_word_bags_of_book_and_posts(spark, sf001):
    words = lambda text: regex.findall(r"[\p{L}\p{N}_]+", (text or "").lower())
    lines = [(r.line_id, words(r.value)) for r in spark.read.parquet(f"{sf001}/book_lines.parquet").collect()]
    texts = [(r.line_id, words(r.text)) for r in posts.valid_posts_query(spark, sf001).collect()]
    ours, theirs = ({w for _, found in rows for w in found} for rows in (lines, texts))
    assert sorted(r.word for r in book.common_words(spark, sf001).collect()) == sorted(ours & theirs)
    assert Counter(r.word for r in book.book_words_not_in_posts(spark, sf001).collect()) == Counter(w for _, found in lines for w in found if w not in theirs)
    want = Counter((source, line, k, w) for source, rows in (("book", lines), ("post", texts)) for line, found in rows for k, w in enumerate(found))
    assert Counter(tuple(r) for r in book.union_words(spark, sf001).select("source", "line_id", "position", "word").collect()) == want


def test_every_line_is_used_or_set_aside(spark, sf001):
    for table, used, aside in (("post_lines", posts.valid_posts_query, posts.quarantined_posts_query), ("cover_lines", cover.cover_ingest, cover.cover_quarantine)):
        ids = [r.line_id for query in (used, aside) for r in query(spark, sf001).select("line_id").collect()]
        assert sorted(ids) == sorted(r.line_id for r in spark.read.parquet(f"{sf001}/{table}.parquet").collect())
    lines = {r.line_id: r.value for r in spark.read.parquet(f"{sf001}/conn_lines.parquet").collect()}
    good = {i for i, v in lines.items() if len(v.removesuffix("\r").split(",")) == 42 and regex.fullmatch(r"-?\d+", v.split(",")[0])}
    assert {r.line_id for r in connections.connection_quarantine(spark, sf001).collect()} == lines.keys() - good


def test_small_readers_and_projections(spark, tmp_path):
    rows = from_rows(spark, [("a", 1, 2.0), ("b", 2, 4.0)], "k string, n_P int, m_P double")
    rows.write.parquet(str(tmp_path / "rows"))
    again = scan_parquet(spark, str(tmp_path / "rows"))
    assert relational.select_columns(again, suffix="_P").columns == ["n", "m"] and relational.select_columns(again, ["k"]).columns == ["k"]
    assert [r.k for r in sql_query(spark, "SELECT k FROM t WHERE n_P > :least", {"least": 1}, t=again).collect()] == ["b"]
    (tmp_path / "lines.txt").write_text("one\n\nthree\n")
    assert [r[0] for r in scan_text(spark, str(tmp_path / "lines.txt")).collect()] == ["one", "", "three"]
    scaled = relational.minmax_scale(again.withColumnRenamed("n_P", "n"), "n", [], "scaled").collect()
    assert sorted(r.scaled for r in scaled) == [0.0, 1.0]
    kept = relational.restrict_to_vocabulary(from_rows(spark, [("x",), ("y",), ("x",)], "word string"), from_rows(spark, [("x",)], "word string"), "word")
    assert [r.word for r in kept.collect()] == ["x", "x"]
