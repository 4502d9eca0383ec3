"""Small inputs with known answers, built inside the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions import text as T
from kestrel.operators import prices as PX
from kestrel.operators import relational as R
from kestrel.operators import series as S
from kestrel.operators import text as TX
from kestrel.plans.connections import classify_records, keyed_records
from kestrel.sources.posts import parse_post_lines


def test_cosine_max_and_positive_cosine(spark):
    df = spark.createDataFrame([(0,), (2,), (1,)], "x int")
    cos = sorted(r.cos_value for r in R.map_cos(df, "x").collect())
    assert cos == pytest.approx(sorted([1.0, math.cos(1), math.cos(2)]))
    assert spark.createDataFrame([(0,), (2,), (1,)], "x int").agg(F.max("x")).first()[0] == 2
    assert sorted(r.x for r in R.filter_positive_cos(df, "x").collect()) == [0, 1]


def test_array_maxima(spark):
    df = spark.createDataFrame([([3, 4],), ([2, 1],), ([7, 9],)], "a array<int>")
    assert R.max_of_arrays(df, "a").first()[0] == 9
    assert R.sum_of_maxima(df, "a").first()[0] == 15


def test_expand_range_skips_values_below_one(spark):
    df = spark.createDataFrame([(2,), (3,), (5,), (0,), (-1,)], "x int")
    assert R.expand_range(df, "x").count() == 10


def test_set_operations(spark):
    a = spark.createDataFrame([(w,) for w in ["a", "b", "c", "d", "e", "f"]], "w string")
    b = spark.createDataFrame([(w,) for w in ["a", "b", "c", "x", "y"]], "w string")
    assert R.union_all(a, b).count() == 11
    assert R.intersect_distinct(a, b).count() == 3
    assert R.subtract_values(a, b, "w").count() == 3
    bag = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,)], "w string")
    out = sorted((r.w for r in R.subtract_values(bag, spark.createDataFrame([("a",), (None,)], "w string"), "w").collect()))
    assert out == ["b", "b"]


def test_trigrams_and_ties(spark):
    line = spark.createDataFrame([("the quick brown fox jumps over dogs",)], "value string")
    grams = TX.ngram_counts(line, 3).collect()
    assert len(grams) == 5 and all(r.n == 1 for r in grams)
    top = TX.top_ngrams(line, 3, 10).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    keys = [" ".join(r.ngram) for r in top]
    assert keys == sorted(keys)
    short = spark.createDataFrame([("one two",)], "value string")
    assert TX.ngram_counts(short, 3).count() == 0


def test_keys_above_count_and_top_keys(spark):
    df = spark.createDataFrame([("USA", "0"), ("UK", "1"), ("UK", "1")], "c string, f string")
    assert [r.c for r in R.keys_above_count(df, "c", 1, where=F.col("f") == "1").collect()] == ["UK"]
    df2 = spark.createDataFrame([("UK",)] * 3 + [("USA",)] * 2 + [("Germany",), (None,), (None,), (None,), (None,)], "c string")
    assert [(r.c, r.n) for r in R.top_keys(df2, "c", 2).orderBy("rank").collect()] == [("UK", 3), ("USA", 2)]


def test_count_containing_is_case_sensitive(spark):
    df = spark.createDataFrame([("Velcity",), ("City",), ("CITY",), ("cityville",)], "name string")
    assert R.count_containing(df, "name", "city").first()[0] == 2


def test_normalize_keeps_length_and_splits_accents(spark):
    df = spark.createDataFrame([("Ça, va? Oui—NON",)], "v string")
    out = df.select(T.normalize_ascii("v").alias("n")).first().n
    assert out == " a  va  oui non" and len(out) == len("Ça, va? Oui—NON")


def test_split_words_keeps_empty_pieces(spark):
    df = spark.createDataFrame([(" a  b ",), ("",)], "v string")
    pieces = [r.p for r in df.select(T.split_spaces("v").alias("p")).collect()]
    assert pieces == [["", "a", "", "b", ""], [""]]


def test_words_are_unicode_and_case_free(spark):
    df = spark.createDataFrame([("Éclair ÉCLAIR café_2 &amp; 東風 🙂",)], "v string")
    assert df.select(T.words("v").alias("w")).first().w == ["éclair", "éclair", "café_2", "amp", "東風"]


def test_harmonic_approximation_errors(spark):
    # The series |x - 4| at x = 2 pi i / 365 with known errors per frequency.
    x = 2 * np.pi * np.arange(365) / 365
    df = spark.createDataFrame([("s", [float(v) for v in np.abs(x - 4)])], "k string, values array<double>")
    errs = {r.frequency: r.error for r in S.approximation_error(df, ["k"]).collect()}
    expected = {0: 20.788359, 2: 5.127644, 4: 3.487809, 8: 2.590377, 16: 1.836246, 32: 1.291203, 64: 0.878380}
    for f, e in expected.items():
        assert errs[f] == pytest.approx(e, abs=1e-4)


def test_masked_covariance_small_case(spark):
    df = spark.createDataFrame([("g", [1.0, None, 3.0, 4.0, 5.0]), ("g", [2.0, 3.0, 4.0, None, 6.0])],
                               "measurement string, values array<double>")
    rows = {(r.i, r.j): r for r in S.masked_covariance(df, d=5).collect()}
    assert [rows[(i, i)].mean_i for i in range(5)] == pytest.approx([1.5, 3, 3.5, 4, 5.5])
    assert [rows[(0, j)].cov for j in range(5)] == pytest.approx([0.25, 1.5, 0.25, -2, 0.25])
    assert rows[(1, 3)].cov is None and rows[(1, 3)].n_both == 0


def test_masked_covariance_same_on_one_or_seven_partitions(spark):
    rng = np.random.default_rng(3)
    data = [("g%d" % (i % 2), [None if rng.random() < 0.2 else float(v) for v in rng.normal(size=6)]) for i in range(60)]
    df = spark.createDataFrame(data, "measurement string, values array<double>")
    one = sorted((r.measurement, r.i, r.j, r.n_both, round(r.cov or 0, 9)) for r in S.masked_covariance(df.coalesce(1), d=6).collect())
    seven = sorted((r.measurement, r.i, r.j, r.n_both, round(r.cov or 0, 9)) for r in S.masked_covariance(df.repartition(7), d=6).collect())
    assert one == seven


def test_box_counts_and_dimension(spark):
    prices = [1, 3, 2.5, 9, 9, 5, 16, 12, 1.5]
    df = spark.createDataFrame([("T", i, float(p)) for i, p in enumerate(prices)], "ticker string, date int, price double")
    boxes = {r.n: r.boxes for r in PX.box_counts(df, scales=(2, 4)).collect()}
    assert boxes == {2: 2, 4: 6}
    dim = PX.fractal_dimension(PX.box_counts(df, scales=(2, 4)), 2, 4).first()
    assert dim.dimension == pytest.approx(1.584963, abs=1e-6)
    flat = spark.createDataFrame([("C", i, 5.0) for i in range(8)], "ticker string, date int, price double")
    assert [r.boxes for r in PX.box_counts(flat, scales=(2,)).collect()] == [None]


def test_forward_log_returns(spark):
    df = spark.createDataFrame([("T", 1, 1.0), ("T", 2, 2.0), ("T", 3, 8.0)], "ticker string, date int, price double")
    rows = sorted((r.price, r.log_return) for r in PX.log_returns(df).collect())
    assert rows == [(1.0, pytest.approx(math.log(2))), (2.0, pytest.approx(math.log(4)))]


def test_post_validity_and_reasons(spark):
    # Made-up post lines for the test, including broken and partial records.
    lines = [
        (1, '{"id_str":"10","text":"Hi &amp; bye","user":{"id_str":"u1"},"created_at":"Mon Mar 02 00:00:59 +0000 2026"}'),
        (2, '{"id_str":"11","text":"x","user":{"id_str":"u1"}'),
        (3, ''),
        (4, '{"delete":{"status":{"id":1}}}'),
        (5, '{"id_str":"12","text":null,"user":{"id_str":"u2"}}'),
        (6, '{"id_str":"13","text":"y","user":{"id_str":42}}'),
        (7, '{"id_str":"14","text":7,"user":{"id_str":"u3"}}'),
        (8, '{"text":"no id","user":{"id_str":"u4"},"created_at":"bad"}'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, value string")
    got = {r.line_id: (r.reason, r.text, r.created_at) for r in parse_post_lines(df).collect()}
    assert got[1][0] is None and got[1][1] == "Hi &amp; bye" and str(got[1][2]) == "2026-03-02 00:00:59"
    assert got[2][0] == "unparsable" and got[3][0] == "unparsable"
    assert got[4][0] == "no_user_id" and got[6][0] == "no_user_id"
    assert got[5][0] == "no_text" and got[7][0] == "no_text"
    assert got[8][0] is None and got[8][2] is None


def test_tokenizer_classes_and_entities(spark):
    # Made-up post text for the test.
    df = spark.createDataFrame([(1, "Call 555-123-4567 now :) &amp; see https://Ex.example/A1 <b> @Ann #Big-day "
                                   "don't 3.14 … caf&#233; &#x1F642; ...")], "line_id bigint, text string")
    toks = [(r.token, r.kind) for r in TX.tokenize(df).orderBy("position").collect()]
    kinds = dict(toks)
    assert kinds["555-123-4567"] == "phone"
    assert kinds[":)"] == "emoticon"
    assert kinds["https://Ex.example/A1"] == "url"
    assert kinds["<b>"] == "html_tag"
    assert kinds["@ann"] == "mention"
    assert kinds["#big-day"] == "hashtag"
    assert kinds["don't"] == "word"
    assert kinds["3.14"] == "number"
    assert kinds["and"] == "word"
    assert kinds["café"] == "word"
    assert kinds["..."] == "ellipsis"
    assert "🙂" in kinds


def test_connection_records(spark):
    fields = ["0"] + ["x"] * 40 + ["normal."]
    lines = [(1, ",".join(fields) + "\r"), (2, ",".join(["?"] + fields[1:])), (3, "1,2,3"), (4, "")]
    df = spark.createDataFrame(lines, "line_id bigint, value string")
    keyed = {r.line_id: r for r in keyed_records(df).collect()}
    assert keyed[1].label == "normal." and len(keyed[1].fields) == 42
    assert keyed[4].fields == [""]
    reasons = {r.line_id: r.reason for r in classify_records(df).collect()}
    assert reasons[1] is None and reasons[2] == "bad_duration" and reasons[3] == "field_count"


def test_top_k_per_group_ties_by_token(spark):
    df = spark.createDataFrame([(0, "b", -1.0), (0, "a", -1.0), (0, "c", -0.5), (1, "z", 0.0)],
                               "group_id int, token string, score double")
    out = [(r.group_id, r.rank, r.token) for r in TX.distinctive_tokens(df, 2).orderBy("group_id", "rank").collect()]
    assert out == [(0, 1, "c"), (0, 2, "a"), (1, 1, "z")]


def test_ecdf_positions_are_a_permutation(spark):
    vals = [("g", float(v)) for v in [5, 1, 1, 3, 2, 2, 2, 9, 0.5, 7]] + [("h", float(v)) for v in range(50)]
    df = spark.createDataFrame(vals, "m string, v double")
    out = S.ecdf(df, "v", "m", buckets=4).collect()
    for g in ("g", "h"):
        rows = sorted((r.i, r.v, r.cdf) for r in out if r.m == g)
        n = len(rows)
        assert [r[0] for r in rows] == list(range(n))
        assert [r[1] for r in rows] == sorted(v for m, v in vals if m == g)
        assert all(r[2] == pytest.approx(r[0] / n) for r in rows)


def test_user_documents_follow_post_order(spark):
    # Made-up posts for the test: one prolific user spread over many pieces.
    rows = [(i, str(1000 - i) if i % 7 else None, "u1" if i % 3 else "u2", f"w{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "line_id bigint, post_id string, user_id string, text string")
    from kestrel.plans.posts import user_post_text_of
    got = {r.user_id: (r.n_posts, r.document) for r in user_post_text_of(df, pieces=9).collect()}
    for u in ("u1", "u2"):
        mine = [r for r in rows if r[2] == u]
        mine.sort(key=lambda r: (r[1] is None, int(r[1]) if r[1] else 0, r[0]))
        assert got[u] == (len(mine), " ".join(r[3] for r in mine))


def test_positional_records_fold_arrays(spark, tmp_path):
    # Made-up positional records for the test.
    (tmp_path / "r.csv").write_text("2020-01-02 03:04:05.000000,owl,7,1.5,2.5,3.5,0\nbad,fox,x,1,,3,2\n")
    from kestrel.sources.files import ingest_wide_records
    spec = [("time", "timestamp_ntz", 1), ("species", "string", 1), ("bout", "bigint", 1),
            ("msn", "double", 3), ("flag", "boolean", 1)]
    rows = ingest_wide_records(spark, str(tmp_path / "r.csv"), spec).orderBy("species", ascending=False).collect()
    assert str(rows[0].time) == "2020-01-02 03:04:05" and rows[0].msn == [1.5, 2.5, 3.5] and rows[0].flag is False
    assert rows[1].time is None and rows[1].bout is None and rows[1].msn == [1.0, None, 3.0] and rows[1].flag is True


def test_assemble_vectors_fills_missing(spark):
    df = spark.createDataFrame([(1.0, None, float("nan"))], "a double, b double, c double")
    assert R.assemble_vectors(df, ["a", "b", "c"]).first().features == [1.0, 0.0, 0.0]


def test_full_cover_counts_both_ends(spark):
    prices = [1, 3, 2.5, 9, 9, 5, 16, 12, 1.5]
    df = spark.createDataFrame([("T", i, float(p)) for i, p in enumerate(prices)], "ticker string, date int, price double")
    steps = {r.n: r.boxes for r in PX.box_counts(df, scales=(2, 4)).collect()}
    full = {r.n: r.boxes for r in PX.box_counts(df, scales=(2, 4), cover="full").collect()}
    assert all(full[n] >= steps[n] for n in (2, 4))


def test_decompose_matches_numpy_for_both_gap_rules(spark):
    rng = np.random.default_rng(5)
    d = 365
    vecs = np.linalg.qr(rng.normal(size=(d, 3)))[0].T
    mean = rng.normal(size=d)
    basis = spark.createDataFrame([("M", [float(v) for v in mean], [[float(v) for v in row] for row in vecs])],
                                  "measurement string, mean array<double>, basis array<array<double>>")
    f = rng.normal(size=d) + mean
    f[[3, 50, 200]] = np.nan
    df = spark.createDataFrame([("M", [None if np.isnan(v) else float(v) for v in f])], "measurement string, values array<double>")
    obs = ~np.isnan(f)
    for rule, fill in (("zero", np.zeros(d)), ("mean", mean)):
        r = S.decompose_series(df, basis, 3, missing=rule).first()
        c = (np.where(obs, f, fill) - mean) @ vecs.T
        assert [r.coeff_1, r.coeff_2, r.coeff_3] == pytest.approx(list(c))
        resid = np.where(obs, f - mean, 0.0)
        r0 = (resid ** 2).sum()
        assert r.res_mean == pytest.approx(r0 / np.nansum(f ** 2))
        resid = resid - np.where(obs, c[0] * vecs[0], 0.0)
        assert r.res_1 == pytest.approx((resid ** 2).sum() / r0)


def test_keyed_files_take_key_from_name_and_apply_lists(spark, tmp_path):
    # Made-up price files for the test.
    (tmp_path / "AAA.csv").write_text("date,adj_open\n2020-01-02,1.0\n2020-01-03,2.0\n")
    (tmp_path / "BBB.csv").write_text("date,adj_open\n2020-01-02,5.0\n")
    (tmp_path / "CCC.csv").write_text("date,adj_open\n2020-01-02,7.0\n")
    from kestrel.sources.files import scan_keyed_files
    deny = spark.createDataFrame([("BBB",)], "key string")
    rows = scan_keyed_files(spark, str(tmp_path), "date date, adj_open double", exclude=deny).collect()
    assert sorted((r.key, r.adj_open) for r in rows) == [("AAA", 1.0), ("AAA", 2.0), ("CCC", 7.0)]
    allow = spark.createDataFrame([("CCC",)], "key string")
    assert [r.key for r in scan_keyed_files(spark, str(tmp_path), "date date, adj_open double", include=allow).collect()] == ["CCC"]


def test_manifest_reads_listed_files(spark, tmp_path):
    # Made-up line files for the test.
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    (tmp_path / "b.txt").write_text("three\n")
    (tmp_path / "list.txt").write_text(f"{tmp_path / 'a.txt'}\n\n{tmp_path / 'b.txt'}\n")
    from kestrel.sources.files import scan_manifest
    rows = scan_manifest(spark, str(tmp_path / "list.txt")).collect()
    assert sorted(r.value for r in rows) == ["one", "three", "two"]


def test_post_lines_must_be_one_json_object(spark):
    from kestrel.sources.posts import parse_post_lines

    # Invented and deliberately broken lines for the test.
    good = '{"id_str":"1","text":"t","user":{"id_str":"7"}}'
    lines = [good, f" {good} ", good.replace('"', "'"), good + " more", good + good, f"{good},{good}", good.replace('"1"', "NaN"),
             good.replace('{"id_str":"7"}', '"u"'), '{"text":"t"}', good.replace('"t"', "5"), "", None, "[1]", "5",
             good + "] more", good + "][" + good, f"\t{good}\n", good + ',{"end":"1"}] more']
    rows = parse_post_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")).collect()
    assert [r.reason for r in sorted(rows)] == [None, None, *["unparsable"] * 5, "no_user_id", "no_user_id", "no_text", *["unparsable"] * 6, None, "unparsable"]


def test_tokens_need_free_edges_and_entities_are_decoded(spark):
    from kestrel.functions import text as T

    df = spark.createDataFrame([("8pm 8:30 do: 12345678 <a href=\"x\"> caf&eacute; :) 555-123-4567",)], "t string")
    tokens = df.select(F.explode(F.regexp_extract_all(T.decode_entities("t"), F.lit(T.TOKEN_PATTERN), F.lit(0))).alias("w")).select("w", T.token_class("w").alias("k"))
    assert [tuple(r) for r in tokens.collect()] == [
        ("8", "number"), ("pm", "word"), ("8:30", "number"), ("do", "word"), (":", "other"), ("12345678", "number"), ('<a href="x">', "html_tag"),
        ("café", "word"), (":)", "emoticon"), ("555-123-4567", "phone")]


def test_csv_keeps_blanks_and_undecodable_series_miss_every_day(spark):
    from kestrel.operators.series import n_missing
    from kestrel.session import scratch_path
    from kestrel.sources.files import write_csv

    path = write_csv(spark.createDataFrame([(" lead", "trail ")], "a string, b string"), scratch_path(spark, "blanks"))
    assert tuple(spark.read.option("header", True).csv(path).first()) == (" lead", "trail ")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert spark.createDataFrame([(None,)], "values array<float>").select(n_missing()).first()[0] == 365
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
