"""Property tests of text expressions against plain-Python definitions."""

import regex

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.functions import text as T

ALPHABET = st.sampled_from(list("aZ9 _-.,'’éÉßİ東🙂\t&;#") + [" ", " "])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_normalize_split_and_words(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    out = df.select("v", T.normalize_ascii("v").alias("n"), T.split_spaces("v").alias("s"),
                    T.words("v").alias("w")).collect()
    for r in out:
        expected_norm = "".join(c.lower() if (c.isascii() and (c.isalnum() or c == " ")) else " " for c in r.v)
        assert r.n == expected_norm
        assert r.s == r.v.split(" ")
        assert r.w == regex.findall(r"[\p{L}\p{N}_]+", r.v.lower())
