"""Text column expressions: word patterns, ASCII normalisation, entity decoding."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, Unicode numbers and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text) -> Column:
    """Array of words of a text after full Unicode lower-casing."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(WORD_PATTERN), 0)


def normalize_ascii(text) -> Column:
    """Every character other than A-Z, a-z, 0-9 and space becomes one space,
    then ASCII letters are lower-cased; lengths in code points are kept."""
    replaced = F.regexp_replace(col_of(text), r"[^A-Za-z0-9 ]", " ")
    return F.translate(replaced, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_spaces(text) -> Column:
    """Pieces between single spaces, empty pieces kept (``s`` spaces give s + 1)."""
    return F.split(col_of(text), " ", -1)


def nonempty_words(text) -> Column:
    """Non-empty pieces between spaces."""
    return F.filter(split_spaces(text), lambda w: w != F.lit(""))


def ngrams(word_array, k: int) -> Column:
    """All runs of ``k`` consecutive words; empty when fewer than ``k`` words."""
    w = col_of(word_array)
    n = F.size(w) - F.lit(k) + 1
    return F.when(n >= 1, F.transform(F.sequence(F.lit(1), n), lambda i: F.slice(w, i, k))) \
        .otherwise(F.array().cast("array<array<string>>"))


# Every named HTML entity and its character; a no-break space reads as a plain one.
NAMED_ENTITIES = {name: chr(code) for name, code in name2codepoint.items()} | {"apos": "'", "nbsp": " "}


def _code_point_to_string(num: Column) -> Column:
    """The character of a code point, or NULL when it is not a valid one."""
    ok = (num >= 0) & (num <= 0x10FFFF) & ~num.between(0xD800, 0xDFFF)
    return F.when(ok, F.decode(F.unhex(F.lpad(F.hex(num), 8, "0")), "UTF-32"))


def decode_entities(text, amp_as_word: bool = True) -> Column:
    """Decode numeric (``&#8230;``, ``&#x2026;``) and named entities.

    ``&amp;`` becomes `` and `` when ``amp_as_word`` (so it tokenizes as a
    word); unknown entities stay as written.
    """
    pieces = F.split(col_of(text), r"(?=&#?[A-Za-z0-9]{1,10};)|(?<=;)", -1)

    named = F.create_map(*[F.lit(x) for pair in NAMED_ENTITIES.items() for x in pair])

    def decode_piece(p: Column) -> Column:
        dec = F.regexp_extract(p, r"^&#([0-9]{1,7});$", 1)
        hexa = F.regexp_extract(p, r"^&#[xX]([0-9A-Fa-f]{1,6});$", 1)
        name = F.regexp_extract(p, r"^&([A-Za-z0-9]{1,10});$", 1)
        expr = F.when(dec != "", F.coalesce(_code_point_to_string(dec.cast("int")), p))
        expr = expr.when(hexa != "", F.coalesce(_code_point_to_string(F.conv(hexa, 16, 10).cast("int")), p))
        if amp_as_word:
            expr = expr.when(name == "amp", F.lit(" and "))
        return expr.when(name == "", p).otherwise(F.coalesce(F.try_element_at(named, name), p))

    return F.array_join(F.transform(pieces, decode_piece), "")


# No letter or digit may touch a token of these classes.
_FREE_LEFT, _FREE_RIGHT = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"

# Token classes of post text, in priority order (first match wins).
TOKEN_CLASSES = [
    # Three, three and four digits with separators, after an optional country code.
    ("phone", _FREE_LEFT + r"(?:\+\d{1,3}[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}" + _FREE_RIGHT),
    ("url", r"(?i:https?://|www\.)[^\s<>\"']*[\p{L}\p{N}/=_#&-]"),
    # Eyes, perhaps a nose, and a mouth; or a heart.
    ("emoticon", _FREE_LEFT + r"(?:[:;=][-^']?[()DPpO|/*]|<3)" + _FREE_RIGHT),
    ("html_tag", r"</?[A-Za-z][^<>]*>"),
    ("mention", r"@[\p{L}\p{N}_]+"),
    ("hashtag", r"#[\p{L}\p{N}_]+(?:-[\p{L}\p{N}_]+)*"),
    ("word", r"\p{L}+(?:['’-]\p{L}+)+|\p{L}{2,}"),
    ("number", r"[+-]?\d+(?:[.,:/-]\d+)*"),
    ("plain", r"[\p{L}\p{N}_]+"),
    ("ellipsis", r"\.{2,}|…"),
    ("other", r"\S"),
]

TOKEN_PATTERN = "|".join(f"(?:{p})" for _, p in TOKEN_CLASSES)

# Classes whose tokens keep their case when the rest is lower-cased.
CASE_KEPT = ("url", "emoticon")


def token_class(token) -> Column:
    """The first class (in priority order) whose pattern matches the whole token."""
    t = col_of(token)
    expr = None
    for name, pattern in TOKEN_CLASSES:
        cond = t.rlike(f"^(?:{pattern})$")
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))
