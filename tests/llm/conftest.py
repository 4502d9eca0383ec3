import pytest

ODD_TEXTS = [None, "", " ", "a", "a", "Two  words\tand\nmore\r\n", "é " * 40, "x" * 30_000, "ab cd " * 9_000, "  nbsp wide\n\n  gap", "🙂🙂 ok"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty, very long and repeated texts, a null id, a repeated row and clashing columns."""
    rows = [(i, t, "en", 1, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "a", None, None, None), (3, "a", "en", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, piece string, length int, text_sha256 string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
