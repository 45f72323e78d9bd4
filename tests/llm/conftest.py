import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from texts: ids count from 0, sources a and b take turns."""
    def make(texts):
        rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return make
