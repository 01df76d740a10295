import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, size string, hub string"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text, source), with columns whose names operators also use."""

    def make(rows):
        full = [(i, text, "en", source, None if text is None else len(text), "k", "s", "h") for i, text, source in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make
