import pytest

from immunage.sources.stages import StageStore

SCHEMA = "doc_id long, text string, lang string, source string, digest string, node long, score double, tokens long"


@pytest.fixture
def store(spark):
    return StageStore.fresh(spark, "llm-tests")


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents from (id, text[, lang, source]), with more columns whose names operators use too."""
    def make(rows):
        full = [(*row, *("en", "a")[len(row) - 2:], "x", 1, 0.5, 2) for row in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)
    return make


#: Texts that are odd in some way: null, empty, white space only, repeated, long, many scripts.
ODD_TEXTS = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (4, "one two"), (5, "one\ttwo "), (6, "Größe 漢字 😀 é"),
             (7, "word " * 30_000), (8, "x" * 50_000), (None, "no id")]
