import pytest


@pytest.fixture
def documents(spark):
    """Builds a table of documents from texts, with a column whose name operators also use."""

    def build(texts, first_id=1):
        rows = [(i, text, "own") for i, text in enumerate(texts, first_id)]
        return spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(3)

    return build
