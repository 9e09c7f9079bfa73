import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from texts, or from (doc_id, text) pairs."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(rows, "doc_id long, text string")

    return build
