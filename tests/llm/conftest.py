import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs made up by a test."""

    def build(pairs, **extra):
        rows = [(i, t, extra.get("lang"), "made up") for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA)

    return build
