import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a document table from texts; the extra columns have names that the operators use themselves."""

    def make(texts, ids=None):
        rows = [(i, t, f"host{i % 2}" if i else None, i) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, length long").withColumnRenamed(
            "length", "key"
        )

    return make
