import pytest
from pyspark.sql.functions import lit

from touchline.llm import blocks, shards, unigram

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "size",
    "key",
    "rank",
    "row",
    "score",
    "bucket",
    "block",
    "version",
    "ticket",
)


@pytest.fixture(scope="session")
def with_clashes():
    """Return a function that adds columns whose names collide with internal operator columns."""
    return lambda df: df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def documents(spark, with_clashes):
    """Return a factory that creates a DataFrame from IDs, texts and optional extra columns."""

    def create_documents(rows, extra_schema: str = ""):
        schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
        return with_clashes(spark.createDataFrame(list(rows), schema))

    return create_documents


@pytest.fixture
def relayed(monkeypatch):
    """Lower the sharding limits so small inputs use the multi-stage shuffle of a terabyte corpus."""
    monkeypatch.setattr(shards, "FAN_OUT", 4)
    for module in (blocks, unigram):
        monkeypatch.setattr(module, "KEYS_PER_SHARD", 500)
