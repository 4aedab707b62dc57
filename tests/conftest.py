import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.inputs import EdgeCaseInputGenerator, write_inputs
from touchline.session import build_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        # Results must not depend on the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_local_session(settings=spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    """Return a function that resolves the sample data directory for a given dataset size."""
    return lambda size: str(Path(os.environ["TEST_DATA_DIR"]) / size)


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseInputGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_root(tmp_path_factory, awkward_tables) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""

    def create_df(schema: str, rows) -> DataFrame:
        return spark.createDataFrame(list(rows), schema)

    return create_df


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
