"""SparkSession setup for the CLI and the tests.

Jobs run on any session. They do not depend on its time zone and restore any settings they change.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics that enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SPLIT_BYTES = {
    "spark.sql.files.maxPartitionBytes": 32 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Approximate on-disk size of the feed data whose entries fill one shuffle partition.
_INPUT_BYTES_PER_PARTITION = 6 * 2**20


@contextmanager
def using(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, skipping any that already have the requested value."""
    previous = {
        name: old
        for name, new in settings.items()
        if (old := spark.conf.get(name)) != new
    }
    try:
        for name in previous:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, old in previous.items():
            spark.conf.set(name, old)


@contextmanager
def small_splits(spark: SparkSession, input_bytes: int = 0) -> Iterator[None]:
    """Limit the size of file splits and shuffle partitions for jobs run inside the block.

    Entries take about 20 times their on-disk size in memory, so a task sorting a default-sized
    split would spill all of it. After a shuffle, a task often holds several sorts at once.
    Concurrent steps must share a single enclosing block.

    AQE coalesces small partitions but never splits those of an aggregation. The initial shuffle
    partition count is therefore derived from ``input_bytes``, unless the session or an outer block
    has already set it.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overrides = {
        name: str(max_bytes)
        for name, max_bytes in _SPLIT_BYTES.items()
        if parse_bytes(spark.conf.get(name)) > max_bytes
    }
    # Spark would otherwise run a union of single-partition inputs as one task.
    with using(spark, overrides | {"spark.sql.unionOutputPartitioning": "false"}):
        with _use_initial_partitions(spark, input_bytes // _INPUT_BYTES_PER_PARTITION):
            yield


@contextmanager
def _use_initial_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    has_enough_partitions = partitions <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    if has_enough_partitions or spark.conf.get(_INITIAL_PARTITIONS_SETTING, None):
        yield
        return
    spark.conf.set(_INITIAL_PARTITIONS_SETTING, partitions)
    try:
        yield
    finally:
        spark.conf.unset(_INITIAL_PARTITIONS_SETTING)


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet timestamps as microseconds, which is much faster to write and read than INT96."""
    return using(spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"})


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, using the master set at submit time."""
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("touchline").config(map=merged).getOrCreate()


def build_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session that runs in local mode."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**local_settings, **(settings or {})})
