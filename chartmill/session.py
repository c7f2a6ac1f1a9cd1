"""Spark session builders tuned for these jobs. The settings are optional and do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Use RocksDB because streaming state that never expires would outgrow Spark's default on-heap state store.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default codegen cache holds, so every load would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Extends per-key row group pruning from loads of a few hundred files to loads of a few thousand.
    "spark.sql.parquet.pushdown.inFilterThreshold": "80",
    "spark.ui.enabled": "false",
    **_ROCKSDB_STATE_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("chartmill").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_stateful_session(
    spark: SparkSession, num_partitions: int | None = None
) -> SparkSession:
    """Create a session with the settings of ``spark`` and a RocksDB state store, leaving ``spark`` unchanged.

    ``num_partitions`` sets the number of state partitions and defaults to the session's shuffle partition count. The
    number is fixed when a stream first starts, so size it for the expected state growth.
    """
    session = spark.newSession()
    partition_settings = (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )
    for name, value in (
        spark.conf.getAll | _ROCKSDB_STATE_SETTINGS | partition_settings
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session
