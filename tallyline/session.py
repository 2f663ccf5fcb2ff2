"""Spark session configuration tuned for these jobs. Results are the same with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files as soon as no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default Parquet timestamp type has no statistics, which prevents file skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide skew from adaptive execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Concurrent writers let a task with only a few outputs skip sorting its rows by output partition.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Running totals keep one state row per key indefinitely. The default state store would hold them all on the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
