"""SparkSession creation and the configuration that the jobs depend on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Required for correct results: JSON objects may contain duplicate keys, in which case the last value is used.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Defaults, applied only if the session has not already set them.
PREFERRED_SETTINGS = {
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile larger methods, and generated code for wide records easily exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state is never evicted, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applied only to sessions created by this library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2,000 partitions Spark tracks only average block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column costs more than planning a wide projection.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_GROUP_ROWS_SETTING = "spark.parcelstar.maxGroupRows"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which windows and joins treat a key as skewed and split it."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, "100000"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings to an existing session."""
    defaults = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        # AQE cannot coalesce streaming state partitions, and the default of 200 is excessive for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in {**missing_settings, **REQUIRED_SETTINGS}.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("parcelstar").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
