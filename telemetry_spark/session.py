"""A Spark session configured for the telemetry jobs.

The settings are the ones the plans rely on at scale: adaptive execution
(runtime join re-planning, partition coalescing and skew splitting), ANSI
behaviour, UTC as session time zone (all times are ``timestamp_ntz``, so
results do not depend on it, but logs and casts stay predictable) and the
RocksDB state store for streaming aggregates whose state is as large as
their output table.  Checkpointed intermediates are cleaned up once
unreferenced; written tables are never removed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    # Checkpointed intermediates are removed once no plan refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "telemetry", master: str | None = None, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``extra``.

    The shared checkpoint folder (``spark.checkpoint.dir``) is left to the
    cluster's configuration; jobs that write tables read it from there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
