"""Spark-native engine for environmental sensor telemetry.

Sites carry objects (one measurement type each), objects carry points
(recorded channels) and points carry timestamped samples.  The package
resolves sites to public external ids, builds the site/type catalog,
resamples raw readings into long or wide series with the right aggregate
per type, registers new measurement types in batches and prepares daily
weather tables, all as DataFrame plans that Spark can run at any scale.
"""

from telemetry_spark.sources.tables import Telemetry, load_telemetry

__all__ = ["Telemetry", "load_telemetry"]
