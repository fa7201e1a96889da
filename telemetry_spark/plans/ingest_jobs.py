"""Sample loading jobs: clean store, quarantine, upsert and extents refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark.operators.catalog import point_extents
from telemetry_spark.operators.ingest import SAMPLE_COLUMNS, classify_samples, good_samples, known_points, split_samples
from telemetry_spark.operators.merge import EXTENT_COLUMNS, merge_extents, merge_samples
from telemetry_spark.sources.files import read_parquet_table
from telemetry_spark.sources import checkpointed, read_table, run_folder, write_table


def write_clean_samples(clean: DataFrame, path: str) -> None:
    """Store clean readings as Parquet partitioned by calendar day of ``dt``."""
    dated = clean.withColumn("day", F.to_date("dt"))
    write_table(dated, path, partition_by=["day"])


def run_ingest(spark: SparkSession, base: str, store_clean: bool = True) -> dict[str, DataFrame]:
    """Load the stored samples: write the quarantine and (optionally) the clean store."""
    root = run_folder(spark, "samples_ingest")
    raw = read_table(spark, base, "samples")  # declared schema
    split = split_samples(raw, read_table(spark, base, "points"))
    write_table(split.quarantine, f"{root}/quarantine")
    out = {"quarantine": read_parquet_table(spark, f"{root}/quarantine")}
    if store_clean:
        write_clean_samples(split.clean, f"{root}/clean")
        out["clean"] = read_parquet_table(spark, f"{root}/clean").select(*SAMPLE_COLUMNS)
    return out


def samples_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Distinct clean readings, stored by day and read back."""
    return run_ingest(spark, base)["clean"]


def samples_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected readings with their reasons, as written by the load."""
    return run_ingest(spark, base, store_clean=False)["quarantine"]


# The store first holds readings before the split; the batch overlaps the
# store by half a year, so the merge both replaces and inserts keys.
UPSERT_STORE_BEFORE, UPSERT_BATCH_FROM = "2024-01-01 00:00:00", "2023-07-01 00:00:00"


def samples_upsert(spark: SparkSession, base: str) -> DataFrame:
    """One value per (point, dt): build the store, merge a batch, merge it again."""
    # The merge itself collapses repeats, so the readings need not be sorted out before.
    known = checkpointed(known_points(read_table(spark, base, "points")))
    clean = good_samples(classify_samples(read_table(spark, base, "samples"), known))
    path = run_folder(spark, "samples_upsert") + "/store"
    merge_samples(clean.filter(F.col("dt") < F.lit(UPSERT_STORE_BEFORE).cast("timestamp_ntz")), path)
    batch = clean.filter(F.col("dt") >= F.lit(UPSERT_BATCH_FROM).cast("timestamp_ntz"))
    merge_samples(batch, path)
    merge_samples(batch, path)
    return read_parquet_table(spark, path).select(*SAMPLE_COLUMNS)


EXTENTS_SPLIT = "2024-01-01 00:00:00"


def extents_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Store extents of readings before 2024, then fold in the later readings."""
    samples = read_table(spark, base, "samples")
    split = F.lit(EXTENTS_SPLIT).cast("timestamp_ntz")
    path = run_folder(spark, "extents_refresh") + "/extents"
    merge_extents(point_extents(samples.filter(F.col("dt") < split)), path)
    merge_extents(point_extents(samples.filter(F.col("dt") >= split)), path)
    return read_parquet_table(spark, path).select(*EXTENT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the loading jobs.
SAMPLES_INGEST_SQL = """
SELECT DISTINCT point, dt, CASE WHEN isnan(sample_value) THEN NULL ELSE sample_value END AS sample_value
FROM samples s
WHERE point IS NOT NULL AND dt IS NOT NULL AND EXISTS (SELECT 1 FROM points p WHERE p.point = s.point)
"""

SAMPLES_QUARANTINE_SQL = """
SELECT point, dt, sample_value,
       CASE WHEN point IS NULL OR dt IS NULL THEN 'missing_key' ELSE 'unknown_point' END AS reason
FROM samples s
WHERE point IS NULL OR dt IS NULL OR NOT EXISTS (SELECT 1 FROM points p WHERE p.point = s.point)
"""

SAMPLES_UPSERT_SQL = """
SELECT point, dt, max(CASE WHEN isnan(sample_value) THEN NULL ELSE sample_value END) AS sample_value
FROM samples s
WHERE point IS NOT NULL AND dt IS NOT NULL AND EXISTS (SELECT 1 FROM points p WHERE p.point = s.point)
GROUP BY point, dt
"""

EXTENTS_REFRESH_SQL = """
SELECT point, min(dt) AS from_date, max(dt) AS to_date, count(*) AS n_rows,
       count(CASE WHEN NOT isnan(sample_value) THEN 1 END) AS n_values
FROM samples GROUP BY point
"""
