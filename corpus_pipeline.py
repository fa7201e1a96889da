"""Prepare a corpus for training: from raw documents to token ids.

``STAGES`` are applied in order.  Each takes ``(spark, docs, tables_folder)`` and
works on all that the stage before it kept; ``run`` stores what each returns as
Parquet and reads it again, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark.llm import byte_bpe, decontamination, jobs, language_id, repeated_passages, simhash
from telemetry_spark.llm.columns import free_name, set_aside
from telemetry_spark.sources.files import rows_apart, run_folder

# A text that no known language codes better than this is not language.
MAX_BITS_PER_BYTE = 7.5


def keep_language(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Drop documents without a letter and those in no language at all.

    The languages are learned from the labelled documents themselves.  If none
    is labelled, all documents with a letter are kept.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.language_of(F.col("text"), model, spark)
    return docs.filter((found["lang_pred"] != language_id.UNDETERMINED) & (found["bits_per_byte"] <= MAX_BITS_PER_BYTE))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates: one row, also if rows repeat or have no ``doc_id``."""
    row = free_name(docs, "row")
    rows = rows_apart(docs, "doc_id", row)
    groups = simhash.near_duplicates(rows, key=row).select(F.col(row).alias("row"), "component_id")
    named = rows.select(F.col(row).alias("row"), "doc_id")
    place = F.struct(F.isnull("doc_id"), "doc_id", "row")
    first = groups.join(named, "row").groupBy("component_id").agg(F.min(place)["row"].alias(row))
    return rows.join(first, row, "left_semi").drop(row)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Remove passages that stand in an earlier document; drop documents of which nothing is left.

    A character that is cut in half goes as a whole.
    """
    aside, names = set_aside(docs, repeated_passages.OUTPUTS)
    cut = repeated_passages.remove_repeated(aside).filter("n_removed = 0 or n_removed < n_bytes")
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, left).otherwise(F.col("text"))
    changed = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*(F.col(f"`{new}`").alias(old) for old, new in names.items()))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    row = free_name(docs, "row")
    rows = rows_apart(docs, "doc_id", row)
    leaks = decontamination.find_leaks(rows, jobs.read(spark, tables_folder, "benchmark"), key=row)
    return rows.join(leaks.select(row).distinct(), row, "left_anti").drop(row)


def encode(spark: SparkSession, docs: DataFrame, tables_folder: str) -> DataFrame:
    """Token ids of each document, with the byte offset at which each token ends."""
    return byte_bpe.encode(docs.select("doc_id", "text"), jobs.ranks_file()).drop("text")


STAGES = [
    ("language ID", keep_language),
    ("SimHash near-dedup", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = jobs.read(spark, tables_folder, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
