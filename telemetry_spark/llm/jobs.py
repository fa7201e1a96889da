"""Ready-to-run jobs over the text, page and embedding tables of a folder.

Each takes ``(spark, tables_folder)``, works on whole tables and returns one row
for each document, page or vector, or for each finding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_spark.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    html_text,
    language_id,
    licenses,
    packing,
    quality,
    repeated_passages,
    simhash,
    source_divergence,
    url_filter,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Of so many equal parts of the labelled documents, one is held out of training.
FOLDS = 5
# Documents with at least this score are predicted to be of good quality.
GOOD_SCORE = 0.3
# Hosts decided by name rather than by vocabulary.
URL_RULES = (
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def ranks_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept out of training, by the checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % FOLDS == 0


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from these."""
    encoded = byte_bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), ranks_file())
    return byte_bpe.decode(encoded.drop("text"), ranks_file()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = html_text.extract_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block by their URL, and the rule that decided."""
    return url_filter.judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules=URL_RULES).drop("url")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their similarity."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, by its fingerprint."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each embedding, and which one of it to keep."""
    return embedding_dedup.near_duplicates(read(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a part of the labelled ones is held out of training."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.filter(~held_out()))
    return language_id.predict(docs.drop("lang"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a part of the labelled ones is held out of training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    known = docs.filter(~held_out())
    good = read(spark, folder, "labels").filter((F.col("quality") == 1) & ~held_out())
    model = quality.train(known.join(good, "doc_id", "left_semi"), known)
    scored = quality.add_score(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in documents."""
    return licenses.find_licenses(read(spark, folder, "documents"), licenses.known_licenses(spark))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands earlier in the corpus, with a digest of what is left."""
    cut = repeated_passages.remove_repeated(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the words that mark each source."""
    return source_divergence.audit_sources(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in the training sequences, with a checksum of each piece."""
    return packing.pack(read(spark, folder, "documents"), ranks_file()).select(
        "doc_id",
        "start",
        F.call_function("div", F.octet_length("ids"), F.lit(4)).alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
