"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from telemetry_spark.sources import run_folder


def run_pipeline(spark, rows, item="an item that stands in none of the documents at all"):
    folder = run_folder(spark, "pipeline_test")
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_each_stage_drops_what_it_is_for(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(30)]
    item = " ".join(rng.choices(words, k=30))
    rows = [*enumerate(texts), (50, None), (51, "123"), (52, texts[0]), (53, texts[1][:300] + " " + " ".join(rng.choices(words, k=90)))]
    rows.append((54, f"{' '.join(rng.choices(words, k=50))} {item} {' '.join(rng.choices(words, k=50))}"))
    kept = {r.doc_id: r.ids for r in run_pipeline(spark, rows, item)}
    assert set(kept) == {*range(30), 53}
    assert all(kept.values())


def test_one_of_repeated_rows_is_kept(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(3000)]
    a, b, c, d, item = (" ".join(rng.choices(words, k=120)) for _ in range(5))
    kept = run_pipeline(spark, [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (None, d), (None, item), (1, item)], item)
    assert sorted(str(r.doc_id) for r in kept) == ["1", "2", "None", "None"]
    assert all(len(r.ids) > 100 for r in kept)


def test_documents_without_language_labels_are_kept(spark):
    docs = spark.createDataFrame([(1, "Some text", None), (2, "12 34", None), (3, None, None), (4, "日本語", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_language(spark, docs, "").collect()} == {1, 4}


def test_every_stage_keeps_other_columns(spark):
    """Extra columns whose names the operators use themselves come through unchanged."""
    names = ["_row", "row", "_text", "score", "kept", "_kept", "n_bytes", "spans", "lang_pred", "fingerprint", "key", "component_id"]
    texts = ["Some words about a river and its gauge, once and for all time to come.", "Andere Worte über einen Fluss und seinen Pegel, ein für alle Mal gesagt."]
    rows = [(i, t, "xx", len(t), *(f"{n} {i}" for n in names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "n_chars", *names])
    folder = run_folder(spark, "columns_test")
    spark.createDataFrame([(1, "an item that stands in none of the documents at all")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns
        assert sorted(map(tuple, got.collect())) == rows


def test_documents_with_keys_of_their_own_are_not_stored_again(spark):
    """Only rows whose keys repeat or are missing need stored numbers."""
    folder = run_folder(spark, "stored_test")
    spark.createDataFrame([(1, "an item that stands in none of the documents at all")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(i, f"Document number {i} has some words of its own, {i * i} of them.", "xx") for i in range(5)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_leaks):
        read = stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).inputFiles()
        assert read and not any("numbered_rows" in file for file in read)
