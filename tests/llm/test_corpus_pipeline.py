"""Stages of the corpus pipeline on small tables."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, hide_secrets, keep_known_languages, run


def test_texts_stay_when_no_language_can_be_learnt(spark):
    rows = [(1, "Some words", None), (2, "été", None), (3, "123 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()) == [1, 2]


def test_documents_without_an_id_of_their_own_stay(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("river stone walks under light where seven boats carry".split(), k=60)) for _ in range(3)]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (5, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("x"))
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_all_credentials_of_a_text_are_hidden(spark):
    # Invented credentials.
    text = "é password=abcdef1234567890 x 0123456789abcdef0123" * 40 + " end"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "none"), (4, "")], "doc_id long, text string")
    hidden = {r["doc_id"]: r["text"] for r in hide_secrets(spark, docs, "").collect()}
    assert hidden == {1: "é [REDACTED] x [REDACTED]" * 40 + " end", 2: None, 3: "none", 4: ""}


def test_whole_pipeline_on_odd_and_empty_tables(spark, data_dir, tmp_path):
    assert run(spark, f"{data_dir}/odd").count() > 0
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{data_dir}/odd/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert run(spark, str(tmp_path)).collect() == []
