"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, folder) and returns a table that the next stage reads from
Parquet. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.llm.bpe import bpe_encode
from veilink.llm.decontamination import benchmark_passages, passage_indexes
from veilink.llm.jobs import tokenizer_file
from veilink.llm.languages import UNDETERMINED, detect_language, fit_languages
from veilink.llm.secrets import redact_secrets
from veilink.llm.simhash import near_duplicates
from veilink.schema import read_table
from veilink.session import run_folder

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language stays in doubt; set ``lang`` where it is missing.

    If no document has a language to learn from, only those without letters are dropped, and ``lang`` stays null.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    detected = docs.withColumn("_found", detect_language(F.col("text"), model))
    sure = (F.col("_found.lang") != UNDETERMINED) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
    return detected.where(sure).withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group; repeated rows are kept once.

    Documents are told apart by all their columns, so those without an id, or with another's, stay unless their texts are
    nearly the same.
    """
    cells = [F.concat(F.octet_length(c).cast("string"), F.lit(":"), c) for c in (F.col(name).cast("string") for name in docs.columns)]
    numbered = docs.withColumn("_row", F.unhex(F.md5(F.concat(*[F.coalesce(cell, F.lit("-")) for cell in cells]))))
    groups = near_duplicates(numbered, doc_id="_row", shingle_words=3, max_bits=3)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row"))
    return numbered.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    found = benchmark_passages(F.col("text"), passage_indexes(read_table(spark, folder, "benchmark")))
    return docs.withColumn("_found", found).where(F.size("_found") == 0).drop("_found")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    ids = bpe_encode(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``, writing each result to the shared folder before the next reads it."""
    root, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
