"""Corpus jobs of (spark, folder): each runs one operator over its whole table."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.llm import bpe, decontamination, html_text, languages, neighbours, quality, secrets, simhash, token_counts
from veilink.llm.exact_copies import exact_copies, lower_ascii
from veilink.llm.manifest import build_manifest, digest, field_text, fold
from veilink.llm.prefix_trie import beginnings, conversation_trie, end_of, list_digests
from veilink.schema import read_table

TOKEN_LIMIT = 512
# Conversations are stored in families of this many; members may begin with turns of the first one.
FAMILY = 5
MOST_SHARED_TURNS = 8
GOOD_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(doc_id: str, parts: int) -> Column:
    """Part of 0 to ``parts - 1`` to which a document belongs, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out fifth."""
    docs, held_out = read_table(spark, folder, "documents"), remainder("doc_id", 5) == 0
    field = quality.fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality.text_quality(F.col("text"), field)["score"].alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def detect_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the documents outside the held-out quarter."""
    docs, held_out = read_table(spark, folder, "documents"), remainder("doc_id", 4) == 2
    model = languages.fit_languages(docs.where(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), languages.detect_language(F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    docs = read_table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    encoded = read_table(spark, folder, "documents").select("doc_id", bpe.bpe_encode(F.col("text"), path).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.bpe_decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = html_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark passage, with the passage and its edits."""
    return decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _equals(value: int) -> Callable[[Column], Column]:
    return lambda x: x == value


def scan_documents_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    kinds = F.col("known.kind")
    counts = [
        F.size(F.filter(kinds, _equals(kind))).cast("long").alias(f"n_{secrets.KINDS[kind]}") for kind in range(3)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.span_text(F.col("known")), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, of which the one with the largest id stays."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256")
    )
    return exact_copies(docs, keep=["text_sha256"])


def _document_leaf(text: Column) -> Column:
    return digest(*[field_text(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")], field_text(text))


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document in the manifest of all, after a fifth of the texts lost their capitals.

    Such a change has to show: the root that follows from the changed document is not that of the manifest.
    """
    altered = F.when(remainder("doc_id", 5) == 0, F.when(F.col("text").isNotNull(), lower_ascii(F.col("text")))).otherwise(F.col("text"))
    carried = F.struct("doc_id", _document_leaf(altered).alias("found"))
    manifest = build_manifest(
        read_table(spark, folder, "documents"), "source", "doc_id", _document_leaf(F.col("text")), carried
    )
    siblings = F.transform("siblings", lambda s: F.concat(s["before"], s["after"]))
    checked = manifest.proofs().select(
        "row.doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        fold(F.col("row.found"), F.col("siblings")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def conversation_steps(turns: DataFrame) -> DataFrame:
    """Each conversation as arrays of turn digests (``steps``) and text lengths in bytes (``sizes``).

    Turns are ordered by number, null first, and turns with equal numbers by their digests. Null roles and texts count as
    empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    step = F.unhex(F.sha2(F.concat(field_text(role), text), 256))
    turn = F.struct("turn", step.alias("step"), F.octet_length(text).cast("long").alias("size"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.col("turns.step").alias("steps"), F.col("turns.size").alias("sizes"))


def share_conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix tree of conversations that continue the first turns of the first one in their family.

    Shows what storing shared beginnings once saves, per distinct beginning.
    """
    own = conversation_steps(read_table(spark, folder, "conversations")).checkpoint()
    shared = (F.crc32(F.col("conv_id").cast("string")) % (MOST_SHARED_TURNS + 1)).cast("int")
    first = own.select(F.col("conv_id").alias("_first"), *[F.slice(c, 1, MOST_SHARED_TURNS).alias(f"_{c}") for c in ("steps", "sizes")])
    joined = own.join(first, F.col("conv_id") - F.col("conv_id") % FAMILY == F.col("_first"), "left")

    def continued(name: str) -> Column:
        start = F.slice(F.coalesce(f"_{name}", F.slice(name, 1, 0)), F.lit(1), shared)
        return F.concat(start, F.slice(name, shared + 1, F.size(name))).alias(name)

    rebuilt = joined.select("conv_id", continued("steps"), continued("sizes")).checkpoint()
    ends = rebuilt.select(end_of(beginnings("steps")).alias("key"), "conv_id")
    digests = list_digests(ends, "key", "conv_id")
    nodes = conversation_trie(rebuilt).join(digests, "key", "left")
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
