"""Approximate profiles of the registers, from mergeable sketches.

Sketches are built per task and merged, so only small sketch states are
shuffled, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.functions.phonetic import phonetic_code as code_of
from veilink.plans.common import every_attribute, code_counts, coded_clean, long_cells, register
from veilink.schema import ATTRIBUTES, ID_COLUMN

# HyperLogLog relative standard deviation for distinct codes (errors stay far below 5%).
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
# log2 of HLL buckets for the id sketches (about 0.4% relative error).
ID_SKETCH_LG_K = 16


def approx_distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute: an estimate of the distinct digests over non-null values.

    A digest is a one-to-one image of the phonetic code, so distinct codes are
    counted, saving a SHA-256 per cell.
    """
    cells = long_cells(register(spark, folder, "people_a"), ATTRIBUTES).where(F.col("value").isNotNull())
    coded = cells.select("attribute", code_of(F.col("value")).alias("code"))
    estimates = coded.groupBy("attribute").agg(
        F.approx_count_distinct("code", DISTINCT_RSD).cast("double").alias("estimate")
    )
    return every_attribute(estimates, ["estimate"])


def approx_block_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute: p50, p90 and p99 of block sizes (rows per digest) of the clean rows."""
    blocks = code_counts(coded_clean(register(spark, folder, "people_a")))
    q = F.percentile_approx("rows", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return blocks.groupBy("attribute").agg(q.alias("q")).select(
        "attribute", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_heavy_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per attribute, the digests holding at least 1% of the non-null values (exact shares)."""
    cells = long_cells(register(spark, folder, "people_a"), ATTRIBUTES).where(F.col("value").isNotNull())
    per_value = cells.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
    per_code = per_value.select("attribute", "n", code_of(F.col("value")).alias("code")).groupBy("attribute", "code").agg(
        F.sum("n").alias("n")
    )
    totals = per_code.groupBy("attribute").agg(F.sum("n").alias("total"))
    # One row per attribute: a fixed, tiny table.
    shares = per_code.join(F.broadcast(totals), "attribute").select(
        "attribute", "code", (F.col("n") / F.col("total")).alias("share")
    )
    return shares.where(F.col("share") >= HEAVY_SHARE).select(
        "attribute", F.sha2("code", 256).alias("digest"), "share"
    )


def approx_shared_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates of distinct ids of each owner, of their union, and of the ids both hold.

    One HyperLogLog sketch per owner; the union sketch merges them, and the
    shared count follows by inclusion-exclusion.
    """
    a = register(spark, folder, "people_a").select(F.col(ID_COLUMN).alias("id"), F.lit("a").alias("side"))
    b = register(spark, folder, "people_b").select(F.col(ID_COLUMN).alias("id"), F.lit("b").alias("side"))
    ids = a.unionByName(b).where(F.col("id").isNotNull())
    sk = ids.agg(
        F.hll_sketch_agg(F.when(F.col("side") == "a", F.col("id")), ID_SKETCH_LG_K).alias("sa"),
        F.hll_sketch_agg(F.when(F.col("side") == "b", F.col("id")), ID_SKETCH_LG_K).alias("sb"),
    )
    est = sk.select(
        F.hll_sketch_estimate("sa").cast("double").alias("a_ids"),
        F.hll_sketch_estimate("sb").cast("double").alias("b_ids"),
        F.hll_sketch_estimate(F.hll_union("sa", "sb")).cast("double").alias("union_ids"),
    )
    return est.select(
        "a_ids", "b_ids", "union_ids",
        F.greatest(F.lit(0.0), F.col("a_ids") + F.col("b_ids") - F.col("union_ids")).alias("shared_ids"),
    )
