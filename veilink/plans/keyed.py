"""Encoding under a secret key: no lookup table reverses the digests, and decoys look like any other row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink.functions.digest import keyed_digest, new_key
from veilink.operators.decoys import decoy_count
from veilink.operators.ordering import with_positions
from veilink.plans.common import coded_clean, register
from veilink.schema import ATTRIBUTES, ID_COLUMN
from veilink.sources.results import publish


def decoys_like(rows: DataFrame, number: int) -> DataFrame:
    """``number`` rows with random ids, each attribute drawn from ``rows``, numbered from 1 in column ``pos``.

    Every row of ``rows`` is equally likely for every cell, so values are as frequent among decoys as among people. Draws
    follow from a fresh secret, so a task that runs again makes the same rows.
    """
    secret, total = new_key(), rows.count()
    columns = F.explode(F.sequence(F.lit(0), F.lit(len(ATTRIBUTES) - 1)))
    cells = rows.sparkSession.range(number).select("id", columns.alias("column"))
    drawn = cells.withColumn("pos", F.pmod(F.xxhash64(F.lit(secret), "id", "column"), F.lit(max(total, 1))) + 1)
    values = drawn.join(rows.select("pos", F.array(*ATTRIBUTES).alias("values")), "pos")
    cell = F.get("values", F.col("column"))
    decoys = values.groupBy("id").agg(*[F.max(F.when(F.col("column") == i, cell)).alias(c) for i, c in enumerate(ATTRIBUTES)])
    return decoys.select(keyed_digest(F.col("id").cast("string"), secret).alias(ID_COLUMN), *ATTRIBUTES)


def encode_with_secret_key(spark: SparkSession, folder: str, key: str = "harbor-2026", noise: int = 10) -> DataFrame:
    """Register of ``people_a`` with ids and attributes encoded under ``key``, and ``noise`` percent of decoys.

    Owners who share the key can still be linked. The rows are written in the order of their encoded ids, which says
    nothing about what is a decoy. Which clear id each encoded one stands for is kept apart, for the owner alone.
    """
    people = with_positions(coded_clean(register(spark, folder, "people_a")))
    own_id = keyed_digest(F.concat(F.lit("ncid:"), ID_COLUMN), key)
    ids = people.select(F.col(ID_COLUMN).alias("clear_id")).distinct()
    publish(ids.select("clear_id", keyed_digest(F.concat(F.lit("ncid:"), "clear_id"), key).alias(ID_COLUMN)), "own-keyed-ids")
    real = people.select(own_id.alias(ID_COLUMN), *ATTRIBUTES)
    mixed = real.unionByName(decoys_like(people, decoy_count(people.count(), noise)))
    # Ids are sorted as bytes and attributes as codes: written out, both take many times the room.
    ordered = mixed.withColumn(ID_COLUMN, F.unhex(ID_COLUMN)).orderBy(ID_COLUMN)
    digests = [keyed_digest(F.concat(F.lit(f"{c}:"), c), key).alias(c) for c in ATTRIBUTES]
    return publish(ordered.select(F.lower(F.hex(ID_COLUMN)).alias(ID_COLUMN), *digests), "keyed-register")
