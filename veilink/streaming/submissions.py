"""Link people of any two partner owners as their encoded submissions arrive, however far apart in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilink.plans.common import is_real_id
from veilink.schema import ATTRIBUTES, ID_COLUMN
from veilink.session import run_folder
from veilink.streaming.runner import landing_stream, read_batches, run_to_end, write_batch

# Parts of the stored people; a batch reads only those parts that can hold partners of its rows.
PEOPLE_PARTS = 256
PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("code", T.BinaryType()),
        T.StructField("owner_code", T.StringType()),
        T.StructField("ncid", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("part", T.IntegerType()),
    ]
)
PAIR_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("owner_code", "ncid", "partner_code", "partner_ncid")]
    + [T.StructField("linked_at", T.TimestampType())]
)


def coded_people(inbox: DataFrame) -> DataFrame:
    """Real rows with one code for their six digests, exactly as given; rows with a missing digest link to nobody."""
    complete = inbox.where(is_real_id(F.col(ID_COLUMN))).dropna(subset=ATTRIBUTES)
    # Each digest with its length, so that different cells never join to the same text.
    cells = [F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)) for c in ATTRIBUTES]
    code = F.unhex(F.sha2(F.concat(*cells), 256))
    return complete.select(code.alias("code"), "owner_code", ID_COLUMN, "received_at")


def link_submissions(inbox: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Store each batch's people under ``out`` and link them to all people stored so far, their own batch included.

    A person's earliest arrival decides when a pair could first be linked, so repeated rows are stored once per batch.
    """

    def each(batch: DataFrame, bid: int) -> None:
        spark = batch.sparkSession
        new = batch.groupBy("code", "owner_code", ID_COLUMN).agg(F.min("received_at").alias("received_at"))
        part = F.pmod(F.xxhash64("code"), F.lit(PEOPLE_PARTS)).cast("int")
        write_batch(new.withColumn("part", part).repartition("part"), f"{out}/people", bid, by=["part"])
        people = read_batches(spark, f"{out}/people", PEOPLE_SCHEMA).where(F.col("batch_id") <= bid)
        own = people.where(F.col("batch_id") == bid)
        parts = [row.part for row in own.select("part").distinct().collect()]
        x, y = own.alias("x"), people.where(F.col("part").isin(parts)).alias("y")
        pairs = x.join(y, (F.col("x.code") == F.col("y.code")) & (F.col("x.owner_code") != F.col("y.owner_code")))
        first = F.col("x.owner_code") < F.col("y.owner_code")
        named = [
            F.when(first, F.col(f"{a}.{c}")).otherwise(F.col(f"{b}.{c}")).alias(name)
            for a, b, c, name in (
                ("x", "y", "owner_code", "owner_code"), ("x", "y", ID_COLUMN, "ncid"),
                ("y", "x", "owner_code", "partner_code"), ("y", "x", ID_COLUMN, "partner_ncid"),
            )
        ]
        linked_at = F.greatest("x.received_at", "y.received_at")
        write_batch(earliest_links(pairs.select(*named, linked_at.alias("linked_at"))), f"{out}/pairs", bid)

    return run_to_end(coded_people(inbox), checkpoint, each, "append", available_now)


def earliest_links(pairs: DataFrame) -> DataFrame:
    """Each pair of people once, with the earliest moment at which it could be linked."""
    people = ["owner_code", "ncid", "partner_code", "partner_ncid"]
    return pairs.groupBy(*people).agg(F.min("linked_at").alias("linked_at"))


def link_arriving_submissions(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """All links between partner owners' submissions received so far; no row is too late to link."""
    run = run or run_folder(spark, "arriving-links")
    link_submissions(landing_stream(spark, folder, "encoded_inbox"), f"{run}/out", f"{run}/checkpoint")
    return earliest_links(read_batches(spark, f"{run}/out/pairs", PAIR_SCHEMA))
