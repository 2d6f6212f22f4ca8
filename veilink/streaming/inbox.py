"""Stream check of encoded submissions: malformed rows go to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veilink.functions.digest import is_digest
from veilink.schema import ATTRIBUTES, ID_COLUMN, table_schema
from veilink.session import run_folder
from veilink.streaming.runner import landing_stream, read_batches, run_to_end, write_batch

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("owner_code", T.StringType()),
        T.StructField("ncid", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("bad_columns", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def checked_rows(inbox: DataFrame) -> DataFrame:
    """Rows with ``reason`` ('null_id', 'bad_digest' or null) and ``bad_columns``."""
    bad = sum(
        (F.when(F.col(a).isNull() | ~is_digest(a), 1).otherwise(0) for a in ATTRIBUTES), F.lit(0)
    )
    reason = F.when(F.col(ID_COLUMN).isNull(), F.lit("null_id")).when(bad > 0, F.lit("bad_digest"))
    return inbox.withColumn("bad_columns", bad.cast("int")).withColumn("reason", reason)


def quarantine_stream(inbox: DataFrame, quarantine: str, passed: str, checkpoint: str, available_now: bool = True):
    """Split streamed submissions into quarantined and well-formed rows, exactly once."""
    checked = checked_rows(inbox)

    def each(df: DataFrame, bid: int) -> None:
        df.persist()
        write_batch(df.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames()), quarantine, bid)
        write_batch(df.where(F.col("reason").isNull()).drop("reason", "bad_columns"), passed, bid)
        df.unpersist()

    return run_to_end(checked, checkpoint, each, "append", available_now)


def stream_quarantine_inbox(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Quarantined rows of the streamed inbox: null ids and malformed digests."""
    run = run or run_folder(spark, "inbox-check")
    quarantine_stream(landing_stream(spark, folder, "encoded_inbox"), f"{run}/quarantine", f"{run}/passed", f"{run}/checkpoint")
    return read_batches(spark, f"{run}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def passed_rows(spark: SparkSession, passed: str) -> DataFrame:
    """Well-formed rows passed on by the check."""
    return read_batches(spark, passed, table_schema(spark, "encoded_inbox")).drop("batch_id")
