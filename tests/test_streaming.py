"""Streams fed in several arrivals, stopped and restarted, end where one batch run ends."""

import pytest
from pyspark.sql import functions as F

from helpers import bag
from veilink.plans import reference_sql
from veilink.streaming.inbox import  stream_quarantine_inbox
from veilink.streaming.submissions import link_arriving_submissions
from veilink.streaming.uploads import encode_incremental_uploads
from helpers import duck_rows


def _stage(spark, data_dir, table, order_col, parts, landing):
    df = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
    w = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col, df.columns[0])))
    for p in range(1, parts + 1):
        w.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{landing}/_tmp{p}")
    return [f"{landing}/_tmp{p}" for p in range(1, parts + 1)]


def _arrive(spark, src, landing, table, k):
    spark.read.parquet(src).coalesce(1).write.parquet(f"{landing}/in{k}")
    import glob, shutil

    part = glob.glob(f"{landing}/in{k}/part-*.parquet")[0]
    shutil.copy(part, f"{landing}/{table}-{k:04d}.parquet")


@pytest.mark.parametrize(
    "job,table,time",
    [
        (stream_quarantine_inbox, "encoded_inbox", "received_at"),
        (link_arriving_submissions, "encoded_inbox", "received_at"),
        (encode_incremental_uploads, "upload_lines", "uploaded_at"),
    ],
)
def test_jobs_go_on_in_their_run_folder(spark, data_dir, scratch_dir, job, table, time):
    landing = f"{scratch_dir}/landing"
    for k, src in enumerate(_stage(spark, data_dir, table, time, 2, f"{scratch_dir}/stage")):
        _arrive(spark, src, landing, table, k)
        if k == 0:
            spark.read.parquet(f"{data_dir}/sf0.001/people_a.parquet").write.parquet(f"{landing}/people_a.parquet")
        got = job(spark, landing, run=f"{scratch_dir}/run")
    _, expected = duck_rows(f"{data_dir}/sf0.001", getattr(reference_sql, job.__name__.upper()))
    assert bag(got.collect()) == bag(expected)
