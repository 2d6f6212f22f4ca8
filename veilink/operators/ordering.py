"""Row positions of a sorted table, computed without a single-task window.

A window without a partition key would pull every row into one task. Here
each partition counts its rows, a running sum over the (few) partition counts
gives each partition's offset, and a row's position is its partition's offset
plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilink.session import checkpoint_root


def with_positions(df: DataFrame, name: str = "pos", stable: bool = True) -> DataFrame:
    """Add a 1-based position following ``df``'s partition order and row order.

    With ``stable=True`` the tagged rows are checkpointed first, so the second
    pass (the counts) sees exactly the partitioning the positions were taken
    from, and a lost executor cannot reshuffle ties.
    """
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    if stable:
        checkpoint_root(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    # One row per partition: the running sum is over a table bounded by the
    # partition count, never by the data.
    offsets = counts.select(
        "_part",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + (F.col("_mono") - F.col("_first")) + F.lit(1))
        .drop("_part", "_mono", "_first", "_before")
    )
