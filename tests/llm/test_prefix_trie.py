"""How the prefix tree of conversations is built; its nodes are tested with the job."""

import random

from pyspark.sql import functions as F

from veilink.llm.prefix_trie import conversation_trie, turns_shared


def test_turns_shared(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        same, *more = (rng.randrange(20) for _ in range(3))
        known = rng.randint(0, same)
        one, other = ([b"s%d" % i for i in range(same)] + [name + b"%d" % i for i in range(n)] for name, n in zip((b"a", b"b"), more))
        rows.append((one, other, known, same))
    found = spark.createDataFrame(rows, "one array<binary>, other array<binary>, known int, same int")
    assert found.where(turns_shared("one", "other", "known") != F.col("same")).count() == 0


def test_few_jobs_build_the_tree(spark):
    # Every conversation begins with all shorter ones, which takes several batches.
    rows = [(n, [b"%d" % i for i in range(n)], [1] * n) for n in range(60)]
    conversations = spark.createDataFrame(rows, "conv_id long, steps array<binary>, sizes array<long>")
    group = "few-jobs"
    spark.sparkContext.setJobGroup(group, "prefix tree")
    try:
        assert conversation_trie(conversations).count() == 60
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    assert 0 < jobs < 150
