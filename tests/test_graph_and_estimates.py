"""Connected components against union-find, and sketch estimates against exact counts."""

import random

from pyspark.sql import functions as F

from veilink.operators.graph import connected_components
from veilink.plans import estimates, registers


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(1000, 1060)]  # a long chain
    edges += [(2000, 2000)]  # a self loop
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_string_components_use_byte_order(spark):
    df = spark.createDataFrame([("B:x", "A:y"), ("A:y", "B:z"), ("é", "e")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {"B:x": "A:y", "A:y": "A:y", "B:z": "A:y", "é": "e", "e": "e"}


def test_dedup_clusters_cover_every_row(spark, data_dir):
    folder = f"{data_dir}/odd"
    out = registers.register_dedup_clusters(spark, folder)
    people = spark.read.parquet(f"{folder}/people_a.parquet")
    assert out.count() == people.count()
    assert out.where(F.col("cluster") > F.col("rec_no")).count() == 0
    # Rows sharing an id are in one cluster.
    joined = people.select("rec_no", "ncid").join(out, "rec_no").where(F.col("ncid").isNotNull())
    assert joined.groupBy("ncid").agg(F.countDistinct("cluster").alias("k")).where("k > 1").count() == 0


def test_estimates_within_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {
        r.attribute: r.n
        for r in registers.phonetic_code(spark, folder).groupBy("attribute").agg(F.countDistinct("code").alias("n")).collect()
    }
    for r in estimates.approx_distinct_codes(spark, folder).collect():
        assert abs(r.estimate - exact[r.attribute]) <= 0.05 * exact[r.attribute]
    a = spark.read.parquet(f"{folder}/people_a.parquet").select("ncid").where("ncid is not null").distinct()
    b = spark.read.parquet(f"{folder}/people_b.parquet").select("ncid").where("ncid is not null").distinct()
    na, nb, shared = a.count(), b.count(), a.join(b, "ncid").count()
    union = na + nb - shared
    est = estimates.approx_shared_ids(spark, folder).first()
    assert abs(est.a_ids - na) <= 0.02 * na and abs(est.b_ids - nb) <= 0.02 * nb
    assert abs(est.union_ids - union) <= 0.02 * union
    assert abs(est.shared_ids - shared) <= 0.04 * union
