"""Large registers: what is moved between tasks and stored stays small, and files can be shared out among readers."""

import hashlib

import pytest

from veilink.operators.linkage import link
from veilink.plans import inbox, keyed, resolving
from veilink.plans.pipelines import encode
from veilink.schema import ATTRIBUTES

PEOPLE = "rec_no bigint, ncid string, " + ", ".join(f"{c} string" for c in ATTRIBUTES)


@pytest.fixture()
def folder(spark, scratch_dir):
    # Made-up people and links.
    people = [(i, f"AB{i % 40}", f"Smith{i % 7}", "Ann", "Lee", "Oak Rd", "TROY", str(30 + i % 3 * 10)) for i in range(50)]
    for table in ("people_a", "people_b"):
        spark.createDataFrame(people, PEOPLE).write.parquet(f"{scratch_dir}/{table}.parquet")
    links = spark.createDataFrame([("Harbor Study", "AB1"), ("harbor study", "AB1")], "project_name string, ncid string")
    links.write.parquet(f"{scratch_dir}/link_results.parquet")
    digests = ", ".join(f"{c} string" for c in ATTRIBUTES)
    received = spark.createDataFrame([], f"submission_id bigint, owner_code string, ncid string, {digests}, received_at timestamp")
    received.write.parquet(f"{scratch_dir}/encoded_inbox.parquet")
    return scratch_dir


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def hashed_last(df, step: str) -> bool:
    """Whether the columns of all attributes are hashed above the first ``step`` of the plan and not below it."""
    lines = plan(df).splitlines()
    at = next(i for i, line in enumerate(lines) if step in line)
    above, below = (max((line.count("sha2(") for line in part if "Project" in line), default=0) for part in (lines[:at], lines[at:]))
    return above >= len(ATTRIBUTES) > below


def test_linked_pairs_are_not_all_compared_again(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "y"), ("1", "x"), ("2", "x"), (None, "x")], "id string, k string")
    b = spark.createDataFrame([("7", "x"), ("7", "y"), ("8", "y")], "id string, k string")
    pairs = link(a, b, "id", "id", ["k"])
    assert sorted(map(str, pairs.collect())) == sorted(
        f"Row(ncid_a={x!r}, ncid_b={y!r})" for x, y in [("1", "7"), ("1", "8"), ("2", "7"), (None, "7")]
    )
    assert plan(pairs).startswith("Union")


def test_registers_are_hashed_after_the_sort(spark, folder):
    people = spark.read.parquet(f"{folder}/people_a.parquet")
    assert hashed_last(encode(people, "ncid", ATTRIBUTES, noise=10), "Sort")


def test_resolved_rows_are_hashed_after_the_join(spark, folder):
    assert hashed_last(resolving.resolve_left_as_written(spark, folder), "Join")


def test_keyed_digests_are_made_after_the_sort(spark, folder, monkeypatch):
    written = {}
    monkeypatch.setattr(keyed, "publish", lambda df, name: written.setdefault(name, df))
    keyed.encode_with_secret_key(spark, folder)
    assert hashed_last(written["keyed-register"], "Sort")


def test_people_of_owner_groups_are_compared_by_one_digest(spark, folder):
    groups = inbox.overlap_by_owner_group(spark, folder)
    assert "Aggregate [person" in plan(groups)
    assert [(r.owners, r.people) for r in groups.collect()] == [(["A", "B"], 3)]
