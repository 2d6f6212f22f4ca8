"""Encoding of uploaded files by request, checked cell by cell against the plain encoding."""

import datetime as dt

from pyspark.sql import functions as F
from veilink.plans import uploads
from veilink.plans.uploads import accepted_budgets, encode_requests
from veilink.schema import DECOY_MARKER

# Made-up upload: a register file with a row-number column, a column of its own, missing cells and an accented value.
FILE_LINES = [
    ",NCID,last_name,first_name,birth_age,home.town",
    "1,A1,Smith,Bob,40,Oslo",
    "2,A2,Müller,,33,Rome",
    "3,A3,O'Neil,Ann,,",
    "1,A1,Smith,Bob,40,Oslo",
]
WHEN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _inputs(spark):
    lines = spark.createDataFrame(
        [(i, "f.csv", i + 1, text, WHEN) for i, text in enumerate(FILE_LINES)],
        "line_id bigint, file_name string, line_no int, line string, uploaded_at timestamp",
    )
    requests = spark.createDataFrame(
        [
            (1, "Proj", "f.csv", "NCID", ["last_name", "first_name"], 50, WHEN),
            (2, "proj", "f.csv", "NCID", ["birth_age"], 0, WHEN),
            (3, "Proj", "f.csv", "NCID", ["street_name"], 10, WHEN),
            (4, "Proj", "f.csv", "last_name", ["home.town", "NCID", "last_name", "NCID"], 0, WHEN),
        ],
        "request_id bigint, project_name string, file_name string, matching_field string, "
        "columns array<string>, noise int, requested_at timestamp",
    )
    return requests, lines


CHOSEN = {
    1: ("NCID", ["last_name", "first_name"]),
    2: ("NCID", ["birth_age"]),
    4: ("last_name", ["NCID", "home.town"]),
}


def test_decoys_fill_the_budget_with_chosen_columns_only(spark):
    requests, lines = _inputs(spark)
    budgets = {r.request_id: r.budget for r in accepted_budgets(requests, lines).collect()}
    assert budgets == {1: 1, 2: 0, 4: 0}
    (decoy,) = encode_requests(requests, lines).where(F.col("id") == DECOY_MARKER).collect()
    assert (decoy.request_id, decoy.project, decoy.line_no) == (1, "proj", None)
    assert decoy.attributes == ["last_name", "first_name"]
    assert [len(d) for d in decoy.digests] == [64, 64]


def test_decoys_follow_from_the_seed_only(spark):
    requests, lines = _inputs(spark)
    decoys = lambda seed: [r.digests for r in encode_requests(requests, lines, seed).where(F.col("id") == DECOY_MARKER).collect()]
    assert decoys("one") == decoys("one")
    assert decoys(None) != decoys(None)


def test_merged_register_keeps_the_newest_known_value(spark, scratch_dir):
    # Made-up uploads: the newer file lacks one attribute and leaves another empty.
    day = dt.timedelta(days=1)
    files = {
        "old.csv": (WHEN, ["NCID,last_name,first_name,birth_age", "A1,Smith,Bob,40", ",Nobody,Ann,1"]),
        "new.csv": (WHEN + day, ["NCID,last_name,first_name", "A1,Smythe,", " A1,Padded,Eve"]),
    }
    rows = [(i, name, i + 1, text, when) for name, (when, texts) in files.items() for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string, uploaded_at timestamp")
    lines.write.parquet(f"{scratch_dir}/upload_lines.parquet")
    merged = uploads.merge_uploaded_registers(spark, scratch_dir)
    got = merged.select("ncid", "last_name", "first_name", "street_name", "birth_age", "files").collect()
    assert sorted(map(tuple, got)) == [(" A1", "Padded", "Eve", None, None, 1), ("A1", "Smythe", "Bob", None, "40", 2)]
