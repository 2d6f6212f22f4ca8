"""CSV exchange and parsing of uploaded lines, with awkward values."""

from pyspark.sql import functions as F
from veilink.sources.uploads import parse_upload_lines, quarantine_upload_lines, upload_catalog

# Made-up values for the test, chosen to need quoting or to be easy to lose.
ODD_ROWS = [
    ("007", "a,b", 'say "hi"', " padded ", ""),
    ("  12", "plain", "multi\nline", "x", "y"),
    ("A1", "", "", "trailing ", " leading"),
]
ODD_SCHEMA = "id string, c1 string, c2 string, c3 string, c4 string"


def _lines(spark, rows):
    data = [(i, name, n, text) for i, (name, n, text) in enumerate(rows)]
    df = spark.createDataFrame(data, "line_id bigint, file_name string, line_no int, line string")
    return df.withColumn("uploaded_at", F.current_timestamp())


def test_parse_and_quarantine(spark):
    # Made-up upload lines: a BOM header with CR endings and each kind of dirty line.
    rows = [
        ("f.csv", 1, "﻿,NCID,last_name,first_name\r"),
        ("f.csv", 2, '0,A1,"Smith, Jr.",Bob\r'),
        ("f.csv", 3, '1,A2,"O""Brien",\r'),
        ("f.csv", 4, "2,A3,Lee"),
        ("f.csv", 5, '3,A4,"open,Ann'),
        ("f.csv", 6, ""),
        ("f.csv", 7, "4,A5,Ray,Jo,"),
        ("g.csv", 1, "NCID,birth_age"),
        ("g.csv", 2, ",42"),
    ]
    lines = _lines(spark, rows)
    cat = {r.file_name: r.columns for r in upload_catalog(lines).collect()}
    assert cat == {"f.csv": ["NCID", "last_name", "first_name"], "g.csv": ["NCID", "birth_age"]}
    parsed = {(r.file_name, r.line_no): (r.ncid, r.last_name, r.first_name, r.birth_age) for r in parse_upload_lines(lines).collect()}
    assert parsed == {
        ("f.csv", 2): ("A1", "Smith, Jr.", "Bob", None),
        ("f.csv", 3): ("A2", 'O"Brien', None, None),
        ("g.csv", 2): (None, None, None, "42"),
    }
    bad = {(r.line_no, r.reason, r.field_count, r.expected_count) for r in quarantine_upload_lines(lines).collect()}
    assert bad == {(4, "field_count", 3, 4), (5, "unbalanced_quote", None, 4), (7, "field_count", 5, 4)}


def test_long_quoted_field_parses(spark):
    street = "x" * 20000
    lines = _lines(spark, [("h.csv", 1, "NCID,street_name"), ("h.csv", 2, f'A1,"{street}"')])
    row = parse_upload_lines(lines).first()
    assert row.street_name == street
