"""Uploaded register files held as one row per physical line.

A file's first line is its header. Data lines are parsed against their own
file's header with Spark's Java regular expressions, so parsing runs on the
executors and a file of any size is split across tasks like any other rows.

CSV dialect: fields are separated by commas; a field beginning with a double
quote ends at the next quote that is not doubled, and a doubled quote inside
stands for one; nothing is trimmed; an empty field, quoted or not, is missing.
A line is well-formed when every quote closes and it has as many fields as
its header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilink.schema import ATTRIBUTES, ID_COLUMN, STANDARD_HEADER

# One field: quoted (runs of non-quotes or doubled quotes, then a closing
# quote and any text up to the next comma), unquoted, or empty. Possessive
# quantifiers keep matching linear and stack-safe on long fields.
QUOTED_FIELD = '"(?:[^"]++|"")*+"[^,]*+'
FIELD = f'{QUOTED_FIELD}|[^",][^,]*+|'
WELL_QUOTED_LINE = f"\\A(?:{FIELD})(?:,(?:{FIELD}))*+\\z"
# Every field is preceded by a comma once the line is prefixed with one, so no
# match is empty and a leading empty field is not skipped.
FIELD_AFTER_COMMA = f",({FIELD})"

BYTE_ORDER_MARK = "\ufeff"


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def header_names(line: Column) -> Column:
    """Header line to its list of names: one leading U+FEFF and one trailing CR removed."""
    text = F.regexp_replace(strip_carriage_return(line), "\\A" + BYTE_ORDER_MARK, "")
    return F.split(text, ",", -1)


def catalog_columns(names: Column) -> Column:
    """Header names without the first one when it is empty (the row-number column)."""
    return F.when(
        F.element_at(names, 1) == "", F.slice(names, 2, 1 << 30)
    ).otherwise(names)


def split_fields(line: Column) -> Column:
    """Raw fields of a line whose quotes all close, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1)


def field_value(raw: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; empty becomes null."""
    inner = F.regexp_extract(raw, '\\A"((?:[^"]++|"")*+)"', 1)
    tail = F.regexp_extract(raw, '(?s)\\A"(?:[^"]++|"")*+"(.*)\\z', 1)
    text = F.when(raw.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)).otherwise(raw)
    return F.when(text != "", text)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and ``header`` (all names, empty first one kept)."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", header_names(F.col("line")).alias("header")
    )


def upload_catalog(lines: DataFrame) -> DataFrame:
    """Every uploaded file with its column names, an unnamed leading column hidden."""
    files = lines.select("file_name").distinct()
    head = headers(lines)
    return files.join(head, "file_name", "left").select(
        "file_name", F.coalesce(catalog_columns(F.col("header")), F.array().cast("array<string>")).alias("columns")
    )


def schema_check(lines: DataFrame, standard=STANDARD_HEADER) -> DataFrame:
    """Per file: index column present, standard names missing, extra names, order broken."""
    std = F.array(*[F.lit(s) for s in standard])
    cat = headers(lines).select(
        "file_name",
        (F.element_at(F.col("header"), 1) == "").alias("has_index"),
        catalog_columns(F.col("header")).alias("cols"),
    )
    present_in_file_order = F.filter(F.col("cols"), lambda c: F.array_contains(std, c))
    present_in_standard_order = F.filter(std, lambda s: F.array_contains(F.col("cols"), s))
    return cat.select(
        "file_name",
        "has_index",
        F.filter(std, lambda s: ~F.array_contains(F.col("cols"), s)).alias("missing"),
        F.filter(F.col("cols"), lambda c: ~F.array_contains(std, c)).alias("extra"),
        (present_in_file_order != present_in_standard_order).alias("reordered"),
    )


def data_lines(lines: DataFrame, known_headers: DataFrame | None = None) -> DataFrame:
    """Data lines (line_no > 1), one trailing CR removed, with their file's header.

    Headers come from ``lines`` itself unless ``known_headers`` (file_name,
    header) is given. Empty lines are dropped. ``well_quoted`` tells whether
    every quote closes; ``fields`` holds the raw fields of well-quoted lines.
    """
    body = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "uploaded_at", strip_carriage_return(F.col("line")).alias("text")
    ).where(F.col("text") != "")
    head = known_headers if known_headers is not None else headers(lines)
    parsed = body.join(head, "file_name", "inner")
    well = F.col("text").rlike(WELL_QUOTED_LINE)
    return parsed.select(
        "file_name",
        "line_no",
        "uploaded_at",
        "text",
        "header",
        well.alias("well_quoted"),
        F.when(well, split_fields(F.col("text"))).alias("fields"),
    )


def _by_name(header: Column, values: Column, name: str) -> Column:
    return F.get(values, F.array_position(header, F.lit(name)).cast("int") - 1)


def parse_upload_lines(lines: DataFrame, known_headers: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed data lines as person rows, each field taken by its header name.

    ``NCID`` gives ``ncid``; an attribute the header lacks is null. The
    row-number field is discarded. Repeated lines stay repeated. ``keep`` may
    add the lines' ``uploaded_at``.
    """
    values = parsed_fields(lines, known_headers)
    names = [("NCID", ID_COLUMN)] + [(a, a) for a in ATTRIBUTES]
    return values.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *keep,
        *[_by_name(F.col("header"), F.col("values"), h).alias(out) for h, out in names],
    )


def parsed_fields(lines: DataFrame, known_headers: DataFrame | None = None) -> DataFrame:
    """Well-formed data lines with their header and all field values (empty as null)."""
    dl = data_lines(lines, known_headers)
    ok = dl.where(F.col("well_quoted") & (F.size("fields") == F.size("header")))
    return ok.select("file_name", "line_no", "uploaded_at", "header", F.transform("fields", field_value).alias("values"))


def named_cells(lines: DataFrame) -> DataFrame:
    """Well-formed data lines as ``cells``: the values of the columns that ``upload_catalog`` lists, in its order."""
    unnamed_first = F.element_at("header", 1) == ""
    cells = F.when(unnamed_first, F.slice("values", 2, 1 << 30)).otherwise(F.col("values"))
    return parsed_fields(lines).select("file_name", F.col("line_no").cast("int").alias("line_no"), cells.alias("cells"))


def quarantine_upload_lines(lines: DataFrame, known_headers: DataFrame | None = None) -> DataFrame:
    """Non-empty data lines that cannot be parsed, with the reason."""
    dl = data_lines(lines, known_headers)
    bad = dl.where(~F.col("well_quoted") | (F.size("fields") != F.size("header")))
    return bad.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        F.when(~F.col("well_quoted"), F.lit("unbalanced_quote")).otherwise(F.lit("field_count")).alias("reason"),
        F.when(F.col("well_quoted"), F.size("fields")).cast("int").alias("field_count"),
        F.size("header").cast("int").alias("expected_count"),
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose content (header plus the multiset of other lines) repeats another's.

    Each file gets an order-independent fingerprint: per distinct line, three
    independent 64-bit hashes of (line, its count) are summed exactly as
    decimals, and the header text and line count are compared as they are.
    Files with equal fingerprints form a group; no file is compared pairwise
    and no file's lines are gathered into one place.
    """
    text = strip_carriage_return(F.col("line"))
    per_line = (
        lines.where(F.col("line_no") > 1)
        .groupBy("file_name", text.alias("text"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lanes = [
        F.xxhash64(F.lit(tag), F.col("text"), F.col("n")).cast("decimal(38,0)")
        for tag in ("lane-1", "lane-2", "lane-3")
    ]
    prints = per_line.groupBy("file_name").agg(
        F.sum("n").alias("body_lines"), *[F.sum(h).alias(f"h{i}") for i, h in enumerate(lanes)]
    )
    head = lines.where(F.col("line_no") == 1).select("file_name", strip_carriage_return(F.col("line")).alias("head"))
    files = lines.select("file_name").distinct()
    content = (
        files.join(head, "file_name", "left")
        .join(prints, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("body_lines", F.lit(0)).alias("body_lines"),
            *[F.coalesce(f"h{i}", F.lit(0).cast("decimal(38,0)")).alias(f"h{i}") for i in range(3)],
            "head",
        )
    )
    key = ["head", "body_lines", "h0", "h1", "h2"]
    groups = content.groupBy(*key).agg(F.min("file_name").alias("group_file"), F.count(F.lit(1)).alias("files"))
    return (
        content.join(groups.where(F.col("files") >= 2), [content[k].eqNullSafe(groups[k]) for k in key], "inner")
        .select(content["file_name"], "group_file", "files")
    )
