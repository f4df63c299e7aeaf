"""Raw CSV uploads stored as bytes: validation, decoding, splitting and cleaning.

Uploads differ in separator, encoding and columns, so they cannot share one
schema. Each upload is decoded and split inside the row that holds it (an
upload is at most 50 MiB). Every data line then is one row with an array of
cells, whatever the upload's columns are. What the columns mean is data too:
kinds and roles are small tables by file and position, joined to the rows, so
one plan cleans and analyses every upload at once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.dataset import ROLE_NAMES
from ledgerlens.functions.expressions import grade, quality_score, rnd

MAX_UPLOAD_BYTES = 52_428_800
DEFAULT_MAX_ROWS = 500_000

# Separators tried on the header line, in order; the last is the fallback.
DELIMITERS = (",", ";", "\t", "|")

# Cell texts that mean a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None", "#N/A")

UTF8_BOM_HEX = "EFBBBF"
BLANK_LINE = r"^[\s\p{Z}]*$"
LINE_BREAK = r"\r?\n"

# Characters removed before a cell is read as a number: currency signs, commas, percent and white space.
NUMBER_NOISE = r"[$€£,%\s\p{Z}]"
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Accepted date forms: a shape test and the pattern that reads it.
DATE_FORMS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?$", "yyyy-MM-dd HH:mm[:ss]"),
    (r"^\d{4}-\d{2}$", "yyyy-MM"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}(:\d{2})?$", "MM/dd/yyyy HH:mm[:ss]"),
    (r"^20\d{2}$", "yyyy"),
)

NUMERIC_SHARE = 0.8
DATETIME_SHARE = 0.4


def _fields(line: Column, sep: str) -> Column:
    """The fields of a line, with their quotes.

    A field that starts with a quote runs to its closing quote, if a separator
    or the line's end follows; any other quote is an ordinary character. The
    repeats are possessive, which Java runs as loops, so neither long lines
    nor many quotes can exhaust the stack.
    """
    other = f"[^{re.escape(sep)}]"
    pattern = rf'{re.escape(sep)}("[^"]*+(?:""[^"]*+)*+"(?!{other})|{other}*+)'
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(pattern), F.lit(1))


def split_fields(line: Column, delimiter: Column) -> Column:
    """Quote-aware split of a line on the upload's separator."""
    out = None
    for sep in DELIMITERS:
        branch = _fields(line, sep)
        out = F.when(delimiter == sep, branch) if out is None else out.when(delimiter == sep, branch)
    return out


def unquote(field: Column) -> Column:
    """Drop enclosing double quotes and undouble inner ones."""
    return F.regexp_replace(F.regexp_replace(field, r'^"(.*)"$', "$1"), '""', '"')


def _body(content: Column) -> Column:
    """The bytes after a leading UTF-8 byte-order mark."""
    has_bom = F.hex(F.substring(content, 1, 3)) == UTF8_BOM_HEX
    return F.when(has_bom, F.expr("substr(content, 4)")).otherwise(content)


def decoded(content: Column) -> tuple[Column, Column]:
    """(text, encoding): UTF-8 without the BOM when valid, else the whole upload as Latin-1."""
    body = _body(content)
    valid = F.is_valid_utf8(body)
    text = F.when(valid, F.decode(body, "UTF-8")).otherwise(F.decode(content, "ISO-8859-1"))
    return text, F.when(valid, F.lit("utf-8")).otherwise(F.lit("latin-1"))


def non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, LINE_BREAK, -1), lambda line: ~line.rlike(BLANK_LINE))


def validate(files: DataFrame) -> DataFrame:
    """(file_id, session_id, status, size_bytes, ...): 'bad_type', 'too_large', 'empty' or 'accepted'.

    The name must end in '.csv' (any case); the content may hold at most
    50 MiB; after the byte-order mark at least one non-blank line must follow
    the first non-blank line.
    """
    size = F.length(F.col("content")).cast("long")
    text = F.when(F.col("content").isNull(), F.lit("")).otherwise(decoded(F.col("content"))[0])
    status = (
        F.when(~F.lower(F.col("file_name")).endswith(".csv"), F.lit("bad_type"))
        .when(size > MAX_UPLOAD_BYTES, F.lit("too_large"))
        .when(F.size(non_blank_lines(text)) < 2, F.lit("empty"))
        .otherwise(F.lit("accepted"))
    )
    return files.select("*", status.alias("status"), size.alias("size_bytes"))


def accepted(files: DataFrame) -> DataFrame:
    return validate(files).where(F.col("status") == "accepted").drop("status")


def latest_upload_per_session(files: DataFrame) -> DataFrame:
    """Per session, the accepted upload that holds the session's dataset (latest, ties to the larger id)."""
    latest = accepted(files).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("accepted_uploads"),
        F.max(F.struct("uploaded_at", "file_id", "file_name")).alias("_u"),
    )
    return latest.select(
        "session_id", "_u.file_id", "_u.file_name", "_u.uploaded_at", "accepted_uploads"
    )


def scanned_files(files: DataFrame) -> DataFrame:
    """Accepted uploads decoded, one row per upload.

    Columns: file_id, session_id, file_name, uploaded_at, max_rows,
    encoding, delimiter, header (unquoted header fields), n_fields and
    ``lines`` (the non-blank lines; the first is the header). The separator
    is the first of comma, semicolon and tab that splits the header into more
    than one field, else the pipe.
    """
    ok = accepted(files)
    text, encoding = decoded(F.col("content"))
    lines = ok.select(
        "file_id", "session_id", "file_name", "uploaded_at", "max_rows", encoding.alias("encoding"), non_blank_lines(text).alias("lines")
    )
    header_line = F.get(F.col("lines"), 0)
    delimiter = None
    for sep in DELIMITERS[:-1]:
        wide = F.size(_fields(header_line, sep)) > 1
        delimiter = F.when(wide, F.lit(sep)) if delimiter is None else delimiter.when(wide, F.lit(sep))
    delimiter = delimiter.otherwise(F.lit(DELIMITERS[-1]))
    with_delim = lines.withColumn("delimiter", delimiter)
    header = F.transform(split_fields(header_line, F.col("delimiter")), unquote)
    return with_delim.withColumn("header", header).withColumn("n_fields", F.size("header"))


def scanned_lines(files: DataFrame) -> DataFrame:
    """Data lines of accepted uploads, one row per line: (file_id, row_no, n_fields, fields, too_long, kept).

    Each upload's lines are exploded once, so later steps work on plain
    columns. A line with more fields than the header is too long and
    dropped; the others are numbered by ``row_no`` from 1 in line order within
    the upload and kept up to its row cap.
    """
    f = scanned_files(files)
    lines = f.select(
        "file_id", "max_rows", "n_fields", "delimiter", F.posexplode("lines").alias("line_no", "line")
    ).where(F.col("line_no") >= 1)
    split = lines.select(
        "file_id", "max_rows", "n_fields", "line_no", split_fields(F.col("line"), F.col("delimiter")).alias("fields")
    ).withColumn("too_long", F.size("fields") > F.col("n_fields"))
    order = Window.partitionBy("file_id").orderBy("line_no")
    ranked = split.withColumn("_k", F.when(~F.col("too_long"), F.count_if(~F.col("too_long")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    kept = ~F.col("too_long") & (F.col("max_rows").isNull() | (F.col("_k") <= F.col("max_rows")))
    return ranked.select(
        "file_id", F.col("_k").alias("row_no"), "n_fields", F.transform("fields", unquote).alias("fields"), "too_long", kept.alias("kept")
    )


def scan(files: DataFrame) -> DataFrame:
    """Per accepted upload: encoding, delimiter, header, n_fields, rows kept (n_rows) and long rows dropped."""
    counts = scanned_lines(files).groupBy("file_id").agg(
        F.count_if("kept").alias("n_rows"), F.count_if("too_long").alias("n_dropped_long")
    )
    files_ = scanned_files(files).drop("lines")
    return files_.join(counts, on="file_id", how="left").select(
        *[c for c in files_.columns],
        F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"),
        F.coalesce("n_dropped_long", F.lit(0).cast("long")).alias("n_dropped_long"),
    )


def normalized_names(scanned: DataFrame) -> DataFrame:
    """(file_id, position, raw_name, name): header fields trimmed, inner spaces turned into underscores."""
    fields = scanned.select("file_id", F.posexplode("header").alias("_p", "raw_name"))
    name = F.replace(F.regexp_replace("raw_name", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""), F.lit(" "), F.lit("_"))
    return fields.select("file_id", (F.col("_p") + 1).cast("int").alias("position"), "raw_name", name.alias("name"))


def is_missing(raw: Column) -> Column:
    return raw.isNull() | raw.isin(*MISSING_TOKENS)


def raw_rows(lines: DataFrame) -> DataFrame:
    """(file_id, row_no, raw) for kept data lines with a present cell.

    ``raw`` has one cell per header field; missing cells and those of short
    rows are null. Lines without any cell keep their number, so ``row_no`` may
    have gaps.
    """
    padded = F.transform(F.sequence(F.lit(1), F.col("n_fields")), lambda i: F.try_element_at(F.col("fields"), i))
    cleaned = F.transform(padded, lambda f: F.when(is_missing(f), F.lit(None).cast("string")).otherwise(f))
    rows = lines.where("kept").select("file_id", "row_no", cleaned.alias("raw"))
    return rows.where(F.exists("raw", lambda f: f.isNotNull()))


def as_number(raw: Column) -> Column:
    stripped = F.regexp_replace(raw, NUMBER_NOISE, "")
    return F.when(stripped.rlike(DECIMAL_NUMBER), stripped.try_cast("double"))


def as_timestamp(raw: Column) -> Column:
    t = F.trim(raw)
    out = None
    for shape, pattern in DATE_FORMS:
        value = F.when(t.rlike(shape), F.try_to_timestamp(F.regexp_replace(t, "T", " "), F.lit(pattern)))
        out = value if out is None else F.coalesce(out, value)
    return out.cast("timestamp_ntz")


def column_kinds(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Kinds of the columns that hold at least one value.

    (file_id, position, source_position, name, kind, parsed_pct, total):
    numeric when 80% of present cells read as numbers, else datetime when 40%
    read as dates, else categorical; positions count the remaining columns.
    ``total`` sums the numbers of numeric columns.
    """
    cells = rows.select("file_id", F.posexplode("raw").alias("_p", "raw")).where(F.col("raw").isNotNull())
    typed = cells.select("file_id", (F.col("_p") + 1).alias("position"), as_number("raw").alias("_num"), as_timestamp("raw").alias("_ts"))
    stats = typed.groupBy("file_id", "position").agg(
        F.count(F.lit(1)).alias("_present"),
        F.count("_num").alias("_nums"),
        F.count("_ts").alias("_dates"),
        F.sum("_num").alias("_total"),
    )
    kind = (
        F.when(F.col("_nums") >= NUMERIC_SHARE * F.col("_present"), F.lit("numeric"))
        .when(F.col("_dates") >= DATETIME_SHARE * F.col("_present"), F.lit("datetime"))
        .otherwise(F.lit("categorical"))
    )
    parsed = F.when(F.col("kind") == "numeric", F.col("_nums")).when(F.col("kind") == "datetime", F.col("_dates")).otherwise(F.col("_present"))
    renumbered = F.row_number().over(Window.partitionBy("file_id").orderBy("position"))
    found = stats.join(names.select("file_id", "position", "name"), on=["file_id", "position"]).withColumn("kind", kind)
    return found.select(
        "file_id",
        renumbered.cast("int").alias("position"),
        F.col("position").cast("int").alias("source_position"),
        "name",
        "kind",
        rnd(parsed * 100.0 / F.col("_present"), 2).alias("parsed_pct"),
        F.when(F.col("kind") == "numeric", F.col("_total")).alias("total"),
    )


def typed_rows(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    """(file_id, row_no, cells): the cells of the kept columns, in their order, coerced to the column's kind.

    A cell is a struct of number, timestamp and text of which one is set, or
    none when the cell is missing or can't be read as its column's kind.
    """
    layout = kinds.groupBy("file_id").agg(F.sort_array(F.collect_list(F.struct("position", "source_position", "kind"))).alias("_columns"))

    def cell(column: Column) -> Column:
        raw = F.get(F.col("raw"), column["source_position"] - 1)
        return F.struct(
            F.when(column["kind"] == "numeric", as_number(raw)).alias("number"),
            F.when(column["kind"] == "datetime", as_timestamp(raw)).alias("timestamp"),
            F.when(column["kind"] == "categorical", raw).alias("text"),
        )

    return rows.join(layout, "file_id").select("file_id", "row_no", F.transform("_columns", cell).alias("cells"))


def is_empty_cell(cell: Column) -> Column:
    return cell["number"].isNull() & cell["timestamp"].isNull() & cell["text"].isNull()


def typed_cells(typed: DataFrame) -> DataFrame:
    """Present cells one by one: (file_id, position, number, timestamp, text)."""
    cells = typed.select("file_id", F.posexplode("cells").alias("_p", "cell")).where(~is_empty_cell(F.col("cell")))
    return cells.select("file_id", (F.col("_p") + 1).cast("int").alias("position"), "cell.*")


def upload_quality(typed: DataFrame, kinds: DataFrame, files: DataFrame) -> DataFrame:
    """(file_id, n_rows, n_columns, null_cells, duplicate_rows, score, grade) after cleaning, for every row of ``files``.

    Duplicate rows compare the cleaned values of every kept column, missing
    values equal. An upload without values has no rows and no columns.
    """
    per_row = typed.groupBy("file_id", "cells").agg(F.count(F.lit(1)).alias("_copies"))
    nulls = F.size(F.filter("cells", is_empty_cell)) * F.col("_copies")
    counts = per_row.groupBy("file_id").agg(
        F.sum("_copies").alias("n_rows"), F.sum(nulls).alias("null_cells"), (F.sum("_copies") - F.count(F.lit(1))).alias("duplicate_rows")
    )
    width = kinds.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_columns"))
    none = F.lit(0).cast("long")
    sizes = files.select("file_id").join(counts, "file_id", "left").join(width, "file_id", "left")
    filled = sizes.select(
        "file_id",
        F.coalesce("n_rows", none).alias("n_rows"),
        F.coalesce("n_columns", none).cast("int").alias("n_columns"),
        F.coalesce("null_cells", none).alias("null_cells"),
        F.coalesce("duplicate_rows", none).alias("duplicate_rows"),
    )
    score = quality_score("null_cells", F.col("n_rows") * F.col("n_columns"), "duplicate_rows", "n_rows")
    return filled.withColumn("score", score).withColumn("grade", grade("score"))


def role_rows(typed: DataFrame, roles: DataFrame) -> DataFrame:
    """(file_id, row_no, revenue, profit, quantity, date, category, region): each row's values in its upload's roles.

    ``roles`` gives each role's column as a struct of position and name, or
    null. The result has one schema for every upload, so the table operators
    apply unchanged. Dates in a column of text are read where they can be.
    """

    def value(role: str) -> Column:
        return F.get(F.col("cells"), F.col(f"_{role}.position") - 1)

    places = roles.select("file_id", *[F.col(role).alias(f"_{role}") for role in ROLE_NAMES])
    date = value("date")
    return typed.join(places, "file_id").select(
        "file_id",
        "row_no",
        *[value(role)["number"].alias(role) for role in ("revenue", "profit", "quantity")],
        F.coalesce(date["timestamp"], as_timestamp(date["text"])).alias("date"),
        *[value(role)["text"].alias(role) for role in ("category", "region")],
    )


def read_csv_paths(spark, path: str, session_id: str = "files", max_rows: int | None = None) -> DataFrame:
    """CSV files under ``path`` (a folder or glob) in the shape of stored uploads.

    The files are read as bytes with Spark's binary-file source, so they go
    through the same validation, decoding, splitting and cleaning as uploads.
    ``file_id`` is a hash of the path.
    """
    raw = spark.read.format("binaryFile").load(path)
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.lit(session_id).alias("session_id"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.lit(max_rows).cast("int").alias("max_rows"),
        "content",
    )
