"""Upload jobs against a plain-Python reading of the same bytes (csv module, strptime)."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import uploads as jobs
from ledgerlens.sources import uploads

MISSING = {"", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None", "#N/A"}


def _blank(line: str) -> bool:
    return all(c in " \t\n\x0b\f\r" or unicodedata.category(c).startswith("Z") for c in line)


def _strip(s: str) -> str:
    while s and _blank(s[0]):
        s = s[1:]
    while s and _blank(s[-1]):
        s = s[:-1]
    return s


def _number(cell: str):
    s = re.sub(r"[$€£,%]", "", cell)
    s = "".join(c for c in s if not _blank(c))
    if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s):
        return float(s)
    return None


def _date(cell: str):
    t = cell.strip(" ")
    forms = [
        (r"\d{4}-\d{2}-\d{2}", ["%Y-%m-%d"]),
        (r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?", ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"]),
        (r"\d{4}-\d{2}", ["%Y-%m"]),
        (r"\d{2}/\d{2}/\d{4}", ["%m/%d/%Y"]),
        (r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}(:\d{2})?", ["%m/%d/%Y %H:%M:%S", "%m/%d/%Y %H:%M"]),
        (r"20\d{2}", ["%Y"]),
    ]
    for shape, fmts in forms:
        if re.fullmatch(shape, t):
            for f in fmts:
                try:
                    return dt.datetime.strptime(t.replace("T", " "), f)
                except ValueError:
                    pass
    return None


def python_reading(folder: str) -> dict:
    """Everything the upload jobs report, computed file by file in plain Python."""
    table = pq.read_table(os.path.join(folder, "uploaded_files.parquet")).to_pylist()
    out = {}
    for f in table:
        content, name = f["content"], f["file_name"]
        r = {"session_id": f["session_id"], "size": len(content)}
        out[f["file_id"]] = r
        body = content[3:] if content.startswith(b"\xef\xbb\xbf") else content
        try:
            text, enc = body.decode("utf-8"), "utf-8"
        except UnicodeDecodeError:
            text, enc = content.decode("latin-1"), "latin-1"
        lines = [ln for ln in re.split(r"\r?\n", text) if not _blank(ln)]
        if not name.lower().endswith(".csv"):
            r["status"] = "bad_type"
            continue
        if len(content) > 52_428_800:
            r["status"] = "too_large"
            continue
        if len(lines) < 2:
            r["status"] = "empty"
            continue
        r["status"] = "accepted"
        delim = "|"
        for d in (",", ";", "\t"):
            if len(next(csv.reader([lines[0]], delimiter=d))) > 1:
                delim = d
                break
        header = next(csv.reader([lines[0]], delimiter=delim))
        data = [next(csv.reader([ln], delimiter=delim)) for ln in lines[1:]]
        kept = [row for row in data if len(row) <= len(header)]
        if f["max_rows"] is not None:
            kept = kept[: f["max_rows"]]
        r.update(encoding=enc, delimiter=delim, n_fields=len(header), n_rows=len(kept), n_dropped_long=len(data) - len([d for d in data if len(d) <= len(header)]))
        r["names"] = [(i + 1, h, _strip(h).replace(" ", "_")) for i, h in enumerate(header)]
        cells = [[(row[i] if i < len(row) else None) for i in range(len(header))] for row in kept]
        cells = [[None if c is None or c in MISSING else c for c in row] for row in cells]
        numbered = cells
        cells = [row for row in cells if any(c is not None for c in row)]
        cols = [i for i in range(len(header)) if any(row[i] is not None for row in cells)]
        kinds = []
        for pos, i in enumerate(cols, start=1):
            present = [row[i] for row in cells if row[i] is not None]
            nums = sum(_number(c) is not None for c in present)
            dates = sum(_date(c) is not None for c in present)
            if nums >= 0.8 * len(present):
                kind, pct = "numeric", round(100 * nums / len(present), 2)
            elif dates >= 0.4 * len(present):
                kind, pct = "datetime", round(100 * dates / len(present), 2)
            else:
                kind, pct = "categorical", 100.0
            kinds.append((pos, r["names"][i][2], kind, pct, i))
        r["kinds"] = kinds
        typed = []
        for row in cells:
            vals = []
            for _, _, kind, _, i in kinds:
                c = row[i]
                v = None if c is None else (_number(c) if kind == "numeric" else _date(c) if kind == "datetime" else c)
                vals.append(v)
            typed.append(tuple(vals))
        r["typed"] = typed
        r["numbered"] = [(no, values) for no, values in zip([n for n, row in enumerate(numbered, 1) if any(c is not None for c in row)], typed)]
        nulls = sum(v is None for row in typed for v in row)
        dups = len(typed) - len(set(typed))
        cellcount = len(typed) * len(kinds)
        score = max(0, round(100 - 40 * nulls / max(cellcount, 1) - 30 * dups / max(len(typed), 1)))
        r["quality"] = (len(typed), len(kinds), nulls, dups, score)
    return out


@pytest.fixture(scope="module")
def expected(folder):
    return python_reading(folder)


def test_validation(spark, folder, expected):
    got = {r["file_id"]: (r["status"], r["size_bytes"], r["session_id"]) for r in jobs.upload_validation(spark, folder).collect()}
    assert got == {k: (v["status"], v["size"], v["session_id"]) for k, v in expected.items()}


def test_scan(spark, folder, expected):
    got = {r["file_id"]: tuple(r)[1:] for r in jobs.csv_scan(spark, folder).collect()}
    want = {
        k: (v["encoding"], v["delimiter"], v["n_fields"], v["n_rows"], v["n_dropped_long"])
        for k, v in expected.items()
        if v["status"] == "accepted"
    }
    assert got == want


def test_names(spark, folder, expected):
    got = sorted(tuple(r) for r in jobs.normalize_names(spark, folder).collect())
    want = sorted((k, p, raw, name) for k, v in expected.items() if v["status"] == "accepted" for p, raw, name in v["names"])
    assert got == want


def test_kinds(spark, folder, expected):
    got = sorted(tuple(r) for r in jobs.upload_column_kinds(spark, folder).collect())
    want = sorted((k, p, name, kind, pct) for k, v in expected.items() if v["status"] == "accepted" for p, name, kind, pct, _ in v["kinds"])
    assert got == want


def test_quality(spark, folder, expected):
    got = {r["file_id"]: (r["n_rows"], r["n_columns"], r["null_cells"], r["duplicate_rows"], r["score"]) for r in jobs.upload_quality(spark, folder).collect()}
    want = {k: v["quality"] for k, v in expected.items() if v["status"] == "accepted"}
    assert got == want


def test_roles(spark, folder, expected):
    rows = {r["file_id"]: r for r in jobs.upload_roles(spark, folder).collect()}
    assert set(rows) == {k for k, v in expected.items() if v["status"] == "accepted"}
    for k, r in rows.items():
        kinds = {name: kind for _, name, kind, _, _ in expected[k]["kinds"]}
        if r["revenue"] is not None:
            assert kinds[r["revenue"]] == "numeric"
        if r["region"] is not None:
            assert kinds[r["region"]] == "categorical"


def test_current_upload(spark, folder, expected):
    got = {r["session_id"]: (r["file_id"], r["accepted_uploads"]) for r in jobs.session_current_upload(spark, folder).collect()}
    table = pq.read_table(os.path.join(folder, "uploaded_files.parquet")).to_pylist()
    want = {}
    for f in table:
        if expected[f["file_id"]]["status"] != "accepted":
            continue
        best, n = want.get(f["session_id"], (None, 0))
        key = (f["uploaded_at"], f["file_id"])
        if best is None or key > best[0]:
            best = (key, f["file_id"])
        want[f["session_id"]] = (best, n + 1)
    assert got == {s: (b[1], n) for s, (b, n) in want.items()}


def test_whole_upload_job(spark, folder, scratch, expected):
    rows = jobs.upload_analysis(spark, folder, out_dir=os.path.join(scratch, "ua")).collect()
    assert {r["file_id"] for r in rows} == set(expected)
    for r in rows:
        if r["status"] == "accepted":
            assert r["score"] == expected[r["file_id"]]["quality"][4]


def test_quotes_split_as_a_csv_reader_does(spark):
    """Lines made up for the test: many quoted fields, stray quotes, a surplus field after one."""
    lines = {
        ",".join(['"a,b"'] * 20_000): ["a,b"] * 20_000,
        'z,5" Disk,7,8': ["z", '5" Disk', "7", "8"],
        'x,"say ""hi"", now",': ["x", 'say "hi", now', ""],
        '"' + '""' * 20_000 + '",1': ['"' * 20_000, "1"],
        "": [""],
    }
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    found = df.select("line", F.transform(uploads.split_fields(F.col("line"), F.lit(",")), uploads.unquote).alias("fields"))
    assert {r.line: r.fields for r in found.collect()} == lines
