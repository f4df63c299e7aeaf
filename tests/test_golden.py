"""Small golden cases: a dirty CSV upload, a numeric distribution and a monthly series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import profile as prof
from ledgerlens.operators import statistics as stats
from ledgerlens.operators import timeseries as ts
from ledgerlens.sources import uploads as up

# Made up for the test: a deliberately dirty CSV (odd header spacing, currency text,
# a duplicate row, an empty row, a short row and a row with a surplus field).
DIRTY_CSV = (
    " Order Date ;Category;Region;Sales Amount;Profit;Code;Empty\n"
    "2024-01-05;Tech;West;$1,200.00;300;1;\n"
    "2024-01-20;Office;East;€ 800;100;2;\n"
    "2024-02-03;Tech;;£500;50;A;\n"
    "2024-02-03;Tech;;£500;50;A;\n"
    ";;;;;;\n"
    "soon;Home;West;oops;;3\n"
    "2024-03-01;Tech;West;1;1;1;;surplus\n"
)


def _files(spark, items):
    rows = [(i, "s1", name, dt.datetime(2025, 1, 1, 0, 0, i), None, content) for i, (name, content) in enumerate(items, start=1)]
    return spark.createDataFrame(rows, "file_id long, session_id string, file_name string, uploaded_at timestamp_ntz, max_rows int, content binary")


def _clean(files):
    names = up.normalized_names(up.scanned_files(files))
    rows = up.raw_rows(up.scanned_lines(files))
    kinds = up.column_kinds(rows, names)
    return kinds, up.typed_rows(rows, kinds)


@pytest.mark.parametrize(
    "content,expected",
    [
        (DIRTY_CSV.replace(";", ",").replace("$1,200.00", '"$1,200.00"').encode(), ("accepted", ",", "utf-8")),
        (DIRTY_CSV.replace(";", "\t").encode(), ("accepted", "\t", "utf-8")),
        (DIRTY_CSV.replace(";", "|").encode(), ("accepted", "|", "utf-8")),
        (b"\xef\xbb\xbf" + DIRTY_CSV.encode(), ("accepted", ";", "utf-8")),
        (DIRTY_CSV.replace("€ 800", "800").replace("£", "").encode("latin-1") + b"caf\xe9;x;y;1;2;3;\n", ("accepted", ";", "latin-1")),
        (b"Amount\n1\n2\n", ("accepted", "|", "utf-8")),
        (b"a;b;c\n", ("empty", None, None)),
        (b"", ("empty", None, None)),
    ],
    ids=["comma", "tab", "pipe", "bom", "latin1", "one_column", "header_only", "zero_bytes"],
)
def test_upload_variants(spark, content, expected):
    files = _files(spark, [("x.CSV", content)])
    status = up.validate(files).first()["status"]
    assert status == expected[0]
    if status == "accepted":
        scan = up.scan(files).first()
        assert (scan["delimiter"], scan["encoding"]) == expected[1:]


def test_numeric_distribution(spark):
    rows = [(i, float(x), 5.0) for i, x in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 100])]
    df = spark.createDataFrame(rows, "row_id long, x double, flat double")
    q = {r["column"]: r for r in prof.quartile_stats(df, ["x"]).collect()}["x"]
    assert (q["q1"], q["median"], q["q3"], q["lower_fence"], q["upper_fence"]) == (3.25, 5.5, 7.75, -3.5, 14.5)
    n = {r["column"]: r for r in prof.numeric_stats(df, ["x", "flat"]).collect()}
    assert (n["x"]["mean"], n["x"]["std"], n["x"]["skewness"], n["x"]["kurtosis"]) == (14.5, 30.1524, 2.6301, 4.9976)
    assert n["flat"]["skewness"] is None and n["flat"]["skew_label"] is None
    found = {r["method"]: r for r in stats.outliers(df, ["x"], ["row_id"]).collect()}
    assert set(found) == {"IQR"}
    assert (found["IQR"]["count"], found["IQR"]["pct"], found["IQR"]["severity"], found["IQR"]["samples"]) == (1, 10.0, "high", [100.0])
    r = prof.correlation_matrix(df, ["x", "flat"]).first()
    assert r["r"] is None


def _series(spark, values, start=(2024, 7)):
    rows = []
    for i, v in enumerate(values):
        y, m = divmod(start[1] - 1 + i, 12)
        rows.append((i, dt.date(start[0] + y, m + 1, 1), float(v)))
    return spark.createDataFrame(rows, "idx int, month date, value double").withColumn("period", F.date_format("month", "yyyy-MM"))


def test_monthly_series_forecasts_and_growth(spark):
    s = _series(spark, [10, 20, 30, 40, 50, 60])
    lin = ts.forecast(s, ts.LINEAR).where("step = 1").first()
    assert (lin["period"], lin["value"], lin["lower"], lin["upper"], lin["slope"], lin["r2"], lin["mae"]) == ("2025-01", 70.0, 70.0, 70.0, 10.0, 1.0, 0.0)
    ma = ts.forecast(s, ts.MOVING_AVG).where("step = 1").first()
    assert (ma["value"], ma["lower"], ma["upper"]) == (50.0, 34.0, 66.0)
    ex = ts.forecast(s, ts.EXPONENTIAL).where("step = 1").first()
    assert (ex["value"], ex["lower"], ex["upper"]) == (40.59, 18.67, 62.5)
    t = ts.trend_direction(s).first()
    assert (t["direction"], t["change_pct"]) == ("up", 500.0)
    g = [r["growth_pct"] for r in ts.period_growth(s).orderBy("idx").collect()]
    assert g == [100.0, 50.0, 33.33, 25.0, 20.0]
    summary = ts.growth_summary(s).first()
    assert (summary["avg_growth"], summary["compound_growth"]) == (45.67, 43.1)


def test_monthly_series_variants(spark):
    assert ts.forecast(_series(spark, [10, 20, 30, 40, 50])).count() == 0
    zero_first = _series(spark, [0, 20, 30, 40, 50, 60])
    assert ts.trend_direction(zero_first).first()["change_pct"] == 0.0
    assert ts.growth_summary(zero_first).first()["compound_growth"] is None
    assert ts.period_growth(zero_first).orderBy("idx").first()["growth_pct"] is None
    negative_last = _series(spark, [10, 20, 30, 40, 50, -5])
    assert ts.growth_summary(negative_last).first()["compound_growth"] is None
    assert ts.trend_direction(spark.createDataFrame([], "idx int, period string, value double")).first()["direction"] == "flat"


@pytest.mark.parametrize("rows,bins", [(30, 6), (29, 5)])
def test_binned_series_without_dates(spark, rows, bins):
    df = spark.createDataFrame([(i, float(i)) for i in range(rows)], "line_id long, v double")
    out = ts.binned_series(df, "v", "line_id")
    assert out.count() == bins
    assert ts.forecast(out.withColumn("month", F.lit(None).cast("date"))).count() == (6 if bins >= 6 else 0)
