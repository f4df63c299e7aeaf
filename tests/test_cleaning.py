"""Cleaning a wide text table, and reading CSV files from paths."""

from __future__ import annotations

import os

from ledgerlens.operators.cleaning import clean
from ledgerlens.sources import uploads as up
from tests.test_golden import DIRTY_CSV


def test_clean_wide_text_table(spark):
    # Made up for the test: text cells with currency text, missing tokens and a bad date.
    rows = [
        (" 2024-01-05", "Tech", "$1,200.00", "1", None),
        ("2024-01-20", "Office", "€ 800", "2", "NA"),
        ("soon", "Home", "oops", "A", ""),
        ("2024-02-03", None, "£500", "A", None),
        ("2024-02-04", "Tech", "12%", "3", None),
        ("NA", None, "N/A", None, "null"),
    ]
    df = spark.createDataFrame(rows, "` Order Date ` string, Category string, `Sales Amount` string, Code string, Empty string")
    out = clean(df)
    assert out.columns == ["Order_Date", "Category", "Sales_Amount", "Code"]
    types = dict(out.dtypes)
    assert types["Sales_Amount"] == "double" and types["Order_Date"] == "timestamp_ntz" and types["Code"] == "string"
    got = sorted(out.select("Sales_Amount").collect(), key=lambda r: (r[0] is None, r[0]))
    assert [r[0] for r in got] == [12.0, 500.0, 800.0, 1200.0, None]
    assert out.count() == 5


def test_csv_files_from_a_folder(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "sales.csv"), "w", encoding="utf-8") as fh:
        fh.write(DIRTY_CSV)
    files = up.read_csv_paths(spark, folder)
    scan = up.scan(files).first()
    assert (scan["file_name"], scan["delimiter"], scan["n_rows"]) == ("sales.csv", ";", 6)
