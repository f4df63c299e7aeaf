"""Profile, findings, cards, charts and forecasts of uploads against plain Python over the same bytes."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from ledgerlens.dataset import CATEGORY_WORDS, DATE_WORDS, PROFIT_WORDS, REGION_WORDS, REVENUE_WORDS
from ledgerlens.plans import uploads as jobs
from tests.test_uploads import _date, python_reading

# Files made up for the test: no values, repeated names, no profit or revenue column, dates missing or in text.
FILES = {
    "no values": b"a,b\n,\n,\n",
    "same names": b"Sales Amount,Sales Amount,Region\n1,100,N\n2,700,S\n",
    "no profit": "Category;Revenue;Date\nA very long category name;10,5;2024-01-05\nB;$20;2024-02-01\nB;€ 5;soon\n;7;2024-02-09\n".encode(),
    "no revenue": b"name,city\nx,Rome\ny,Oslo\ny,Oslo\n",
    "zero revenue": b"sales,profit,area\n0,5,N\n0,1,S\n",
    "by position": b"total,label\n" + b"".join(b"%d,r%d\n" % (i * i % 97, i % 3) if i % 7 else b",\n" for i in range(150)),
    "few rows": b"total\n1\n2\n3\n4\n5\n6\n7\n8\n",
    "months in text": b"total,month,profit\n" + b"".join(b"%d,%s,%d\n" % (i * 10, b"2023-%02d" % i if i % 3 == 0 else b"later", i) for i in range(1, 13)),
    "monthly": b"total,day,product,net,territory\n"
    + b"".join(b"%d.25,%02d/15/20%d,P%d,%d,T%d\n" % (i * 37 % 101, i % 12 + 1, 20 + i // 12, i % 11, i - 9, i % 4) for i in range(60)),
}


@pytest.fixture(scope="module", params=["stored", "made up"])
def source(request, folder, tmp_path_factory):
    if request.param == "stored":
        return folder
    place = tmp_path_factory.mktemp("uploads")
    files = [
        {"file_id": i, "session_id": "s", "file_name": f"{name}.csv", "uploaded_at": dt.datetime(2025, 1, 1), "max_rows": None, "content": content}
        for i, (name, content) in enumerate(FILES.items())
    ]
    pd.DataFrame(files).astype({"max_rows": "Int32"}).to_parquet(place / "uploaded_files.parquet", coerce_timestamps="us")
    return str(place)


@pytest.fixture(scope="module")
def expected(source):
    found = {k: v for k, v in python_reading(source).items() if v["status"] == "accepted"}
    for upload in found.values():
        upload["roles"] = roles_of(upload)
    return found


def roles_of(upload):
    """Column index (from 0) of every role, or None."""
    columns = [(pos - 1, name.lower(), kind) for pos, name, kind, _, _ in upload["kinds"]]

    def first(kind, words=("",)):
        return next((i for i, name, k in columns if k == kind and any(w in name for w in words)), None)

    sums = {i: sum(row[i] or 0 for row in upload["typed"]) for i, _, kind in columns if kind == "numeric"}

    def either(a, b):
        return b if a is None else a

    return {
        "revenue": either(first("numeric", REVENUE_WORDS), max(sums, key=lambda i: (sums[i], -i), default=None)),
        "profit": first("numeric", PROFIT_WORDS),
        "date": either(first("datetime"), first("categorical", DATE_WORDS)),
        "category": either(first("categorical", CATEGORY_WORDS), first("categorical")),
        "region": first("categorical", REGION_WORDS),
    }


def sums_by(upload, role, value="revenue"):
    key, of = upload["roles"][role], upload["roles"][value]
    if key is None or of is None:
        return []
    sums = defaultdict(float)
    for row in upload["typed"]:
        if row[key] is not None:
            sums[row[key]] += row[of] or 0
    return sorted(sums.items(), key=lambda item: (-item[1], item[0]))


def total_of(upload, role):
    at = upload["roles"][role]
    return None if at is None else sum(row[at] or 0 for row in upload["typed"])


def share(part, whole):
    return round(100 * part / whole, 1) if whole else 0.0


def short(label, n):
    return label if len(label) <= n else label[: n - 1] + "…"


def months_of(upload):
    months = defaultdict(float)
    date, revenue = upload["roles"]["date"], upload["roles"]["revenue"]
    if date is None or revenue is None:
        return []
    for row in upload["typed"]:
        day = row[date] if isinstance(row[date], dt.datetime) else _date(row[date] or "")
        if day:
            months[day.strftime("%Y-%m")] += row[revenue] or 0
    return sorted(months.items())


def assert_rows(found, wanted, digits=4):
    """Equal rows in any order; floats may differ in the last of their digits."""
    def key(row):
        return [str(v) for v in row if not isinstance(v, float)]

    found, wanted = sorted(map(tuple, found), key=key), sorted(wanted, key=key)
    assert len(found) == len(wanted)
    for a, b in zip(found, wanted):
        assert len(a) == len(b) and all(x == y or x == pytest.approx(y, rel=1e-9, abs=1.01 * 10**-digits) for x, y in zip(a, b)), (a, b)


def test_profile(spark, source, expected, scratch):
    found = jobs.upload_profile(spark, source, os.path.join(scratch, "p")).collect()
    wanted = []
    for file_id, upload in expected.items():
        for pos, name, kind, _, _ in upload["kinds"]:
            column = [row[pos - 1] for row in upload["typed"]]
            values = [v for v in column if v is not None]
            missing = len(column) - len(values)
            record = [file_id, pos, name, kind, len(values), missing, round(100 * missing / len(column), 2)]
            numbers, rest = [None] * 10, [None] * 5
            if kind == "numeric":
                v = np.array(values)
                m2 = ((v - v.mean()) ** 2).mean()
                q1, median, q3 = np.quantile(v, [0.25, 0.5, 0.75])
                out = int(((v < q1 - 1.5 * (q3 - q1)) | (v > q3 + 1.5 * (q3 - q1))).sum())
                skew = ((v - v.mean()) ** 3).mean() / m2**1.5 if m2 else None
                numbers = [v.sum(), v.mean(), v.std(ddof=1) if len(v) > 1 else None, v.min(), v.max(), skew, q1, median, q3, out]
                numbers = [None if n is None else round(float(n), 4) for n in numbers[:-1]] + [out]
            elif kind == "datetime":
                rest = [len(set(values)), None, None, min(values).date(), max(values).date()]
            else:
                top = min(set(values), key=lambda t: (-values.count(t), t))
                rest = [len(set(values)), top, round(100 * values.count(top) / len(values), 2), None, None]
            wanted.append((*record, *numbers, *rest))
    assert_rows(found, wanted)


def test_correlations(spark, source, expected, scratch):
    jobs.upload_profile(spark, source, os.path.join(scratch, "p"))
    found = {tuple(r)[:3]: (r.n, r.r) for r in spark.read.parquet(os.path.join(scratch, "p", "correlations")).collect()}
    pairs = 0
    for file_id, upload in expected.items():
        numeric = [pos for pos, _, kind, _, _ in upload["kinds"] if kind == "numeric"]
        for i, a in enumerate(numeric):
            for b in numeric[i + 1 :]:
                both = np.array([(row[a - 1], row[b - 1]) for row in upload["typed"] if None not in (row[a - 1], row[b - 1])])
                if len(both):
                    n, r = found[file_id, a, b]
                    pairs += 1
                    constant = len(both) < 2 or 0 in both.std(0)
                    assert n == len(both) and (r is None if constant else r == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-4))
    assert pairs == len(found)


def test_findings(spark, source, expected, scratch):
    found = jobs.upload_findings(spark, source, os.path.join(scratch, "f")).collect()
    wanted = []
    for file_id, upload in expected.items():
        total, profit, score = total_of(upload, "revenue"), total_of(upload, "profit"), upload["quality"][4]
        regions, categories = sums_by(upload, "region"), sums_by(upload, "category")
        rows = []
        if regions:
            rows.append(("region_leader", "positive", regions[0][0], share(regions[0][1], total)))
        if categories:
            rows.append(("top_category", "positive", categories[0][0], share(categories[0][1], total)))
        two = share(categories[0][1] + categories[1][1], total) if len(categories) > 1 else 0
        if two > 0:
            rows.append(("concentration", "warning" if two > 65 else "neutral", None, two))
        if len(regions) > 1:
            rows.append(("weak_region", "negative", regions[-1][0], share(regions[-1][1], total)))
        margin = round(100 * profit / total, 1) if total and profit is not None else None
        rows.append(("margin", "info" if margin is None else "positive" if margin >= 20 else "warning", None, margin))
        rows.append(("quality", "info" if score >= 80 else "warning", None, float(score)))
        if len(regions) > 1:
            rows.append(("region_uplift", "neutral", regions[-1][0], round(max(0.0, total / len(regions) - regions[-1][1]), 2)))
        if upload["roles"]["revenue"] is not None:
            v = np.array([row[upload["roles"]["revenue"]] for row in upload["typed"] if row[upload["roles"]["revenue"]] is not None])
            m2 = ((v - v.mean()) ** 2).mean()
            skew = ((v - v.mean()) ** 3).mean() / m2**1.5 if m2 else 0
            if abs(round(skew, 4)) > 1:
                rows.append(("skew", "neutral", None, round(float(skew), 4)))
        wanted += [(file_id, pos, *row) for pos, row in enumerate(rows, 1)]
    assert_rows(found, wanted)


def test_cards(spark, source, expected, scratch):
    found = jobs.upload_kpis(spark, source, os.path.join(scratch, "k")).collect()
    wanted = []
    for file_id, upload in expected.items():
        total, profit = total_of(upload, "revenue"), total_of(upload, "profit")
        cards = [("total_revenue", total, None, None), ("total_profit", profit, None, None)]
        cards.append(("profit_margin", round(100 * profit / total, 1) if total and profit is not None else None, None, None))
        for card, role in (("top_category", "category"), ("best_region", "region")):
            for label, value in sums_by(upload, role)[:1]:
                cards.append((card, value, short(label, 12), share(value, total)))
        cards += [("data_quality", float(upload["quality"][4]), None, None), ("total_records", float(len(upload["typed"])), None, None)]
        wanted += [(file_id, pos, *card) for pos, card in enumerate([c for c in cards if c[1] is not None][:6], 1)]
    assert_rows(found, wanted)


def test_charts(spark, source, expected, scratch):
    found = jobs.upload_charts(spark, source, os.path.join(scratch, "c")).collect()
    wanted = []
    for file_id, upload in expected.items():
        categories, regions, months = sums_by(upload, "category"), sums_by(upload, "region"), months_of(upload)[-18:]
        charts = {"revenue_by_category": [(short(k, 16), v, None) for k, v in categories[:8]]}
        charts["top_categories_horiz"] = [(short(k, 20), v, None) for k, v in categories[:8]]
        charts["monthly_trend"] = [(k, v, None) for k, v in months] if len(months) > 1 else []
        charts["revenue_by_region"] = [(k, v, None) for k, v in regions[:10]] if len(regions) > 1 else []
        profits = dict(sums_by(upload, "category", "profit"))
        charts["revenue_vs_profit"] = [(short(k, 14), v, profits[k]) for k, v in categories[:6] if profits]
        at = upload["roles"]["category"]
        labels = [row[at] for row in upload["typed"] if row[at] is not None] if at is not None else []
        counts = sorted(((k, labels.count(k)) for k in set(labels)), key=lambda item: (-item[1], item[0]))
        charts["category_distribution"] = [(short(k, 16), float(n), None) for k, n in counts[:8]] if len(counts) > 1 else []
        for name, rows in charts.items():
            rounded = [(label, round(value, 2), None if profit is None else round(profit, 2)) for label, value, profit in rows]
            wanted += [(file_id, name, pos, *row) for pos, row in enumerate(rounded, 1)]
    assert_rows(found, wanted, 2)


def history_of(upload):
    revenue = upload["roles"]["revenue"]
    if revenue is None:
        return []
    if upload["roles"]["date"] is not None:
        return months_of(upload)[-36:]
    placed = [(no, values[revenue]) for no, values in upload["numbered"] if values[revenue] is not None]
    k = min(24, len(placed) // 5)
    bins = defaultdict(list)
    for no, value in placed if k else []:
        width = placed[-1][0] - placed[0][0]
        bins[max(1, -((no - placed[0][0]) * k // -width))].append(value)
    return [(f"Period {i}", round(float(np.mean(bins[b])), 2)) for i, b in enumerate(sorted(bins), 1)]


def test_forecasts(spark, source, expected, scratch):
    found = jobs.upload_forecasts(spark, source, os.path.join(scratch, "t")).collect()
    wanted = []
    for file_id, upload in expected.items():
        history = history_of(upload)
        if len(history) < 6:
            wanted.append((file_id, 0, "too_short", None, None, None, None))
            continue
        x, y = np.arange(len(history)), np.array([v for _, v in history])
        b, a = np.polyfit(x, y, 1)
        band = 1.96 * (y - a - b * x).std()
        last = history[-1][0]
        for step in range(1, 7):
            value = a + b * (len(history) - 1 + step)
            period = f"{last}+{step}" if last.startswith("Period") else str(pd.Period(last, "M") + step)
            wanted.append((file_id, step, "ok", period, *(round(float(v), 2) for v in (value, value - band, value + band))))
    assert_rows(found, wanted)


def test_tables_keep_each_uploads_own_columns(spark, source, expected, scratch):
    place = os.path.join(scratch, "tables")
    rows = jobs.clean_uploaded_tables(spark, source, place).selectExpr("file_id", "row_no", "to_json(record) AS record").collect()
    assert len(rows) == sum(len(upload["typed"]) for upload in expected.values())
    found = {(r.file_id, r.row_no): pd.io.json.ujson_loads(r.record) for r in rows}
    for file_id, upload in expected.items():
        for no, values in upload["numbered"]:
            record = found[file_id, no]
            assert len(record) == len(values)
            first = upload["kinds"][0][1]
            if upload["kinds"][0][2] != "datetime":
                assert record[first] == values[0] or record[first] == pytest.approx(values[0])


def test_every_accepted_upload_has_roles_and_quality(spark, source, expected):
    names = {k: {role: None if at is None else v["kinds"][at][1] for role, at in v["roles"].items()} for k, v in expected.items()}
    roles = {r.file_id: {role: r[role] for role in ("revenue", "profit", "date", "category", "region")} for r in jobs.upload_roles(spark, source).collect()}
    assert roles == names
    assert {r.file_id for r in jobs.upload_quality(spark, source).collect()} == set(expected)
