"""Request-serving jobs against their result SQL, plus written outputs read back."""

from __future__ import annotations

import glob
import dataclasses
import datetime as dt
import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import insights as ins
from ledgerlens.operators import profile as prof
from ledgerlens.operators.dashboard import kpis
from ledgerlens.plans import requests as jobs
from ledgerlens.plans.tables import orders_dataset
from tests.compare import assert_same, duckdb_over, sql_rows

PAIRS = [
    (jobs.serve_forecasts, jobs.FORECAST_REQUEST_RUNS_SQL),
    (jobs.serve_outlier_scans, jobs.ANOMALY_REQUEST_RUNS_SQL),
    (jobs.serve_growth, jobs.GROWTH_REQUEST_RUNS_SQL),
    (jobs.serve_correlations, jobs.CORRELATION_REQUEST_RUNS_SQL),
    (jobs.serve_csv_exports, jobs.CLEAN_CSV_EXPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duckdb_over(folder), sql)


def test_json_exports_match_sql(spark, folder, scratch):
    when = jobs.latest_export_time(spark, folder)
    out = os.path.join(scratch, "json")
    df = jobs.serve_json_exports(spark, folder, when, out_dir=out)
    assert_same(df, duckdb_over(folder), jobs.ANALYSIS_JSON_EXPORTS_SQL)
    docs = spark.read.json(out)
    assert docs.count() == df.count()
    one = docs.first()
    assert one["meta"]["n_columns"] == 19
    assert 1 <= len(one["kpis"]) <= 6
    assert one["insights"]["summary"][-1]["topic"] == "quality"


def test_csv_exports_round_trip(spark, folder, scratch):
    out = os.path.join(scratch, "csv")
    report = jobs.serve_csv_exports(spark, folder, out_dir=out).collect()
    assert report
    schema = jobs.orders(spark, folder).schema
    for r in report[:2]:
        path = os.path.join(out, f"request_id={r['request_id']}")
        assert glob.glob(os.path.join(path, "*.csv"))
        back = spark.read.options(**jobs.CSV_WRITE_OPTIONS, multiLine=True).schema(schema).csv(path)
        src = jobs.orders(spark, folder).where(F.col("dataset_id") == r["dataset_id"])
        assert back.count() == r["rows_written"]
        assert back.exceptAll(src).count() == 0
        assert src.exceptAll(back).count() == 0


def test_regressions_against_sql(spark, folder, scratch):
    got = {r["request_id"]: r for r in jobs.serve_regressions(spark, folder, out_dir=os.path.join(scratch, "pts")).collect()}
    con = duckdb_over(folder)
    reqs = sql_rows(con, "SELECT request_id, dataset_id, x_column, y_column FROM analysis_requests WHERE kind = 'regression'")
    assert set(got) == {r[0] for r in reqs}
    measures = set(jobs.ORDER_MEASURES)
    checked = 0
    for rid, ds, x, y in reqs:
        row = got[rid]
        if x not in measures or y not in measures:
            assert row["status"] == "bad_column" and row["n"] is None
            continue
        n, b, a = sql_rows(
            con,
            f"SELECT count(*), regr_slope({y}, {x}), regr_intercept({y}, {x}) FROM retail_orders WHERE dataset_id = {ds} "
            f"AND {x} IS NOT NULL AND NOT isnan({x}::DOUBLE) AND {y} IS NOT NULL AND NOT isnan({y}::DOUBLE)",
        )[0]
        assert row["n"] == n
        if n < 10:
            assert row["status"] == "too_few"
            continue
        assert row["status"] == "ok"
        if b is not None and row["slope"] is not None:
            assert row["slope"] == pytest.approx(b, abs=2e-6)
            assert row["intercept"] == pytest.approx(a, abs=2e-6)
        checked += 1
    assert checked > 0
    points = spark.read.parquet(os.path.join(scratch, "pts"))
    assert points.groupBy("request_id").count().agg(F.max("count")).first()[0] <= 300


def test_regression_points_are_those_with_the_smallest_hashes(spark, folder, scratch):
    jobs.serve_regressions(spark, folder, out_dir=scratch + "/points", seed=7)
    points = spark.read.parquet(scratch + "/points").groupBy("request_id").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("x")).collect()
    lines = jobs.orders(spark, folder).select("*", F.xxhash64(F.lit(7), "line_id").alias("h")).toPandas()
    reqs = {r.request_id: r for r in jobs.requests_of(spark, folder, "regression").collect()}
    assert max(p.n for p in points) == jobs.POINTS
    for p in sorted(points, key=lambda p: -p.n)[:20]:
        r = reqs[p.request_id]
        own = lines[lines.dataset_id == r.dataset_id].dropna(subset=[r.x_column, r.y_column]).sort_values(["h", r.x_column, r.y_column])
        assert p.n == min(len(own), jobs.POINTS)
        assert p.x == pytest.approx(own[r.x_column].astype(float).head(jobs.POINTS).sum(), abs=0.05)


def test_forecast_detail_rows_written(spark, folder, scratch):
    out = os.path.join(scratch, "fc")
    summary = jobs.serve_forecasts(spark, folder, out_dir=out)
    ok = summary.where(F.col("status") == "ok").select("request_id", "horizon").collect()
    rows = spark.read.parquet(out)
    fc = rows.where(F.col("row_kind") == "forecast").groupBy("request_id").count().collect()
    assert {r["request_id"]: r["count"] for r in fc} == {r["request_id"]: r["horizon"] for r in ok}
    assert rows.where(F.col("lower") > F.col("upper")).count() == 0


@pytest.fixture(scope="module")
def with_empty_dataset(small_folder, tmp_path_factory):
    """The small tables with one more dataset, made up for the test, that has export requests but no lines."""
    place = tmp_path_factory.mktemp("exports")
    for name in ("datasets", "analysis_requests", "retail_orders"):
        table = pq.read_table(os.path.join(small_folder, f"{name}.parquet")).to_pandas()
        if name == "datasets":
            table = pd.concat([table, table.head(1).assign(dataset_id=-1, file_name="new.csv")])
        if name == "analysis_requests":
            exports = [table.head(1).assign(dataset_id=-1, kind=kind, request_id=number) for number, kind in ((-1, "export_csv"), (-2, "export_json"))]
            table = pd.concat([table, *exports])
        table.to_parquet(place / f"{name}.parquet", coerce_timestamps="us", index=False)
    return str(place)


def test_csv_of_a_dataset_without_lines_has_its_header(spark, with_empty_dataset, scratch):
    out = os.path.join(scratch, "csv")
    report = {r.request_id: r.rows_written for r in jobs.serve_csv_exports(spark, with_empty_dataset, out).collect()}
    assert report[-1] == 0
    lines = spark.read.parquet(os.path.join(with_empty_dataset, "retail_orders.parquet"))
    for request, rows in report.items():
        found = spark.read.options(header=True, escape='"').csv(os.path.join(out, f"request_id={request}"))
        assert found.columns == lines.columns and found.count() == rows


def test_json_export_holds_the_whole_analysis(spark, with_empty_dataset, scratch):
    out = os.path.join(scratch, "json")
    report = jobs.serve_json_exports(spark, with_empty_dataset, dt.datetime(2025, 1, 1), out).collect()
    ds = orders_dataset(spark, with_empty_dataset)
    row = max(report, key=lambda r: r.n_rows)
    own = dataclasses.replace(ds, df=ds.df.where(F.col("dataset_id") == row.dataset_id))
    documents = {r.request_id: json.loads(document(out, r.request_id)) for r in report}
    assert documents[-2]["meta"]["n_rows"] == 0
    found = documents[row.request_id]
    assert found["meta"]["roles"]["revenue"] == "sales_amount" and len(found["kpis"]) == 6
    messages = [r.message for rule in (ins.region_leader, ins.top_category, ins.margin) for r in rule(own).collect()]
    assert set(messages) <= {f["message"] for f in found["insights"]["findings"]}
    quartiles = {r.column: r.median for r in prof.quartile_stats(own.df, own.measures).collect()}
    assert {q["column"]: q["median"] for q in found["profile"]["quartiles"]} == quartiles
    modes = {r.column: r["mode"] for r in prof.categorical_stats(own.df, ["category", "region"]).collect()}
    assert modes.items() <= {t["column"]: t["mode"] for t in found["profile"]["text"]}.items()
    assert len(found["profile"]["correlations"]) == 10 and len(found["profile"]["dates"]) == 2


def document(out, request):
    """The one line of text that a request's folder holds."""
    place = os.path.join(out, f"request_id={request}")
    texts = [open(os.path.join(place, name), encoding="utf-8").read() for name in os.listdir(place) if name.startswith("part")]
    (line,) = [line for text in texts for line in text.splitlines()]
    return line


def test_parts_of_an_export_share_passes_over_the_lines(spark, small_folder, scratch):
    """Statistics taken together equal those taken alone, and their operators don't read the lines again."""
    ds = orders_dataset(spark, small_folder)
    # Made up for the test: lines without a dataset, a dataset without numbers, and lines that are stored twice.
    odd = ds.df.where("line_id % 50 = 0").withColumn("dataset_id", F.when(F.col("line_id") % 100 > 0, -5))
    blank = odd.where("dataset_id = -5").withColumns({c: F.lit(None).cast(odd.schema[c].dataType) for c in ds.measures})
    lines = ds.df.union(odd.where("dataset_id IS NULL")).union(blank).union(blank.limit(3))
    lines.write.parquet(scratch + "/lines")
    ds = dataclasses.replace(ds, df=spark.read.parquet(scratch + "/lines"))
    by = ["dataset_id"]
    stats = ds.df.groupBy(*by).agg(*prof.presence([c for c in ds.columns if c not in by]), *prof.moments(ds.measures), *ins.totals(ds))
    stats = stats.localCheckpoint()
    spreads = prof.with_quartiles(ds.df, ds.measures, by, prof.pair_moments(ds.measures))
    fx = ins.facts(ds, by, stats=stats).localCheckpoint()
    known = F.col("dataset_id").isNotNull()
    for shared, alone in (
        (prof.null_profile(ds.df, by, stats=stats), prof.null_profile(ds.df, by)),
        (prof.numeric_stats(ds.df, ds.measures, by, stats), prof.numeric_stats(ds.df, ds.measures, by)),
        (prof.correlation_matrix(ds.df, ds.measures, by, stats=spreads), prof.correlation_matrix(ds.df, ds.measures, by)),
        (kpis(ds, by, fx=fx).where(known), kpis(ds, by).where(known)),
    ):
        assert "FileScan" in plan_of(alone) and "FileScan" not in plan_of(shared)
        assert rounded(shared) == rounded(alone)
    assert rounded(prof.quartile_stats(ds.df, ds.measures, by, spreads)) == rounded(prof.quartile_stats(ds.df, ds.measures, by))
    assert rounded(fx) == rounded(ins.facts(ds, by))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rounded(df):
    """All rows, in order, with numbers at nine digits: sums depend on the order of their terms."""
    return sorted(str([f"{v:.9g}" if isinstance(v, float) else v for v in row]) for row in df.collect())
