"""Plan shape: built-in expressions only, and work that does not grow with table width."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import profile as prof
from ledgerlens.plans import dashboards, datasets, orders, questions, reports

PLANNED = [
    orders.order_full_profile,
    orders.category_shares,
    reports.outlier_report,
    reports.sales_forecast_linear,
    dashboards.order_kpis,
    dashboards.order_recommendations,
    datasets.kpis_by_dataset,
    questions.answer_questions,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_no_python_evaluation(spark, folder, job):
    plan = _plan(job(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, folder):
    plan = orders.top_regions(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(region)]" in plan
    assert "ReadSchema: struct<line_id:bigint,region:string,sales_amount:double>" in plan


def test_findings_compute_only_their_own_facts(spark, folder):
    by_line = re.compile(r"Aggregate\(keys=\[[^\]]*line_id")
    assert by_line.search(_plan(dashboards.quality_finding(spark, folder)))
    for finding in (dashboards.region_leader_finding, dashboards.margin_finding, dashboards.order_recommendations):
        assert not by_line.search(_plan(finding(spark, folder)))
    assert "category" not in _plan(dashboards.region_leader_finding(spark, folder))


def _jobs_for(spark, df) -> int:
    sc = spark.sparkContext
    group = f"width-{id(df)}"
    sc.setJobGroup(group, group)
    df.write.format("noop").mode("overwrite").save()
    n = len(sc.statusTracker().getJobIdsForGroup(group))
    sc.setLocalProperty("spark.jobGroup.id", None)
    return n


def test_job_count_does_not_grow_with_width(spark):
    base = spark.range(2000).select((F.col("id") % 7).alias("k"))
    narrow = base.select(*[(F.col("k") * i).cast("double").alias(f"c{i}") for i in range(4)])
    wide = base.select(*[(F.col("k") * i).cast("double").alias(f"c{i}") for i in range(40)])
    for op in (prof.null_profile, lambda d: prof.numeric_stats(d, d.columns), lambda d: prof.correlation_matrix(d, d.columns[:12])):
        assert _jobs_for(spark, op(wide)) == _jobs_for(spark, op(narrow))
