"""Question classification, parameters and per-question answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import questions as q
from ledgerlens.plans import datasets
from ledgerlens.plans import questions as jobs
from tests.compare import assert_same, duckdb_over

PAIRS = [
    (jobs.classify_questions, jobs.CLASSIFY_QUESTIONS_SQL),
    (jobs.question_parameters, jobs.QUESTION_PARAMETERS_SQL),
    (jobs.answer_region, jobs.ANSWER_REGION_SQL),
    (jobs.answer_category, jobs.ANSWER_CATEGORY_SQL),
    (jobs.answer_top_n, jobs.ANSWER_TOP_N_SQL),
    (jobs.question_intent_mix, jobs.QUESTION_INTENT_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duckdb_over(folder), sql)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duckdb_over(odd), sql)


# Made up for the test: sample questions with the intent and count each must get;
# the last ones probe edge cases.
CASES = [
    ("Which region has highest revenue?", "region_analysis", None, False),
    ("Top 5 categories", "category_analysis", 5, False),
    ("Monthly revenue trend", "trend_analysis", None, False),
    ("What is the profit margin?", "profit_analysis", None, False),
    ("Any missing values?", "quality_check", None, False),
    ("Average sales per product", "category_analysis", None, False),
    ("Top 10 products by revenue", "category_analysis", 10, False),
    ("Correlation between price and revenue", "correlation_query", None, False),
    ("What is the median?", "average_stats", None, False),
    ("Show the lowest 3", "top_n_query", 3, True),
    ("top 100", "top_n_query", None, False),
    ("Give me a summary", "revenue_summary", None, False),
    ("What is our capacity?", "region_analysis", None, False),
    ("Hello", "summary_query", None, False),
    ("totally", "revenue_summary", None, False),
    ("best 7 items", "top_n_query", 7, False),
    ("WORST ٥ sellers", "top_n_query", 5, True),
    ("top5", "top_n_query", None, False),
    ("   ", None, None, None),
]


def test_rules_on_sample_questions(spark):
    rows = [(i, 1, t) for i, (t, *_rest) in enumerate(CASES)]
    qs = spark.createDataFrame(rows, "question_id long, dataset_id long, text string")
    got = {r["question_id"]: r for r in jobs.classify(qs).collect()}
    for i, (text, intent, n, asc) in enumerate(CASES):
        r = got[i]
        assert r["intent"] == intent, text
        assert r["n"] == n, text
        assert r["ascending"] == asc, text


def test_digit_map_covers_other_scripts():
    src, dst = q.decimal_digit_map()
    assert len(src) == len(dst) > 300
    assert dst[src.index("٥")] == "5"


@pytest.fixture(scope="module")
def answered(spark, folder):
    return jobs.answer_questions(spark, folder).collect()


def test_whole_job_keeps_every_question(spark, folder, answered):
    assert {r.question_id for r in answered} == {r.question_id for r in jobs.questions(spark, folder).collect()}


# Each intent's own job, and the columns of its label, verdict and figures.
OWN_JOBS = {
    "region_analysis": (jobs.answer_region, "region", None, ["value", "share_pct"]),
    "category_analysis": (jobs.answer_category, "category", None, ["value", "share_pct"]),
    "top_n_query": (jobs.answer_top_n, "category", None, ["value"]),
    "trend_analysis": (datasets.answer_trend, "period", "direction", ["value"]),
    "profit_analysis": (datasets.answer_profit, None, "verdict", ["revenue", "profit", "margin_pct"]),
    "quality_check": (datasets.answer_quality, "column", "grade", ["nulls", "null_pct", "duplicate_rows", "score"]),
    "average_stats": (datasets.answer_averages, "column", None, ["mean", "min", "max", "median"]),
    "correlation_query": (datasets.answer_correlation, "pair", "label", ["r"]),
    "revenue_summary": (datasets.answer_revenue, None, None, ["total", "mean", "median", "min", "max", "std"]),
    "summary_query": (datasets.answer_summary, None, None, ["n_rows", "n_columns", "null_cells", "duplicate_rows", "score", "quantity_mean", "discount_max"]),
}


@pytest.mark.parametrize("intent", OWN_JOBS)
def test_each_answer_equals_its_own_job(spark, folder, answered, intent):
    job, label, verdict, figures = OWN_JOBS[intent]
    own = job(spark, folder)
    if intent == "correlation_query":
        own = own.withColumn("pair", F.concat_ws(" ~ ", "col1", "col2"))
    key = "question_id" if "question_id" in own.columns else "dataset_id"
    wanted = {(r[key], label and r[label]): (verdict and r[verdict], [r[f] for f in figures]) for r in own.collect()}
    rows = [r for r in answered if r.intent == intent and r.figures is not None]
    assert rows and {(r[key], r.label) for r in rows} <= set(wanted)
    if key == "question_id":
        assert len(rows) == len(wanted)
    for r in rows:
        words, numbers = wanted[r[key], r.label]
        assert verdict is None or r.verdict == words
        assert [r.figures[f] for f in figures] == [n if n is None else pytest.approx(n, rel=1e-9, abs=1e-9) for n in numbers]


def test_only_asked_intents_are_answered(spark, folder):
    lines = jobs.orders(spark, folder)
    found = jobs.answer_table(lines, {"profit_analysis", "trend_analysis"})
    assert {r.intent for r in found.select("intent").distinct().collect()} == {"profit_analysis", "trend_analysis"}
    assert jobs.answer_table(lines, set()).count() == 0
