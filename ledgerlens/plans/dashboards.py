"""Jobs over the whole order-line table: KPI cards, chart tables, findings and recommendations.

All findings of one table are projections of one facts row (see
``ledgerlens.operators.insights.facts``). Each job takes (spark, folder);
``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import dashboard as dash
from ledgerlens.operators import insights as ins
from ledgerlens.plans.sql import GRADE_SQL, ORDERS_CTE, ROW_NULLS_SQL, SCORE_SQL
from ledgerlens.plans.tables import orders_dataset


def order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The six headline KPI cards of the order lines."""
    return dash.kpis(orders_dataset(spark, folder))


def order_profit_margin(spark: SparkSession, folder: str) -> DataFrame:
    ds = orders_dataset(spark, folder)
    return dash.profit_margin(ds.df, ds.roles.revenue, ds.roles.profit)


def category_revenue_chart(spark: SparkSession, folder: str) -> DataFrame:
    return dash.chart_category_revenue(orders_dataset(spark, folder))


def monthly_revenue_chart(spark: SparkSession, folder: str) -> DataFrame:
    return dash.chart_monthly_revenue(orders_dataset(spark, folder))


def category_count_chart(spark: SparkSession, folder: str) -> DataFrame:
    return dash.chart_category_counts(orders_dataset(spark, folder))


def region_revenue_chart(spark: SparkSession, folder: str) -> DataFrame:
    return dash.chart_region_revenue(orders_dataset(spark, folder))


def revenue_vs_profit_chart(spark: SparkSession, folder: str) -> DataFrame:
    return dash.chart_revenue_vs_profit(orders_dataset(spark, folder))


def scatter_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 600 sampled (sales_amount, profit) pairs."""
    return dash.chart_scatter(orders_dataset(spark, folder))


def order_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return dash.dashboard(orders_dataset(spark, folder))


def _finding(rule):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return rule(orders_dataset(spark, folder))

    job.__name__ = f"order_{rule.__name__}"
    job.__doc__ = f"Rule-based finding '{rule.__name__}' over the order lines."
    return job


region_leader_finding = _finding(ins.region_leader)
top_category_finding = _finding(ins.top_category)
concentration_finding = _finding(ins.concentration)
weak_region_finding = _finding(ins.weak_region)
margin_finding = _finding(ins.margin)
quality_finding = _finding(ins.quality_finding)
region_uplift_finding = _finding(ins.region_uplift)
skew_finding = _finding(ins.skew)
order_executive_summary = _finding(ins.executive_summary)
order_recommendations = _finding(ins.recommendations)
order_digest = _finding(ins.digest)


# ---------------------------------------------------------------- result SQL

_TRUNC = "CASE WHEN length({c}) > {n} THEN substr({c}, 1, {n} - 1) || '…' ELSE {c} END"

FACTS_CTE = f"""{ORDERS_CTE},
t AS (SELECT coalesce(sum(sales_amount), 0) AS total, coalesce(sum(profit), 0) AS profit, count(*) AS n_rows,
  sum({ROW_NULLS_SQL}) AS null_cells,
  CASE WHEN var_pop(sales_amount) > 0 THEN round_even(skewness(sales_amount) * (count(sales_amount) - 2)
    / sqrt(count(sales_amount) * (count(sales_amount) - 1)), 4) END AS skewness FROM orders),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM retail_orders)),
rs AS (SELECT region AS label, coalesce(sum(sales_amount), 0) AS value FROM orders WHERE region IS NOT NULL GROUP BY 1),
rf AS (SELECT count(*) AS n_regions, arg_min(label, (-value, label)) AS leader, max(value) AS leader_value,
  arg_max(label, (-value, label)) AS weakest, min(value) AS weakest_value FROM rs),
cs AS (SELECT category AS label, coalesce(sum(sales_amount), 0) AS value,
  row_number() OVER (ORDER BY coalesce(sum(sales_amount), 0) DESC, category) AS rk
  FROM orders WHERE category IS NOT NULL GROUP BY 1),
cf AS (SELECT count(*) AS n_categories, max(label) FILTER (WHERE rk = 1) AS top, max(value) FILTER (WHERE rk = 1) AS top_value,
  max(label) FILTER (WHERE rk = 2) AS second, max(value) FILTER (WHERE rk = 2) AS second_value FROM cs),
f0 AS (SELECT t.*, n_rows * 19 AS cells, n_rows - distinct_rows AS duplicate_rows, rf.*, cf.*,
  round_even(100 * profit / nullif(total, 0), 1) AS margin_pct,
  coalesce(round_even(100 * (top_value + second_value) / nullif(total, 0), 1), 0) AS top2_pct FROM t, d, rf, cf),
f AS (SELECT *, {SCORE_SQL.format(nulls="null_cells", cells="cells", dups="duplicate_rows", rows="n_rows")} AS score FROM f0)"""

ORDER_KPIS_SQL = f"""WITH {FACTS_CTE},
cards AS (
  SELECT 1 AS o, 'total_revenue' AS kpi_id, total AS raw, NULL AS label, NULL::DOUBLE AS share_pct FROM f
  UNION ALL SELECT 2, 'total_profit', profit, NULL, NULL FROM f
  UNION ALL SELECT 3, 'profit_margin', round_even(100 * profit / total, 1), NULL, NULL FROM f WHERE total <> 0
  UNION ALL SELECT 4, 'top_category', top_value, {_TRUNC.format(c="top", n=12)},
    coalesce(round_even(100 * top_value / nullif(total, 0), 1), 0) FROM f WHERE top IS NOT NULL
  UNION ALL SELECT 5, 'best_region', leader_value, {_TRUNC.format(c="leader", n=12)},
    coalesce(round_even(100 * leader_value / nullif(total, 0), 1), 0) FROM f WHERE leader IS NOT NULL
  UNION ALL SELECT 6, 'data_quality', score, NULL, NULL FROM f
  UNION ALL SELECT 7, 'total_records', n_rows, NULL, NULL FROM f)
SELECT (row_number() OVER (ORDER BY o))::INT AS pos, kpi_id, raw::DOUBLE AS raw, label, share_pct FROM cards QUALIFY pos <= 6"""

ORDER_PROFIT_MARGIN_SQL = f"""WITH {FACTS_CTE}
SELECT total AS revenue, profit, margin_pct, margin_pct >= 20 AS meets_benchmark FROM f"""

CATEGORY_REVENUE_CHART_SQL = f"""WITH {ORDERS_CTE},
g AS (SELECT category AS label, coalesce(sum(sales_amount), 0) AS value FROM orders WHERE category IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY value DESC, label))::INT AS rank, label, {_TRUNC.format(c="label", n=16)} AS bar_label,
  {_TRUNC.format(c="label", n=20)} AS ring_label, round_even(value, 2) AS value FROM g QUALIFY rank <= 8"""

MONTHLY_REVENUE_CHART_SQL = f"""WITH {ORDERS_CTE},
m AS (SELECT date_trunc('month', order_date)::DATE AS month, coalesce(sum(sales_amount), 0) AS value
  FROM orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY month DESC LIMIT 18)
SELECT (row_number() OVER (ORDER BY month))::INT AS idx, strftime(month, '%Y-%m') AS label, round_even(value, 2) AS value
FROM m WHERE (SELECT count(*) FROM m) >= 2"""

CATEGORY_COUNT_CHART_SQL = f"""WITH g AS (SELECT category AS label, count(*) AS count FROM retail_orders WHERE category IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY count DESC, label))::INT AS rank, label, {_TRUNC.format(c="label", n=16)} AS short_label, count
FROM g WHERE (SELECT count(*) FROM g) >= 2 QUALIFY rank <= 8"""

REGION_REVENUE_CHART_SQL = f"""WITH {ORDERS_CTE},
g AS (SELECT region AS label, coalesce(sum(sales_amount), 0) AS value FROM orders WHERE region IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY value DESC, label))::INT AS rank, label, round_even(value, 2) AS value
FROM g WHERE (SELECT count(*) FROM g) >= 2 QUALIFY rank <= 10"""

REVENUE_VS_PROFIT_CHART_SQL = f"""WITH {ORDERS_CTE},
g AS (SELECT category AS label, coalesce(sum(sales_amount), 0) AS revenue, coalesce(sum(profit), 0) AS profit
  FROM orders WHERE category IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY revenue DESC, label))::INT AS rank, label, {_TRUNC.format(c="label", n=14)} AS short_label,
  round_even(revenue, 2) AS revenue, round_even(profit, 2) AS profit FROM g QUALIFY rank <= 6"""

REGION_LEADER_FINDING_SQL = f"""WITH {FACTS_CTE}
SELECT leader AS region, leader_value AS value, coalesce(round_even(100 * leader_value / nullif(total, 0), 1), 0) AS share_pct,
  'positive' AS type, printf('%s leads all regions with %.1f%% of sales.', leader,
  coalesce(round_even(100 * leader_value / nullif(total, 0), 1), 0)) AS message FROM f WHERE leader IS NOT NULL"""

TOP_CATEGORY_FINDING_SQL = f"""WITH {FACTS_CTE},
p AS (SELECT *, coalesce(round_even(100 * top_value / nullif(total, 0), 1), 0) AS top_pct,
  CASE WHEN second IS NOT NULL THEN coalesce(round_even(100 * second_value / nullif(total, 0), 1), 0) END AS second_pct FROM f)
SELECT top, top_value, top_pct, second, second_pct, 'positive' AS type,
  printf('%s is the leading category with %.1f%% of sales.', top, top_pct) AS message FROM p WHERE top IS NOT NULL"""

CONCENTRATION_FINDING_SQL = f"""WITH {FACTS_CTE}
SELECT top2_pct, CASE WHEN top2_pct > 65 THEN 'warning' ELSE 'neutral' END AS type,
  printf('The two leading categories hold %.1f%% of sales.', top2_pct) AS message FROM f WHERE top2_pct > 0"""

WEAK_REGION_FINDING_SQL = f"""WITH {FACTS_CTE}
SELECT weakest AS region, weakest_value AS value, coalesce(round_even(100 * weakest_value / nullif(total, 0), 1), 0) AS share_pct,
  leader_value - weakest_value AS gap, 'negative' AS type,
  printf('%s trails the leading region by %.2f.', weakest, round_even(leader_value - weakest_value, 2)) AS message
FROM f WHERE n_regions >= 2"""

MARGIN_FINDING_SQL = f"""WITH {FACTS_CTE}
SELECT total AS revenue, profit, margin_pct,
  CASE WHEN margin_pct IS NULL THEN 'info' WHEN margin_pct >= 20 THEN 'positive' ELSE 'warning' END AS type,
  CASE WHEN margin_pct IS NULL THEN 'No profit margin can be computed.'
    ELSE printf('Profit margin is %.1f%% against a 20%% benchmark.', margin_pct) END AS message FROM f"""

QUALITY_FINDING_SQL = f"""WITH {FACTS_CTE}
SELECT n_rows, 19 AS n_columns, null_cells::BIGINT AS null_cells, duplicate_rows, score, {GRADE_SQL.format(s="score")} AS grade,
  CASE WHEN score >= 80 THEN 'info' ELSE 'warning' END AS type,
  printf('%d rows and %d columns; %d missing cells, %d duplicate rows; quality %d (%s).', n_rows, 19, null_cells::BIGINT,
    duplicate_rows, score, {GRADE_SQL.format(s="score")}) AS message FROM f"""

REGION_UPLIFT_FINDING_SQL = f"""WITH {FACTS_CTE},
u AS (SELECT *, round_even(greatest(0, total / n_regions - weakest_value), 2) AS uplift FROM f WHERE n_regions >= 2)
SELECT n_regions, weakest, uplift, 'neutral' AS type,
  printf('Lifting %s to the average region would add %.2f.', weakest, uplift) AS message FROM u"""

SKEW_FINDING_SQL = f"""WITH {FACTS_CTE}
SELECT skewness, CASE WHEN skewness > 0 THEN 'right' ELSE 'left' END AS side, 'neutral' AS type,
  printf('Sales per line are %s-skewed (skewness %.4f).', CASE WHEN skewness > 0 THEN 'right' ELSE 'left' END, skewness) AS message
FROM f WHERE skewness IS NOT NULL AND abs(skewness) > 1"""

ORDER_EXECUTIVE_SUMMARY_SQL = f"""WITH {FACTS_CTE},
p AS (SELECT *, coalesce(round_even(100 * leader_value / nullif(total, 0), 1), 0) AS lead_share,
  coalesce(round_even(100 * top_value / nullif(total, 0), 1), 0) AS top_share,
  CASE WHEN margin_pct >= 20 THEN 'above' ELSE 'below' END AS verdict FROM f),
s AS (
  SELECT 1 AS o, 'revenue' AS topic, NULL AS subject, total AS value, NULL AS verdict,
    printf('Total revenue is %.2f.', round_even(total, 2)) AS text FROM p WHERE total <> 0
  UNION ALL SELECT 2, 'region', leader, lead_share, NULL,
    printf('%s is the top region with %.1f%% of revenue.', leader, lead_share) FROM p WHERE leader IS NOT NULL
  UNION ALL SELECT 3, 'category', top, top_share, NULL,
    printf('%s is the top category with %.1f%% of revenue.', top, top_share) FROM p WHERE top IS NOT NULL
  UNION ALL SELECT 4, 'margin', NULL, margin_pct, verdict,
    printf('Profit margin is %.1f%%, %s the 20%% benchmark.', margin_pct, verdict) FROM p WHERE margin_pct IS NOT NULL
  UNION ALL SELECT 5, 'quality', NULL, score, NULL,
    printf('Data quality scores %d (%s).', score, {GRADE_SQL.format(s="score")}) FROM p)
SELECT (row_number() OVER (ORDER BY o))::INT AS pos, topic, subject, value::DOUBLE AS value, verdict, text FROM s"""

ORDER_RECOMMENDATIONS_SQL = f"""WITH {FACTS_CTE},
s AS (
  SELECT 1 AS o, 'invest_region' AS action, leader AS subject, printf('Invest further in %s, the strongest region.', leader) AS text
    FROM f WHERE leader IS NOT NULL
  UNION ALL SELECT 2, 'turnaround_region', weakest, printf('Build a turnaround plan for %s.', weakest) FROM f WHERE n_regions >= 2
  UNION ALL SELECT 3, 'grow_category', top, printf('Grow %s, the leading category.', top) FROM f WHERE top IS NOT NULL
  UNION ALL SELECT 4, 'audit_costs', NULL, 'Audit costs: the margin is under the 20% benchmark.' FROM f
    WHERE margin_pct IS NOT NULL AND margin_pct < 20
  UNION ALL SELECT 4, 'build_loyalty', NULL, 'Margins are healthy: invest in customer loyalty.' FROM f
    WHERE NOT (margin_pct IS NOT NULL AND margin_pct < 20)
  UNION ALL SELECT 5, 'diversify', NULL, 'Diversify: two categories carry most sales.' FROM f WHERE top2_pct > 65
  UNION ALL SELECT 5, 'hold_mix', NULL, 'Keep the current category mix.' FROM f WHERE NOT top2_pct > 65)
SELECT (row_number() OVER (ORDER BY o))::INT AS pos, action, subject, text FROM s"""
