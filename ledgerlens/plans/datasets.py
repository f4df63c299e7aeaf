"""Jobs that answer for every registered dataset at once, grouped by ``dataset_id``.

The same operators as the whole-table jobs run with ``by=["dataset_id"]``:
one plan, one shuffle per statistic, however many datasets the table holds.
Aggregations combine partially before the shuffle, so a dataset holding a
large share of all lines does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.dataset import DATETIME, NUMERIC, column_kinds
from ledgerlens.functions.expressions import correlation_plain_label, month_label, month_start, pct, rnd, sum0
from ledgerlens.operators import dashboard as dash
from ledgerlens.operators import insights as ins
from ledgerlens.operators import profile as prof
from ledgerlens.operators import statistics as st
from ledgerlens.operators import timeseries as ts
from ledgerlens.operators.aggregates import monthly_series, rank_within
from ledgerlens.operators.quantiles import with_quantiles
from ledgerlens.operators.roles import detect_roles_frame, schema_columns
from ledgerlens.plans.orders import ORDER_ROLES_SQL
from ledgerlens.plans.sql import GRADE_SQL, ORDERS_CTE, PEARSON_SQL, ROW_NULLS_SQL, SCORE_SQL
from ledgerlens.plans.tables import DATASET_KEY, ORDER_KEY, ORDER_MEASURES, orders, orders_dataset, raw_orders, read_table

BY = [DATASET_KEY]
SALES = "sales_amount"


def kpis_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Size, revenue, profit, margin, leading category and region, and quality score per dataset."""
    f = ins.facts(orders_dataset(spark, folder), BY)
    return f.select(
        DATASET_KEY,
        "n_rows",
        F.col("total").alias("revenue"),
        "profit",
        "margin_pct",
        F.col("top").alias("top_category"),
        F.col("leader").alias("best_region"),
        F.col("score").alias("quality_score"),
    )


PER_DATASET_FACTS_SQL = f"""{ORDERS_CTE},
t AS (SELECT dataset_id, count(*) AS n_rows, coalesce(sum(sales_amount), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
  sum({ROW_NULLS_SQL})::BIGINT AS null_cells FROM orders GROUP BY 1),
d AS (SELECT dataset_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM retail_orders) GROUP BY 1),
q AS (SELECT t.*, n_rows - distinct_rows AS duplicate_rows,
  {SCORE_SQL.format(nulls="null_cells", cells="n_rows * 19", dups="(n_rows - distinct_rows)", rows="n_rows")} AS score
  FROM t JOIN d USING (dataset_id))"""

KPIS_BY_DATASET_SQL = f"""WITH {PER_DATASET_FACTS_SQL},
c AS (SELECT dataset_id, category AS label, coalesce(sum(sales_amount), 0) AS v FROM orders WHERE category IS NOT NULL GROUP BY ALL),
r AS (SELECT dataset_id, region AS label, coalesce(sum(sales_amount), 0) AS v FROM orders WHERE region IS NOT NULL GROUP BY ALL),
ct AS (SELECT dataset_id, arg_min(label, (-v, label)) AS top_category FROM c GROUP BY 1),
rt AS (SELECT dataset_id, arg_min(label, (-v, label)) AS best_region FROM r GROUP BY 1)
SELECT dataset_id, n_rows, revenue, profit, round_even(100 * profit / nullif(revenue, 0), 1) AS margin_pct,
  top_category, best_region, score AS quality_score
FROM q LEFT JOIN ct USING (dataset_id) LEFT JOIN rt USING (dataset_id)"""


def monthly_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and line counts per dataset, region and calendar month."""
    o = orders(spark, folder).where(F.col("order_date").isNotNull() & F.col("region").isNotNull())
    g = o.groupBy(DATASET_KEY, "region", month_start("order_date").alias("_m")).agg(
        sum0(SALES).alias("value"), F.count(F.lit(1)).alias("lines")
    )
    return g.select(DATASET_KEY, "region", month_label("_m").alias("period"), "value", "lines")


MONTHLY_REVENUE_BY_REGION_SQL = f"""WITH {ORDERS_CTE}
SELECT dataset_id, region, strftime(date_trunc('month', order_date), '%Y-%m') AS period,
  coalesce(sum(sales_amount), 0) AS value, count(*) AS lines
FROM orders WHERE order_date IS NOT NULL AND region IS NOT NULL GROUP BY ALL"""


def dataset_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Roles of each registered dataset: detected from the order-line schema, with the user's overrides applied.

    A revenue override must name a numeric column and a date override a
    timestamp column of the order lines; otherwise the detected role stands.
    """
    lines = raw_orders(spark, folder)
    detected = detect_roles_frame(schema_columns(lines), []).first().asDict()
    kinds = column_kinds(lines)
    numeric = [n for _, n, k in kinds if k == NUMERIC]
    stamps = [n for _, n, k in kinds if k == DATETIME]
    ds = read_table(spark, folder, "datasets")
    rev_ok = F.col("revenue_column").isNotNull() & F.col("revenue_column").isin(numeric)
    date_ok = F.col("date_column").isNotNull() & F.col("date_column").isin(stamps)
    return ds.select(
        DATASET_KEY,
        F.when(rev_ok, F.col("revenue_column")).otherwise(F.lit(detected["revenue"])).alias("revenue"),
        F.lit(detected["profit"]).alias("profit"),
        F.lit(detected["quantity"]).alias("quantity"),
        F.when(date_ok, F.col("date_column")).otherwise(F.lit(detected["date"])).alias("date"),
        F.lit(detected["category"]).alias("category"),
        F.lit(detected["region"]).alias("region"),
        (rev_ok | date_ok).alias("overridden"),
    )


_NUMERIC_TYPES = "('TINYINT','SMALLINT','INTEGER','BIGINT','HUGEINT','FLOAT','DOUBLE','BOOLEAN')"

DATASET_ROLES_SQL = f"""WITH r AS ({ORDER_ROLES_SQL}),
cols AS (SELECT column_name AS name, data_type FROM information_schema.columns WHERE table_name = 'retail_orders'),
num AS (SELECT name FROM cols WHERE data_type IN {_NUMERIC_TYPES} OR data_type LIKE 'DECIMAL%'),
ts AS (SELECT name FROM cols WHERE data_type LIKE 'TIMESTAMP%' OR data_type = 'DATE')
SELECT dataset_id,
  CASE WHEN revenue_column IN (SELECT name FROM num) THEN revenue_column ELSE r.revenue END AS revenue,
  r.profit, r.quantity,
  CASE WHEN date_column IN (SELECT name FROM ts) THEN date_column ELSE r.date END AS date,
  r.category, r.region,
  coalesce(revenue_column IN (SELECT name FROM num), FALSE) OR coalesce(date_column IN (SELECT name FROM ts), FALSE) AS overridden
FROM datasets, r"""


def forecast_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Six-month linear forecast of monthly sales for every dataset, each on its own history.

    Datasets with fewer than six observed months give one 'too_short' row.
    """
    o = orders(spark, folder)
    history = ts.time_series(o, "order_date", SALES, by=BY)
    ok = ts.forecast(history, ts.LINEAR, horizon=6, by=BY).select(
        DATASET_KEY, "step", F.lit("ok").alias("status"), "period", "value", "lower", "upper"
    )
    months = history.groupBy(DATASET_KEY).agg(F.count(F.lit(1)).alias("_n"))
    every = o.select(DATASET_KEY).distinct().join(months, on=BY, how="left")
    short = every.where(F.coalesce(F.col("_n"), F.lit(0)) < ts.MIN_HISTORY).select(
        DATASET_KEY,
        F.lit(0).alias("step"),
        F.lit("too_short").alias("status"),
        F.lit(None).cast("string").alias("period"),
        *[F.lit(None).cast("double").alias(c) for c in ("value", "lower", "upper")],
    )
    return ok.unionByName(short)


_DS_HISTORY_CTE = f"""{ORDERS_CTE},
mm AS (SELECT dataset_id, date_trunc('month', order_date)::DATE AS month, coalesce(sum(sales_amount), 0) AS value
  FROM orders WHERE order_date IS NOT NULL GROUP BY ALL),
m AS (SELECT * FROM mm QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY month DESC) <= 36),
h AS (SELECT dataset_id, (row_number() OVER (PARTITION BY dataset_id ORDER BY month) - 1) AS idx, month, value FROM m),
n AS (SELECT dataset_id, count(*) AS n, max(month) AS last_month FROM h GROUP BY 1)"""

FORECAST_BY_DATASET_SQL = f"""WITH {_DS_HISTORY_CTE},
f AS (SELECT dataset_id, regr_intercept(value, idx) AS a, regr_slope(value, idx) AS b FROM h GROUP BY 1),
e AS (SELECT h.dataset_id, stddev_pop(value - (a + b * idx)) AS sd FROM h JOIN f USING (dataset_id) GROUP BY 1),
p AS (SELECT dataset_id, step, a + b * (n - 1 + step) AS v, sd, strftime(last_month + to_months(step), '%Y-%m') AS period
  FROM f JOIN e USING (dataset_id) JOIN n USING (dataset_id), (SELECT range AS step FROM range(1, 7)) WHERE n >= 6)
SELECT dataset_id, step::INT AS step, 'ok' AS status, period, round_even(v, 2) AS value,
  round_even(v - 1.96 * sd, 2) AS lower, round_even(v + 1.96 * sd, 2) AS upper FROM p
UNION ALL
SELECT d.dataset_id, 0, 'too_short', NULL, NULL, NULL, NULL FROM (SELECT DISTINCT dataset_id FROM retail_orders) d
  LEFT JOIN n USING (dataset_id) WHERE coalesce(n.n, 0) < 6"""


def answer_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Last 12 observed months of sales per dataset and whether they grow."""
    return trend_answers(orders(spark, folder))


TREND_MONTHS = 12


def trend_verdict(months: Column, first: Column, last: Column) -> Column:
    return F.when((months >= 2) & (last > first), "growing").otherwise("declining")


def margin_verdict(margin: Column) -> Column:
    """Above or below the benchmark; null without a margin."""
    return F.when(margin >= dash.MARGIN_BENCHMARK, "above").when(margin < dash.MARGIN_BENCHMARK, "below")


def trend_answers(lines: DataFrame) -> DataFrame:
    """Last 12 observed months of sales per dataset and whether they grow."""
    s = monthly_series(lines, "order_date", SALES, TREND_MONTHS, by=BY, first_idx=1)
    ends = s.groupBy(DATASET_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("value", "idx").alias("_first"), F.max_by("value", "idx").alias("_last")
    )
    direction = trend_verdict(F.col("_n"), F.col("_first"), F.col("_last"))
    return s.join(ends.select(DATASET_KEY, direction.alias("direction")), on=BY).select(
        DATASET_KEY, "idx", "period", "value", "direction"
    )


ANSWER_TREND_SQL = f"""WITH {ORDERS_CTE},
mm AS (SELECT dataset_id, date_trunc('month', order_date)::DATE AS month, coalesce(sum(sales_amount), 0) AS value
  FROM orders WHERE order_date IS NOT NULL GROUP BY ALL),
m AS (SELECT * FROM mm QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY month DESC) <= 12),
h AS (SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY month)::INT AS idx, strftime(month, '%Y-%m') AS period, value FROM m),
e AS (SELECT dataset_id, count(*) AS k, arg_min(value, idx) AS f, arg_max(value, idx) AS l FROM h GROUP BY 1)
SELECT dataset_id, idx, period, value, CASE WHEN k >= 2 AND l > f THEN 'growing' ELSE 'declining' END AS direction
FROM h JOIN e USING (dataset_id)"""


def answer_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, margin and benchmark verdict per dataset."""
    return profit_answers(orders(spark, folder))


def profit_answers(lines: DataFrame) -> DataFrame:
    """Revenue, profit, margin and benchmark verdict per dataset."""
    m = dash.profit_margin(lines, SALES, "profit", by=BY)
    return m.select(DATASET_KEY, "revenue", "profit", "margin_pct", margin_verdict(F.col("margin_pct")).alias("verdict"))


ANSWER_PROFIT_SQL = f"""WITH {ORDERS_CTE},
t AS (SELECT dataset_id, coalesce(sum(sales_amount), 0) AS revenue, coalesce(sum(profit), 0) AS profit FROM orders GROUP BY 1),
m AS (SELECT *, round_even(100 * profit / nullif(revenue, 0), 1) AS margin_pct FROM t)
SELECT *, CASE WHEN margin_pct >= 20 THEN 'above' WHEN margin_pct < 20 THEN 'below' END AS verdict FROM m"""


def answer_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Columns with missing values per dataset, most first, with duplicates, score and grade."""
    return quality_answers(orders(spark, folder))


def quality_answers(lines: DataFrame) -> DataFrame:
    """Columns with missing values per dataset, most first, with duplicates, score and grade."""
    o = lines
    nulls = prof.null_profile(o, by=BY).where(F.col("nulls") > 0)
    ranked = rank_within(nulls, BY, [F.col("nulls").desc(), F.col("position").asc()])
    q = prof.quality(o, by=BY, copy_key=ORDER_KEY).select(DATASET_KEY, "n_rows", "duplicate_rows", "score", "grade")
    listed = q.join(ranked, on=BY, how="left")
    has = F.col("name").isNotNull()
    return listed.select(
        DATASET_KEY,
        F.when(has, F.col("rank")).otherwise(F.lit(0)).cast("int").alias("rank"),
        F.col("name").alias("column"),
        F.col("nulls"),
        F.when(has, pct("nulls", "n_rows", 1)).alias("null_pct"),
        "duplicate_rows",
        "score",
        "grade",
    )


_COLS19 = (
    "line_id", "dataset_id", "order_date", "ingested_at", "sku", "product_name", "category", "region", "country", "city",
    "customer_code", "customer_segment", "channel", "quantity", "unit_price", "discount", "sales_amount", "profit", "note",
)

ANSWER_QUALITY_SQL = f"""WITH {PER_DATASET_FACTS_SQL},
nn AS ({" UNION ALL ".join(f"SELECT dataset_id, {i} AS position, '{c}' AS name, count(*) - count({c}) AS nulls FROM orders GROUP BY 1" for i, c in enumerate(_COLS19, 1))}),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY nulls DESC, position) AS rk FROM nn WHERE nulls > 0)
SELECT q.dataset_id, coalesce(r.rk, 0)::INT AS rank, r.name AS "column", r.nulls,
  CASE WHEN r.name IS NOT NULL THEN round_even(100.0 * r.nulls / q.n_rows, 1) END AS null_pct,
  q.duplicate_rows, q.score, {GRADE_SQL.format(s="q.score")} AS grade
FROM q LEFT JOIN r USING (dataset_id)"""


def answer_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, minimum, maximum and exact median of each measure column per dataset."""
    return average_answers(orders(spark, folder))


def _medians(lines: DataFrame, columns, aggs: list) -> DataFrame:
    """Per dataset, ``aggs`` plus med{i}: the exact median of each column."""
    out = with_quantiles(lines, aggs, columns, [0.5], BY)
    return out.select("*", *[F.col(f"q{i}")[0].alias(f"med{i}") for i in range(len(columns))])


def average_answers(lines: DataFrame) -> DataFrame:
    """Mean, minimum, maximum and exact median of each measure column per dataset."""
    aggs = []
    for i, c in enumerate(ORDER_MEASURES):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    wide = _medians(lines, ORDER_MEASURES, aggs)
    long = wide.select(
        *prof.unpivot_row(
            BY,
            [
                {
                    "column": F.lit(c),
                    "n": F.col(f"n{i}"),
                    "mean": F.col(f"mean{i}"),
                    "min": F.col(f"min{i}"),
                    "max": F.col(f"max{i}"),
                    "median": F.col(f"med{i}"),
                }
                for i, c in enumerate(ORDER_MEASURES)
            ],
        )
    )
    return long.where(F.col("n") > 0).drop("n")


ANSWER_AVERAGES_SQL = f"""WITH {ORDERS_CTE}
{" UNION ALL ".join(f"SELECT dataset_id, '{c}' AS \"column\", avg({c}) AS mean, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, quantile_cont({c}, 0.5) AS median FROM orders GROUP BY 1 HAVING count({c}) > 0" for c in ORDER_MEASURES)}"""


def answer_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """The three strongest measure-column correlations per dataset (3 dp) with a plain label."""
    return correlation_answers(orders(spark, folder))


def correlation_answers(lines: DataFrame) -> DataFrame:
    """The three strongest measure-column correlations per dataset (3 dp) with a plain label."""
    top = st.top_correlations(lines, ORDER_MEASURES, by=BY, k=3, min_complete=0, digits=3)
    return top.select(DATASET_KEY, "rank", "col1", "col2", "r", correlation_plain_label("r").alias("label"))


def _ds_pairs_sql(digits: int) -> str:
    parts = []
    for i, a in enumerate(ORDER_MEASURES):
        for j in range(i + 1, len(ORDER_MEASURES)):
            b = ORDER_MEASURES[j]
            parts.append(
                f"SELECT dataset_id, '{a}' AS col1, '{b}' AS col2, {i} AS i, {j} AS j, "
                f"round_even({PEARSON_SQL.format(y=b, x=a)}, {digits}) AS r "
                f"FROM orders GROUP BY 1"
            )
    return " UNION ALL ".join(parts)


ANSWER_CORRELATION_SQL = f"""WITH {ORDERS_CTE}, p AS ({_ds_pairs_sql(3)})
SELECT dataset_id, (row_number() OVER (PARTITION BY dataset_id ORDER BY abs(r) DESC, i, j))::INT AS rank, col1, col2, r,
  CASE WHEN r > 0.7 THEN 'strong positive' WHEN r > 0.4 THEN 'moderate positive' WHEN r < -0.7 THEN 'strong negative'
    ELSE 'weak' END AS label
FROM p WHERE r IS NOT NULL QUALIFY rank <= 3"""


def answer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Total, mean, median, minimum, maximum and sample deviation of sales per dataset (4 dp)."""
    return revenue_answers(orders(spark, folder))


def revenue_answers(lines: DataFrame) -> DataFrame:
    """Total, mean, median, minimum, maximum and sample deviation of sales per dataset (4 dp)."""
    v = F.col(SALES)
    aggs = [
        F.count(v).alias("_n"),
        F.sum(v).alias("total"),
        F.avg(v).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.stddev_samp(v).alias("std"),
    ]
    g = _medians(lines, [SALES], aggs).withColumnRenamed("med0", "median")
    return g.where(F.col("_n") > 0).select(
        DATASET_KEY, *[rnd(c, 4).alias(c) for c in ("total", "mean", "median", "min", "max", "std")]
    )


ANSWER_REVENUE_SQL = f"""WITH {ORDERS_CTE}
SELECT dataset_id, round_even(sum(sales_amount), 4) AS total, round_even(avg(sales_amount), 4) AS mean,
  round_even(quantile_cont(sales_amount, 0.5), 4) AS median, round_even(min(sales_amount), 4) AS min,
  round_even(max(sales_amount), 4) AS max, round_even(stddev_samp(sales_amount), 4) AS std
FROM orders GROUP BY 1 HAVING count(sales_amount) > 0"""


def answer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, quality and the mean and maximum of the first three measure columns per dataset."""
    return summary_answers(orders(spark, folder))


def summary_answers(lines: DataFrame) -> DataFrame:
    """Size, quality and the mean and maximum of the first three measure columns per dataset."""
    o = lines
    q = prof.quality(o, by=BY, copy_key=ORDER_KEY)
    first3 = ORDER_MEASURES[:3]
    m = o.groupBy(DATASET_KEY).agg(
        *[x for c in first3 for x in (F.avg(F.col(c).cast("double")).alias(f"{c}_mean"), F.max(F.col(c).cast("double")).alias(f"{c}_max"))]
    )
    return q.join(m, on=BY).select(
        DATASET_KEY, "n_rows", "n_columns", "null_cells", "duplicate_rows", "score", *[f"{c}_{s}" for c in first3 for s in ("mean", "max")]
    )


ANSWER_SUMMARY_SQL = f"""WITH {PER_DATASET_FACTS_SQL},
m AS (SELECT dataset_id, avg(quantity) AS quantity_mean, max(quantity)::DOUBLE AS quantity_max, avg(unit_price) AS unit_price_mean,
  max(unit_price) AS unit_price_max, avg(discount) AS discount_mean, max(discount) AS discount_max FROM orders GROUP BY 1)
SELECT dataset_id, n_rows, 19 AS n_columns, null_cells, duplicate_rows, score, quantity_mean, quantity_max,
  unit_price_mean, unit_price_max, discount_mean, discount_max FROM q JOIN m USING (dataset_id)"""


# ---------------------------------------------------------------- further views per dataset


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each dataset's sales held by its top tenth of customers (at least one customer).

    Customers are ranked by summed sales within their dataset (ties by
    code); the top ceil(10% of customers) count. The ranking runs over
    customer sums, one row per (dataset, customer), not over lines.
    """
    o = orders(spark, folder)
    sums = o.where(F.col("customer_code").isNotNull()).groupBy(DATASET_KEY, "customer_code").agg(sum0(SALES).alias("value"))
    ranked = rank_within(sums, BY, [F.col("value").desc(), F.col("customer_code").asc()], "_r")
    counted = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(DATASET_KEY)))
    top = F.ceil(F.col("_n") * 0.1)
    g = counted.groupBy(DATASET_KEY).agg(
        F.first("_n").alias("customers"),
        F.max(top).cast("long").alias("top_customers"),
        F.sum(F.when(F.col("_r") <= top, F.col("value")).otherwise(F.lit(0.0))).alias("_top"),
        F.sum("value").alias("_all"),
    )
    return g.select(DATASET_KEY, "customers", "top_customers", pct("_top", "_all", 1).alias("top_share_pct"))


CUSTOMER_CONCENTRATION_SQL = f"""WITH {ORDERS_CTE},
s AS (SELECT dataset_id, customer_code, coalesce(sum(sales_amount), 0) AS value FROM orders WHERE customer_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY value DESC, customer_code) AS rk,
  count(*) OVER (PARTITION BY dataset_id) AS n FROM s)
SELECT dataset_id, any_value(n) AS customers, ceil(any_value(n) * 0.1)::BIGINT AS top_customers,
  round_even(100 * sum(CASE WHEN rk <= ceil(n * 0.1) THEN value ELSE 0 END) / nullif(sum(value), 0), 1) AS top_share_pct
FROM r GROUP BY 1"""


def returns_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Returned lines (negative quantity) and returned sales per dataset and category."""
    o = orders(spark, folder).where(F.col("category").isNotNull())
    returned = F.col("quantity") < 0
    g = o.groupBy(DATASET_KEY, "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(returned).alias("return_lines"),
        sum0(F.when(returned, -F.col(SALES))).alias("returned_amount"),
    )
    return g.select(DATASET_KEY, "category", "lines", "return_lines", pct("return_lines", "lines", 2).alias("return_pct"), "returned_amount")


RETURNS_BY_CATEGORY_SQL = f"""WITH {ORDERS_CTE}
SELECT dataset_id, category, count(*) AS lines, count(*) FILTER (WHERE quantity < 0) AS return_lines,
  round_even(100.0 * count(*) FILTER (WHERE quantity < 0) / count(*), 2) AS return_pct,
  coalesce(sum(-sales_amount) FILTER (WHERE quantity < 0), 0) AS returned_amount
FROM orders WHERE category IS NOT NULL GROUP BY ALL"""

LATE_DAYS = 30


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that arrived 30 days or more after their order date, per dataset and order month."""
    o = orders(spark, folder).where(F.col("order_date").isNotNull())
    late = F.col("ingested_at") >= F.col("order_date") + F.expr(f"INTERVAL {LATE_DAYS} DAYS")
    g = o.groupBy(DATASET_KEY, month_start("order_date").alias("_m")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"), sum0(F.when(late, F.col(SALES))).alias("late_amount")
    )
    return g.select(DATASET_KEY, month_label("_m").alias("period"), "lines", "late_lines", pct("late_lines", "lines", 2).alias("late_pct"), "late_amount")


LATE_ARRIVALS_SQL = f"""WITH {ORDERS_CTE}
SELECT dataset_id, strftime(date_trunc('month', order_date), '%Y-%m') AS period, count(*) AS lines,
  count(*) FILTER (WHERE ingested_at >= order_date + INTERVAL {LATE_DAYS} DAYS) AS late_lines,
  round_even(100.0 * count(*) FILTER (WHERE ingested_at >= order_date + INTERVAL {LATE_DAYS} DAYS) / count(*), 2) AS late_pct,
  coalesce(sum(sales_amount) FILTER (WHERE ingested_at >= order_date + INTERVAL {LATE_DAYS} DAYS), 0) AS late_amount
FROM orders WHERE order_date IS NOT NULL GROUP BY ALL"""


def segment_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and lines per dataset, customer segment and channel, with each cell's share of the dataset's sales."""
    o = orders(spark, folder).where(F.col("customer_segment").isNotNull() & F.col("channel").isNotNull())
    cells = o.groupBy(DATASET_KEY, "customer_segment", "channel").agg(sum0(SALES).alias("value"), F.count(F.lit(1)).alias("lines"))
    totals = orders(spark, folder).groupBy(DATASET_KEY).agg(sum0(SALES).alias("_total"))
    return cells.join(totals, on=BY).select(
        DATASET_KEY, "customer_segment", "channel", "value", "lines", pct("value", "_total", 1).alias("share_pct")
    )


SEGMENT_CHANNEL_MIX_SQL = f"""WITH {ORDERS_CTE},
t AS (SELECT dataset_id, coalesce(sum(sales_amount), 0) AS total FROM orders GROUP BY 1)
SELECT o.dataset_id, customer_segment, channel, coalesce(sum(sales_amount), 0) AS value, count(*) AS lines,
  round_even(100 * coalesce(sum(sales_amount), 0) / nullif(any_value(total), 0), 1) AS share_pct
FROM orders o JOIN t USING (dataset_id) WHERE customer_segment IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2, 3"""

def discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Profit margin per dataset, category and discount band: profit / sales * 100 at 1 dp.

    Bands: none (0), up to 10% (above 0, below 0.10), 10-25% (0.10 to below
    0.25), 25-50% (0.25 to 0.5), other (outside 0 to 0.5).
    """
    o = orders(spark, folder).where(F.col("category").isNotNull() & F.col("discount").isNotNull())
    d = F.col("discount")
    band = (
        F.when(d == 0, F.lit("none"))
        .when((d > 0) & (d < 0.10), F.lit("up to 10%"))
        .when((d >= 0.10) & (d < 0.25), F.lit("10-25%"))
        .when((d >= 0.25) & (d <= 0.5), F.lit("25-50%"))
        .otherwise(F.lit("other"))
    )
    g = o.groupBy(DATASET_KEY, "category", band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines"), sum0(SALES).alias("sales"), sum0("profit").alias("profit")
    )
    return g.select(
        DATASET_KEY, "category", "band", "lines", "sales", "profit", pct("profit", "sales", 1).alias("margin_pct")
    )


DISCOUNT_EFFECT_SQL = f"""WITH {ORDERS_CTE},
b AS (SELECT *, CASE WHEN discount = 0 THEN 'none' WHEN discount > 0 AND discount < 0.10 THEN 'up to 10%'
  WHEN discount >= 0.10 AND discount < 0.25 THEN '10-25%' WHEN discount >= 0.25 AND discount <= 0.5 THEN '25-50%' ELSE 'other' END AS band
  FROM orders WHERE category IS NOT NULL AND discount IS NOT NULL)
SELECT dataset_id, category, band, count(*) AS lines, coalesce(sum(sales_amount), 0) AS sales, coalesce(sum(profit), 0) AS profit,
  round_even(100 * coalesce(sum(profit), 0) / nullif(coalesce(sum(sales_amount), 0), 0), 1) AS margin_pct
FROM b GROUP BY ALL"""
