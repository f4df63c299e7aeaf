"""Jobs over the whole order-line table: outliers, correlations, regression and forecasts.

Each job takes (spark, folder) and returns a lazy DataFrame; ``*_SQL``
constants state the same results in DuckDB SQL over views named like the
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import statistics as st
from ledgerlens.operators import timeseries as ts
from ledgerlens.plans.sql import ORDERS_CTE, PEARSON_SQL
from ledgerlens.plans.tables import ORDER_KEY, ORDER_MEASURES, orders

SALES = "sales_amount"


# ---------------------------------------------------------------- outliers


def sales_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    found = st.outliers(orders(spark, folder), [SALES], [ORDER_KEY], methods=[st.IQR])
    return found.select(
        "column", "method", "count", "pct", "lower_fence", "upper_fence", "samples", "severity"
    )


def _iqr_sql(column: str, key_cols: str = "", key_join: str = "") -> str:
    return f"""WITH {ORDERS_CTE},
v AS (SELECT line_id, {column} AS v FROM orders WHERE {column} IS NOT NULL),
s AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v),
f AS (SELECT n, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s WHERE n >= 10),
o AS (SELECT v.v, row_number() OVER (ORDER BY line_id) AS rn FROM v, f WHERE v.v < f.lo OR v.v > f.hi)
SELECT '{column}' AS "column", 'IQR' AS method, count(*) AS count, round_even(100.0 * count(*) / n, 2) AS pct,
  round_even(lo, 2) AS lower_fence, round_even(hi, 2) AS upper_fence,
  list(round_even(o.v, 2) ORDER BY rn) FILTER (WHERE rn <= 5) AS samples,
  CASE WHEN count(*) / n > 0.05 THEN 'high' ELSE 'low' END AS severity
FROM o, f GROUP BY n, lo, hi"""


SALES_IQR_OUTLIERS_SQL = _iqr_sql(SALES)


def sales_zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    found = st.outliers(orders(spark, folder), [SALES], [ORDER_KEY], methods=[st.ZSCORE])
    return found.select("column", "method", "count", "pct", "samples", "severity")


SALES_ZSCORE_OUTLIERS_SQL = f"""WITH {ORDERS_CTE},
v AS (SELECT line_id, sales_amount AS v FROM orders WHERE sales_amount IS NOT NULL),
s AS (SELECT count(*) AS n, avg(v) AS m, stddev_pop(v) AS sd FROM v),
o AS (SELECT v.v, row_number() OVER (ORDER BY line_id) AS rn FROM v, s
  WHERE s.n >= 10 AND s.sd > 0 AND abs((v.v - s.m) / s.sd) > 3)
SELECT 'sales_amount' AS "column", 'Z-score' AS method, count(*) AS count, round_even(100.0 * count(*) / n, 2) AS pct,
  list(round_even(o.v, 2) ORDER BY rn) FILTER (WHERE rn <= 3) AS samples,
  CASE WHEN count(*) > 5 THEN 'high' ELSE 'low' END AS severity
FROM o, s GROUP BY n"""


def outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """IQR and z-score findings for every measure column, with the total of IQR outliers."""
    found = st.with_iqr_total(st.outliers(orders(spark, folder), ORDER_MEASURES, [ORDER_KEY]))
    return found.select("column", "method", "count", "pct", "severity", "total_iqr")


def _report_sql() -> str:
    per = []
    for c in ORDER_MEASURES:
        per.append(
            f"""SELECT '{c}' AS "column", count({c}) AS n, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3,
  avg({c}) AS m, stddev_pop({c}) AS sd FROM orders"""
        )
    flags = []
    for c in ORDER_MEASURES:
        flags.append(
            f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS iqr,
  count(*) FILTER (WHERE sd > 0 AND abs(({c} - m) / sd) > 3) AS z FROM orders, s WHERE s."column" = '{c}' AND s.n >= 10"""
        )
    return f"""WITH {ORDERS_CTE}, s AS ({" UNION ALL ".join(per)}),
c AS ({" UNION ALL ".join(flags)}),
r AS (SELECT c."column", 'IQR' AS method, iqr AS count, round_even(100.0 * iqr / n, 2) AS pct,
    CASE WHEN iqr / n > 0.05 THEN 'high' ELSE 'low' END AS severity FROM c JOIN s USING ("column") WHERE iqr > 0
  UNION ALL SELECT c."column", 'Z-score', z, round_even(100.0 * z / n, 2),
    CASE WHEN z > 5 THEN 'high' ELSE 'low' END FROM c JOIN s USING ("column") WHERE z > 0)
SELECT *, (SELECT coalesce(sum(iqr), 0) FROM c)::BIGINT AS total_iqr FROM r"""


OUTLIER_REPORT_SQL = _report_sql()


def strongest_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """The five strongest measure-column correlations, labelled."""
    top = st.top_correlations(orders(spark, folder), ORDER_MEASURES)
    return top.select("rank", "col1", "col2", "r", "strength", "sign")


def _corr_pairs_sql(round_digits: int = 4, group: str = "") -> str:
    parts = []
    for i, a in enumerate(ORDER_MEASURES):
        for j in range(i + 1, len(ORDER_MEASURES)):
            b = ORDER_MEASURES[j]
            sel = f"{group}, " if group else ""
            parts.append(
                f"SELECT {sel}'{a}' AS col1, '{b}' AS col2, {i} AS i, {j} AS j, "
                f"round_even({PEARSON_SQL.format(y=b, x=a)}, {round_digits}) AS r "
                f"FROM orders{' GROUP BY ' + group if group else ''}"
            )
    return " UNION ALL ".join(parts)


STRENGTH_SQL = """CASE WHEN abs(r) >= 0.9 THEN 'very strong' WHEN abs(r) >= 0.7 THEN 'strong' WHEN abs(r) >= 0.5 THEN 'moderate'
  WHEN abs(r) >= 0.3 THEN 'weak' ELSE 'negligible' END"""

COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in ORDER_MEASURES)

STRONGEST_CORRELATIONS_SQL = f"""WITH {ORDERS_CTE}, p AS ({_corr_pairs_sql()}),
g AS (SELECT count(*) AS complete FROM orders WHERE {COMPLETE_SQL})
SELECT (row_number() OVER (ORDER BY abs(r) DESC, i, j))::INT AS rank, col1, col2, r, {STRENGTH_SQL} AS strength,
  CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS sign
FROM p, g WHERE r IS NOT NULL AND complete >= 10 QUALIFY rank <= 5"""


def profit_on_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of line profit on line sales amount, with significance and sampled points."""
    return st.regression(orders(spark, folder), SALES, "profit", [ORDER_KEY])


# ---------------------------------------------------------------- time series


def sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales over the last 36 observed months, idx from 0."""
    return ts.time_series(orders(spark, folder), "order_date", SALES).select("idx", "period", "value")


HISTORY_CTE = f"""{ORDERS_CTE},
m AS (SELECT date_trunc('month', order_date)::DATE AS month, coalesce(sum(sales_amount), 0) AS value
  FROM orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY month DESC LIMIT 36),
h AS (SELECT (row_number() OVER (ORDER BY month) - 1)::INT AS idx, month, strftime(month, '%Y-%m') AS period, value FROM m),
n AS (SELECT count(*) AS n, max(month) AS last_month FROM h)"""

SALES_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT idx, period, value FROM h"


def sales_position_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sales over equal bins of line position (line_id order)."""
    return ts.binned_series(orders(spark, folder), SALES, ORDER_KEY)


SALES_POSITION_BINS_SQL = f"""WITH {ORDERS_CTE},
p AS (SELECT row_number() OVER (ORDER BY line_id) - 1 AS pos, sales_amount AS v FROM orders),
k AS (SELECT * FROM p WHERE v IS NOT NULL),
s AS (SELECT count(*) AS n, min(pos) AS lo, max(pos) AS hi, least(24, count(*) // 5) AS k FROM k HAVING count(*) >= 6),
b AS (SELECT greatest(1, ceil((pos - lo) * k / (hi - lo))) AS bin, avg(v) AS m FROM k, s GROUP BY 1)
SELECT (row_number() OVER (ORDER BY bin) - 1)::INT AS idx, 'Period ' || row_number() OVER (ORDER BY bin) AS period,
  round_even(m, 2) AS value FROM b"""


def _forecast_job(method: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        history = ts.time_series(orders(spark, folder), "order_date", SALES)
        out = ts.forecast(history, method, horizon=6)
        cols = ["step", "period", "value", "lower", "upper"]
        if method == ts.LINEAR:
            cols += ["slope", "r2", "mae"]
        return out.select(*cols, "method")

    return job


sales_forecast_linear = _forecast_job(ts.LINEAR)
sales_forecast_linear.__name__ = "sales_forecast_linear"
sales_forecast_linear.__doc__ = "Six-month linear-trend forecast of monthly sales with a 95% band and fit metrics."
sales_forecast_moving_avg = _forecast_job(ts.MOVING_AVG)
sales_forecast_moving_avg.__name__ = "sales_forecast_moving_avg"
sales_forecast_moving_avg.__doc__ = "Flat six-month forecast from the mean of the last three months."
sales_forecast_exponential = _forecast_job(ts.EXPONENTIAL)
sales_forecast_exponential.__name__ = "sales_forecast_exponential"
sales_forecast_exponential.__doc__ = "Flat six-month forecast by exponential smoothing (alpha 0.3)."

_STEPS_SQL = "(SELECT range AS step FROM range(1, 7))"

SALES_FORECAST_LINEAR_SQL = f"""WITH {HISTORY_CTE},
f AS (SELECT regr_intercept(value, idx) AS a, regr_slope(value, idx) AS b,
  CASE WHEN var_pop(value) > 0 THEN power(corr(value, idx), 2) END AS r2 FROM h),
e AS (SELECT stddev_pop(value - (a + b * idx)) AS sd, avg(abs(value - (a + b * idx))) AS mae FROM h, f),
p AS (SELECT step, a + b * (n - 1 + step) AS v, sd, strftime(last_month + to_months(step), '%Y-%m') AS period, b, r2, mae
  FROM {_STEPS_SQL}, f, e, n WHERE n >= 6)
SELECT step::INT AS step, period, round_even(v, 2) AS value, round_even(v - 1.96 * sd, 2) AS lower,
  round_even(v + 1.96 * sd, 2) AS upper, round_even(b, 4) AS slope, round_even(r2, 4) AS r2, round_even(mae, 4) AS mae,
  'linear_regression' AS method FROM p"""

SALES_FORECAST_MOVING_AVG_SQL = f"""WITH {HISTORY_CTE},
f AS (SELECT avg(value) AS m, stddev_pop(value) AS sd FROM h, n WHERE idx >= n - least(3, n - 1))
SELECT step::INT AS step, strftime(last_month + to_months(step), '%Y-%m') AS period, round_even(m, 2) AS value,
  round_even(m - 1.96 * sd, 2) AS lower, round_even(m + 1.96 * sd, 2) AS upper, 'moving_avg_3' AS method
FROM {_STEPS_SQL}, f, n WHERE n >= 6"""

SALES_FORECAST_EXPONENTIAL_SQL = f"""WITH {HISTORY_CTE},
f AS (SELECT sum(value * CASE WHEN idx = 0 THEN power(0.7, n - 1) ELSE 0.3 * power(0.7, n - 1 - idx) END) AS l FROM h, n),
s AS (SELECT stddev_pop(value) AS sd FROM h, n WHERE idx >= n - 4)
SELECT step::INT AS step, strftime(last_month + to_months(step), '%Y-%m') AS period, round_even(l, 2) AS value,
  round_even(l - 1.96 * sd, 2) AS lower, round_even(l + 1.96 * sd, 2) AS upper, 'exponential_alpha_0.3' AS method
FROM {_STEPS_SQL}, f, s, n WHERE n >= 6"""


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Direction and percent change of monthly sales from the first to the last history month."""
    return ts.trend_direction(ts.time_series(orders(spark, folder), "order_date", SALES))


SALES_TREND_SQL = f"""WITH {HISTORY_CTE},
e AS (SELECT arg_min(value, idx) AS first, arg_max(value, idx) AS last, count(*) AS k FROM h),
c AS (SELECT first, last, CASE WHEN k <= 1 OR first = 0 OR first IS NULL THEN 0
  ELSE round_even((last - first) / abs(first) * 100, 2) END AS change_pct FROM e)
SELECT first, last, change_pct, CASE WHEN change_pct > 3 THEN 'up' WHEN change_pct < -3 THEN 'down' ELSE 'flat' END AS direction FROM c"""


def sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month growth of sales over the history series."""
    g = ts.period_growth(ts.time_series(orders(spark, folder), "order_date", SALES))
    return g.select("period", "value", "previous", "growth_pct", "direction")


GROWTH_CTE = f"""{HISTORY_CTE},
g AS (SELECT period, idx, value, lag(value) OVER (ORDER BY idx) AS previous FROM h),
r AS (SELECT period, idx, value, previous,
  CASE WHEN previous = 0 THEN NULL ELSE round_even((value - previous) / previous * 100, 2) END AS growth_pct
  FROM g, n WHERE previous IS NOT NULL AND n >= 3)"""

SALES_GROWTH_SQL = f"""WITH {GROWTH_CTE}
SELECT period, value, previous, growth_pct, CASE WHEN growth_pct > 0 THEN 'up' ELSE 'down' END AS direction FROM r"""


def sales_growth_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Average and compound monthly growth of sales over the history series."""
    return ts.growth_summary(ts.time_series(orders(spark, folder), "order_date", SALES))


SALES_GROWTH_SUMMARY_SQL = f"""WITH {GROWTH_CTE},
e AS (SELECT arg_min(value, idx) AS first, arg_max(value, idx) AS last FROM h)
SELECT n::INT AS n_periods, (SELECT round_even(avg(growth_pct), 2) FROM r) AS avg_growth,
  CASE WHEN first > 0 AND last >= 0 THEN round_even((power(last / first, 1.0 / (n - 1)) - 1) * 100, 2) END AS compound_growth
FROM n, e WHERE n >= 3"""
