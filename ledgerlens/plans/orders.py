"""Jobs over the whole order-line table: shape, profile, group sums and samples.

Each job takes (spark, folder) where ``folder`` holds the service's Parquet
tables, and returns a lazy DataFrame. The ``*_SQL`` constants beside the jobs
state the same results in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerlens.dataset import (
    CATEGORY_WORDS,
    DATE_WORDS,
    PROFIT_WORDS,
    QUANTITY_WORDS,
    REGION_WORDS,
    REVENUE_WORDS,
    column_kinds,
    table_source,
)
from ledgerlens.functions.expressions import compact_number, rnd, truncate_label
from ledgerlens.operators import aggregates as agg
from ledgerlens.operators import approximate
from ledgerlens.operators import profile as prof
from ledgerlens.operators.roles import detect_roles_frame, schema_columns
from ledgerlens.plans.sql import GRADE_SQL, ORDERS_CTE, PEARSON_SQL, ROW_NULLS_SQL, SCORE_SQL
from ledgerlens.plans.tables import (
    ORDER_KEY,
    ORDER_MEASURES,
    ORDER_TEXT,
    ORDER_TIMESTAMPS,
    orders,
    raw_orders,
)

SALES = "sales_amount"


# ---------------------------------------------------------------- table shape


def adopt_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line, NaN in floating columns turned into null, nothing dropped or capped."""
    return table_source(raw_orders(spark, folder))


ADOPT_ORDERS_SQL = f"WITH {ORDERS_CTE} SELECT * FROM orders"


def order_column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """(position, name, kind) of every order-line column, from the schema."""
    schema = StructType(
        [StructField("position", IntegerType()), StructField("name", StringType()), StructField("kind", StringType())]
    )
    return spark.createDataFrame(column_kinds(raw_orders(spark, folder)), schema)


_KIND_SQL = """CASE WHEN data_type LIKE 'TIMESTAMP%' OR data_type = 'DATE' THEN 'datetime'
  WHEN data_type IN ('TINYINT','SMALLINT','INTEGER','BIGINT','HUGEINT','UTINYINT','USMALLINT','UINTEGER',
    'UBIGINT','FLOAT','DOUBLE','BOOLEAN') OR data_type LIKE 'DECIMAL%' THEN 'numeric'
  ELSE 'categorical' END"""

ORDER_COLUMN_KINDS_SQL = f"""SELECT ordinal_position::INT AS position, column_name AS name, {_KIND_SQL} AS kind
FROM information_schema.columns WHERE table_name = 'retail_orders'"""


def order_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Roles guessed from the order-line column names and kinds (one row)."""
    return detect_roles_frame(schema_columns(raw_orders(spark, folder)), [])


def _first_col_sql(kind_cond: str, words: tuple[str, ...] | None) -> str:
    cond = kind_cond
    if words:
        cond += f" AND regexp_matches(lower(name), '{'|'.join(words)}')"
    return f"(SELECT name FROM cols WHERE {cond} ORDER BY position LIMIT 1)"


ORDER_ROLES_SQL = f"""WITH cols AS ({ORDER_COLUMN_KINDS_SQL})
SELECT {_first_col_sql("kind = 'numeric'", REVENUE_WORDS)} AS revenue,
  {_first_col_sql("kind = 'numeric'", PROFIT_WORDS)} AS profit,
  {_first_col_sql("kind = 'numeric'", QUANTITY_WORDS)} AS quantity,
  coalesce({_first_col_sql("kind = 'datetime'", None)}, {_first_col_sql("kind = 'categorical'", DATE_WORDS)}) AS date,
  coalesce({_first_col_sql("kind = 'categorical'", CATEGORY_WORDS)}, {_first_col_sql("kind = 'categorical'", None)}) AS category,
  {_first_col_sql("kind = 'categorical'", REGION_WORDS)} AS region"""


def order_meta(spark: SparkSession, folder: str) -> DataFrame:
    return prof.dataset_meta(raw_orders(spark, folder))


ORDER_META_SQL = f"""WITH cols AS ({ORDER_COLUMN_KINDS_SQL})
SELECT (SELECT count(*) FROM retail_orders) AS n_rows, count(*)::INT AS n_columns,
  count(*) FILTER (WHERE kind = 'numeric')::INT AS n_numeric,
  count(*) FILTER (WHERE kind = 'categorical')::INT AS n_categorical,
  count(*) FILTER (WHERE kind = 'datetime')::INT AS n_datetime FROM cols"""


def order_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof.null_profile(orders(spark, folder))


ORDER_NULL_PROFILE_SQL = f"""WITH {ORDERS_CTE}, cols AS ({ORDER_COLUMN_KINDS_SQL}),
u AS (UNPIVOT (SELECT {", ".join(f"count({c})::BIGINT AS {c}" for c in ("line_id", "dataset_id", "order_date", "ingested_at", "sku", "product_name", "category", "region", "country", "city", "customer_code", "customer_segment", "channel", "quantity", "unit_price", "discount", "sales_amount", "profit", "note"))} FROM orders)
  ON COLUMNS(*) INTO NAME name VALUE non_null),
n AS (SELECT count(*) AS rows FROM orders)
SELECT cols.position, cols.name, u.non_null, n.rows - u.non_null AS nulls,
  coalesce(round_even(100.0 * (n.rows - u.non_null) / nullif(n.rows, 0), 2), 0) AS null_pct
FROM cols JOIN u USING (name), n"""


def order_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return prof.duplicate_rows(orders(spark, folder), copy_key=ORDER_KEY)


ORDER_DUPLICATES_SQL = """WITH c AS (SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_orders)) AS distinct_rows FROM retail_orders)
SELECT n_rows, distinct_rows, n_rows - distinct_rows AS duplicate_rows,
  coalesce(round_even(100.0 * (n_rows - distinct_rows) / nullif(n_rows, 0), 2), 0) AS duplicate_pct FROM c"""


def order_quality(spark: SparkSession, folder: str) -> DataFrame:
    q = prof.quality(orders(spark, folder), copy_key=ORDER_KEY)
    return q.select("n_rows", "cells", "null_cells", "duplicate_rows", "null_rate", "dup_rate", "score", "grade")


ORDER_QUALITY_SQL = f"""WITH {ORDERS_CTE}, c AS (
  SELECT count(*) AS n_rows, count(*) * 19 AS cells, sum({ROW_NULLS_SQL}) AS null_cells,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM retail_orders)) AS duplicate_rows FROM orders)
SELECT n_rows, cells, null_cells::BIGINT AS null_cells, duplicate_rows,
  round_even(null_cells / greatest(cells, 1), 4) AS null_rate, round_even(duplicate_rows / greatest(n_rows, 1), 4) AS dup_rate,
  {SCORE_SQL.format(nulls="null_cells", cells="cells", dups="duplicate_rows", rows="n_rows")} AS score,
  {GRADE_SQL.format(s=SCORE_SQL.format(nulls="null_cells", cells="cells", dups="duplicate_rows", rows="n_rows"))} AS grade
FROM c"""


# ---------------------------------------------------------------- column statistics


def order_numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prof.numeric_stats(orders(spark, folder), ORDER_MEASURES)


def _union_sql(template: str, columns: tuple[str, ...]) -> str:
    return "\nUNION ALL ".join(template.format(c=c) for c in columns)


ORDER_NUMERIC_STATS_SQL = f"""WITH {ORDERS_CTE}, s AS ({_union_sql(
    "SELECT '{c}' AS \"column\", count({c}) AS n, sum({c}) AS s, avg({c}) AS m, min({c}) AS lo, max({c}) AS hi, "
    "stddev_samp({c}) AS sd, stddev_pop({c}) AS sdp, "
    "CASE WHEN var_pop({c}) > 0 THEN skewness({c}) * (count({c}) - 2) / sqrt(count({c}) * (count({c}) - 1)) END AS sk, "
    "CASE WHEN var_pop({c}) > 0 THEN kurtosis_pop({c}) END AS ku FROM orders",
    ORDER_MEASURES)})
SELECT "column", n, round_even(s, 4) AS sum, round_even(m, 4) AS mean, round_even(lo, 4) AS min, round_even(hi, 4) AS max,
  round_even(sd, 4) AS std, round_even(sk, 4) AS skewness, round_even(ku, 4) AS kurtosis,
  round_even(CASE WHEN m = 0 THEN 0 ELSE sd / m END, 4) AS cv,
  CASE WHEN sk IS NULL THEN NULL WHEN abs(round_even(sk, 4)) < 0.5 THEN 'symmetric'
    WHEN abs(round_even(sk, 4)) < 1 THEN 'moderately skewed' ELSE 'highly skewed' END AS skew_label
FROM s WHERE n > 0"""


def order_quartile_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prof.quartile_stats(orders(spark, folder), ORDER_MEASURES)


ORDER_QUARTILE_STATS_SQL = f"""WITH {ORDERS_CTE}, q AS ({_union_sql(
    "SELECT '{c}' AS \"column\", count({c}) AS n, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, "
    "quantile_cont({c}, 0.75) AS q3 FROM orders",
    ORDER_MEASURES)}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE n > 0),
o AS ({_union_sql(
    "SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} < lo OR {c} > hi) AS outliers FROM orders, f WHERE f.\"column\" = '{c}'",
    ORDER_MEASURES)})
SELECT f."column", n, round_even(q1, 4) AS q1, round_even(med, 4) AS median, round_even(q3, 4) AS q3,
  round_even(q3 - q1, 4) AS iqr, round_even(lo, 4) AS lower_fence, round_even(hi, 4) AS upper_fence,
  outliers, round_even(100.0 * outliers / n, 2) AS outlier_pct
FROM f JOIN o USING ("column")"""


def order_categorical_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prof.categorical_stats(orders(spark, folder), ORDER_TEXT)


ORDER_CATEGORICAL_STATS_SQL = f"""WITH {ORDERS_CTE},
v AS ({_union_sql("SELECT '{c}' AS \"column\", {c} AS value FROM orders WHERE {c} IS NOT NULL", ORDER_TEXT)}),
c AS (SELECT "column", value, count(*) AS cnt FROM v GROUP BY ALL),
p AS (SELECT "column", sum(cnt)::BIGINT AS non_null, count(*) AS "distinct",
  arg_min(value, (-cnt, value)) AS mode, max(cnt) AS mode_cnt, sum(length(value) * cnt) AS len FROM c GROUP BY "column")
SELECT "column", non_null, "distinct", mode, round_even(100.0 * mode_cnt / non_null, 2) AS mode_pct,
  round_even(len / non_null, 1) AS mean_length,
  CASE WHEN "distinct" <= 5 THEN 'binary/low' WHEN "distinct" / non_null < 0.05 THEN 'low'
    WHEN "distinct" / non_null < 0.5 THEN 'medium' ELSE 'high' END AS cardinality
FROM p"""


def order_datetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prof.datetime_stats(orders(spark, folder), ORDER_TIMESTAMPS)


ORDER_DATETIME_STATS_SQL = _union_sql(
    "SELECT '{c}' AS \"column\", count({c}) AS n, min({c}) AS first, max({c}) AS last, "
    "(epoch_us(max({c})) - epoch_us(min({c}))) // 86400000000 AS span_days, count(DISTINCT {c}) AS \"distinct\" "
    "FROM retail_orders HAVING count({c}) > 0",
    ORDER_TIMESTAMPS,
)


def order_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return prof.correlation_matrix(orders(spark, folder), ORDER_MEASURES).drop("i", "j")


def _pairs_sql(template: str) -> str:
    parts = []
    for i, a in enumerate(ORDER_MEASURES):
        for b in ORDER_MEASURES[i + 1 :]:
            parts.append(template.format(a=a, b=b))
    return "\nUNION ALL ".join(parts)


ORDER_CORRELATIONS_SQL = f"""WITH {ORDERS_CTE}
{_pairs_sql("SELECT '{a}' AS col1, '{b}' AS col2, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
            "round_even(" + PEARSON_SQL.replace("{y}", "{b}").replace("{x}", "{a}") + ", 4) AS r FROM orders")}"""


# ---------------------------------------------------------------- group sums and rankings


def top_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 regions by summed sales amount."""
    return agg.group_sum(orders(spark, folder), "region", SALES, n=10)


TOP_REGIONS_SQL = f"""WITH {ORDERS_CTE},
g AS (SELECT region AS label, coalesce(sum(sales_amount), 0) AS value FROM orders WHERE region IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY value DESC, label))::INT AS rank, label, value FROM g
QUALIFY rank <= 10"""


def top_categories_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent categories with their line counts."""
    return agg.value_counts(orders(spark, folder), "category", n=20)


TOP_CATEGORIES_BY_LINES_SQL = """WITH g AS (SELECT category AS value, count(*) AS count FROM retail_orders WHERE category IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY count DESC, value))::INT AS rank, value, count FROM g QUALIFY rank <= 20"""


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per calendar month over the last 18 observed months, oldest first."""
    return agg.monthly_trend(orders(spark, folder), "order_date", SALES, last_n=18)


def _monthly_sql(last_n: int, value: str = "sales_amount") -> str:
    return f"""WITH {ORDERS_CTE},
m AS (SELECT date_trunc('month', order_date)::DATE AS month, coalesce(sum({value}), 0) AS value
  FROM orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY month DESC LIMIT {last_n})"""


MONTHLY_SALES_SQL = f"""{_monthly_sql(18)}
SELECT (row_number() OVER (ORDER BY month))::INT AS idx, month, strftime(month, '%Y-%m') AS label, value FROM m"""


def sales_by_region_and_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Sales for every region and channel pair, absent pairs as 0."""
    return agg.cross_tab(orders(spark, folder), "region", "channel", SALES)


SALES_BY_REGION_AND_CHANNEL_SQL = f"""WITH {ORDERS_CTE},
o AS (SELECT * FROM orders WHERE region IS NOT NULL AND channel IS NOT NULL),
g AS (SELECT region, channel, sum(sales_amount) AS v FROM o GROUP BY ALL)
SELECT r.region, c.channel, coalesce(g.v, 0) AS value
FROM (SELECT DISTINCT region FROM o) r CROSS JOIN (SELECT DISTINCT channel FROM o) c
LEFT JOIN g ON g.region = r.region AND g.channel = c.channel"""


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Every category's sales with rank and percent share of all sales."""
    return agg.share_of_total(orders(spark, folder), "category", SALES)


CATEGORY_SHARES_SQL = f"""WITH {ORDERS_CTE},
g AS (SELECT category AS label, coalesce(sum(sales_amount), 0) AS value FROM orders WHERE category IS NOT NULL GROUP BY 1),
t AS (SELECT sum(sales_amount) AS total FROM orders)
SELECT (row_number() OVER (ORDER BY value DESC, label))::INT AS rank, label, value,
  round_even(100 * value / nullif(total, 0), 1) AS share_pct FROM g, t"""


def first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The first five order lines by line_id."""
    return agg.preview(
        orders(spark, folder),
        [ORDER_KEY],
        n=5,
        columns=["line_id", "order_date", "category", "region", "sales_amount", "profit"],
    )


FIRST_LINES_SQL = f"""WITH {ORDERS_CTE}
SELECT (row_number() OVER (ORDER BY line_id))::INT AS pos, line_id, order_date, category, region, sales_amount, profit
FROM orders ORDER BY line_id LIMIT 5"""


def sampled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable sample of 600 lines (seed 42)."""
    return agg.seeded_sample(orders(spark, folder), 600, seed=42, columns=["line_id", "sales_amount", "profit"], row_key=["line_id"])


def sales_profit_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Complete (sales_amount, profit) pairs as (x, y)."""
    return agg.numeric_projection(orders(spark, folder), SALES, "profit")


SALES_PROFIT_PAIRS_SQL = f"""WITH {ORDERS_CTE}
SELECT sales_amount AS x, profit AS y FROM orders WHERE sales_amount IS NOT NULL AND profit IS NOT NULL"""


def region_sales_display(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's sales total with its compact money display."""
    sums = agg.group_sums(orders(spark, folder), "region", SALES)
    return sums.select(F.col("label").alias("region"), "value", compact_number("value").alias("display"))


REGION_SALES_DISPLAY_SQL = f"""WITH {ORDERS_CTE},
g AS (SELECT region, coalesce(sum(sales_amount), 0) AS value FROM orders WHERE region IS NOT NULL GROUP BY 1)
SELECT region, value, '$' || CASE
  WHEN abs(value) >= 1e9 THEN printf('%.2f', round_even(value / 1e9, 2)) || 'B'
  WHEN abs(value) >= 1e6 THEN printf('%.2f', round_even(value / 1e6, 2)) || 'M'
  WHEN abs(value) >= 1e3 THEN printf('%.1f', round_even(value / 1e3, 1)) || 'K'
  ELSE printf('%.2f', round_even(value, 2)) END AS display FROM g"""


def short_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct product names with their 14-character chart labels."""
    names = orders(spark, folder).where(F.col("product_name").isNotNull()).select("product_name").distinct()
    return names.select("product_name", truncate_label("product_name", 14).alias("short"))


SHORT_PRODUCT_NAMES_SQL = """SELECT product_name, CASE WHEN length(product_name) > 14 THEN substr(product_name, 1, 13) || '…'
  ELSE product_name END AS short FROM (SELECT DISTINCT product_name FROM retail_orders WHERE product_name IS NOT NULL)"""


def rounded(df: DataFrame, digits: int, *cols: str) -> DataFrame:
    return df.select(*[rnd(c, digits).alias(c) if c in cols else F.col(c) for c in df.columns])


def order_full_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Complete profile of the order lines: one record per column plus table meta, quality and correlations."""
    return prof.full_profile(orders(spark, folder), ORDER_MEASURES, copy_key=ORDER_KEY)


# ---------------------------------------------------------------- statistics for very large tables


def approx_measure_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartiles and fences of the measure columns, rank error at most 1/10,000 of the rows."""
    return approximate.approx_quartiles(orders(spark, folder), ORDER_MEASURES)


def approx_column_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values of every column (exact for columns with few values)."""
    return approximate.approx_distinct(orders(spark, folder))


def frequent_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Skus holding at least 1% of order lines, with their counts and shares."""
    return approximate.heavy_hitters(orders(spark, folder), "sku", min_share=0.01)
