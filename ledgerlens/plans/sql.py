"""SQL building blocks shared by the result SQL of the jobs.

The result SQL states in DuckDB's dialect what a job returns, over views
named like the service's tables; the tests compare each job with it.
"""

# Order lines with NaN in the floating columns turned into null.
ORDERS_CTE = """orders AS (
  SELECT * REPLACE (
    CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
    CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
    CASE WHEN isnan(sales_amount) THEN NULL ELSE sales_amount END AS sales_amount,
    CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit)
  FROM retail_orders)"""

# Missing cells per order line (null, or NaN in a floating column), over all 19 columns.
ROW_NULLS_SQL = " + ".join(
    f"({c} IS NULL)::BIGINT"
    for c in (
        "line_id",
        "dataset_id",
        "order_date",
        "ingested_at",
        "sku",
        "product_name",
        "category",
        "region",
        "country",
        "city",
        "customer_code",
        "customer_segment",
        "channel",
        "quantity",
        "unit_price",
        "discount",
        "sales_amount",
        "profit",
        "note",
    )
)

GRADE_SQL = """CASE WHEN {s} >= 95 THEN 'A+' WHEN {s} >= 90 THEN 'A' WHEN {s} >= 80 THEN 'B'
  WHEN {s} >= 70 THEN 'C' WHEN {s} >= 50 THEN 'D' ELSE 'F' END"""

SCORE_SQL = """greatest(0, round_even(100 - 40 * {nulls}::DOUBLE / greatest({cells}, 1)
  - 30 * {dups}::DOUBLE / greatest({rows}, 1), 0))::INT"""

# Pearson r of two columns in [-1, 1]; null where DuckDB gives NULL or NaN (fewer than two rows, a constant side).
PEARSON_SQL = "CASE WHEN corr({y}, {x}) IS NULL OR isnan(corr({y}, {x})) THEN NULL ELSE greatest(-1, least(1, corr({y}, {x}))) END"
