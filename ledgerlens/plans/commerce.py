"""Customers, products, places and prices of every dataset: retention, baskets, growth, scores and change drivers.

Each job takes (spark, folder) and answers for all datasets in one plan.
``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import month_label, month_start, rnd, sum0
from ledgerlens.operators.positions import row_positions
from ledgerlens.operators.timeseries import ALPHA, EXPONENTIAL, HISTORY_MONTHS, LINEAR, MIN_HISTORY, MOVING_AVG, MOVING_WINDOW
from ledgerlens.plans.sql import ORDERS_CTE
from ledgerlens.plans.tables import DATASET_KEY, orders
from ledgerlens.session import checkpointed

SALES = "sales_amount"
HORIZON = 6
# A basket is paired in blocks of this many products, so that a very large one is shared by many tasks.
BASKET_BLOCK = 100

_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _purchases(lines: DataFrame) -> DataFrame:
    """Lines that bought something: customer and date known, and no return."""
    bought = F.coalesce(F.col("quantity") >= 0, F.lit(True))
    return lines.where(F.col("customer_code").isNotNull() & F.col("order_date").isNotNull() & bought)


_PURCHASES_SQL = """p AS (SELECT * FROM orders
  WHERE customer_code IS NOT NULL AND order_date IS NOT NULL AND coalesce(quantity >= 0, TRUE))"""


# ---------------------------------------------------------------- labels


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category and region labels that differ only by case or outer spaces, with the preferred label and the group's sales."""
    fields = F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("label")) for c in ("category", "region")]))
    labels = (
        orders(spark, folder)
        .select(DATASET_KEY, SALES, fields)
        .where(F.col("label").isNotNull())
        .groupBy(DATASET_KEY, "field", "label")
        .agg(F.count(F.lit(1)).alias("lines"), sum0(SALES).alias("sales"))
    )
    trimmed = F.regexp_replace("label", _OUTER_SPACE, "")
    group = Window.partitionBy(DATASET_KEY, "field", F.lower(trimmed))
    best = F.min(F.struct((-F.col("lines")).alias("n"), F.col("label").alias("l"), trimmed.alias("t"))).over(group)
    found = labels.select(
        "*", best["t"].alias("preferred"), F.count(F.lit(1)).over(group).alias("_variants"), F.sum("sales").over(group).alias("group_sales")
    )
    return found.where("_variants > 1").select(DATASET_KEY, "field", "label", "preferred", "lines", "sales", "group_sales")


LABEL_VARIANTS_SQL = f"""WITH {ORDERS_CTE},
u AS (SELECT dataset_id, 'category' AS field, category AS label, sales_amount FROM orders
  UNION ALL SELECT dataset_id, 'region', region, sales_amount FROM orders),
l AS (SELECT dataset_id, field, label, count(*) AS lines, coalesce(sum(sales_amount), 0) AS sales,
  regexp_replace(label, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS trimmed FROM u WHERE label IS NOT NULL GROUP BY ALL),
g AS (SELECT dataset_id, field, lower(trimmed) AS k, arg_min(trimmed, (-lines, label)) AS preferred, sum(sales) AS group_sales
  FROM l GROUP BY ALL HAVING count(*) > 1)
SELECT dataset_id, field, label, preferred, lines, sales, group_sales FROM l JOIN g USING (dataset_id, field) WHERE lower(trimmed) = k"""


# ---------------------------------------------------------------- customers


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-order month order again in each later month, empty months included.

    A customer's months are gathered first (there are only as many as the
    calendar has), so the grid is counted from customers, not from lines.
    """
    months = (
        _purchases(orders(spark, folder))
        .groupBy(DATASET_KEY, "customer_code")
        .agg(F.collect_set(month_start("order_date")).alias("_months"))
        .select(DATASET_KEY, F.array_min("_months").alias("_cohort"), "_months")
    )
    active = months.select(DATASET_KEY, "_cohort", F.explode("_months").alias("_month")).groupBy(DATASET_KEY, "_cohort", "_month")
    active = active.agg(F.count(F.lit(1)).alias("_active"))
    latest = active.groupBy(DATASET_KEY).agg(F.max("_month").alias("_latest"))
    cohorts = active.where("_month = _cohort").select(DATASET_KEY, "_cohort", F.col("_active").alias("cohort_size"))
    every = F.posexplode(F.sequence(F.col("_cohort"), F.col("_latest"), F.expr("INTERVAL 1 MONTH"))).alias("months_since", "_month")
    grid = cohorts.join(latest, DATASET_KEY).select(DATASET_KEY, "_cohort", "cohort_size", every)
    customers = F.coalesce("_active", F.lit(0).cast("long"))
    return grid.join(active, [DATASET_KEY, "_cohort", "_month"], "left").select(
        DATASET_KEY,
        month_label("_cohort").alias("cohort"),
        month_label("_month").alias("period"),
        "months_since",
        "cohort_size",
        customers.alias("customers"),
        (customers * 100.0 / F.col("cohort_size")).alias("retention_pct"),
    )


CUSTOMER_RETENTION_SQL = f"""WITH {ORDERS_CTE}, {_PURCHASES_SQL},
m AS (SELECT DISTINCT dataset_id, customer_code, date_trunc('month', order_date)::DATE AS month FROM p),
c AS (SELECT dataset_id, customer_code, min(month) AS cohort FROM m GROUP BY ALL),
s AS (SELECT dataset_id, cohort, count(*) AS cohort_size FROM c GROUP BY ALL),
l AS (SELECT dataset_id, max(month) AS latest FROM m GROUP BY ALL),
g AS (SELECT dataset_id, cohort, cohort_size, unnest(generate_series(cohort, latest, INTERVAL 1 MONTH))::DATE AS month FROM s JOIN l USING (dataset_id)),
a AS (SELECT dataset_id, cohort, month, count(*) AS customers FROM m JOIN c USING (dataset_id, customer_code) GROUP BY ALL)
SELECT dataset_id, strftime(cohort, '%Y-%m') AS cohort, strftime(month, '%Y-%m') AS period, datediff('month', cohort, month)::INT AS months_since,
  cohort_size, coalesce(customers, 0) AS customers, 100.0 * coalesce(customers, 0) / cohort_size AS retention_pct
FROM g LEFT JOIN a USING (dataset_id, cohort, month)"""


def _fifth(worse: Column) -> Column:
    """Score 1 to 5 from the number of customers that do strictly worse."""
    return (F.floor(worse * 5 / F.col("_n")) + 1).cast("int")


def _worse_by_value(customers: DataFrame, value: str, name: str) -> DataFrame:
    """(dataset_id, value, name): customers with a smaller ``value``, for measures with few different values."""
    counts = customers.groupBy(DATASET_KEY, value).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(DATASET_KEY).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(DATASET_KEY, value, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias(name))


def _score_limits(ranked: DataFrame, totals: DataFrame, value: str, worse: str) -> DataFrame:
    """(dataset_id, value_1 to value_4): the largest ``value`` that scores at most 1, 2, 3 and 4."""
    score = _fifth(F.col(worse))
    limits = [F.max(F.when(score <= k, F.col(value))).alias(f"{value}_{k}") for k in range(1, 5)]
    return ranked.join(totals, DATASET_KEY).groupBy(DATASET_KEY).agg(*limits)


def _score(value: str) -> Column:
    """Score 1 to 5 of a value: one more for each limit that it exceeds."""
    return sum((F.when(F.col(value) > F.col(f"{value}_{k}"), 1).otherwise(0) for k in range(1, 5)), F.lit(1))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's recency, frequency and sales with scores from 1 to 5 (best) within the dataset.

    Days have few different values, so their ranks come from counts by value.
    Sales differ for nearly every customer and are ranked by range-partitioned
    positions; no task holds all customers of a dataset. The ranks give each
    dataset's limits between scores, and customers are joined with these alone.
    """
    lines = orders(spark, folder).where(F.col("customer_code").isNotNull())
    day = F.when(F.col("order_date").isNotNull() & F.coalesce(F.col("quantity") >= 0, F.lit(True)), F.col("order_date").cast("date"))
    found = (
        lines.groupBy(DATASET_KEY, "customer_code", day.alias("_day"))
        .agg(F.sum(SALES).alias("_sales"))
        .groupBy(DATASET_KEY, "customer_code")
        .agg(F.max("_day").alias("_last"), F.count("_day").alias("order_days"), rnd(sum0("_sales"), 2).alias("sales"))
        .where(F.col("_last").isNotNull())
    )
    found = checkpointed(found)
    totals = checkpointed(found.groupBy(DATASET_KEY).agg(F.max("_last").alias("_latest"), F.count(F.lit(1)).alias("_n")))
    placed = row_positions(found.select(DATASET_KEY, "sales"), "sales", [DATASET_KEY], "_place")
    limits = totals
    for ranked, value, worse in (
        (_worse_by_value(found, "_last", "_staler"), "_last", "_staler"),
        (_worse_by_value(found, "order_days", "_rarer"), "order_days", "_rarer"),
        (placed, "sales", "_place"),
    ):
        # One row per dataset, kept so that no task ranks several measures at once.
        limits = limits.join(checkpointed(_score_limits(ranked, totals, value, worse)), DATASET_KEY)
    return found.join(limits, DATASET_KEY).select(
        DATASET_KEY,
        "customer_code",
        F.datediff("_latest", "_last").alias("recency_days"),
        "order_days",
        "sales",
        _score("_last").alias("recency_score"),
        _score("order_days").alias("frequency_score"),
        _score("sales").alias("sales_score"),
    )


CUSTOMER_RFM_SQL = f"""WITH {ORDERS_CTE}, {_PURCHASES_SQL},
o AS (SELECT dataset_id, customer_code, max(order_date::DATE) AS last, count(DISTINCT order_date::DATE) AS order_days FROM p GROUP BY ALL),
s AS (SELECT dataset_id, customer_code, round_even(coalesce(sum(sales_amount), 0), 2) AS sales FROM orders GROUP BY ALL),
c AS (SELECT o.*, sales, datediff('day', last, max(last) OVER (PARTITION BY dataset_id))::INT AS recency_days,
  count(*) OVER (PARTITION BY dataset_id) AS n FROM o JOIN s USING (dataset_id, customer_code))
SELECT dataset_id, customer_code, recency_days, order_days, sales,
  (1 + (5 * (rank() OVER (PARTITION BY dataset_id ORDER BY recency_days DESC) - 1)) // n)::INT AS recency_score,
  (1 + (5 * (rank() OVER (PARTITION BY dataset_id ORDER BY order_days) - 1)) // n)::INT AS frequency_score,
  (1 + (5 * (rank() OVER (PARTITION BY dataset_id ORDER BY sales) - 1)) // n)::INT AS sales_score FROM c"""


# ---------------------------------------------------------------- products


def basket_pairs(items: DataFrame, basket: list[str], item: str) -> DataFrame:
    """(basket..., a, b) for every pair of different items of a basket, a before b.

    ``items`` has no repeated rows. A large basket is cut into blocks, and
    every pair of blocks is joined on its own, so that its pairs are spread
    over many tasks. Baskets with one item have no pairs and aren't joined.
    """
    sized = items.withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(*basket))).where(F.col("_size") > 1)
    blocks = F.ceil(F.col("_size") / BASKET_BLOCK).cast("int")
    cut = sized.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.hash(item), F.col("_blocks")))
    later = cut.select(*basket, F.col(item).alias("_x"), F.col("_own").alias("_i"), F.explode(F.sequence("_own", F.col("_blocks") - 1)).alias("_j"))
    earlier = cut.select(*basket, F.col(item).alias("_y"), F.explode(F.sequence(F.lit(0), "_own")).alias("_i"), F.col("_own").alias("_j"))
    met = later.join(earlier, [*basket, "_i", "_j"]).where((F.col("_i") < F.col("_j")) | (F.col("_x") < F.col("_y")))
    return met.select(*basket, F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs that one customer buys on one day, with support and lift over chance."""
    basket = [DATASET_KEY, "customer_code", "_day"]
    items = _purchases(orders(spark, folder)).where(F.col("sku").isNotNull())
    items = items.select(DATASET_KEY, "customer_code", F.col("order_date").cast("date").alias("_day"), "sku")
    # The joins below drop null keys. Dropped here, they leave one plan of the items, which Spark shuffles once for all its uses.
    items = items.where(F.col(DATASET_KEY).isNotNull() & F.col("_day").isNotNull()).distinct()
    pairs = basket_pairs(items, basket, "sku").groupBy(DATASET_KEY, "a", "b").agg(F.count(F.lit(1)).alias("baskets"))
    singles = items.groupBy(DATASET_KEY, "sku").agg(F.count(F.lit(1)).alias("_n"))
    totals = items.select(*basket).distinct().groupBy(DATASET_KEY).agg(F.count(F.lit(1)).alias("_all"))
    found = pairs.join(totals, DATASET_KEY)
    for side in "ab":
        found = found.join(singles.select(DATASET_KEY, F.col("sku").alias(side), F.col("_n").alias(f"_{side}")), [DATASET_KEY, side])
    return found.select(
        DATASET_KEY,
        F.col("a").alias("sku_a"),
        F.col("b").alias("sku_b"),
        "baskets",
        (F.col("baskets") / F.col("_all")).alias("support"),
        (F.col("baskets").cast("double") * F.col("_all") / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {ORDERS_CTE}, {_PURCHASES_SQL},
i AS (SELECT DISTINCT dataset_id, customer_code, order_date::DATE AS day, sku FROM p WHERE sku IS NOT NULL),
n AS (SELECT dataset_id, count(*) AS n FROM (SELECT DISTINCT dataset_id, customer_code, day FROM i) GROUP BY ALL),
s AS (SELECT dataset_id, sku, count(*) AS k FROM i GROUP BY ALL),
b AS (SELECT x.dataset_id, x.sku AS sku_a, y.sku AS sku_b, count(*) AS baskets
  FROM i x JOIN i y ON x.dataset_id = y.dataset_id AND x.customer_code = y.customer_code AND x.day = y.day AND x.sku < y.sku GROUP BY ALL)
SELECT b.dataset_id, sku_a, sku_b, baskets, baskets / n AS support, baskets::DOUBLE * n / (sa.k * sb.k) AS lift
FROM b JOIN n USING (dataset_id) JOIN s sa ON sa.dataset_id = b.dataset_id AND sa.sku = sku_a
  JOIN s sb ON sb.dataset_id = b.dataset_id AND sb.sku = sku_b"""


def sales_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's change in sales, split into prices, units, new products, dropped products and the rest."""
    lines = orders(spark, folder).where(F.col("order_date").isNotNull()).withColumn("year", F.year("order_date"))
    complete = F.col("sku").isNotNull() & F.col("quantity").isNotNull() & F.col(SALES).isNotNull()
    by_sku = lines.groupBy(DATASET_KEY, "year", "sku").agg(
        F.sum(SALES).alias("_sales"), F.sum(F.when(complete, F.col("quantity"))).alias("q"), F.sum(F.when(complete, F.col(SALES))).alias("s")
    )
    yearly = by_sku.groupBy(DATASET_KEY, "year").agg(sum0("_sales").alias("sales"))
    known = by_sku.where(F.col("q").isNotNull()).select(DATASET_KEY, "year", "sku", "q", "s")
    before = known.select(DATASET_KEY, (F.col("year") + 1).alias("year"), "sku", F.col("q").alias("q0"), F.col("s").alias("s0"))
    both = known.join(before, [DATASET_KEY, "year", "sku"], "full")
    traded = (F.col("q0") > 0) & (F.col("q") > 0)
    at_old_price = F.col("s0") * F.col("q") / F.when(traded, F.col("q0"))
    effects = both.groupBy(DATASET_KEY, "year").agg(
        sum0(F.when(traded, F.col("s") - at_old_price)).alias("price_effect"),
        sum0(F.when(traded, at_old_price - F.col("s0"))).alias("volume_effect"),
        sum0(F.when(F.col("q0").isNull(), F.col("s"))).alias("new_products"),
        sum0(F.when(F.col("q").isNull(), -F.col("s0"))).alias("dropped_products"),
    )
    previous = yearly.select(DATASET_KEY, (F.col("year") + 1).alias("year"), F.col("sales").alias("previous_sales"))
    names = ["price_effect", "volume_effect", "new_products", "dropped_products"]
    found = yearly.join(previous, [DATASET_KEY, "year"]).join(effects, [DATASET_KEY, "year"], "left").fillna(0.0, names)
    rest = F.col("sales") - F.col("previous_sales") - sum((F.col(name) for name in names), F.lit(0.0))
    found = found.withColumn("other_effect", rest)
    return found.select(DATASET_KEY, "year", *[rnd(name, 2).alias(name) for name in ("previous_sales", "sales", *names, "other_effect")])


SALES_CHANGE_DRIVERS_SQL = f"""WITH {ORDERS_CTE},
o AS (SELECT *, year(order_date)::INT AS y FROM orders WHERE order_date IS NOT NULL),
t AS (SELECT dataset_id, y, coalesce(sum(sales_amount), 0) AS sales FROM o GROUP BY ALL),
k AS (SELECT dataset_id, y, sku, sum(quantity)::DOUBLE AS q, sum(sales_amount) AS s FROM o
  WHERE sku IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL GROUP BY ALL),
e AS (SELECT n.dataset_id, n.y, n.sales, p.sales AS previous_sales,
  (SELECT coalesce(sum(b.s - a.s * b.q / a.q), 0) FROM k a JOIN k b USING (dataset_id, sku)
    WHERE a.dataset_id = n.dataset_id AND a.y = n.y - 1 AND b.y = n.y AND a.q > 0 AND b.q > 0) AS price_effect,
  (SELECT coalesce(sum(a.s * b.q / a.q - a.s), 0) FROM k a JOIN k b USING (dataset_id, sku)
    WHERE a.dataset_id = n.dataset_id AND a.y = n.y - 1 AND b.y = n.y AND a.q > 0 AND b.q > 0) AS volume_effect,
  (SELECT coalesce(sum(b.s), 0) FROM k b WHERE b.dataset_id = n.dataset_id AND b.y = n.y
    AND b.sku NOT IN (SELECT sku FROM k a WHERE a.dataset_id = n.dataset_id AND a.y = n.y - 1)) AS new_products,
  (SELECT coalesce(-sum(a.s), 0) FROM k a WHERE a.dataset_id = n.dataset_id AND a.y = n.y - 1
    AND a.sku NOT IN (SELECT sku FROM k b WHERE b.dataset_id = n.dataset_id AND b.y = n.y)) AS dropped_products
  FROM t n JOIN t p ON p.dataset_id = n.dataset_id AND p.y = n.y - 1)
SELECT dataset_id, y AS year, round_even(previous_sales, 2), round_even(sales, 2), round_even(price_effect, 2), round_even(volume_effect, 2),
  round_even(new_products, 2), round_even(dropped_products, 2),
  round_even(sales - previous_sales - price_effect - volume_effect - new_products - dropped_products, 2) FROM e"""


# ---------------------------------------------------------------- months


def city_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Sales growth of every city from each of its months to the next."""
    months = (
        orders(spark, folder)
        .where(F.col("order_date").isNotNull() & F.col("city").isNotNull())
        .groupBy(DATASET_KEY, "city", month_start("order_date").alias("_month"))
        .agg(sum0(SALES).alias("value"))
    )
    city = Window.partitionBy(DATASET_KEY, "city")
    order = city.orderBy("_month")
    grown = months.select(
        "*", F.lag("value").over(order).alias("previous"), F.lag("_month").over(order).alias("_before"), F.count(F.lit(1)).over(city).alias("_months")
    ).where("_months >= 3 AND _before IS NOT NULL")
    growth = F.try_divide(F.col("value") - F.col("previous"), F.col("previous")) * 100
    return grown.select(
        DATASET_KEY,
        "city",
        month_label("_month").alias("period"),
        "value",
        month_label("_before").alias("previous_period"),
        "previous",
        growth.alias("growth_pct"),
        F.when(growth > 0, "up").otherwise("down").alias("direction"),
    )


CITY_GROWTH_SQL = f"""WITH {ORDERS_CTE},
m AS (SELECT dataset_id, city, date_trunc('month', order_date)::DATE AS month, coalesce(sum(sales_amount), 0) AS value
  FROM orders WHERE order_date IS NOT NULL AND city IS NOT NULL GROUP BY ALL),
g AS (SELECT *, lag(value) OVER w AS previous, lag(month) OVER w AS before, count(*) OVER (PARTITION BY dataset_id, city) AS n
  FROM m WINDOW w AS (PARTITION BY dataset_id, city ORDER BY month))
SELECT dataset_id, city, strftime(month, '%Y-%m') AS period, value, strftime(before, '%Y-%m') AS previous_period, previous,
  (value - previous) / nullif(previous, 0) * 100 AS growth_pct,
  CASE WHEN (value - previous) / nullif(previous, 0) > 0 THEN 'up' ELSE 'down' END AS direction
FROM g WHERE n >= 3 AND before IS NOT NULL"""


def backtest(series: DataFrame, keys: list[str]) -> DataFrame:
    """Every forecast of a monthly series (keys..., month, value) that its past would have given: (keys..., method, forecasts, mae, best).

    From each month on, starting with the sixth, the three methods forecast
    the next six months from the latest 36. Their parameters come from running
    sums up to the month less those up to the window's start, so no window is
    fitted on its own.
    """
    w = Window.partitionBy(*keys).orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    v, i = F.col("value"), F.col("i")
    numbered = series.select(*keys, "month", "value", F.row_number().over(w).cast("double").alias("i"))
    decay = F.lit(1 - ALPHA)
    # The smoothed value of all months so far; each weight is ALPHA * (1 - ALPHA) ** age.
    smooth = F.sum(v * F.lit(ALPHA) * F.pow(decay, -i)).over(running) * F.pow(decay, i)
    sums = numbered.select("*", F.sum(v).over(running).alias("s"), F.sum(v * i).over(running).alias("si"), smooth.alias("e"))
    early = [F.coalesce(F.lag(c, HISTORY_MONTHS).over(w), F.lit(0.0)).alias(f"{c}_early") for c in ("s", "si")]
    recent = F.coalesce(F.lag("s", MOVING_WINDOW).over(w), F.lit(0.0)).alias("s_recent")
    start = [
        F.coalesce(F.lag(c, HISTORY_MONTHS - 1).over(w), F.first(c).over(running)).alias(f"{c}_start") for c in ("value", "e")
    ]
    months = Window.partitionBy(*keys)
    known = sums.select("*", *early, recent, *start, F.count(F.lit(1)).over(months).alias("_n"))
    n = F.least(i, F.lit(float(HISTORY_MONTHS)))
    total, first = F.col("s") - F.col("s_early"), i - n
    # Positions inside the window run from 1 to n.
    products = F.col("si") - F.col("si_early") - first * total
    slope = (products - (n + 1) / 2 * total) / (n * (n * n - 1) / 12)
    level = F.pow(decay, n - 1) * (F.col("value_start") - F.col("e_start")) + F.col("e")
    origins = known.where((i >= MIN_HISTORY) & (i < F.col("_n"))).select(
        *keys,
        i.alias("origin"),
        slope.alias("slope"),
        (total / n + slope * (n - 1) / 2).alias("end"),
        ((F.col("s") - F.col("s_recent")) / MOVING_WINDOW).alias("mean"),
        level.alias("level"),
        F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("step"),
    )
    actual = numbered.select(*keys, i.alias("target"), "value")
    met = origins.withColumn("target", F.col("origin") + F.col("step")).join(actual, [*keys, "target"])
    forecasts = {LINEAR: F.col("end") + F.col("slope") * F.col("step"), MOVING_AVG: F.col("mean"), EXPONENTIAL: F.col("level")}
    errors = met.groupBy(*keys).agg(F.count(F.lit(1)).alias("forecasts"), *[F.avg(F.abs(f - v)).alias(name) for name, f in forecasts.items()])
    best = F.least(*forecasts)
    winner = F.coalesce(*[F.when(F.col(name) == best, F.lit(name)) for name in forecasts])
    listed = F.inline(F.array(*[F.struct(F.lit(name).alias("method"), F.col(name).alias("mae")) for name in forecasts]))
    return errors.select(*keys, "forecasts", winner.alias("_winner"), listed).select(
        *keys, "method", "forecasts", "mae", (F.col("method") == F.col("_winner")).alias("best")
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Which forecast method would have been closest over every dataset's past."""
    months = (
        orders(spark, folder)
        .where(F.col("order_date").isNotNull())
        .groupBy(DATASET_KEY, month_start("order_date").alias("month"))
        .agg(sum0(SALES).alias("value"))
    )
    return backtest(months, [DATASET_KEY])
