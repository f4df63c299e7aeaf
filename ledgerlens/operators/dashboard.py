"""KPI cards and the tables behind the dashboard charts.

Each chart table needs the roles it names; a missing role gives no table.
Gates such as "at least two categories" are filters on the ranked rows, not
driver-side branches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.dataset import Dataset
from ledgerlens.functions.expressions import pct, pct_or_zero, present, rnd, sum0, truncate_label
from ledgerlens.keys import agg_by, attach, keyed, unkeyed
from ledgerlens.operators.aggregates import group_sum, group_sums, monthly_trend, rank_within, value_counts
from ledgerlens.operators.profile import quality

MARGIN_BENCHMARK = 20.0
KPI_LIMIT = 6


def profit_margin(df: DataFrame, revenue: str, profit: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., revenue, profit, margin_pct, meets_benchmark): margin at 1 dp, null on zero revenue."""
    d, keys = keyed(df, by)
    sums = agg_by(d, keys, sum0(revenue).alias("revenue"), sum0(profit).alias("profit"))
    margin = pct("profit", "revenue", 1)
    out = sums.select(*keys, "revenue", "profit", margin.alias("margin_pct")).withColumn(
        "meets_benchmark", F.col("margin_pct") >= MARGIN_BENCHMARK
    )
    return unkeyed(out, by)


def _leader(df: DataFrame, key: str, value: str, keys: Sequence[str], name: str) -> DataFrame:
    """Per group, the key with the largest summed value (ties by label): {name}, {name}_value."""
    sums = group_sums(df, key, value, keys)
    best = sums.groupBy(*keys).agg(F.min(F.struct((-F.col("value")).alias("nv"), F.col("label").alias("l"))).alias("_b"))
    return best.select(*keys, F.col("_b.l").alias(name), (-F.col("_b.nv")).alias(f"{name}_value"))


def kpis(ds: Dataset, by: Sequence[str] = (), keep: int = KPI_LIMIT, fx: DataFrame | None = None) -> DataFrame:
    """Headline KPI cards in fixed order, first ``keep`` kept: (by..., pos, kpi_id, raw, label, share_pct).

    Candidates: total_revenue, total_profit, profit_margin (absent on zero
    revenue), top_category, best_region (label cut to 12, share of revenue at
    1 dp), data_quality (score) and total_records. A full facts row per group
    (see ``ledgerlens.operators.insights.facts``) given as ``fx`` holds all
    these numbers, so the table is not read again.
    """
    if fx is not None:
        return kpi_cards(fx, by, keep)
    r = ds.roles
    d, keys = keyed(ds.df, by)
    totals = agg_by(
        d,
        keys,
        F.count(F.lit(1)).alias("n_rows"),
        (sum0(r.revenue) if r.revenue else F.lit(None).cast("double")).alias("total"),
        (sum0(r.profit) if r.profit else F.lit(None).cast("double")).alias("profit"),
    )
    facts = totals.join(quality(d, keys, ds.copy_key).select(*keys, "score"), on=keys, how="left")
    for role, label in ((r.category, "top"), (r.region, "leader")):
        if r.revenue and role:
            facts = facts.join(_leader(d, role, r.revenue, keys, label), on=keys, how="left")
        else:
            facts = facts.withColumns({label: F.lit(None).cast("string"), f"{label}_value": F.lit(None).cast("double")})
    return unkeyed(kpi_cards(facts, keys, keep), by)


def kpi_cards(facts: DataFrame, keys: Sequence[str], keep: int = KPI_LIMIT) -> DataFrame:
    """Cards of one facts row per group: total, profit, top, leader (with values), score and n_rows.

    A card whose number or label is null is left out.
    """

    def card(kpi_id: str, raw, label=None, share=None, when=None):
        s = F.struct(
            F.lit(kpi_id).alias("kpi_id"),
            raw.cast("double").alias("raw"),
            (label if label is not None else F.lit(None).cast("string")).alias("label"),
            (share if share is not None else F.lit(None).cast("double")).alias("share_pct"),
        )
        return F.when(when, s) if when is not None else s

    cards = [
        card("total_revenue", F.col("total"), when=F.col("total").isNotNull()),
        card("total_profit", F.col("profit"), when=F.col("profit").isNotNull()),
        card("profit_margin", pct("profit", "total", 1), when=F.col("profit").isNotNull() & (F.col("total") != 0)),
    ]
    for kpi_id, label in (("top_category", "top"), ("best_region", "leader")):
        value = F.col(f"{label}_value")
        cards.append(card(kpi_id, value, truncate_label(label, 12), pct_or_zero(value, "total", 1), when=F.col(label).isNotNull()))
    cards += [card("data_quality", F.col("score")), card("total_records", F.col("n_rows"))]
    listed = facts.select(*keys, F.posexplode(F.array_compact(F.array(*cards))).alias("_p", "_card"))
    return listed.where(F.col("_p") < keep).select(*keys, (F.col("_p") + 1).cast("int").alias("pos"), "_card.*")


def _with_gate(ranked: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Keep a group's rows only when it has at least ``min_rows`` of them (rows are already top-N)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return ranked.withColumn("_rows", n).where(F.col("_rows") >= min_rows).drop("_rows")


def chart_category_revenue(ds: Dataset, by: Sequence[str] = (), n: int = 8) -> DataFrame:
    """Top categories by revenue with bar (16) and ring (20) labels: (by..., rank, label, bar_label, ring_label, value)."""
    r = ds.roles
    top = group_sum(ds.df, r.category, r.revenue, n=n, by=by)
    return top.select(
        *by,
        "rank",
        "label",
        truncate_label("label", 16).alias("bar_label"),
        truncate_label("label", 20).alias("ring_label"),
        rnd("value", 2).alias("value"),
    )


def chart_monthly_revenue(ds: Dataset, by: Sequence[str] = (), months: int = 18) -> DataFrame:
    """Last observed months of revenue (2 dp), when there are at least two: (by..., idx, label, value)."""
    r = ds.roles
    d, keys = keyed(ds.df, by)
    trend = monthly_trend(d, r.date, r.revenue, last_n=months, by=keys)
    out = _with_gate(trend, keys, 2).select(*keys, "idx", "label", rnd("value", 2).alias("value"))
    return unkeyed(out, by)


def chart_category_counts(ds: Dataset, by: Sequence[str] = (), n: int = 8) -> DataFrame:
    """Categories with most rows, when there are at least two: (by..., rank, label, short_label, count)."""
    d, keys = keyed(ds.df, by)
    counts = value_counts(d, ds.roles.category, n=n, by=keys)
    out = _with_gate(counts, keys, 2).select(
        *keys, "rank", F.col("value").alias("label"), truncate_label("value", 16).alias("short_label"), "count"
    )
    return unkeyed(out, by)


def chart_region_revenue(ds: Dataset, by: Sequence[str] = (), n: int = 10) -> DataFrame:
    """Top regions by revenue (2 dp), when there are at least two: (by..., rank, label, value)."""
    r = ds.roles
    d, keys = keyed(ds.df, by)
    top = group_sum(d, r.region, r.revenue, n=n, by=keys)
    out = _with_gate(top, keys, 2).select(*keys, "rank", "label", rnd("value", 2).alias("value"))
    return unkeyed(out, by)


def chart_revenue_vs_profit(ds: Dataset, by: Sequence[str] = (), n: int = 6) -> DataFrame:
    """Top categories by revenue with their own total profit: (by..., rank, label, short_label, revenue, profit)."""
    r = ds.roles
    d, keys = keyed(ds.df, by)
    sums = (
        d.where(F.col(r.category).isNotNull())
        .groupBy(*keys, r.category)
        .agg(sum0(r.revenue).alias("revenue"), sum0(r.profit).alias("profit"))
        .select(*keys, F.col(r.category).cast("string").alias("label"), "revenue", "profit")
    )
    ranked = rank_within(sums, keys, [F.col("revenue").desc(), F.col("label").asc()]).where(F.col("rank") <= n)
    out = ranked.select(
        *keys,
        "rank",
        "label",
        truncate_label("label", 14).alias("short_label"),
        rnd("revenue", 2).alias("revenue"),
        rnd("profit", 2).alias("profit"),
    )
    return unkeyed(out, by)


def chart_scatter(ds: Dataset, by: Sequence[str] = (), n: int = 600, seed: int = 42, min_pairs: int = 11) -> DataFrame:
    """Up to ``n`` complete pairs of revenue and profit, or of the first two measures where a role is missing."""
    r = ds.roles
    x, y = (r.revenue, r.profit) if r.revenue and r.profit else ds.measures[:2]
    return scatter_sample(ds.df, x, y, ds.order_by, by, n, seed, min_pairs)


def scatter_sample(
    df: DataFrame, x: str, y: str, row_key: Sequence[str], by: Sequence[str] = (), n: int = 600, seed: int = 42, min_pairs: int = 11
) -> DataFrame:
    """(by..., x, y at 4 dp) for up to ``n`` complete pairs; empty when there are fewer than ``min_pairs``.

    Rows are drawn by a seeded hash of ``row_key``, so the pairs stay the same
    on every run and layout.
    """
    d, keys = keyed(df, by)
    complete = d.where(present(x) & present(y)).select(
        *keys, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"), F.xxhash64(F.lit(seed), *row_key).alias("_h")
    )
    counts = agg_by(complete, keys, F.count(F.lit(1)).alias("_n"))
    picked = rank_within(complete, keys, ["_h", "_x", "_y"], "_k").where(F.col("_k") <= n)
    out = attach(picked, counts, keys).where(F.col("_n") >= min_pairs).select(
        *keys, rnd("_x", 4).alias("x"), rnd("_y", 4).alias("y")
    )
    return unkeyed(out, by)


def dashboard(ds: Dataset, by: Sequence[str] = ()) -> DataFrame:
    """Every applicable chart table in one long frame, in the fixed chart order.

    (by..., chart_pos, chart_id, chart_type, series, position, label, x, y):
    category revenue bars, monthly revenue line, category counts, category
    revenue ring, region revenue bars, revenue versus profit, scatter.
    """
    r = ds.roles
    parts: list[DataFrame] = []

    def add(chart_id: str, chart_type: str, frame: DataFrame, series: str, position: str, label, x, y) -> None:
        parts.append(
            frame.select(
                *by,
                F.lit(len(parts) + 1).alias("chart_pos"),
                F.lit(chart_id).alias("chart_id"),
                F.lit(chart_type).alias("chart_type"),
                F.lit(series).alias("series"),
                F.col(position).cast("int").alias("position"),
                label.cast("string").alias("label"),
                x.cast("double").alias("x"),
                y.cast("double").alias("y"),
            )
        )

    none = F.lit(None)
    if r.category and r.revenue:
        cat = chart_category_revenue(ds, by)
        add("category_revenue", "bar", cat, "revenue", "rank", F.col("bar_label"), none, F.col("value"))
    if r.date and r.revenue:
        add("monthly_revenue", "line", chart_monthly_revenue(ds, by), "revenue", "idx", F.col("label"), none, F.col("value"))
    if r.category:
        add("category_counts", "bar", chart_category_counts(ds, by), "count", "rank", F.col("short_label"), none, F.col("count"))
    if r.category and r.revenue:
        add("category_share", "doughnut", cat, "revenue", "rank", F.col("ring_label"), none, F.col("value"))
    if r.region and r.revenue:
        add("region_revenue", "bar", chart_region_revenue(ds, by), "revenue", "rank", F.col("label"), none, F.col("value"))
    if r.category and r.revenue and r.profit:
        rvp = chart_revenue_vs_profit(ds, by)
        add("revenue_vs_profit", "bar", rvp, "revenue", "rank", F.col("short_label"), none, F.col("revenue"))
        add("revenue_vs_profit", "bar", rvp, "profit", "rank", F.col("short_label"), none, F.col("profit"))
    if len(ds.measures) >= 2:
        sc = chart_scatter(ds, by).withColumn("_i", F.lit(0))
        add("scatter", "scatter", sc, "pairs", "_i", none, F.col("x"), F.col("y"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
