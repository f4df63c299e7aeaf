"""Rule-based findings, executive summary, recommendations and a dataset digest.

All rules read one **facts** row per group: revenue and profit totals and
skewness and, where a rule needs them, region sums (leader, weakest), category
sums (top two) and the quality score. Each finding is a projection of that row
with a filter for its condition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.dataset import CATEGORICAL, DATETIME, NUMERIC, Dataset
from ledgerlens.functions.expressions import pct, pct_or_zero, rnd, sum0
from ledgerlens.keys import agg_by, keyed, unkeyed
from ledgerlens.operators.aggregates import group_sums, rank_within
from ledgerlens.operators.profile import quality

MARGIN_BENCHMARK = 20.0
CONCENTRATION_LIMIT = 65.0
SKEW_LIMIT = 1.0

# Parts of the facts that cost a grouping of their own.
REGIONS = "regions"
CATEGORIES = "categories"
QUALITY = "quality"
PARTS = (REGIONS, CATEGORIES, QUALITY)


def _region_facts(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    place = F.struct((-F.col("value")).alias("nv"), F.col("label").alias("l"))
    ends = sums.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_regions"), F.min(place).alias("_lead"), F.max(place).alias("_weak"))
    return ends.select(
        *keys,
        "n_regions",
        F.col("_lead.l").alias("leader"),
        (-F.col("_lead.nv")).alias("leader_value"),
        F.col("_weak.l").alias("weakest"),
        (-F.col("_weak.nv")).alias("weakest_value"),
    )


def _category_facts(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    best = rank_within(sums, keys, [F.col("value").desc(), F.col("label").asc()]).where(F.col("rank") <= 2)
    return best.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("rank") == rank, F.col(column))).alias(name)
            for rank, label, value in ((1, "top", "top_value"), (2, "second", "second_value"))
            for column, name in (("label", label), ("value", value))
        ]
    )


def totals(ds: Dataset) -> list[Column]:
    """The aggregates that every facts row has: total, profit and skewness."""
    r = ds.roles
    none = F.lit(None)
    rev = F.col(r.revenue).cast("double") if r.revenue else none.cast("double")
    return [
        sum0(rev).alias("total"),
        (sum0(F.col(r.profit).cast("double")) if r.profit else none.cast("double")).alias("profit"),
        rnd(F.skewness(rev), 4).alias("skewness"),
    ]


def facts(
    ds: Dataset,
    by: Sequence[str] = (),
    parts: Sequence[str] = PARTS,
    quality_rows: DataFrame | None = None,
    stats: DataFrame | None = None,
) -> DataFrame:
    """One row per group with the numbers that the rules need.

    Always total, profit, margin_pct and skewness, taken from ``stats`` if
    given; with "regions" n_regions, leader, leader_value, weakest and
    weakest_value; with "categories" top, top_value, second, second_value and
    top2_pct; with "quality" the quality counts, score and grade, taken from
    ``quality_rows`` if given. Groups that only ``quality_rows`` has get a row
    too. Parts not asked for cost nothing.
    """
    r = ds.roles
    d, keys = keyed(ds.df, by)
    none = F.lit(None)
    out = agg_by(d, keys, *totals(ds)) if stats is None else stats.select(*keys, "total", "profit", "skewness")
    if QUALITY in parts:
        counts = quality(d, keys, ds.copy_key) if quality_rows is None else quality_rows
        counts = counts.select(*keys, "n_rows", "n_columns", "null_cells", "duplicate_rows", "score", "grade")
        out = counts.join(out, on=keys, how="left").fillna(0.0, ["total"])
    if REGIONS in parts:
        if r.region and r.revenue:
            out = out.join(_region_facts(group_sums(d, r.region, r.revenue, keys), keys), on=keys, how="left")
        else:
            types = {"n_regions": "long", "leader": "string", "leader_value": "double", "weakest": "string", "weakest_value": "double"}
            out = out.withColumns({name: none.cast(t) for name, t in types.items()})
        out = out.fillna(0, ["n_regions"])
    if CATEGORIES in parts:
        if r.category and r.revenue:
            out = out.join(_category_facts(group_sums(d, r.category, r.revenue, keys), keys), on=keys, how="left")
        else:
            types = {"top": "string", "top_value": "double", "second": "string", "second_value": "double"}
            out = out.withColumns({name: none.cast(t) for name, t in types.items()})
        both_top = F.when(F.col("second").isNotNull(), F.col("top_value") + F.col("second_value"))
        out = out.withColumn("top2_pct", pct_or_zero(both_top, "total", 1))
    return out.withColumn("margin_pct", pct("profit", "total", 1))


def _facts(ds: Dataset, by: Sequence[str], fx: DataFrame | None, *parts: str) -> DataFrame:
    return fx if fx is not None else facts(ds, by, parts)


def region_leader(ds: Dataset, by: Sequence[str] = (), fx: DataFrame | None = None) -> DataFrame:
    f = _facts(ds, by, fx, REGIONS).where(F.col("leader").isNotNull())
    share = pct_or_zero("leader_value", "total", 1)
    return f.select(
        *by,
        F.col("leader").alias("region"),
        F.col("leader_value").alias("value"),
        share.alias("share_pct"),
        F.lit("positive").alias("type"),
        F.format_string("%s leads all regions with %.1f%% of sales.", "leader", share).alias("message"),
    )


def top_category(ds: Dataset, by: Sequence[str] = (), fx: DataFrame | None = None) -> DataFrame:
    f = _facts(ds, by, fx, CATEGORIES).where(F.col("top").isNotNull())
    top_pct = pct_or_zero("top_value", "total", 1)
    second_pct = F.when(F.col("second").isNotNull(), pct_or_zero("second_value", "total", 1))
    return f.select(
        *by,
        "top",
        "top_value",
        top_pct.alias("top_pct"),
        "second",
        second_pct.alias("second_pct"),
        F.lit("positive").alias("type"),
        F.format_string("%s is the leading category with %.1f%% of sales.", "top", top_pct).alias("message"),
    )


def concentration(ds: Dataset, by: Sequence[str] = (), fx: DataFrame | None = None) -> DataFrame:
    f = _facts(ds, by, fx, CATEGORIES).where(F.col("top2_pct") > 0)
    return f.select(
        *by,
        "top2_pct",
        F.when(F.col("top2_pct") > CONCENTRATION_LIMIT, "warning").otherwise("neutral").alias("type"),
        F.format_string("The two leading categories hold %.1f%% of sales.", "top2_pct").alias("message"),
    )


def weak_region(ds: Dataset, by: Sequence[str] = (), fx: DataFrame | None = None) -> DataFrame:
    f = _facts(ds, by, fx, REGIONS).where(F.col("n_regions") >= 2)
    return f.select(
        *by,
        F.col("weakest").alias("region"),
        F.col("weakest_value").alias("value"),
        pct_or_zero("weakest_value", "total", 1).alias("share_pct"),
        (F.col("leader_value") - F.col("weakest_value")).alias("gap"),
        F.lit("negative").alias("type"),
        F.format_string("%s trails the leading region by %.2f.", "weakest", rnd(F.col("leader_value") - F.col("weakest_value"), 2)).alias("message"),
    )


def margin(ds: Dataset, by: Sequence[str] = (), fx: DataFrame | None = None) -> DataFrame:
    f = _facts(ds, by, fx)
    m = F.col("margin_pct")
    return f.select(
        *by,
        F.col("total").alias("revenue"),
        "profit",
        "margin_pct",
        F.when(m.isNull(), "info").when(m >= MARGIN_BENCHMARK, "positive").otherwise("warning").alias("type"),
        F.when(m.isNull(), F.lit("No profit margin can be computed."))
        .otherwise(F.format_string("Profit margin is %.1f%% against a 20%% benchmark.", m))
        .alias("message"),
    )


def quality_finding(ds: Dataset, by: Sequence[str] = (), fx: DataFrame | None = None) -> DataFrame:
    f = _facts(ds, by, fx, QUALITY)
    return f.select(
        *by,
        "n_rows",
        "n_columns",
        "null_cells",
        "duplicate_rows",
        "score",
        "grade",
        F.when(F.col("score") >= 80, "info").otherwise("warning").alias("type"),
        F.format_string(
            "%d rows and %d columns; %d missing cells, %d duplicate rows; quality %d (%s).",
            "n_rows",
            "n_columns",
            "null_cells",
            "duplicate_rows",
            "score",
            "grade",
        ).alias("message"),
    )


def region_uplift(ds: Dataset, by: Sequence[str] = (), fx: DataFrame | None = None) -> DataFrame:
    f = _facts(ds, by, fx, REGIONS).where(F.col("n_regions") >= 2)
    uplift = rnd(F.greatest(F.lit(0.0), F.col("total") / F.col("n_regions") - F.col("weakest_value")), 2)
    return f.select(
        *by,
        "n_regions",
        "weakest",
        uplift.alias("uplift"),
        F.lit("neutral").alias("type"),
        F.format_string("Lifting %s to the average region would add %.2f.", F.col("weakest"), uplift).alias("message"),
    )


def skew(ds: Dataset, by: Sequence[str] = (), fx: DataFrame | None = None) -> DataFrame:
    f = _facts(ds, by, fx).where(F.col("skewness").isNotNull() & (F.abs("skewness") > SKEW_LIMIT))
    side = F.when(F.col("skewness") > 0, "right").otherwise("left")
    return f.select(
        *by,
        "skewness",
        side.alias("side"),
        F.lit("neutral").alias("type"),
        F.format_string("Sales per line are %s-skewed (skewness %.4f).", side, "skewness").alias("message"),
    )


# Findings in their order: name, rule, and the columns that hold its subject and value.
FINDINGS = (
    ("region_leader", region_leader, "region", "share_pct"),
    ("top_category", top_category, "top", "top_pct"),
    ("concentration", concentration, None, "top2_pct"),
    ("weak_region", weak_region, "region", "share_pct"),
    ("margin", margin, None, "margin_pct"),
    ("quality", quality_finding, None, "score"),
    ("region_uplift", region_uplift, "weakest", "uplift"),
    ("skew", skew, None, "skewness"),
)


def findings(ds: Dataset, by: Sequence[str], fx: DataFrame) -> DataFrame:
    """Every finding that applies, in one list per group: (by..., pos, finding, type, subject, value, message)."""
    listed = []
    for order, (name, rule, subject, value) in enumerate(FINDINGS):
        listed.append(
            rule(ds, by, fx).select(
                *by,
                F.lit(order).alias("_order"),
                F.lit(name).alias("finding"),
                "type",
                (F.col(subject) if subject else F.lit(None)).cast("string").alias("subject"),
                F.col(value).cast("double").alias("value"),
                "message",
            )
        )
    ranked = rank_within(reduce(DataFrame.unionByName, listed), by, ["_order"], "pos")
    return ranked.select(*by, "pos", "finding", "type", "subject", "value", "message")


def executive_summary(ds: Dataset, by: Sequence[str] = (), fx: DataFrame | None = None) -> DataFrame:
    """Up to five statements: (by..., pos, topic, subject, value, verdict, text)."""
    f = _facts(ds, by, fx, *PARTS)

    def stmt(topic: str, subject, value, verdict, text, when):
        s = F.struct(
            F.lit(topic).alias("topic"),
            subject.cast("string").alias("subject"),
            value.cast("double").alias("value"),
            verdict.cast("string").alias("verdict"),
            text.alias("text"),
        )
        return F.when(when, s)

    none = F.lit(None)
    lead_share = pct_or_zero("leader_value", "total", 1)
    top_share = pct_or_zero("top_value", "total", 1)
    verdict = F.when(F.col("margin_pct") >= MARGIN_BENCHMARK, "above").otherwise("below")
    items = F.array(
        stmt("revenue", none, F.col("total"), none, F.format_string("Total revenue is %.2f.", rnd("total", 2)), F.col("total") != 0),
        stmt("region", F.col("leader"), lead_share, none, F.format_string("%s is the top region with %.1f%% of revenue.", "leader", lead_share), F.col("leader").isNotNull()),
        stmt("category", F.col("top"), top_share, none, F.format_string("%s is the top category with %.1f%% of revenue.", "top", top_share), F.col("top").isNotNull()),
        stmt("margin", none, F.col("margin_pct"), verdict, F.format_string("Profit margin is %.1f%%, %s the 20%% benchmark.", "margin_pct", verdict), F.col("margin_pct").isNotNull()),
        stmt("quality", none, F.col("score"), none, F.format_string("Data quality scores %d (%s).", "score", "grade"), F.lit(True)),
    )
    listed = f.select(*by, F.posexplode(F.array_compact(items)).alias("_p", "_s"))
    return listed.select(*by, (F.col("_p") + 1).cast("int").alias("pos"), "_s.*")


def recommendations(ds: Dataset, by: Sequence[str] = (), fx: DataFrame | None = None) -> DataFrame:
    """Ordered actions: (by..., pos, action, subject, text)."""
    f = _facts(ds, by, fx, REGIONS, CATEGORIES)

    def item(action: str, subject, text, when):
        return F.when(when, F.struct(F.lit(action).alias("action"), subject.cast("string").alias("subject"), text.alias("text")))

    none = F.lit(None)
    low_margin = F.col("margin_pct").isNotNull() & (F.col("margin_pct") < MARGIN_BENCHMARK)
    concentrated = F.col("top2_pct") > CONCENTRATION_LIMIT
    items = F.array(
        item("invest_region", F.col("leader"), F.format_string("Invest further in %s, the strongest region.", "leader"), F.col("leader").isNotNull()),
        item("turnaround_region", F.col("weakest"), F.format_string("Build a turnaround plan for %s.", "weakest"), F.col("n_regions") >= 2),
        item("grow_category", F.col("top"), F.format_string("Grow %s, the leading category.", "top"), F.col("top").isNotNull()),
        item("audit_costs", none, F.lit("Audit costs: the margin is under the 20% benchmark."), low_margin),
        item("build_loyalty", none, F.lit("Margins are healthy: invest in customer loyalty."), ~low_margin | F.col("margin_pct").isNull()),
        item("diversify", none, F.lit("Diversify: two categories carry most sales."), concentrated),
        item("hold_mix", none, F.lit("Keep the current category mix."), ~concentrated),
    )
    listed = f.select(*by, F.posexplode(F.array_compact(items)).alias("_p", "_s"))
    return listed.select(*by, (F.col("_p") + 1).cast("int").alias("pos"), "_s.*")


def digest(ds: Dataset, by: Sequence[str] = (), columns: int = 14, sample_rows: int = 3) -> DataFrame:
    """A compact digest: one row per group with size, roles, quality, key figures of the first columns and sample rows as JSON.

    (by..., n_rows, n_columns, roles, score, grade, columns, sample) where
    ``columns`` is an array of per-column summaries (sum/mean/min/max/nulls
    for numeric, distinct/top three/nulls for text, the kind otherwise) and
    ``sample`` the first rows in ``order_by`` order as a JSON array.
    """
    d, keys = keyed(ds.df, by)
    cols = [(p, n, k) for p, n, k in ds.kinds if n not in by][:columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for p, n, k in cols:
        c = F.col(n)
        aggs.append((F.count(F.lit(1)) - F.count(c)).alias(f"_nulls{p}"))
        if k == NUMERIC:
            v = c.cast("double")
            aggs += [F.sum(v).alias(f"_sum{p}"), F.avg(v).alias(f"_mean{p}"), F.min(v).alias(f"_min{p}"), F.max(v).alias(f"_max{p}")]
        elif k == CATEGORICAL:
            aggs.append(F.approx_count_distinct(c).alias(f"_distinct{p}"))
    stats = agg_by(d, keys, *aggs)
    top3 = {}
    for p, n, k in cols:
        if k == CATEGORICAL:
            counts = d.where(F.col(n).isNotNull()).groupBy(*keys, n).agg(F.count(F.lit(1)).alias("_c"))
            ranked = rank_within(counts, keys, [F.col("_c").desc(), F.col(n).asc()], "_r").where(F.col("_r") <= 3)
            top3[p] = ranked.groupBy(*keys).agg(
                F.transform(F.sort_array(F.collect_list(F.struct("_r", F.col(n).cast("string").alias("v")))), lambda s: s["v"]).alias(f"_top{p}")
            )
    for p, frame in top3.items():
        stats = stats.join(frame, on=keys, how="left")
    summaries = []
    for p, n, k in cols:
        if k == NUMERIC:
            text = F.format_string(
                "%s: sum=%.2f mean=%.2f min=%.2f max=%.2f nulls=%d",
                F.lit(n), F.col(f"_sum{p}"), F.col(f"_mean{p}"), F.col(f"_min{p}"), F.col(f"_max{p}"), F.col(f"_nulls{p}"),
            )
        elif k == CATEGORICAL:
            text = F.format_string(
                "%s: distinct~%d top=%s nulls=%d", F.lit(n), F.col(f"_distinct{p}"), F.array_join(F.col(f"_top{p}"), ", "), F.col(f"_nulls{p}")
            )
        else:
            text = F.lit(f"{n}: {DATETIME if k == DATETIME else k}")
        summaries.append(text)
    first = rank_within(d, keys, [F.col(c) for c in ds.order_by] or [F.lit(0)], "_row").where(F.col("_row") <= sample_rows)
    sample = first.groupBy(*keys).agg(
        F.to_json(
            F.transform(F.sort_array(F.collect_list(F.struct("_row", F.struct(*[F.col(c) for c in ds.columns]).alias("r")))), lambda s: s["r"])
        ).alias("sample")
    )
    quality_row = quality(d, keys, ds.copy_key).select(*keys, "score", "grade")
    roles = F.to_json(F.create_map(*[x for role, name in ds.roles.as_dict().items() for x in (F.lit(role), F.lit(name))]))
    out = stats.join(quality_row, on=keys, how="left").join(sample, on=keys, how="left").select(
        *keys,
        F.col("_rows").alias("n_rows"),
        F.lit(len(ds.columns)).alias("n_columns"),
        roles.alias("roles"),
        "score",
        "grade",
        F.array(*summaries).alias("columns"),
        "sample",
    )
    return unkeyed(out, by)
