"""Serving the stored analysis requests: forecasts, outlier scans, regressions, growth, correlations and exports.

Every job serves all requests of one kind in one plan. Statistics are
computed once per (dataset, column) over the order lines of requested
datasets only (a semi-join prunes the rest) and joined to the requests.
Per-request detail rows -- histories and forecasts, outlier samples, sampled
points, exported files -- are written to a fresh folder under the shared
checkpoint folder (or a folder the caller names); the returned frame reports
one outcome per request.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.dataset import CATEGORICAL, DATETIME
from ledgerlens.functions.expressions import correlation_strength, month_label, month_start, rnd, sum0
from ledgerlens.operators import insights as ins
from ledgerlens.operators import profile as prof
from ledgerlens.operators import statistics as st
from ledgerlens.operators import timeseries as ts
from ledgerlens.operators.dashboard import kpis
from ledgerlens.plans.sql import ORDERS_CTE, PEARSON_SQL, ROW_NULLS_SQL, SCORE_SQL
from ledgerlens.plans.tables import DATASET_KEY, ORDER_KEY, ORDER_MEASURES, orders, orders_dataset, read_table
from ledgerlens.session import checkpoint_dir, checkpointed

BY = [DATASET_KEY]
DEFAULT_TARGET = "sales_amount"
DEFAULT_HORIZON = 6
MAX_HORIZON = 36
POINTS = 300
FIT_KEYS = [DATASET_KEY, "x_column", "y_column"]
# Of evenly spread 64-bit hashes, 1/8, 1/64 and so on lie below these.
HASH_LIMITS = [-(1 << 63) + (1 << (64 - 3 * k)) for k in range(1, 8)]
BROADCAST_ROWS = 2_000_000


def requests_of(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return read_table(spark, folder, "analysis_requests").where(F.col("kind") == kind)


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's detail rows, under the shared checkpoint folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerlens-runs/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def _is_measure(c: Column) -> Column:
    return c.isNotNull() & c.isin(*ORDER_MEASURES)


def _requested_lines(spark: SparkSession, folder: str, reqs: DataFrame) -> DataFrame:
    return orders(spark, folder).join(reqs.select(DATASET_KEY).distinct(), on=BY, how="left_semi")


def monthly_measure_series(lines: DataFrame, last_n: int = ts.HISTORY_MONTHS) -> DataFrame:
    """(dataset_id, column, idx, month, period, value): every measure's monthly sums per dataset.

    One grouped aggregate sums all measures per (dataset, month); only the
    aggregated rows are unpivoted, so the line table is read once.
    """
    monthly = lines.where(F.col("order_date").isNotNull()).groupBy(DATASET_KEY, month_start("order_date").alias("month")).agg(
        *[sum0(F.col(c).cast("double")).alias(c) for c in ORDER_MEASURES]
    )
    long = monthly.select(
        DATASET_KEY,
        "month",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in ORDER_MEASURES])),
    )
    keys = [DATASET_KEY, "column"]
    recent = long.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("month").desc()))).where(
        F.col("_r") <= last_n
    )
    return recent.select(
        *keys,
        (F.row_number().over(Window.partitionBy(*keys).orderBy("month")) - 1).cast("int").alias("idx"),
        "month",
        month_label("month").alias("period"),
        "value",
    )


# ---------------------------------------------------------------- forecasts


def serve_forecasts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One outcome row per forecast request; history and banded forecast rows are written to ``out_dir``.

    target defaults to sales_amount and must name a measure column
    ('bad_column'); method defaults to linear and must be linear, moving_avg
    or exponential ('bad_method'); horizon defaults to 6, clamped to 1..36;
    fewer than 6 observed months is 'too_short'.
    """
    reqs = requests_of(spark, folder, "forecast").select(
        "request_id",
        DATASET_KEY,
        F.coalesce("target_column", F.lit(DEFAULT_TARGET)).alias("target"),
        F.coalesce("method", F.lit(ts.LINEAR)).alias("method"),
        F.least(F.lit(MAX_HORIZON), F.greatest(F.lit(1), F.coalesce("periods", F.lit(DEFAULT_HORIZON)))).cast("int").alias("horizon"),
    )
    # Small (datasets x measures x 36 months) and used by both the detail write and the
    # summary: checkpointed once so the line table is aggregated once.
    history = checkpointed(monthly_measure_series(_requested_lines(spark, folder, reqs)))
    keys = [DATASET_KEY, "column"]
    fit = ts.series_fit(history, keys)
    valid_target = _is_measure(F.col("target"))
    valid_method = F.col("method").isin(*ts.METHODS)
    joined = reqs.join(fit.withColumnRenamed("column", "target"), on=[DATASET_KEY, "target"], how="left")
    n = F.when(valid_target, F.coalesce(F.col("n"), F.lit(0))).cast("int")
    status = (
        F.when(~valid_target, "bad_column")
        .when(~valid_method, "bad_method")
        .when(n < ts.MIN_HISTORY, "too_short")
        .otherwise("ok")
    )
    first = (
        F.when(F.col("method") == ts.LINEAR, F.col("a") + F.col("b") * F.col("n"))
        .when(F.col("method") == ts.MOVING_AVG, F.col("ma_mean"))
        .otherwise(F.col("level"))
    )
    outcome = joined.select("*", status.alias("status"), n.alias("n_history"))
    if out_dir is None:
        out_dir = output_folder(spark, "forecast_requests")
    _write_forecast_rows(outcome.where(F.col("status") == "ok"), history, out_dir)
    return outcome.select(
        "request_id",
        DATASET_KEY,
        "status",
        "target",
        "method",
        "horizon",
        "n_history",
        F.when(F.col("status") == "ok", rnd(first, 2)).alias("first_value"),
    )


def _write_forecast_rows(ok: DataFrame, history: DataFrame, out_dir: str) -> None:
    hist = ok.select("request_id", DATASET_KEY, F.col("target").alias("column")).join(history, on=[DATASET_KEY, "column"]).select(
        "request_id",
        F.lit("history").alias("row_kind"),
        F.col("idx").alias("step"),
        "period",
        "value",
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
    )
    steps = ok.select("*", F.explode(F.sequence(F.lit(1), F.col("horizon"))).alias("step"))
    parts = []
    for method in ts.METHODS:
        value, spread = ts.point_forecast(method)
        parts.append(
            steps.where(F.col("method") == method).select(
                "request_id",
                F.lit("forecast").alias("row_kind"),
                "step",
                month_label(F.add_months("last_month", F.col("step"))).alias("period"),
                rnd(value, 2).alias("value"),
                rnd(value - ts.BAND * spread, 2).alias("lower"),
                rnd(value + ts.BAND * spread, 2).alias("upper"),
            )
        )
    rows = hist
    for p in parts:
        rows = rows.unionByName(p)
    rows.write.mode("errorifexists").partitionBy("row_kind").parquet(out_dir)


# ---------------------------------------------------------------- outlier scans


def serve_outlier_scans(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row per outlier request: columns scanned, IQR and z totals, columns flagged.

    A named target must be a measure column ('bad_column'); otherwise all
    measure columns are scanned. Columns with fewer than 10 values are
    skipped. Per-column findings with sample values are written to ``out_dir``.
    """
    reqs = requests_of(spark, folder, "anomalies").select("request_id", DATASET_KEY, "target_column")
    lines = _requested_lines(spark, folder, reqs)
    # Findings and scanned columns are small (datasets x measures) and feed both the
    # detail write and the totals: checkpointed so the lines are scanned once each.
    found = checkpointed(st.outliers(lines, ORDER_MEASURES, [ORDER_KEY], by=BY))
    scanned = checkpointed(st.scanned_columns(lines, ORDER_MEASURES, by=BY))
    per_column = scanned.join(
        found.groupBy(DATASET_KEY, "column").agg(
            F.sum(F.when(F.col("method") == st.IQR, F.col("count"))).alias("iqr"),
            F.sum(F.when(F.col("method") == st.ZSCORE, F.col("count"))).alias("z"),
        ),
        on=[DATASET_KEY, "column"],
        how="left",
    )
    bad = F.col("target_column").isNotNull() & ~_is_measure(F.col("target_column"))
    wanted = reqs.where(~bad).select(
        "request_id",
        DATASET_KEY,
        F.explode(
            F.when(F.col("target_column").isNull(), F.array(*[F.lit(c) for c in ORDER_MEASURES])).otherwise(F.array("target_column"))
        ).alias("column"),
    )
    scans = wanted.join(per_column, on=[DATASET_KEY, "column"])
    totals = scans.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("columns_scanned"),
        F.coalesce(F.sum("iqr"), F.lit(0)).cast("long").alias("total_iqr"),
        F.coalesce(F.sum("z"), F.lit(0)).cast("long").alias("total_z"),
        F.count_if((F.coalesce("iqr", F.lit(0)) > 0) | (F.coalesce("z", F.lit(0)) > 0)).cast("int").alias("columns_flagged"),
    )
    if out_dir is None:
        out_dir = output_folder(spark, "outlier_requests")
    wanted.join(found, on=[DATASET_KEY, "column"]).write.mode("errorifexists").parquet(out_dir)
    out = reqs.join(totals, on="request_id", how="left").select(
        "request_id",
        DATASET_KEY,
        F.when(bad, "bad_column").otherwise("ok").alias("status"),
        *[
            F.when(bad, F.lit(None)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast(t).alias(c)
            for c, t in (("columns_scanned", "int"), ("total_iqr", "long"), ("total_z", "long"), ("columns_flagged", "int"))
        ],
    )
    return out


# ---------------------------------------------------------------- regressions


def serve_regressions(spark: SparkSession, folder: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """One row per regression request: OLS of y on x over the dataset's complete pairs.

    Both columns must be measure columns ('bad_column'); fewer than 10 pairs
    is 'too_few'. Up to 300 sampled points per request are written to ``out_dir``.
    """
    reqs = requests_of(spark, folder, "regression").select("request_id", DATASET_KEY, "x_column", "y_column")
    bad = ~(_is_measure(F.col("x_column")) & _is_measure(F.col("y_column")))
    good = reqs.where(~bad)
    lines = orders(spark, folder)
    pairs = _requested_pairs(lines, checkpointed(good.select(*FIT_KEYS).distinct()), seed)
    x, y = F.col("x"), F.col("y")
    fits = checkpointed(
        pairs.groupBy(*FIT_KEYS).agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope(y, x).alias("b"),
            F.regr_intercept(y, x).alias("a"),
            st.pearson(x, y).alias("r"),
            *[F.count_if(F.col("_h") < limit).alias(f"below{i}") for i, limit in enumerate(HASH_LIMITS)],
        )
    )
    joined = reqs.join(fits, on=FIT_KEYS, how="left")
    n = F.coalesce(F.col("n"), F.lit(0).cast("long"))
    status = F.when(bad, "bad_column").when(n < st.MIN_VALUES, "too_few").otherwise("ok")
    ok = status == "ok"
    p = st.t_test_p_value(F.col("r"), n)
    out = joined.select(
        "request_id",
        DATASET_KEY,
        status.alias("status"),
        F.when(~bad, n).alias("n"),
        F.when(ok, rnd("b", 6)).alias("slope"),
        F.when(ok, rnd("a", 6)).alias("intercept"),
        F.when(ok, rnd(F.col("r") * F.col("r"), 4)).alias("r2"),
        F.when(ok, rnd(p, 6)).alias("p_value"),
    )
    if out_dir is None:
        out_dir = output_folder(spark, "regression_requests")
    _write_points(lines, good, fits, out_dir, seed)
    return out


def _beside(small: DataFrame) -> DataFrame:
    """``small`` as the side of a join with order lines: broadcast unless it has very many rows."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def _requested_pairs(lines: DataFrame, combos: DataFrame, seed: int) -> DataFrame:
    """Complete pairs ``x``, ``y`` of each (dataset, x_column, y_column) in ``combos``, with the line's seeded hash."""

    def value(name: str) -> Column:
        found = F.lit(None).cast("double")
        for c in ORDER_MEASURES:
            found = F.when(F.col(name) == c, F.col(c).cast("double")).otherwise(found)
        return found

    cells = lines.select(DATASET_KEY, F.xxhash64(F.lit(seed), ORDER_KEY).alias("_h"), *ORDER_MEASURES).join(_beside(combos), on=BY)
    others = [c for c in combos.columns if c not in FIT_KEYS]
    pairs = cells.select(*FIT_KEYS, *others, "_h", value("x_column").alias("x"), value("y_column").alias("y"))
    return pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _write_points(lines: DataFrame, good: DataFrame, fits: DataFrame, out_dir: str, seed: int) -> None:
    """Up to 300 complete pairs per (dataset, x, y) with the smallest seeded hashes, joined to the requests.

    Only pairs below the lowest limit that leaves enough of them are sorted.
    """
    limit = F.lit(None).cast("long")
    for i, value in enumerate(HASH_LIMITS):
        limit = F.when(F.col(f"below{i}") >= POINTS, F.lit(value)).otherwise(limit)
    pairs = _requested_pairs(lines, fits.select(*FIT_KEYS, limit.alias("_limit")), seed)
    pairs = pairs.where(F.col("_limit").isNull() | (F.col("_h") < F.col("_limit"))).drop("_limit")
    w = Window.partitionBy(*FIT_KEYS).orderBy("_h", "x", "y")
    picked = pairs.withColumn("point", F.row_number().over(w)).where(F.col("point") <= POINTS)
    good.join(picked, on=FIT_KEYS).select(
        "request_id", "point", rnd("x", 4).alias("x"), rnd("y", 4).alias("y")
    ).write.mode("errorifexists").parquet(out_dir)


# ---------------------------------------------------------------- growth and correlations


def serve_growth(spark: SparkSession, folder: str) -> DataFrame:
    """One row per growth request: periods, mean monthly growth and compound growth of the target."""
    reqs = requests_of(spark, folder, "growth").select(
        "request_id", DATASET_KEY, F.coalesce("target_column", F.lit(DEFAULT_TARGET)).alias("target")
    )
    history = monthly_measure_series(_requested_lines(spark, folder, reqs))
    summary = ts.growth_summary(history, by=[DATASET_KEY, "column"]).withColumnRenamed("column", "target")
    joined = reqs.join(summary, on=[DATASET_KEY, "target"], how="left")
    valid = _is_measure(F.col("target"))
    status = F.when(~valid, "bad_column").when(F.col("n_periods").isNull(), "too_short").otherwise("ok")
    ok = status == "ok"
    return joined.select(
        "request_id",
        DATASET_KEY,
        status.alias("status"),
        F.when(ok, F.col("n_periods")).alias("n_periods"),
        F.when(ok, F.col("avg_growth")).alias("avg_growth"),
        F.when(ok, F.col("compound_growth")).alias("compound_growth"),
    )


def serve_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """The five strongest measure correlations of each request's dataset, or one 'too_few' row."""
    reqs = requests_of(spark, folder, "correlation").select("request_id", DATASET_KEY)
    lines = _requested_lines(spark, folder, reqs)
    top = st.top_correlations(lines, ORDER_MEASURES, by=BY, k=5, min_complete=0)
    complete = lines.groupBy(DATASET_KEY).agg(
        F.count_if(st._all_present(ORDER_MEASURES)).alias("complete")
    )
    gate = reqs.join(complete, on=BY, how="left").withColumn("complete", F.coalesce("complete", F.lit(0)))
    ok = gate.where(F.col("complete") >= st.MIN_VALUES).join(top.drop("complete"), on=BY).select(
        "request_id", "rank", F.lit("ok").alias("status"), "col1", "col2", "r", correlation_strength("r").alias("strength")
    )
    few = gate.where(F.col("complete") < st.MIN_VALUES).select(
        "request_id",
        F.lit(0).alias("rank"),
        F.lit("too_few").alias("status"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("col1", "string"), ("col2", "string"), ("r", "double"), ("strength", "string"))],
    )
    return ok.unionByName(few)


# ---------------------------------------------------------------- exports


def _export_requests(spark: SparkSession, folder: str, kind: str, suffix: str) -> DataFrame:
    reqs = requests_of(spark, folder, kind).select("request_id", DATASET_KEY)
    names = read_table(spark, folder, "datasets").select(DATASET_KEY, "file_name")
    return reqs.join(names, on=BY, how="left").select(
        "request_id", DATASET_KEY, F.replace(F.col("file_name"), F.lit(".csv"), F.lit(suffix)).alias("file_name")
    )


CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def serve_csv_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write each export request's cleaned rows as CSV with a header, one folder per request.

    Rows are brought together by dataset first, so that each folder holds a few
    files of even size; a dataset without lines gives a file with the header
    alone. Rows with at least one present cell are written, repeated rows kept, text
    untouched, NaN as an empty field. Returns the file name, rows and columns
    written per request.
    """
    reqs = _export_requests(spark, folder, "export_csv", "_clean.csv")
    lines = orders(spark, folder)
    cols = lines.columns
    kept = lines.where(F.greatest(*[F.col(c).isNotNull() for c in cols]))
    if out_dir is None:
        out_dir = output_folder(spark, "csv_exports")
    wanted = _beside(checkpointed(reqs.select("request_id", DATASET_KEY)))
    # Lines are shuffled once, by dataset, and only then repeated for each request.
    rows = kept.hint("rebalance", DATASET_KEY).join(wanted, on=BY).select("request_id", *cols)
    rows.write.mode("errorifexists").partitionBy("request_id").options(**CSV_WRITE_OPTIONS).csv(out_dir)
    empty = reqs.join(kept.select(DATASET_KEY), on=BY, how="left_anti").select("request_id", F.lit(",".join(cols)).alias("value"))
    empty.write.mode("append").partitionBy("request_id").text(out_dir)
    counts = kept.join(reqs.select(DATASET_KEY).distinct(), on=BY, how="left_semi").groupBy(DATASET_KEY).agg(
        F.count(F.lit(1)).alias("rows_written")
    )
    return reqs.join(counts, on=BY, how="left").select(
        "request_id",
        DATASET_KEY,
        "file_name",
        F.coalesce("rows_written", F.lit(0).cast("long")).alias("rows_written"),
        F.lit(len(cols)).alias("columns_written"),
    )


def serve_json_exports(spark: SparkSession, folder: str, generated_at: _dt.datetime, out_dir: str | None = None) -> DataFrame:
    """Write one JSON document per export request with meta, KPIs, profile and findings of its dataset.

    Every part is computed once per dataset (``by=["dataset_id"]``), nested
    into bounded arrays (at most one element per KPI, column or finding) and
    joined to the requests. Parts whose aggregates fit together share one pass
    over the lines.
    """
    reqs = _export_requests(spark, folder, "export_json", "_analysis.json")
    ds = orders_dataset(spark, folder)
    needed = reqs.select(DATASET_KEY).distinct()
    ds = dataclasses.replace(ds, df=ds.df.join(needed, on=BY, how="left_semi"))
    cells = [c for c in ds.columns if c not in BY]
    stats = checkpointed(ds.df.groupBy(*BY).agg(*prof.presence(cells), *prof.moments(ds.measures), *ins.totals(ds)))
    spreads = prof.with_quartiles(ds.df, ds.measures, BY, prof.pair_moments(ds.measures))
    fx = checkpointed(ins.facts(ds, BY, stats=stats))
    meta = fx.select(DATASET_KEY, "n_rows", "n_columns", "null_cells", "duplicate_rows", "score", "grade")
    text = [name for _, name, kind in ds.kinds if kind == CATEGORICAL]
    stamps = [name for _, name, kind in ds.kinds if kind == DATETIME]
    profile = {
        "columns": prof.null_profile(ds.df, BY, stats=stats),
        "numeric": prof.numeric_stats(ds.df, ds.measures, BY, stats),
        "quartiles": prof.quartile_stats(ds.df, ds.measures, BY, spreads),
        "text": prof.categorical_stats(ds.df, text, BY),
        "dates": prof.datetime_stats(ds.df, stamps, BY),
        "correlations": prof.correlation_matrix(ds.df, ds.measures, BY, stats=spreads).drop("i", "j"),
    }
    insights = {
        "findings": ins.findings(ds, BY, fx),
        "summary": ins.executive_summary(ds, BY, fx),
        "recommendations": ins.recommendations(ds, BY, fx),
    }
    doc = meta
    for name, part in {"kpis": kpis(ds, BY, fx=fx), **profile, **insights}.items():
        record = F.struct(*[c for c in part.columns if c != DATASET_KEY])
        doc = doc.join(part.groupBy(DATASET_KEY).agg(F.sort_array(F.collect_list(record)).alias(name)), on=BY, how="left")
    stamp = F.lit(generated_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    if out_dir is None:
        out_dir = output_folder(spark, "json_exports")
    docs = reqs.join(doc, on=BY, how="left").select(
        "request_id",
        F.struct(
            F.col("file_name").alias("file"),
            DATASET_KEY,
            F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"),
            "n_columns",
            F.col("score").alias("quality_score"),
            "grade",
            stamp.alias("generated_at"),
            F.struct(*[F.lit(name).alias(role) for role, name in ds.roles.as_dict().items()]).alias("roles"),
        ).alias("meta"),
        "kpis",
        F.struct(*profile).alias("profile"),
        F.struct(*insights).alias("insights"),
    )
    docs.write.mode("errorifexists").partitionBy("request_id").json(out_dir)
    return reqs.join(meta, on=BY, how="left").select(
        "request_id",
        DATASET_KEY,
        "file_name",
        F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows"),
        F.lit(len(ds.columns)).alias("n_columns"),
        F.col("score").alias("quality_score"),
        stamp.alias("generated_at"),
    )


def latest_export_time(spark: SparkSession, folder: str) -> _dt.datetime:
    """The time of the latest JSON export request: a repeatable generation time for a batch run."""
    row = requests_of(spark, folder, "export_json").agg(F.max("requested_at").alias("t")).first()
    return row["t"] or _dt.datetime(1970, 1, 1)


# ---------------------------------------------------------------- registered jobs


def forecast_request_runs(spark: SparkSession, folder: str) -> DataFrame:
    return serve_forecasts(spark, folder)


def anomaly_request_runs(spark: SparkSession, folder: str) -> DataFrame:
    return serve_outlier_scans(spark, folder)


def regression_request_runs(spark: SparkSession, folder: str) -> DataFrame:
    return serve_regressions(spark, folder)


def growth_request_runs(spark: SparkSession, folder: str) -> DataFrame:
    return serve_growth(spark, folder)


def correlation_request_runs(spark: SparkSession, folder: str) -> DataFrame:
    return serve_correlations(spark, folder)


def clean_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    return serve_csv_exports(spark, folder)


def analysis_json_exports(spark: SparkSession, folder: str) -> DataFrame:
    """JSON exports stamped with the time of the latest export request, so reruns agree."""
    return serve_json_exports(spark, folder, latest_export_time(spark, folder))


# ---------------------------------------------------------------- result SQL

_MEASURE_LIST = "(" + ", ".join(f"'{c}'" for c in ORDER_MEASURES) + ")"

MEASURE_HISTORY_CTE = f"""{ORDERS_CTE},
mm AS (SELECT dataset_id, date_trunc('month', order_date)::DATE AS month,
  {", ".join(f"coalesce(sum({c}), 0)::DOUBLE AS {c}" for c in ORDER_MEASURES)}
  FROM orders WHERE order_date IS NOT NULL GROUP BY ALL),
u AS (UNPIVOT mm ON {", ".join(ORDER_MEASURES)} INTO NAME col VALUE value),
m AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY dataset_id, col ORDER BY month DESC) <= 36),
h AS (SELECT dataset_id, col, row_number() OVER (PARTITION BY dataset_id, col ORDER BY month) - 1 AS idx, value FROM m),
hn AS (SELECT dataset_id, col, count(*) AS n FROM h GROUP BY ALL)"""

FORECAST_REQUEST_RUNS_SQL = f"""WITH {MEASURE_HISTORY_CTE},
f AS (SELECT dataset_id, col, any_value(n) AS n, regr_intercept(value, idx) AS a, regr_slope(value, idx) AS b,
  sum(value * CASE WHEN idx = 0 THEN power(0.7, n - 1) ELSE 0.3 * power(0.7, n - 1 - idx) END) AS level,
  avg(value) FILTER (WHERE idx >= n - least(3, n - 1)) AS ma FROM h JOIN hn USING (dataset_id, col) GROUP BY ALL),
r AS (SELECT request_id, dataset_id, coalesce(target_column, 'sales_amount') AS target, coalesce(method, 'linear') AS method,
  least(36, greatest(1, coalesce(periods, 6)))::INT AS horizon FROM analysis_requests WHERE kind = 'forecast'),
j AS (SELECT r.*, CASE WHEN target IN {_MEASURE_LIST} THEN coalesce(f.n, 0) END::INT AS n_history, f.a, f.b, f.level, f.ma, f.n
  FROM r LEFT JOIN f ON f.dataset_id = r.dataset_id AND f.col = r.target),
s AS (SELECT *, CASE WHEN target NOT IN {_MEASURE_LIST} THEN 'bad_column'
  WHEN method NOT IN ('linear', 'moving_avg', 'exponential') THEN 'bad_method'
  WHEN n_history < 6 THEN 'too_short' ELSE 'ok' END AS status FROM j)
SELECT request_id, dataset_id, status, target, method, horizon, n_history,
  CASE WHEN status = 'ok' THEN round_even(CASE method WHEN 'linear' THEN a + b * n WHEN 'moving_avg' THEN ma ELSE level END, 2) END AS first_value
FROM s"""

ANOMALY_REQUEST_RUNS_SQL = f"""WITH {ORDERS_CTE},
u AS (UNPIVOT (SELECT dataset_id, {", ".join(f"{c}::DOUBLE AS {c}" for c in ORDER_MEASURES)} FROM orders)
  ON {", ".join(ORDER_MEASURES)} INTO NAME col VALUE v),
s AS (SELECT dataset_id, col, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, avg(v) AS m,
  stddev_pop(v) AS sd FROM u GROUP BY ALL),
c AS (SELECT u.dataset_id, u.col, count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS iqr,
  count(*) FILTER (WHERE sd > 0 AND abs((v - m) / sd) > 3) AS z FROM u JOIN s USING (dataset_id, col) WHERE s.n >= 10 GROUP BY ALL),
r AS (SELECT request_id, dataset_id, target_column, target_column IS NOT NULL AND target_column NOT IN {_MEASURE_LIST} AS bad
  FROM analysis_requests WHERE kind = 'anomalies'),
w AS (SELECT request_id, dataset_id, unnest(CASE WHEN target_column IS NULL THEN [{", ".join(f"'{c}'" for c in ORDER_MEASURES)}]
  ELSE [target_column] END) AS col FROM r WHERE NOT bad),
t AS (SELECT request_id, count(*) AS scanned, sum(iqr) AS ti, sum(z) AS tz, count(*) FILTER (WHERE iqr > 0 OR z > 0) AS flagged
  FROM w JOIN c USING (dataset_id, col) GROUP BY 1)
SELECT r.request_id, r.dataset_id, CASE WHEN bad THEN 'bad_column' ELSE 'ok' END AS status,
  CASE WHEN NOT bad THEN coalesce(scanned, 0) END::INT AS columns_scanned, CASE WHEN NOT bad THEN coalesce(ti, 0) END::BIGINT AS total_iqr,
  CASE WHEN NOT bad THEN coalesce(tz, 0) END::BIGINT AS total_z, CASE WHEN NOT bad THEN coalesce(flagged, 0) END::INT AS columns_flagged
FROM r LEFT JOIN t USING (request_id)"""

GROWTH_REQUEST_RUNS_SQL = f"""WITH {MEASURE_HISTORY_CTE},
g AS (SELECT dataset_id, col, idx, value, lag(value) OVER (PARTITION BY dataset_id, col ORDER BY idx) AS prev FROM h),
gr AS (SELECT dataset_id, col, round_even(avg(CASE WHEN prev <> 0 THEN round_even((value - prev) / prev * 100, 2) END), 2) AS avg_growth
  FROM g WHERE prev IS NOT NULL GROUP BY ALL),
e AS (SELECT dataset_id, col, count(*) AS n, arg_min(value, idx) AS first, arg_max(value, idx) AS last FROM h GROUP BY ALL),
r AS (SELECT request_id, dataset_id, coalesce(target_column, 'sales_amount') AS target FROM analysis_requests WHERE kind = 'growth'),
j AS (SELECT r.*, e.n, e.first, e.last, gr.avg_growth,
  CASE WHEN target NOT IN {_MEASURE_LIST} THEN 'bad_column' WHEN coalesce(e.n, 0) < 3 THEN 'too_short' ELSE 'ok' END AS status
  FROM r LEFT JOIN e ON e.dataset_id = r.dataset_id AND e.col = r.target
  LEFT JOIN gr ON gr.dataset_id = r.dataset_id AND gr.col = r.target)
SELECT request_id, dataset_id, status, CASE WHEN status = 'ok' THEN n END::INT AS n_periods,
  CASE WHEN status = 'ok' THEN avg_growth END AS avg_growth,
  CASE WHEN status = 'ok' AND first > 0 AND last >= 0 THEN round_even((power(last / first, 1.0 / (n - 1)) - 1) * 100, 2) END AS compound_growth
FROM j"""

def _pairs_by_dataset_sql() -> str:
    parts = []
    for i, a in enumerate(ORDER_MEASURES):
        for j in range(i + 1, len(ORDER_MEASURES)):
            b = ORDER_MEASURES[j]
            parts.append(
                f"SELECT dataset_id, '{a}' AS col1, '{b}' AS col2, {i} AS i, {j} AS j, "
                f"round_even({PEARSON_SQL.format(y=b, x=a)}, 4) AS r "
                f"FROM orders GROUP BY 1"
            )
    return " UNION ALL ".join(parts)


CORRELATION_REQUEST_RUNS_SQL = f"""WITH {ORDERS_CTE}, p AS ({_pairs_by_dataset_sql()}),
g AS (SELECT dataset_id, count(*) FILTER (WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ORDER_MEASURES)}) AS complete FROM orders GROUP BY 1),
top AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY abs(r) DESC, i, j) AS rank FROM p WHERE r IS NOT NULL QUALIFY rank <= 5),
r AS (SELECT request_id, dataset_id, coalesce(g.complete, 0) AS complete FROM analysis_requests LEFT JOIN g USING (dataset_id)
  WHERE kind = 'correlation')
SELECT request_id, rank::INT AS rank, 'ok' AS status, col1, col2, top.r,
  CASE WHEN abs(top.r) >= 0.9 THEN 'very strong' WHEN abs(top.r) >= 0.7 THEN 'strong' WHEN abs(top.r) >= 0.5 THEN 'moderate'
    WHEN abs(top.r) >= 0.3 THEN 'weak' ELSE 'negligible' END AS strength
FROM r JOIN top USING (dataset_id) WHERE complete >= 10
UNION ALL SELECT request_id, 0, 'too_few', NULL, NULL, NULL, NULL FROM r WHERE complete < 10"""

CLEAN_CSV_EXPORTS_SQL = """SELECT request_id, r.dataset_id, replace(d.file_name, '.csv', '_clean.csv') AS file_name,
  (SELECT count(*) FROM retail_orders o WHERE o.dataset_id = r.dataset_id) AS rows_written, 19 AS columns_written
FROM analysis_requests r LEFT JOIN datasets d USING (dataset_id) WHERE kind = 'export_csv'"""

ANALYSIS_JSON_EXPORTS_SQL = f"""WITH {ORDERS_CTE},
t AS (SELECT dataset_id, count(*) AS n_rows, sum({ROW_NULLS_SQL}) AS null_cells FROM orders GROUP BY 1),
d AS (SELECT dataset_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM retail_orders) GROUP BY 1)
SELECT request_id, r.dataset_id, replace(ds.file_name, '.csv', '_analysis.json') AS file_name, coalesce(n_rows, 0) AS n_rows,
  19 AS n_columns, {SCORE_SQL.format(nulls="null_cells", cells="n_rows * 19", dups="(n_rows - distinct_rows)", rows="n_rows")} AS quality_score,
  (SELECT max(requested_at) FROM analysis_requests WHERE kind = 'export_json') AS generated_at
FROM analysis_requests r LEFT JOIN datasets ds USING (dataset_id) LEFT JOIN t USING (dataset_id) LEFT JOIN d USING (dataset_id)
WHERE kind = 'export_json'"""
