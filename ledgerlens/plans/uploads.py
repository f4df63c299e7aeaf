"""Jobs over the raw CSV uploads: validation, parsing, cleaning, and the full analysis of every accepted upload.

Uploads differ in their columns, so the roles that columns play are data: one
small table by upload. Each analysis is one plan over the rows of all uploads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.dataset import ROLE_NAMES, Dataset, Roles
from ledgerlens.functions.expressions import pct, pearson, rnd
from ledgerlens.operators import dashboard as dash
from ledgerlens.operators import insights as ins
from ledgerlens.operators import timeseries as ts
from ledgerlens.operators.roles import role_columns
from ledgerlens.plans.requests import output_folder
from ledgerlens.plans.tables import read_table, spread
from ledgerlens.session import checkpointed
from ledgerlens.sources import uploads as up

FILE_KEY = "file_id"
BY = [FILE_KEY]
HORIZON = 6
UPLOAD_ROLES = Roles(**{role: role for role in ROLE_NAMES})


def uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """The raw uploads, spread by file so that files are decoded and split in parallel."""
    return spread(read_table(spark, folder, "uploaded_files"), FILE_KEY)


def upload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each upload before parsing: bad_type, too_large, empty or accepted."""
    return up.validate(uploaded_files(spark, folder)).select(FILE_KEY, "session_id", "status", "size_bytes")


def session_current_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Per session, the accepted upload currently holding its dataset, and how many were accepted."""
    return up.latest_upload_per_session(uploaded_files(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding, separator, header width, rows kept and long rows dropped per accepted upload."""
    return up.scan(uploaded_files(spark, folder)).select(FILE_KEY, "encoding", "delimiter", "n_fields", "n_rows", "n_dropped_long")


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Header names of each accepted upload, trimmed with spaces turned into underscores."""
    return up.normalized_names(up.scanned_files(uploaded_files(spark, folder)))


@dataclass(frozen=True)
class CleanUploads:
    """All accepted uploads after cleaning, materialized once for every analysis.

    ``files`` has one row per accepted upload, ``kinds`` one per remaining
    column, ``roles`` one per upload with a remaining column, and ``rows`` one
    per data line with its typed cells.
    """

    files: DataFrame
    kinds: DataFrame
    roles: DataFrame
    rows: DataFrame

    def having(self, *roles: str) -> DataFrame:
        """Uploads with a column in each of ``roles``."""
        return self.roles.where(" AND ".join(f"{role} IS NOT NULL" for role in roles)).select(FILE_KEY)

    def lacking(self, role: str) -> DataFrame:
        return self.roles.where(F.col(role).isNull()).select(FILE_KEY)


def clean_uploads(spark: SparkSession, folder: str) -> CleanUploads:
    files = uploaded_files(spark, folder)
    accepted = checkpointed(up.accepted(files).select(FILE_KEY, "session_id", "file_name"))
    names = up.normalized_names(up.scanned_files(files))
    raw = checkpointed(up.raw_rows(up.scanned_lines(files)))
    kinds = checkpointed(up.column_kinds(raw, names))
    return CleanUploads(accepted, kinds, checkpointed(role_columns(kinds, BY)), checkpointed(up.typed_rows(raw, kinds)))


def _kinds(spark: SparkSession, folder: str) -> DataFrame:
    files = uploaded_files(spark, folder)
    return up.column_kinds(up.raw_rows(up.scanned_lines(files)), up.normalized_names(up.scanned_files(files)))


def upload_column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of every column with values in each accepted upload, with the share of cells that parse."""
    return _kinds(spark, folder).select(FILE_KEY, "position", "name", "kind", "parsed_pct")


def upload_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Business roles of each accepted upload from its column names and kinds; all null without values."""
    found = role_columns(_kinds(spark, folder), BY)
    files = up.accepted(uploaded_files(spark, folder)).select(FILE_KEY)
    return files.join(found, FILE_KEY, "left").select(FILE_KEY, *[F.col(role)["name"].alias(role) for role in ROLE_NAMES])


def upload_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and grade of each accepted upload after cleaning."""
    clean = clean_uploads(spark, folder)
    return up.upload_quality(clean.rows, clean.kinds, clean.files)


def _stored(df: DataFrame, place: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(place)
    return df.sparkSession.read.parquet(place)


def _unique_names(kinds: DataFrame) -> DataFrame:
    """``kinds`` with ``field``: the name, numbered from the second column of that name on."""
    copy = F.row_number().over(Window.partitionBy(FILE_KEY, "name").orderBy("position"))
    return kinds.withColumn("field", F.when(copy == 1, F.col("name")).otherwise(F.concat("name", F.lit("_"), copy.cast("string"))))


def table_rows(clean: CleanUploads) -> DataFrame:
    """(file_id, row_no, record): every row of every upload as one typed record.

    ``record`` is a variant, so each upload keeps its own columns: numbers are
    doubles, dates timestamps, the rest text, and missing values null. Read a
    column with ``try_variant_get(record, '$.Sales', 'double')``.
    """
    fields = _unique_names(clean.kinds).groupBy(FILE_KEY).agg(F.sort_array(F.collect_list(F.struct("position", "field"))).alias("_fields"))

    def value(cell: Column) -> Column:
        variants = [cell[kind].cast("variant") for kind in ("number", "timestamp", "text")]
        return F.coalesce(*variants)

    named = F.map_from_arrays(F.transform("_fields", lambda f: f["field"]), F.transform("cells", value))
    return clean.rows.join(fields, FILE_KEY).select(FILE_KEY, "row_no", F.to_variant_object(named).alias("record"))


def clean_uploaded_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store every accepted upload as a cleaned table of typed records and return the stored rows.

    The rows go to ``out_dir`` as Parquet (a new folder under the shared
    checkpoint folder by default).
    """
    return _stored(table_rows(clean_uploads(spark, folder)), out_dir or output_folder(spark, "clean_uploads"))


def column_profile(clean: CleanUploads) -> DataFrame:
    """One record per column of every upload with the statistics of its kind.

    An upload holds at most 50 MiB, so the values of one column always fit
    into one task and exact percentiles need no further care.
    """
    cells = up.typed_cells(clean.rows)
    place = [FILE_KEY, "position"]
    value = F.col("number")
    numbers = cells.where(value.isNotNull())
    moments = numbers.groupBy(*place).agg(
        F.sum(value).alias("sum"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.skewness(value).alias("skewness"),
        F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    )
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    fences = moments.select(*place, (q1 - 1.5 * (q3 - q1)).alias("_low"), (q3 + 1.5 * (q3 - q1)).alias("_high"))
    outliers = numbers.join(fences, place).groupBy(*place).agg(F.count_if((value < F.col("_low")) | (value > F.col("_high"))).alias("outliers"))
    labels = cells.where(F.col("text").isNotNull()).groupBy(*place, "text").agg(F.count(F.lit(1)).alias("_n"))
    texts = labels.groupBy(*place).agg(
        F.count(F.lit(1)).alias("_texts"), F.sum("_n").alias("_all"), F.min(F.struct((-F.col("_n")).alias("n"), "text")).alias("_top")
    )
    dates = cells.where(F.col("timestamp").isNotNull()).groupBy(*place).agg(
        F.count_distinct("timestamp").alias("_dates"), F.min("timestamp").cast("date").alias("first_date"), F.max("timestamp").cast("date").alias("last_date")
    )
    present = cells.groupBy(*place).agg(F.count(F.lit(1)).alias("_present"))
    sizes = clean.rows.groupBy(FILE_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    joined = clean.kinds.join(sizes, FILE_KEY)
    for part in (present, moments, outliers, texts, dates):
        joined = joined.join(part, place, "left")
    filled = F.coalesce("_present", F.lit(0).cast("long"))
    return joined.select(
        FILE_KEY,
        "position",
        "name",
        "kind",
        filled.alias("non_null"),
        (F.col("_rows") - filled).alias("null_count"),
        pct(F.col("_rows") - filled, "_rows", 2).alias("null_pct"),
        *[rnd(name, 4).alias(name) for name in ("sum", "mean", "std", "min", "max", "skewness")],
        *[rnd(F.col("_q")[i], 4).alias(name) for i, name in enumerate(("q1", "median", "q3"))],
        "outliers",
        F.coalesce("_texts", "_dates").alias("distinct_values"),
        F.col("_top.text").alias("top_value"),
        pct(-F.col("_top.n"), "_all", 2).alias("top_value_pct"),
        "first_date",
        "last_date",
    )


def column_correlations(clean: CleanUploads) -> DataFrame:
    """(file_id, position1, position2, n, r): Pearson r of every pair of numeric columns on its complete rows."""
    numbers = F.filter(
        F.transform("cells", lambda cell, i: F.struct((i + 1).alias("position"), cell["number"].alias("value"))), lambda c: c["value"].isNotNull()
    )

    def pairs(a: Column) -> Column:
        later = F.filter("_numbers", lambda b: b["position"] > a["position"])
        return F.transform(
            later,
            lambda b: F.struct(a["position"].alias("position1"), b["position"].alias("position2"), a["value"].alias("x"), b["value"].alias("y")),
        )

    listed = clean.rows.select(FILE_KEY, numbers.alias("_numbers")).select(FILE_KEY, F.inline(F.flatten(F.transform("_numbers", pairs))))
    return listed.groupBy(FILE_KEY, "position1", "position2").agg(F.count(F.lit(1)).alias("n"), rnd(pearson("x", "y"), 4).alias("r"))


def upload_profile(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Full profile of every accepted upload, stored with the correlations of its numeric columns."""
    clean = clean_uploads(spark, folder)
    out_dir = out_dir or output_folder(spark, "upload_profile")
    _stored(column_correlations(clean), f"{out_dir}/correlations")
    return _stored(column_profile(clean), f"{out_dir}/profile")


def role_dataset(clean: CleanUploads, *needed: str) -> Dataset:
    """The rows of all uploads with a column in each ``needed`` role, under one schema of roles."""
    rows = up.role_rows(clean.rows, clean.roles)
    if needed:
        rows = rows.join(clean.having(*needed), FILE_KEY, "left_semi")
    return Dataset(df=rows, roles=UPLOAD_ROLES, measures=("revenue", "profit"), order_by=("row_no",))


def upload_facts(clean: CleanUploads) -> DataFrame:
    """The facts row of every accepted upload; what its columns don't give is null."""
    quality = up.upload_quality(clean.rows, clean.kinds, clean.files)
    facts = ins.facts(role_dataset(clean), BY, quality_rows=quality)
    known = clean.roles.select(FILE_KEY, F.col("revenue").isNotNull().alias("_revenue"), F.col("profit").isNotNull().alias("_profit"))
    found = facts.join(known, FILE_KEY, "left")
    by_revenue = ["total", "margin_pct", "n_regions", "leader", "leader_value", "weakest", "top", "top_value", "second", "top2_pct"]
    nulled = {name: F.when(F.col("_revenue"), F.col(name)) for name in by_revenue}
    nulled["profit"] = F.when(F.col("_profit"), F.col("profit"))
    nulled["margin_pct"] = F.when(F.col("_revenue") & F.col("_profit"), F.col("margin_pct"))
    return found.withColumns(nulled).drop("_revenue", "_profit")


def _store_findings(facts: DataFrame, out_dir: str) -> DataFrame:
    ds = Dataset(df=facts, roles=UPLOAD_ROLES, measures=())
    _stored(ins.executive_summary(ds, BY, facts), f"{out_dir}/summary")
    _stored(ins.recommendations(ds, BY, facts), f"{out_dir}/recommendations")
    return _stored(ins.findings(ds, BY, facts), f"{out_dir}/findings")


def upload_findings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rule-based findings of every accepted upload, stored with its summary statements and recommendations."""
    facts = checkpointed(upload_facts(clean_uploads(spark, folder)))
    stored = _store_findings(facts, out_dir or output_folder(spark, "upload_findings"))
    return stored.drop("message")


def upload_kpis(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Headline KPI cards of every accepted upload, from the columns it has."""
    facts = upload_facts(clean_uploads(spark, folder))
    return _stored(dash.kpi_cards(facts, BY), out_dir or output_folder(spark, "upload_kpis"))


def chart_tables(clean: CleanUploads) -> DataFrame:
    """(file_id, chart_id, pos, label, value, profit): the tables behind the charts that an upload's columns allow."""
    priced = role_dataset(clean, "revenue")
    categories = dash.chart_category_revenue(priced, BY)
    charts = (
        ("revenue_by_category", categories, "rank", "bar_label", "value", None),
        ("top_categories_horiz", categories, "rank", "ring_label", "value", None),
        ("monthly_trend", dash.chart_monthly_revenue(priced, BY), "idx", "label", "value", None),
        ("category_distribution", dash.chart_category_counts(role_dataset(clean), BY), "rank", "short_label", "count", None),
        ("revenue_by_region", dash.chart_region_revenue(priced, BY), "rank", "label", "value", None),
        ("revenue_vs_profit", dash.chart_revenue_vs_profit(role_dataset(clean, "revenue", "profit"), BY), "rank", "short_label", "revenue", "profit"),
    )
    found = None
    for chart_id, table, pos, label, value, profit in charts:
        rows = table.select(
            FILE_KEY,
            F.lit(chart_id).alias("chart_id"),
            F.col(pos).cast("int").alias("pos"),
            F.col(label).alias("label"),
            F.col(value).cast("double").alias("value"),
            (F.col(profit) if profit else F.lit(None)).cast("double").alias("profit"),
        )
        found = rows if found is None else found.unionByName(rows)
    return found


def scatter_pairs(clean: CleanUploads) -> DataFrame:
    """(file_id, x, y): sampled pairs of the first two numeric columns of every upload."""
    numeric = clean.kinds.where("kind = 'numeric'").groupBy(FILE_KEY).agg(F.sort_array(F.collect_list("position")).alias("_columns"))
    cell = [F.get(F.col("cells"), F.get(F.col("_columns"), i) - 1)["number"] for i in (0, 1)]
    rows = clean.rows.join(numeric.where(F.size("_columns") > 1), FILE_KEY).select(FILE_KEY, "row_no", cell[0].alias("first"), cell[1].alias("second"))
    return dash.scatter_sample(rows, "first", "second", ["row_no"], BY)


def upload_charts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The tables behind all dashboard charts of every accepted upload, stored with its scatter pairs."""
    clean = clean_uploads(spark, folder)
    out_dir = out_dir or output_folder(spark, "upload_charts")
    _stored(scatter_pairs(clean), f"{out_dir}/scatter")
    return _stored(chart_tables(clean), f"{out_dir}/charts")


def revenue_history(clean: CleanUploads) -> DataFrame:
    """(file_id, idx, month, period, value): monthly revenue, or means by row position where an upload has no dates."""
    months = ts.time_series(role_dataset(clean, "revenue", "date").df, "date", "revenue", BY)
    undated = role_dataset(clean, "revenue").df.join(clean.lacking("date"), FILE_KEY, "left_semi")
    bins = ts.position_bins(undated.withColumn("pos", F.col("row_no")), "revenue", BY)
    return months.unionByName(bins, allowMissingColumns=True)


def _forecasts(clean: CleanUploads, history: DataFrame) -> DataFrame:
    found = ts.forecast(history, ts.LINEAR, HORIZON, BY).select(FILE_KEY, "step", F.lit("ok").alias("status"), "period", "value", "lower", "upper")
    short = clean.files.join(found, FILE_KEY, "left_anti").select(FILE_KEY, F.lit(0).alias("step"), F.lit("too_short").alias("status"))
    return found.unionByName(short, allowMissingColumns=True)


def upload_forecasts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Six-period revenue forecast of every accepted upload, stored with its history."""
    clean = clean_uploads(spark, folder)
    out_dir = out_dir or output_folder(spark, "upload_forecasts")
    history = _stored(revenue_history(clean), f"{out_dir}/history")
    return _stored(_forecasts(clean, history), f"{out_dir}/forecasts")


def upload_analysis(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole upload job: validate, parse, clean, infer kinds and roles, then analyse each accepted upload.

    Returns one row per upload with its status and, for accepted ones, size,
    roles, quality, headline figures and the executive summary. Under
    ``out_dir`` it stores the cleaned tables, profile, correlations, KPI cards,
    chart tables, scatter pairs, findings, summary, recommendations, revenue
    history and forecasts of every upload.
    """
    out_dir = out_dir or output_folder(spark, "upload_analysis")
    clean = clean_uploads(spark, folder)
    facts = checkpointed(upload_facts(clean))
    outputs = {
        "tables": table_rows(clean),
        "profile": column_profile(clean),
        "correlations": column_correlations(clean),
        "kpis": dash.kpi_cards(facts, BY),
        "charts": chart_tables(clean),
        "scatter": scatter_pairs(clean),
    }
    for name, table in outputs.items():
        table.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    _store_findings(facts, out_dir)
    history = _stored(revenue_history(clean), f"{out_dir}/history")
    _forecasts(clean, history).write.mode("errorifexists").parquet(f"{out_dir}/forecasts")
    summary = spark.read.parquet(f"{out_dir}/summary").groupBy(FILE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("pos", "topic", "subject", "value", "verdict"))).alias("summary")
    )
    roles = clean.roles.select(FILE_KEY, F.struct(*[F.col(role)["name"].alias(role) for role in ROLE_NAMES]).alias("roles"))
    checked = up.validate(uploaded_files(spark, folder)).select(FILE_KEY, "session_id", "file_name", "status")
    return checked.join(facts, FILE_KEY, "left").join(roles, FILE_KEY, "left").join(summary, FILE_KEY, "left").select(
        FILE_KEY,
        "session_id",
        "file_name",
        "status",
        "n_rows",
        "n_columns",
        "score",
        "grade",
        "roles",
        F.col("total").alias("total_revenue"),
        F.col("profit").alias("total_profit"),
        "margin_pct",
        F.col("top").alias("top_category"),
        F.col("leader").alias("best_region"),
        "summary",
    )
