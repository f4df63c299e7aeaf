"""Profiles: size, missing values, duplicates, quality score and per-kind column statistics.

Each statistic is one wide aggregate over all the columns it covers (one scan,
partial aggregation before the shuffle), and the single result row per group
is then unpivoted into one row per column with ``inline``. The number of jobs
does not grow with the width of the table.

A caller that wants several statistics can take their aggregates in one pass
and hand the result to each operator as ``stats``: ``presence`` and
``moments`` together, and ``pair_moments`` with the quartiles. All in one
would have too many fields for Spark to compile the aggregate as a whole.

The input is expected to have NaN already turned into null (see
``ledgerlens.dataset.table_source``) except where noted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.dataset import CATEGORICAL, DATETIME, NUMERIC, column_kinds
from ledgerlens.functions.expressions import (
    cardinality_label,
    grade,
    pct,
    pct_or_zero,
    pearson,
    quality_score,
    rnd,
    safe_div,
    skew_label,
)
from ledgerlens.keys import ALL_KEY, agg_by, attach, keyed, unkeyed
from ledgerlens.operators.quantiles import with_quantiles


def unpivot_row(keys: Sequence[str], records: Sequence[dict[str, Column]]) -> list[Column]:
    """Select list turning one aggregated row into one row per record."""
    return [*keys, F.inline(F.array(*[F.struct(*[c.alias(k) for k, c in rec.items()]) for rec in records]))]


def dataset_meta(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_columns and the number of columns of each kind."""
    kinds = [k for _, _, k in column_kinds(df)]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(kinds)).alias("n_columns"),
        F.lit(kinds.count(NUMERIC)).alias("n_numeric"),
        F.lit(kinds.count(CATEGORICAL)).alias("n_categorical"),
        F.lit(kinds.count(DATETIME)).alias("n_datetime"),
    )


def presence(columns: Sequence[str]) -> list[Column]:
    """The aggregates of ``null_profile``."""
    return [F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(columns)]]


def null_profile(df: DataFrame, by: Sequence[str] = (), digits: int = 2, stats: DataFrame | None = None) -> DataFrame:
    """Per column: non_null, nulls and null_pct of rows (0 when there are no rows)."""
    d, keys = keyed(df, by)
    cols = [c for c in df.columns if c not in by]
    agg = agg_by(d, keys, *presence(cols)) if stats is None else stats
    records = [
        {"position": F.lit(i + 1), "name": F.lit(c), "non_null": F.col(f"_nn{i}"), "_rows": F.col("_rows")}
        for i, c in enumerate(cols)
    ]
    long = agg.select(*unpivot_row(keys, records))
    nulls = F.col("_rows") - F.col("non_null")
    out = long.select(
        *keys,
        "position",
        "name",
        "non_null",
        nulls.alias("nulls"),
        pct_or_zero(nulls, "_rows", digits).alias("null_pct"),
    )
    return unkeyed(out, by)


def _null_cells_per_row(cols: Sequence[str]) -> Column:
    """Missing cells of a row, as one SQL expression (one call to build, however wide the table)."""
    return F.expr(" + ".join(f"CAST(`{c}` IS NULL AS BIGINT)" for c in cols) or "CAST(0 AS BIGINT)")


def row_quality_counts(df: DataFrame, by: Sequence[str] = (), copy_key: str | None = None) -> DataFrame:
    """Per group: n_rows, distinct_rows, null_cells, n_columns in one plan.

    Duplicates are rows minus distinct rows, nulls comparing equal. With a
    ``copy_key`` (equal key implies equal rows) the first aggregation groups by
    that key alone, so only the key is shuffled; otherwise it groups by every
    column. Missing cells per row ride along in the same aggregation.
    """
    d, keys = keyed(df, by)
    cols = [c for c in df.columns if c != ALL_KEY]
    row_key = [copy_key] if copy_key else [c for c in cols if c not in keys]
    per_row = d.groupBy(*keys, *row_key).agg(
        F.count(F.lit(1)).alias("_copies"), F.sum(_null_cells_per_row(cols)).alias("_nulls")
    )
    out = agg_by(
        per_row,
        keys,
        F.coalesce(F.sum("_copies"), F.lit(0).cast("long")).alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum("_nulls"), F.lit(0).cast("long")).alias("null_cells"),
    )
    return out.withColumn("n_columns", F.lit(len(cols)))


def duplicate_rows(df: DataFrame, by: Sequence[str] = (), copy_key: str | None = None, raw: DataFrame | None = None) -> DataFrame:
    """n_rows, distinct_rows, duplicate_rows and duplicate_pct (2 dp).

    Whole-row comparison treats NaN as equal to NaN but not to null, so without
    a copy key pass the table before NaN was turned into null as ``raw``.
    """
    source = raw if (raw is not None and copy_key is None) else df
    d, keys = keyed(source, by)
    cols = [c for c in source.columns if c not in by]
    row_key = [copy_key] if copy_key else cols
    per_row = d.groupBy(*keys, *row_key).agg(F.count(F.lit(1)).alias("_copies"))
    out = agg_by(
        per_row,
        keys,
        F.coalesce(F.sum("_copies"), F.lit(0).cast("long")).alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    dups = F.col("n_rows") - F.col("distinct_rows")
    return unkeyed(
        out.select(
            *keys, "n_rows", "distinct_rows", dups.alias("duplicate_rows"), pct_or_zero(dups, "n_rows", 2).alias("duplicate_pct")
        ),
        by,
    )


def quality(df: DataFrame, by: Sequence[str] = (), copy_key: str | None = None) -> DataFrame:
    """Data-quality score per group from missing cells and duplicate rows.

    (by..., n_rows, n_columns, cells, null_cells, duplicate_rows, null_rate,
    dup_rate, score, grade). Rates are at 4 dp; the score uses unrounded rates.
    """
    d, keys = keyed(df, by)
    c = row_quality_counts(d, keys, copy_key)
    cells = F.col("n_rows") * F.col("n_columns")
    dups = F.col("n_rows") - F.col("distinct_rows")
    out = c.select(
        *keys,
        "n_rows",
        "n_columns",
        cells.alias("cells"),
        F.col("null_cells"),
        dups.alias("duplicate_rows"),
    ).select(
        "*",
        rnd(F.col("null_cells") / F.greatest(F.col("cells"), F.lit(1)), 4).alias("null_rate"),
        rnd(F.col("duplicate_rows") / F.greatest(F.col("n_rows"), F.lit(1)), 4).alias("dup_rate"),
        quality_score("null_cells", "cells", "duplicate_rows", "n_rows").alias("score"),
    )
    return unkeyed(out.withColumn("grade", grade("score")), by)


def moments(columns: Sequence[str]) -> list[Column]:
    """The aggregates of ``numeric_stats``."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.sum(v).alias(f"sum{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.skewness(v).alias(f"skew{i}"),
            F.kurtosis(v).alias(f"kurt{i}"),
        ]
    return aggs


def numeric_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), stats: DataFrame | None = None) -> DataFrame:
    """Sum, mean, extremes, sample std, population skewness and excess kurtosis, cv (4 dp) per column."""
    d, keys = keyed(df, by)
    agg = d.groupBy(*keys).agg(*moments(columns)) if stats is None else stats
    records = [
        {
            "column": F.lit(c),
            "n": F.col(f"n{i}"),
            "sum": F.col(f"sum{i}"),
            "mean": safe_div(f"sum{i}", f"n{i}"),
            "min": F.col(f"min{i}"),
            "max": F.col(f"max{i}"),
            "std": F.col(f"std{i}"),
            "skewness": F.col(f"skew{i}"),
            "kurtosis": F.col(f"kurt{i}"),
        }
        for i, c in enumerate(columns)
    ]
    long = agg.select(*unpivot_row(keys, records)).where(F.col("n") > 0)
    cv = F.when(F.col("mean") == 0, F.lit(0.0)).otherwise(safe_div("std", "mean"))
    skew = rnd("skewness", 4)
    out = long.select(
        *keys,
        "column",
        "n",
        rnd("sum", 4).alias("sum"),
        rnd("mean", 4).alias("mean"),
        rnd("min", 4).alias("min"),
        rnd("max", 4).alias("max"),
        rnd("std", 4).alias("std"),
        skew.alias("skewness"),
        rnd("kurtosis", 4).alias("kurtosis"),
        rnd(cv, 4).alias("cv"),
        skew_label(skew).alias("skew_label"),
    )
    return unkeyed(out, by)


QUARTILES = (0.25, 0.5, 0.75)


def with_quartiles(df: DataFrame, columns: Sequence[str], keys: Sequence[str], aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per group with what ``quartile_stats`` needs, and ``aggs`` from the same pass."""
    counts = [F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)]
    return with_quantiles(df, [*counts, *aggs], columns, QUARTILES, keys)


def quartile_fences(df: DataFrame, columns: Sequence[str], keys: Sequence[str], stats: DataFrame | None = None) -> DataFrame:
    """Per group and column (wide): n, exact q1/median/q3 and the 1.5 IQR fences, unrounded."""
    agg = with_quartiles(df, columns, keys) if stats is None else stats
    cols = list(keys)
    for i in range(len(columns)):
        q1, q3 = F.col(f"q{i}")[0], F.col(f"q{i}")[2]
        iqr = q3 - q1
        cols += [
            F.col(f"n{i}"),
            q1.alias(f"q1_{i}"),
            F.col(f"q{i}")[1].alias(f"med{i}"),
            q3.alias(f"q3_{i}"),
            (q1 - 1.5 * iqr).alias(f"lo{i}"),
            (q3 + 1.5 * iqr).alias(f"hi{i}"),
        ]
    return agg.select(*cols)


def outside_fences(c: str, i: int) -> Column:
    v = F.col(c).cast("double")
    return (v < F.col(f"lo{i}")) | (v > F.col(f"hi{i}"))


def quartile_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), stats: DataFrame | None = None) -> DataFrame:
    """Exact quartiles, IQR, fences (4 dp) and counts strictly outside the unrounded fences."""
    d, keys = keyed(df, by)
    fences = quartile_fences(d, columns, keys, stats)
    counted = attach(d.select(*keys, *columns), fences, keys).groupBy(*keys).agg(
        *[F.count_if(outside_fences(c, i)).alias(f"out{i}") for i, c in enumerate(columns)]
    )
    both = fences.join(counted, on=keys, how="left")
    records = [
        {
            "column": F.lit(c),
            "n": F.col(f"n{i}"),
            "q1": F.col(f"q1_{i}"),
            "median": F.col(f"med{i}"),
            "q3": F.col(f"q3_{i}"),
            "lo": F.col(f"lo{i}"),
            "hi": F.col(f"hi{i}"),
            "outliers": F.coalesce(F.col(f"out{i}"), F.lit(0).cast("long")),
        }
        for i, c in enumerate(columns)
    ]
    long = both.select(*unpivot_row(keys, records)).where(F.col("n") > 0)
    out = long.select(
        *keys,
        "column",
        "n",
        rnd("q1", 4).alias("q1"),
        rnd("median", 4).alias("median"),
        rnd("q3", 4).alias("q3"),
        rnd(F.col("q3") - F.col("q1"), 4).alias("iqr"),
        rnd("lo", 4).alias("lower_fence"),
        rnd("hi", 4).alias("upper_fence"),
        "outliers",
        pct("outliers", "n", 2).alias("outlier_pct"),
    )
    return unkeyed(out, by)


def categorical_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per text column: non_null, distinct, mode (ties to the smallest), mode_pct, mean_length, cardinality.

    The columns are unpivoted into (column, value) pairs and counted in one
    grouped aggregation, partially combined before the shuffle.
    """
    d, keys = keyed(df, by)
    pairs = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    long = d.select(*keys, pairs).where(F.col("value").isNotNull())
    counts = long.groupBy(*keys, "column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per = counts.groupBy(*keys, "column").agg(
        F.sum("cnt").alias("non_null"),
        F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("v"))).alias("_mode"),
        F.sum(F.length("value") * F.col("cnt")).alias("_len"),
    )
    out = per.select(
        *keys,
        "column",
        "non_null",
        "distinct",
        F.col("_mode.v").alias("mode"),
        pct(-F.col("_mode.neg"), "non_null", 2).alias("mode_pct"),
        rnd(safe_div("_len", "non_null"), 1).alias("mean_length"),
        cardinality_label("distinct", "non_null").alias("cardinality"),
    )
    return unkeyed(out, by)


def datetime_stats(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per timestamp column: n, first, last, whole days between them, distinct instants."""
    d, keys = keyed(df, by)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.min(c).alias(f"first{i}"),
            F.max(c).alias(f"last{i}"),
            F.count_distinct(c).alias(f"d{i}"),
        ]
    agg = d.groupBy(*keys).agg(*aggs)
    records = [
        {
            "column": F.lit(c),
            "n": F.col(f"n{i}"),
            "first": F.col(f"first{i}").cast("timestamp_ntz"),
            "last": F.col(f"last{i}").cast("timestamp_ntz"),
            "distinct": F.col(f"d{i}"),
        }
        for i, c in enumerate(columns)
    ]
    long = agg.select(*unpivot_row(keys, records)).where(F.col("n") > 0)
    out = long.select(
        *keys,
        "column",
        "n",
        "first",
        "last",
        F.timestamp_diff("DAY", F.col("first"), F.col("last")).cast("long").alias("span_days"),
        "distinct",
    )
    return unkeyed(out, by)


def column_pairs(columns: Sequence[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]


def pair_moments(columns: Sequence[str]) -> list[Column]:
    """The aggregates of ``correlation_matrix``."""
    aggs = []
    for k, (i, j) in enumerate(column_pairs(columns)):
        x, y = F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")
        aggs += [F.count_if(x.isNotNull() & y.isNotNull()).alias(f"both{k}"), pearson(x, y).alias(f"r{k}")]
    return aggs


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), digits: int = 4, stats: DataFrame | None = None
) -> DataFrame:
    """Pearson r of every unordered pair on its own complete rows: (by..., col1, col2, n, r)."""
    d, keys = keyed(df, by)
    pairs = column_pairs(columns)
    agg = agg_by(d, keys, *pair_moments(columns)) if stats is None else stats
    records = [
        {
            "col1": F.lit(columns[i]),
            "col2": F.lit(columns[j]),
            "i": F.lit(i),
            "j": F.lit(j),
            "n": F.col(f"both{k}"),
            "r": F.col(f"r{k}"),
        }
        for k, (i, j) in enumerate(pairs)
    ]
    out = agg.select(*unpivot_row(keys, records)).select(
        *keys, "col1", "col2", "i", "j", "n", rnd("r", digits).alias("r")
    )
    return unkeyed(out, by)


def full_profile(
    df: DataFrame, measures: Sequence[str], copy_key: str | None = None, raw: DataFrame | None = None
) -> DataFrame:
    """One record per column with the statistics of its kind, plus table meta, quality and correlations.

    Columns: position, name, kind, non_null, nulls, null_pct; for measure
    columns n, sum, mean, min, max, std, skewness, kurtosis, cv, skew_label,
    q1, median, q3, iqr, fences, outliers, outlier_pct and ``correlations``
    (array of (column, r)); for text columns distinct, mode, mode_pct,
    mean_length, cardinality; for timestamps first, last, span_days,
    distinct_instants; and, on every row, n_rows, n_columns, score and grade.

    Presence counts, moments and correlations come from one wide aggregate;
    exact quartiles, outlier counts (which need the fences), text and
    timestamp columns and the quality score add their own grouped passes.
    """
    kinds = column_kinds(df)
    text = [n for _, n, k in kinds if k == CATEGORICAL]
    stamps = [n for _, n, k in kinds if k == DATETIME]
    d, keys = keyed(df, ())
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for p, name, _ in kinds:
        aggs.append(F.count(F.col(name)).alias(f"nn{p}"))
    for j, c in enumerate(measures):
        v = F.col(c).cast("double")
        aggs += [
            F.sum(v).alias(f"sum{j}"),
            F.avg(v).alias(f"mean{j}"),
            F.min(v).alias(f"min{j}"),
            F.max(v).alias(f"max{j}"),
            F.stddev_samp(v).alias(f"std{j}"),
            F.skewness(v).alias(f"skew{j}"),
            F.kurtosis(v).alias(f"kurt{j}"),
        ]
    pairs = column_pairs(measures)
    for k, (i, j) in enumerate(pairs):
        aggs.append(pearson(F.col(measures[i]).cast("double"), F.col(measures[j]).cast("double")).alias(f"r{k}"))
    wide = with_quantiles(d, aggs, measures, QUARTILES, keys)
    fence_cols = []
    for j in range(len(measures)):
        q1, q3 = F.col(f"q{j}")[0], F.col(f"q{j}")[2]
        fence_cols += [(q1 - 1.5 * (q3 - q1)).alias(f"lo{j}"), (q3 + 1.5 * (q3 - q1)).alias(f"hi{j}")]
    fences = wide.select(*keys, *fence_cols)
    outs = agg_by(
        attach(d.select(*keys, *measures), fences, keys),
        keys,
        *[F.count_if(outside_fences(c, j)).alias(f"out{j}") for j, c in enumerate(measures)],
    )
    q = quality(d, keys, copy_key).select(*keys, "n_rows", "n_columns", "score", "grade")
    both = wide.join(outs, on=keys).join(q, on=keys)
    position = {name: p for p, name, _ in kinds}
    null_double = F.lit(None).cast("double")

    def corr_list(j: int):
        items = []
        for k, (a, b) in enumerate(pairs):
            if j in (a, b):
                other = measures[b] if a == j else measures[a]
                items.append(F.struct(F.lit(other).alias("column"), rnd(F.col(f"r{k}"), 4).alias("r")))
        return F.array(*items) if items else F.array().cast("array<struct<column:string,r:double>>")

    records = []
    for p, name, kind in kinds:
        j = measures.index(name) if name in measures else None
        rec = {"position": F.lit(p), "name": F.lit(name), "kind": F.lit(kind), "non_null": F.col(f"nn{p}")}
        if j is not None:
            q1, med, q3 = F.col(f"q{j}")[0], F.col(f"q{j}")[1], F.col(f"q{j}")[2]
            rec.update(
                sum=F.col(f"sum{j}"), mean=F.col(f"mean{j}"), min=F.col(f"min{j}"), max=F.col(f"max{j}"),
                std=F.col(f"std{j}"), skewness=F.col(f"skew{j}"), kurtosis=F.col(f"kurt{j}"),
                q1=q1, median=med, q3=q3, outliers=F.col(f"out{j}"), correlations=corr_list(j),
            )
        else:
            rec.update(
                sum=null_double, mean=null_double, min=null_double, max=null_double, std=null_double,
                skewness=null_double, kurtosis=null_double, q1=null_double, median=null_double, q3=null_double,
                outliers=F.lit(None).cast("long"),
                correlations=F.lit(None).cast("array<struct<column:string,r:double>>"),
            )
        records.append(rec)
    long = both.select("_rows", "n_rows", "n_columns", "score", "grade", F.inline(F.array(*[F.struct(*[c.alias(k) for k, c in r.items()]) for r in records])))
    nulls = F.col("_rows") - F.col("non_null")
    is_measure = F.col("kind").isNotNull() & F.col("mean").isNotNull()
    iqr = F.col("q3") - F.col("q1")
    cv = F.when(F.col("mean") == 0, F.lit(0.0)).otherwise(safe_div("std", "mean"))
    skew = rnd("skewness", 4)
    n_measure = F.when(is_measure, F.col("non_null"))
    out = long.select(
        "position",
        "name",
        "kind",
        "non_null",
        nulls.alias("nulls"),
        pct_or_zero(nulls, "_rows", 2).alias("null_pct"),
        *[rnd(c, 4).alias(c) for c in ("sum", "mean", "min", "max", "std")],
        skew.alias("skewness"),
        rnd("kurtosis", 4).alias("kurtosis"),
        F.when(is_measure, rnd(cv, 4)).alias("cv"),
        skew_label(skew).alias("skew_label"),
        *[rnd(c, 4).alias(c) for c in ("q1", "median", "q3")],
        rnd(iqr, 4).alias("iqr"),
        rnd(F.col("q1") - 1.5 * iqr, 4).alias("lower_fence"),
        rnd(F.col("q3") + 1.5 * iqr, 4).alias("upper_fence"),
        "outliers",
        pct("outliers", n_measure, 2).alias("outlier_pct"),
        "correlations",
        "n_rows",
        "n_columns",
        "score",
        "grade",
    )
    cat = categorical_stats(df, text).withColumnRenamed("column", "name").drop("non_null") if text else None
    dt = (
        datetime_stats(df, stamps).withColumnRenamed("column", "name").withColumnRenamed("distinct", "distinct_instants").drop("n")
        if stamps
        else None
    )
    for part in (cat, dt):
        if part is not None:
            out = out.join(part, on="name", how="left")
    return out
