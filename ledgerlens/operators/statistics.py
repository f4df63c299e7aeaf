"""Outliers (IQR and z-score), strongest correlations and least-squares regression.

Plans are two passes at most: one wide aggregate for the statistics of every
column, then one pass over the rows joined with those statistics (broadcast
when there is one group). Sample values are taken with a per-group
``row_number`` limit, which Spark applies inside each partition before the
shuffle, so no group is ever collected whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import correlation_strength, pct, pearson, rnd
from ledgerlens.keys import agg_by, attach, keyed, unkeyed
from ledgerlens.operators.profile import QUARTILES, column_pairs, unpivot_row
from ledgerlens.operators.quantiles import with_quantiles

IQR = "IQR"
ZSCORE = "Z-score"
MIN_VALUES = 10


def distribution(df: DataFrame, columns: Sequence[str], keys: Sequence[str], quartiles: bool = True) -> DataFrame:
    """Wide per-group statistics: n, quartiles, IQR fences, mean and population std per column.

    Quartiles are exact (``operators.quantiles``); without them, they and the
    fences are null.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_pop(v).alias(f"sd{i}")]
    if quartiles:
        stats = with_quantiles(df, aggs, columns, QUARTILES, keys)
    else:
        none = F.lit(None).cast("array<double>")
        stats = agg_by(df, list(keys), *aggs).withColumns({f"q{i}": none for i in range(len(columns))})
    cols = list(keys)
    for i in range(len(columns)):
        q1, q3 = F.col(f"q{i}")[0], F.col(f"q{i}")[2]
        cols += [
            F.col(f"n{i}"),
            q1.alias(f"q1_{i}"),
            q3.alias(f"q3_{i}"),
            (q1 - 1.5 * (q3 - q1)).alias(f"lo{i}"),
            (q3 + 1.5 * (q3 - q1)).alias(f"hi{i}"),
            F.col(f"mean{i}"),
            F.col(f"sd{i}"),
        ]
    return stats.select(*cols)


def _flags(c: str, i: int) -> tuple[Column, Column]:
    v = F.col(c).cast("double")
    big_enough = F.col(f"n{i}") >= MIN_VALUES
    iqr = big_enough & ((v < F.col(f"lo{i}")) | (v > F.col(f"hi{i}")))
    sd = F.col(f"sd{i}")
    z = big_enough & (sd > 0) & (F.abs((v - F.col(f"mean{i}")) / sd) > 3)
    return iqr, z


def outliers(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
    iqr_samples: int = 5,
    z_samples: int = 3,
    methods: Sequence[str] = (IQR, ZSCORE),
) -> DataFrame:
    """Outlier findings per (by..., column, method) by the ``methods`` asked for.

    Columns with under 10 values are skipped. IQR outliers lie strictly
    outside q1 - 1.5 IQR and q3 + 1.5 IQR (exact quartiles, unrounded fences);
    z outliers have |v - mean| / population std > 3. Returns
    (by..., column, position, method, n, count, pct, lower_fence,
    upper_fence, samples, severity); a column and method without outliers
    gives no row.

    Plan: one wide aggregate for the statistics of every column; one pass
    over the rows joined with them counts both kinds of outlier for every
    column; only flagged rows are unpivoted, and the first sample values per
    column and method come from a ``row_number`` limit applied inside each
    partition before the shuffle.
    """
    d, keys = keyed(df, by)
    stats = distribution(d, columns, keys, quartiles=IQR in methods)
    joined = attach(d.select(*keys, *order_by, *columns), stats, keys)
    flags = [_flags(c, i) for i, c in enumerate(columns)]
    counts = agg_by(
        joined,
        keys,
        *[x for i, (iqr, z) in enumerate(flags) for x in (F.count_if(iqr).alias(f"ci{i}"), F.count_if(z).alias(f"cz{i}"))],
    )
    cells = []
    for i, c in enumerate(columns):
        iqr, z = flags[i]
        value = F.col(c).cast("double")
        for method, flag in ((IQR, iqr), (ZSCORE, z)):
            if method not in methods:
                continue
            cells.append(F.struct(F.lit(c).alias("column"), F.lit(method).alias("method"), value.alias("value"), flag.alias("hit")))
    flagged = joined.select(*keys, *order_by, F.inline(F.filter(F.array(*cells), lambda s: s["hit"])))
    most = max(iqr_samples, z_samples)
    part = [*keys, "column", "method"]
    first = flagged.withColumn("_n", F.row_number().over(Window.partitionBy(*part).orderBy(*order_by))).where(F.col("_n") <= most)
    first = first.where(F.col("_n") <= F.when(F.col("method") == IQR, iqr_samples).otherwise(z_samples))
    arr = F.sort_array(F.collect_list(F.struct(F.col("_n"), rnd("value", 2).alias("v"))))
    samples = first.groupBy(*part).agg(F.transform(arr, lambda x: x["v"]).alias("samples"))
    records = []
    for i, c in enumerate(columns):
        for method, cnt, lo, hi in ((IQR, f"ci{i}", F.col(f"lo{i}"), F.col(f"hi{i}")), (ZSCORE, f"cz{i}", F.lit(None).cast("double"), F.lit(None).cast("double"))):
            if method not in methods:
                continue
            records.append(
                {
                    "column": F.lit(c),
                    "position": F.lit(i + 1),
                    "method": F.lit(method),
                    "n": F.col(f"n{i}"),
                    "count": F.col(cnt),
                    "lo": lo,
                    "hi": hi,
                }
            )
    long = stats.join(counts, on=keys).select(*unpivot_row(keys, records)).where(F.col("count") > 0)
    found = long.join(samples, on=part, how="left")
    severity = (
        F.when(F.col("method") == IQR, F.when(F.col("count") / F.col("n") > 0.05, "high").otherwise("low"))
        .otherwise(F.when(F.col("count") > 5, "high").otherwise("low"))
    )
    out = found.select(
        *keys,
        "column",
        "position",
        "method",
        "n",
        "count",
        pct("count", "n", 2).alias("pct"),
        rnd("lo", 2).alias("lower_fence"),
        rnd("hi", 2).alias("upper_fence"),
        "samples",
        severity.alias("severity"),
    )
    return unkeyed(out, by)


def with_iqr_total(found: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``total_iqr``, the sum of IQR outlier counts of the group, to every finding.

    The findings frame holds at most two rows per column and group, so the
    window over it is small.
    """
    total = F.sum(F.when(F.col("method") == IQR, F.col("count")).otherwise(F.lit(0))).over(Window.partitionBy(*by))
    return found.withColumn("total_iqr", total.cast("long"))


def scanned_columns(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., column, position, n) for columns with at least 10 values."""
    d, keys = keyed(df, by)
    counts = d.groupBy(*keys).agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)])
    long = counts.select(
        *unpivot_row(keys, [{"column": F.lit(c), "position": F.lit(i + 1), "n": F.col(f"n{i}")} for i, c in enumerate(columns)])
    )
    return unkeyed(long.where(F.col("n") >= MIN_VALUES), by)


def top_correlations(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    k: int = 5,
    min_complete: int = MIN_VALUES,
    digits: int = 4,
) -> DataFrame:
    """The ``k`` pairs with the largest |r| (rounded to ``digits``), labelled by strength and sign.

    Needs ``min_complete`` rows with every column present; pairs with
    undefined r are skipped; ties go by column order. Returns
    (by..., rank, col1, col2, r, strength, sign, complete).
    """
    d, keys = keyed(df, by)
    pairs = column_pairs(columns)
    complete = F.count_if(F.lit(True) if not columns else _all_present(columns))
    agg = d.groupBy(*keys).agg(
        complete.alias("complete"),
        *[pearson(F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")).alias(f"r{k_}") for k_, (i, j) in enumerate(pairs)],
    )
    long = agg.select(
        *unpivot_row(
            [*keys, "complete"],
            [
                {"col1": F.lit(columns[i]), "col2": F.lit(columns[j]), "i": F.lit(i), "j": F.lit(j), "r": F.col(f"r{k_}")}
                for k_, (i, j) in enumerate(pairs)
            ],
        )
    )
    r = rnd(F.col("r"), digits)
    valid = long.where(F.col("complete") >= min_complete).select(*keys, "complete", "col1", "col2", "i", "j", r.alias("r"))
    valid = valid.where(F.col("r").isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.abs("r").desc(), "i", "j")
    ranked = valid.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    out = ranked.select(
        *keys,
        "rank",
        "col1",
        "col2",
        "r",
        correlation_strength("r").alias("strength"),
        F.when(F.col("r") > 0, "positive").otherwise("negative").alias("sign"),
        "complete",
    )
    return unkeyed(out, by)


def _all_present(columns: Sequence[str]) -> Column:
    cond = None
    for c in columns:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond & e
    return cond


def t_test_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of the t test of zero slope, from r and n (n - 2 degrees of freedom).

    p = I_{1 - r^2}((n - 2) / 2, 1 / 2), the regularized incomplete beta
    function, evaluated by commons-math (bundled with Spark) on the
    aggregated row.
    """
    x = (F.lit(1.0) - r * r).cast("double")
    a = ((n - 2) / 2.0).cast("double")
    beta = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        F.greatest(F.lit(0.0), x),
        a,
        F.lit(0.5),
    ).cast("double")
    return F.when(r.isNull() | (n <= 2), F.lit(None).cast("double")).otherwise(beta)


def regression(
    df: DataFrame,
    x: str,
    y: str,
    row_key: Sequence[str],
    by: Sequence[str] = (),
    points: int = 300,
    seed: int = 42,
    min_pairs: int = MIN_VALUES,
) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` over complete pairs.

    Returns (by..., n, slope, intercept, r2, mae, p_value, significant, points)
    for groups with at least ``min_pairs`` pairs; ``points`` holds up to that
    many pairs picked by a seeded hash of ``row_key`` (4 dp).
    """
    d, keys = keyed(df, by)
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    pairs = d.where(xv.isNotNull() & yv.isNotNull()).select(*keys, xv.alias("_x"), yv.alias("_y"), F.xxhash64(F.lit(seed), *row_key).alias("_h"))
    fit = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("_y", "_x").alias("_b"),
        F.regr_intercept("_y", "_x").alias("_a"),
        pearson("_x", "_y").alias("_r"),
    ).where(F.col("n") >= min_pairs)
    residual = F.abs(F.col("_y") - (F.col("_a") + F.col("_b") * F.col("_x")))
    errors = attach(pairs, fit.select(*keys, "_a", "_b"), keys).groupBy(*keys).agg(F.avg(residual).alias("_mae"))
    w = Window.partitionBy(*keys).orderBy("_h", "_x", "_y")
    picked = pairs.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= points)
    sample = picked.groupBy(*keys).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("_k", rnd("_x", 4).alias("x"), rnd("_y", 4).alias("y")))),
            lambda s: F.struct(s["x"].alias("x"), s["y"].alias("y")),
        ).alias("points")
    )
    p = t_test_p_value(F.col("_r"), F.col("n"))
    out = (
        fit.join(errors, on=keys, how="left")
        .join(sample, on=keys, how="left")
        .select(
            *keys,
            "n",
            rnd("_b", 6).alias("slope"),
            rnd("_a", 6).alias("intercept"),
            rnd(F.col("_r") * F.col("_r"), 4).alias("r2"),
            rnd("_mae", 4).alias("mae"),
            rnd(p, 6).alias("p_value"),
            (p < 0.05).alias("significant"),
            "points",
        )
    )
    return unkeyed(out, by)
