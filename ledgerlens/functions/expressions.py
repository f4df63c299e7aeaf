"""Column expressions used inside the operators' Spark plans.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so the work stays in the JVM under whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

ELLIPSIS = "…"
MISSING_DISPLAY = "—"

# Letter grades of the quality score: (lowest score, grade), best first.
GRADE_STEPS = ((95, "A+"), (90, "A"), (80, "B"), (70, "C"), (50, "D"))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def present(c: str | Column) -> Column:
    """True when a value is neither null nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: str | Column, dtype: DataType) -> Column:
    """NaN becomes null in floating columns; other types pass unchanged."""
    c = col(c)
    if is_floating(dtype):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def sum0(c: str | Column) -> Column:
    """Sum that skips nulls and gives 0 for a group without values."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0)).cast("double")


def rnd(c: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimal places."""
    return F.bround(col(c).cast("double"), digits)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that is null when the divisor is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: str | Column, den: str | Column, digits: int = 1) -> Column:
    """100 * num / den rounded half to even; null when den is 0."""
    return rnd(safe_div(col(num) * F.lit(100.0), den), digits)


def pct_or_zero(num: str | Column, den: str | Column, digits: int = 1) -> Column:
    """Like ``pct`` but 0 when the denominator is 0."""
    return F.coalesce(pct(num, den, digits), F.lit(0.0))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(col(c).cast("date"), "month")


def month_label(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM")


def truncate_label(c: str | Column, n: int = 14) -> Column:
    """Labels longer than n characters become their first n-1 characters and an ellipsis."""
    c = col(c)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n - 1), F.lit(ELLIPSIS))).otherwise(c)


def compact_number(c: str | Column, prefix: str = "$") -> Column:
    """Money display with B, M and K suffixes ('$1.25M', '$-1.5K'); a missing value shows a dash."""
    v = col(c).cast("double")
    a = F.abs(v)

    def fmt(scaled: Column, digits: int, suffix: str) -> Column:
        return F.concat(F.lit(prefix), F.format_string(f"%.{digits}f", F.bround(scaled, digits)), F.lit(suffix))

    return (
        F.when(v.isNull() | F.isnan(v), F.lit(MISSING_DISPLAY))
        .when(a >= 1e9, fmt(v / 1e9, 2, "B"))
        .when(a >= 1e6, fmt(v / 1e6, 2, "M"))
        .when(a >= 1e3, fmt(v / 1e3, 1, "K"))
        .otherwise(fmt(v, 2, ""))
    )


def grade(score: str | Column) -> Column:
    s = col(score)
    out = None
    for floor, letter in GRADE_STEPS:
        out = F.when(s >= floor, F.lit(letter)) if out is None else out.when(s >= floor, F.lit(letter))
    return out.otherwise(F.lit("F"))


def quality_score(null_cells: str | Column, cells: str | Column, duplicates: str | Column, rows: str | Column) -> Column:
    """max(0, round(100 - 40 * null share of cells - 30 * duplicate share of rows)), half to even."""
    raw = (
        F.lit(100.0)
        - F.lit(40.0) * col(null_cells).cast("double") / F.greatest(col(cells).cast("double"), F.lit(1.0))
        - F.lit(30.0) * col(duplicates).cast("double") / F.greatest(col(rows).cast("double"), F.lit(1.0))
    )
    return F.greatest(F.lit(0), F.bround(raw, 0).cast("int"))


def skew_label(skew: str | Column) -> Column:
    s = F.abs(col(skew))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s < 0.5, F.lit("symmetric"))
        .when(s < 1.0, F.lit("moderately skewed"))
        .otherwise(F.lit("highly skewed"))
    )


def cardinality_label(distinct: str | Column, non_null: str | Column) -> Column:
    ratio = safe_div(distinct, non_null)
    return (
        F.when(col(distinct) <= 5, F.lit("binary/low"))
        .when(ratio < 0.05, F.lit("low"))
        .when(ratio < 0.5, F.lit("medium"))
        .otherwise(F.lit("high"))
    )


def correlation_strength(r: str | Column) -> Column:
    a = F.abs(col(r))
    return (
        F.when(a >= 0.9, F.lit("very strong"))
        .when(a >= 0.7, F.lit("strong"))
        .when(a >= 0.5, F.lit("moderate"))
        .when(a >= 0.3, F.lit("weak"))
        .otherwise(F.lit("negligible"))
    )


def correlation_plain_label(r: str | Column) -> Column:
    """Wording used in question answers about relationships."""
    r = col(r)
    return (
        F.when(r > 0.7, F.lit("strong positive"))
        .when(r > 0.4, F.lit("moderate positive"))
        .when(r < -0.7, F.lit("strong negative"))
        .otherwise(F.lit("weak"))
    )


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r on rows where both values are present; null when either side is constant.

    Built from the regression moments rather than ``corr`` so that a constant
    column yields null instead of an error under ANSI mode.
    """
    x, y = col(x), col(y)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    # Rounding error can push |r| a hair past 1; clamp, but keep an undefined r null.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
