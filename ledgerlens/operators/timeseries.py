"""Monthly series, position bins, forecasts, trend and growth.

The only large stage is the monthly aggregate; everything after it works on
series of at most 36 points per group. Fitting is expressed as aggregates
over those series (least squares through ``regr_*``, moving average and
exponential smoothing as weighted sums), so one plan fits every group of a
keyed series at once on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import month_label, pearson, present, rnd
from ledgerlens.keys import agg_by, attach, keyed, unkeyed
from ledgerlens.operators.aggregates import monthly_series
from ledgerlens.operators.positions import row_positions

HISTORY_MONTHS = 36
MIN_HISTORY = 6
BAND = 1.96
ALPHA = 0.3
MOVING_WINDOW = 3
EXP_SPREAD_POINTS = 4

LINEAR = "linear"
MOVING_AVG = "moving_avg"
EXPONENTIAL = "exponential"
METHODS = (LINEAR, MOVING_AVG, EXPONENTIAL)
METHOD_LABELS = {LINEAR: "linear_regression", MOVING_AVG: "moving_avg_3", EXPONENTIAL: "exponential_alpha_0.3"}


def time_series(df: DataFrame, date: str, value: str, by: Sequence[str] = (), last_n: int = HISTORY_MONTHS) -> DataFrame:
    """(by..., idx from 0, month, period 'yyyy-MM', value) over the last observed months."""
    return monthly_series(df, date, value, last_n, by, first_idx=0)


def binned_series(df: DataFrame, value: str, order_col: str, by: Sequence[str] = (), max_bins: int = 24) -> DataFrame:
    """Means of ``value`` over equal bins of row position, for data without dates.

    Positions run over all rows in ``order_col`` order; see ``position_bins``.
    """
    d, keys = keyed(df, by)
    placed = row_positions(d.select(*keys, order_col, value), order_col, keys)
    return unkeyed(position_bins(placed, value, keys, max_bins), by)


def position_bins(placed: DataFrame, value: str, keys: Sequence[str], max_bins: int = 24) -> DataFrame:
    """Means of ``value`` over equal bins of the rows' position ``pos``.

    Rows with the value present are kept (n of them, at least 6). With
    k = min(24, n // 5) and lo, hi the extreme kept positions, a row at p
    falls in bin max(1, ceil((p - lo) * k / (hi - lo))). Non-empty bins are
    renumbered: (keys..., idx from 0, period 'Period i', value at 2 dp).
    """
    placed = placed.where(present(value))
    span = placed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("pos").alias("_lo"), F.max("pos").alias("_hi")
    ).where(F.col("_n") >= MIN_HISTORY)
    k = F.least(F.lit(max_bins).cast("long"), F.floor(F.col("_n") / 5).cast("long"))
    width = F.col("_hi") - F.col("_lo")
    scaled = (F.col("pos") - F.col("_lo")) * k
    bin_ = F.greatest(F.lit(1).cast("long"), F.floor((scaled + width - 1) / width).cast("long"))
    binned = attach(placed, span, keys).groupBy(*keys, bin_.alias("_bin")).agg(F.avg(F.col(value).cast("double")).alias("_mean"))
    ranked = binned.withColumn("idx", (F.row_number().over(Window.partitionBy(*keys).orderBy("_bin")) - 1).cast("int"))
    return ranked.select(
        *keys, "idx", F.concat(F.lit("Period "), (F.col("idx") + 1).cast("string")).alias("period"), rnd("_mean", 2).alias("value")
    )


def series_fit(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of a series (keys..., idx from 0, month, period, value): every forecast's parameters.

    n, last month and period, linear intercept/slope/r2 with residual population std and
    mean absolute residual, the moving-average mean and std, and the
    exponential level with the std of the last raw values.
    """
    n_w = Window.partitionBy(*keys)
    if "month" not in series.columns:
        series = series.withColumn("month", F.lit(None).cast("date"))
    s = series.withColumn("_n", F.count(F.lit(1)).over(n_w))
    i, v, n = F.col("idx").cast("double"), F.col("value"), F.col("_n")
    w_ma = F.least(F.lit(MOVING_WINDOW), n - 1)
    exp_weight = F.when(F.col("idx") == 0, F.pow(F.lit(1 - ALPHA), n - 1)).otherwise(
        F.lit(ALPHA) * F.pow(F.lit(1 - ALPHA), n - 1 - F.col("idx"))
    )
    in_ma = F.col("idx") >= n - w_ma
    in_spread = F.col("idx") >= n - EXP_SPREAD_POINTS
    fit = s.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        F.max("month").alias("last_month"),
        F.max_by("period", "idx").alias("last_period"),
        F.min_by("value", "idx").alias("first_value"),
        F.max_by("value", "idx").alias("last_value"),
        F.regr_intercept(v, i).alias("a"),
        F.regr_slope(v, i).alias("b"),
        pearson(i, v).alias("r"),
        F.avg(F.when(in_ma, v)).alias("ma_mean"),
        F.stddev_pop(F.when(in_ma, v)).alias("ma_sd"),
        F.sum(v * exp_weight).alias("level"),
        F.stddev_pop(F.when(in_spread, v)).alias("exp_sd"),
    )
    resid = F.col("value") - (F.col("a") + F.col("b") * F.col("idx").cast("double"))
    errors = series.join(fit.select(*keys, "a", "b"), on=list(keys)).groupBy(*keys).agg(
        F.stddev_pop(resid).alias("resid_sd"), F.avg(F.abs(resid)).alias("mae")
    )
    return fit.join(errors, on=list(keys)).withColumn("r2", F.col("r") * F.col("r"))


def _future(fit: DataFrame, keys: Sequence[str], horizon) -> DataFrame:
    steps = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.lit(36), horizon.cast("int")))))
    out = fit.select("*", steps.alias("step"))
    month = month_label(F.add_months(F.col("last_month"), F.col("step")))
    return out.withColumn("period", F.coalesce(month, F.concat("last_period", F.lit("+"), F.col("step").cast("string"))))


def point_forecast(method: str):
    """(value, spread) columns of a method's forecast at ``step``."""
    if method == LINEAR:
        return F.col("a") + F.col("b") * (F.col("n") - 1 + F.col("step")), F.col("resid_sd")
    if method == MOVING_AVG:
        return F.col("ma_mean"), F.col("ma_sd")
    if method == EXPONENTIAL:
        return F.col("level"), F.col("exp_sd")
    raise ValueError(f"unknown forecast method: {method}")


def forecast(
    series: DataFrame, method: str = LINEAR, horizon: int = 6, by: Sequence[str] = (), min_history: int = MIN_HISTORY
) -> DataFrame:
    """Forecast rows (by..., step, period, value, lower, upper, slope, r2, mae, method) for series with enough history.

    ``series`` is a ``time_series`` result, or a ``binned_series`` one, whose
    future periods are named 'Period 24+1', 'Period 24+2' and so on. The band is value -/+ 1.96 times
    the method's spread; points at 2 dp, slope, r2 and mae at 4 dp (linear only).
    """
    d, keys = keyed(series, by)
    fit = series_fit(d, keys).where(F.col("n") >= min_history)
    value, spread = point_forecast(method)
    rows = _future(fit, keys, F.lit(horizon))
    is_linear = method == LINEAR
    out = rows.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        "period",
        rnd(value, 2).alias("value"),
        rnd(value - BAND * spread, 2).alias("lower"),
        rnd(value + BAND * spread, 2).alias("upper"),
        (rnd("b", 4) if is_linear else F.lit(None).cast("double")).alias("slope"),
        (rnd("r2", 4) if is_linear else F.lit(None).cast("double")).alias("r2"),
        (rnd("mae", 4) if is_linear else F.lit(None).cast("double")).alias("mae"),
        F.lit(METHOD_LABELS[method]).alias("method"),
    )
    return unkeyed(out, by)


def trend_direction(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., first, last, change_pct, direction) from the first to the last history point."""
    d, keys = keyed(series, by)
    ends = agg_by(
        d,
        keys,
        F.min_by("value", "idx").alias("first"),
        F.max_by("value", "idx").alias("last"),
        F.count(F.lit(1)).alias("_n"),
    )
    change = F.when((F.col("_n") <= 1) | (F.col("first") == 0) | F.col("first").isNull(), F.lit(0.0)).otherwise(
        rnd((F.col("last") - F.col("first")) / F.abs(F.col("first")) * 100, 2)
    )
    out = ends.select(*keys, "first", "last", change.alias("change_pct")).withColumn(
        "direction",
        F.when(F.col("change_pct") > 3, "up").when(F.col("change_pct") < -3, "down").otherwise("flat"),
    )
    return unkeyed(out, by)


def period_growth(series: DataFrame, by: Sequence[str] = (), min_periods: int = 3) -> DataFrame:
    """Growth from each history point to the next: (by..., idx, period, value, previous, growth_pct, direction)."""
    d, keys = keyed(series, by)
    w = Window.partitionBy(*keys).orderBy("idx")
    g = d.select(
        *keys,
        "idx",
        "period",
        "value",
        F.lag("value").over(w).alias("previous"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"),
    ).where((F.col("_n") >= min_periods) & F.col("previous").isNotNull())
    growth = F.when(F.col("previous") == 0, F.lit(None).cast("double")).otherwise(
        rnd((F.col("value") - F.col("previous")) / F.col("previous") * 100, 2)
    )
    out = g.select(*keys, "idx", "period", "value", "previous", growth.alias("growth_pct")).withColumn(
        "direction", F.when(F.col("growth_pct") > 0, "up").otherwise("down")
    )
    return unkeyed(out, by)


def growth_summary(series: DataFrame, by: Sequence[str] = (), min_periods: int = 3) -> DataFrame:
    """(by..., n_periods, avg_growth, compound_growth) for series of at least ``min_periods`` points."""
    d, keys = keyed(series, by)
    growth = period_growth(d, keys, min_periods)
    avg = growth.groupBy(*keys).agg(rnd(F.avg("growth_pct"), 2).alias("avg_growth"))
    ends = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.min_by("value", "idx").alias("_first"),
        F.max_by("value", "idx").alias("_last"),
    ).where(F.col("n_periods") >= min_periods)
    compound = F.when(
        (F.col("_first") > 0) & (F.col("_last") >= 0),
        rnd((F.pow(F.col("_last") / F.col("_first"), 1.0 / (F.col("n_periods") - 1)) - 1) * 100, 2),
    )
    out = ends.join(avg, on=keys, how="left").select(
        *keys, F.col("n_periods").cast("int").alias("n_periods"), "avg_growth", compound.alias("compound_growth")
    )
    return unkeyed(out, by)
