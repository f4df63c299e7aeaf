"""The analysis dataset: a DataFrame plus its column kinds and business roles.

Kinds come from the Spark schema: timestamps and dates are ``datetime``;
integer, floating, decimal and boolean columns are ``numeric``; everything
else is ``categorical``.

Roles are guessed from column names: the first column, in stored order, whose
kind fits and whose lower-cased name contains one of the role's keywords takes
the role. One column may hold several roles. Callers may override any role.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from ledgerlens.functions.expressions import nan_to_null

NUMERIC = "numeric"
DATETIME = "datetime"
CATEGORICAL = "categorical"

ROLE_NAMES = ("revenue", "profit", "quantity", "date", "category", "region")

# Name keywords per role, matched as case-insensitive substrings of column names.
REVENUE_WORDS = ("revenue", "sales", "amount", "total", "price", "income", "gmv", "earning", "turnover")
PROFIT_WORDS = ("profit", "margin", "net", "gain", "ebit")
QUANTITY_WORDS = ("quantity", "qty", "units", "count", "volume", "pieces")
DATE_WORDS = ("date", "time", "month", "year", "week", "period", "quarter", "day")
CATEGORY_WORDS = ("category", "segment", "product", "type", "class", "group", "brand", "department", "dept", "item")
REGION_WORDS = ("region", "area", "zone", "country", "city", "state", "location", "territory", "branch", "division")


def kind_of(dtype: DataType) -> str:
    if isinstance(dtype, (TimestampType, TimestampNTZType, DateType)):
        return DATETIME
    if isinstance(dtype, (NumericType, BooleanType, DecimalType)):
        return NUMERIC
    return CATEGORICAL


def column_kinds(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position from 1, name, kind) for every column, in stored order."""
    return [(i, f.name, kind_of(f.dataType)) for i, f in enumerate(df.schema.fields, start=1)]


def _has_word(name: str, words: Sequence[str]) -> bool:
    low = name.lower()
    return any(w in low for w in words)


def words_pattern(words: Sequence[str]) -> str:
    """Regex alternation matching any keyword (keywords are plain lower-case words)."""
    return "|".join(words)


@dataclass(frozen=True)
class Roles:
    revenue: str | None = None
    profit: str | None = None
    quantity: str | None = None
    date: str | None = None
    category: str | None = None
    region: str | None = None

    def with_overrides(self, **overrides: str | None) -> Roles:
        unknown = set(overrides) - set(ROLE_NAMES)
        if unknown:
            raise ValueError(f"unknown roles: {sorted(unknown)}")
        return dataclasses.replace(self, **{k: v for k, v in overrides.items() if v is not None})

    def as_dict(self) -> dict[str, str | None]:
        return {r: getattr(self, r) for r in ROLE_NAMES}


def detect_roles_by_name(kinds: Sequence[tuple[int, str, str]]) -> tuple[Roles, bool]:
    """Roles decided by names and kinds alone.

    Returns the roles and whether the revenue role still needs the
    largest-sum fallback (no numeric column matched a revenue keyword).
    """

    def first(kind: str | None, words: Sequence[str] | None) -> str | None:
        for _, name, k in kinds:
            if (kind is None or k == kind) and (words is None or _has_word(name, words)):
                return name
        return None

    revenue = first(NUMERIC, REVENUE_WORDS)
    date = first(DATETIME, None) or first(CATEGORICAL, DATE_WORDS)
    category = first(CATEGORICAL, CATEGORY_WORDS) or first(CATEGORICAL, None)
    roles = Roles(
        revenue=revenue,
        profit=first(NUMERIC, PROFIT_WORDS),
        quantity=first(NUMERIC, QUANTITY_WORDS),
        date=date,
        category=category,
        region=first(CATEGORICAL, REGION_WORDS),
    )
    needs_fallback = revenue is None and any(k == NUMERIC for _, _, k in kinds)
    return roles, needs_fallback


def revenue_fallback(df: DataFrame, kinds: Sequence[tuple[int, str, str]]) -> str | None:
    """The numeric column with the largest sum (lowest position on ties).

    One aggregate over the table; the single result row decides the plan of
    later operators, so it is brought to the driver.
    """
    numeric = [name for _, name, k in kinds if k == NUMERIC]
    if not numeric:
        return None
    sums = df.agg(*[F.sum(_as_double(df, n)).alias(f"s{i}") for i, n in enumerate(numeric)]).first()
    best, best_sum = None, None
    for i, name in enumerate(numeric):
        s = sums[f"s{i}"]
        if s is None or s != s:
            continue
        if best_sum is None or s > best_sum:
            best, best_sum = name, s
    return best


def _as_double(df: DataFrame, name: str) -> Column:
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))


def table_source(df: DataFrame) -> DataFrame:
    """Adopt a table for analysis: every row kept, NaN in floating columns becomes null."""
    return df.select(*[nan_to_null(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


@dataclass(frozen=True)
class Dataset:
    """A table ready for analysis.

    ``measures`` are the numeric columns that statistics run over (identifier
    columns are usually excluded). ``order_by`` gives rows an order where one
    matters (previews, samples, position bins). ``copy_key`` names a column
    whose equal values imply wholly equal rows; when given, duplicate rows are
    counted by shuffling that key alone instead of whole rows.
    """

    df: DataFrame
    roles: Roles
    measures: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    copy_key: str | None = None

    @property
    def kinds(self) -> list[tuple[int, str, str]]:
        return column_kinds(self.df)

    @property
    def columns(self) -> list[str]:
        return list(self.df.columns)

    def kinds_of(self, kind: str) -> list[str]:
        return [name for _, name, k in self.kinds if k == kind]

    @classmethod
    def from_frame(
        cls,
        df: DataFrame,
        roles: Roles | None = None,
        measures: Sequence[str] | None = None,
        order_by: Sequence[str] = (),
        copy_key: str | None = None,
        exclude_measures: Sequence[str] = (),
        **role_overrides: str | None,
    ) -> Dataset:
        """Build a dataset, detecting roles unless given; NaN is turned into null."""
        df = table_source(df)
        kinds = column_kinds(df)
        if roles is None:
            roles, needs_fallback = detect_roles_by_name(kinds)
            if needs_fallback:
                roles = dataclasses.replace(roles, revenue=revenue_fallback(df, kinds))
        roles = roles.with_overrides(**role_overrides)
        if measures is None:
            skip = set(exclude_measures) | set(order_by) | ({copy_key} if copy_key else set())
            measures = [name for _, name, k in kinds if k == NUMERIC and name not in skip]
        return cls(df=df, roles=roles, measures=tuple(measures), order_by=tuple(order_by), copy_key=copy_key)
