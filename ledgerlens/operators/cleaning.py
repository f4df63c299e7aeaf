"""Cleaning a wide table of text columns: names, empty rows and columns, numbers and dates.

One aggregate votes on every text column at once (how many present cells
read as numbers, how many as dates); its single result row decides the
output schema, and the cleaning itself is a lazy filter and select. Rows or
columns emptied by coercion stay; nothing is deduplicated, imputed or trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.sources.uploads import DATETIME_SHARE, NUMERIC_SHARE, as_number, as_timestamp, is_missing


def normalized_name(name: str) -> str:
    """Outer white space removed, inner spaces turned into underscores, case kept."""
    return name.strip().replace(" ", "_")


def unique_names(names: list[str]) -> list[str]:
    """Normalized names, suffixed where two collide ignoring case."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        base = normalized_name(n)
        key = base.lower()
        if key in seen:
            seen[key] += 1
            base = f"{base}_{seen[key]}"
        else:
            seen[key] = 0
        out.append(base)
    return out


def clean(df: DataFrame) -> DataFrame:
    """Cleaned copy of ``df``.

    Names are normalized; missing-value tokens in text columns become null;
    rows with every cell missing and columns with every cell missing are
    dropped; a text column becomes double when 80% of its present cells read
    as numbers (after removing currency signs, commas, percent and white
    space), else a timestamp when 40% read as dates; cells that fail become
    null. Non-text columns pass unchanged.
    """
    names = unique_names(df.columns)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    cells = [
        (F.when(is_missing(F.col(f"`{c}`")), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")) if c in text else F.col(f"`{c}`")).alias(n)
        for c, n in zip(df.columns, names)
    ]
    tidy = df.select(*cells)
    any_present = F.greatest(*[F.col(f"`{n}`").isNotNull() for n in names]) if len(names) > 1 else F.col(f"`{names[0]}`").isNotNull()
    tidy = tidy.where(any_present)
    votes = []
    for i, (c, n) in enumerate(zip(df.columns, names)):
        col = F.col(f"`{n}`")
        votes.append(F.count(col).alias(f"p{i}"))
        if c in text:
            votes += [F.count(as_number(col)).alias(f"n{i}"), F.count(as_timestamp(col)).alias(f"d{i}")]
    row = tidy.agg(*votes).first()
    out = []
    for i, (c, n) in enumerate(zip(df.columns, names)):
        present = row[f"p{i}"]
        if present == 0:
            continue
        col = F.col(f"`{n}`")
        if c in text and row[f"n{i}"] >= NUMERIC_SHARE * present:
            out.append(as_number(col).alias(n))
        elif c in text and row[f"d{i}"] >= DATETIME_SHARE * present:
            out.append(as_timestamp(col).alias(n))
        else:
            out.append(col)
    return tidy.select(*out)
