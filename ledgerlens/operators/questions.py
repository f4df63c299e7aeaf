"""Classifying plain-language questions and reading their parameters.

Questions are rows of a table, so intent and parameters are column
expressions: an ordered chain of case-insensitive pattern tests, and a
regular-expression extraction of the requested count. Answers are computed
once per dataset elsewhere and joined to the questions.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Intents in priority order with the patterns that select them (matched
# anywhere in the text, ignoring case). Text matching none is summary_query.
INTENT_RULES = (
    ("region_analysis", ("region", "geography", "area", "territory", "location", "zone", "country", "state", "city")),
    ("category_analysis", ("categor", "product", "type", "brand", "segment", "class", "group", "department", "dept")),
    ("trend_analysis", ("trend", "month", "time", "growth", "period", "quarter", "week", "year")),
    ("profit_analysis", ("profit", "margin", "net", "earning", "gain", "ebit", "cost")),
    ("quality_check", ("missing", "null", "empty", "clean", "duplicate", "quality", "error")),
    ("average_stats", ("average", "avg", "mean", "typical", "median")),
    ("top_n_query", (r"(top|best)[\s\p{Z}]*\p{Nd}", "highest", "lowest", "bottom", "worst")),
    ("correlation_query", ("correlat", "relationship", r"vs\.", "versus", "compare", "between")),
    ("revenue_summary", ("revenue", "sales", "total", "sum", "income", "amount")),
)
DEFAULT_INTENT = "summary_query"
BLANK = "blank"

# Words that ask for the lowest values.
ASCENDING_WORDS = ("bottom", "worst", "lowest", "minimum")

# A standalone run of one or two decimal digits: no letter, number or underscore on either side.
COUNT_PATTERN = r"(?<![\p{L}\p{N}_])(\p{Nd}{1,2})(?![\p{L}\p{N}_])"
BLANK_PATTERN = r"^[\s\p{Z}]*$"


def intent_pattern(patterns: tuple[str, ...]) -> str:
    return "(?iu)(" + "|".join(patterns) + ")"


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(BLANK_PATTERN)


def intent(text: Column) -> Column:
    """The first intent whose pattern occurs in ``text``; null for blank text."""
    out = F.when(is_blank(text), F.lit(None).cast("string"))
    for name, patterns in INTENT_RULES:
        out = out.when(text.rlike(intent_pattern(patterns)), F.lit(name))
    return out.otherwise(F.lit(DEFAULT_INTENT))


def status(text: Column) -> Column:
    return F.when(is_blank(text), F.lit(BLANK)).otherwise(F.lit("ok"))


@lru_cache(maxsize=1)
def decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII digit, derived from the Unicode database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if ch.isdecimal() and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def requested_count(text: Column) -> Column:
    """The first standalone one- or two-digit number in ``text`` as an int, else null."""
    raw = F.regexp_extract(text, COUNT_PATTERN, 1)
    src, dst = decimal_digit_map()
    ascii_digits = F.translate(raw, src, dst)
    return F.when(raw != "", ascii_digits.cast("int"))


def asks_lowest(text: Column) -> Column:
    return F.coalesce(text.rlike("(?iu)(" + "|".join(ASCENDING_WORDS) + ")"), F.lit(False))


def normalized_text(text: Column) -> Column:
    """Text without outer white space, lower-cased: equal wordings compare equal."""
    return F.lower(F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
