"""ledgerlens: automatic analysis of business tables on Apache Spark.

Given a Spark DataFrame (a Parquet table, or CSV uploads parsed by
``ledgerlens.sources.uploads``) the library infers column kinds and business
roles (revenue, profit, date, category, region, quantity) and derives
profiles, quality scores, KPIs, dashboard tables, rule-based insights,
outlier reports, correlations, regressions, forecasts and answers to tables
of plain-language questions -- all as lazy DataFrames that Spark plans and
runs on the cluster.

Every operator accepts optional ``by`` key columns, so the same plan answers
one table or thousands of datasets stored in one table at once.
"""

from ledgerlens.dataset import Dataset, Roles

__all__ = ["Dataset", "Roles"]
