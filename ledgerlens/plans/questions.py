"""Jobs over the table of stored questions.

Every question is classified by ordered keyword rules, its requested count
and direction are read, and answers are computed **once per dataset** and
joined to the questions that need them. Order lines of datasets nobody asked
about are pruned by a semi-join before any answer is aggregated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import correlation_plain_label, pct, pearson, rnd, sum0
from ledgerlens.operators import profile as prof
from ledgerlens.operators import questions as q
from ledgerlens.operators.aggregates import full_rank, group_sums, rank_within, share_of_total
from ledgerlens.operators.profile import column_pairs
from ledgerlens.operators.quantiles import with_quantiles
from ledgerlens.plans import datasets as per_dataset
from ledgerlens.plans.sql import ORDERS_CTE
from ledgerlens.plans.tables import DATASET_KEY, ORDER_KEY, ORDER_MEASURES, orders, read_table
from ledgerlens.session import checkpointed

SALES = "sales_amount"
BY = [DATASET_KEY]
DEFAULT_N = 5
# A question can ask for a count of at most two digits, so rankings stop there.
MAX_N = 99


def questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions")


def classify(qs: DataFrame) -> DataFrame:
    """(question_id, dataset_id, status, intent, n, ascending) for every question."""
    text = F.col("text")
    blank = q.is_blank(text)
    return qs.select(
        "question_id",
        DATASET_KEY,
        q.status(text).alias("status"),
        q.intent(text).alias("intent"),
        F.when(~blank, q.requested_count(text)).alias("n"),
        F.when(~blank, q.asks_lowest(text)).alias("ascending"),
    )


def classify_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Intent of every stored question by ordered keyword rules; blank text has status 'blank'."""
    return classify(questions(spark, folder)).select("question_id", DATASET_KEY, "status", "intent")


def _rules_sql() -> str:
    cases = " ".join(f"WHEN regexp_matches(text, '(?i)({'|'.join(p)})') THEN '{name}'" for name, p in q.INTENT_RULES)
    return f"CASE WHEN {BLANK_SQL} THEN NULL {cases} ELSE '{q.DEFAULT_INTENT}' END"


BLANK_SQL = f"(text IS NULL OR regexp_matches(text, '{q.BLANK_PATTERN}'))"

CLASSIFY_QUESTIONS_SQL = f"""SELECT question_id, dataset_id, CASE WHEN {BLANK_SQL} THEN 'blank' ELSE 'ok' END AS status,
  {_rules_sql()} AS intent FROM questions"""


def question_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Requested count N and lowest-first flag of every non-blank question."""
    c = classify(questions(spark, folder))
    return c.where(F.col("status") == "ok").select("question_id", "n", "ascending")


def _count_sql() -> str:
    src, dst = q.decimal_digit_map()
    raw = r"regexp_extract(text, '(?:^|[^\pL\pN_])(\p{Nd}{1,2})(?:[^\pL\pN_]|$)', 1)"
    return f"CASE WHEN {raw} <> '' THEN translate({raw}, '{src}', '{dst}')::INT END"


QUESTION_PARAMETERS_SQL = f"""SELECT question_id, {_count_sql()} AS n,
  regexp_matches(text, '(?i)({"|".join(q.ASCENDING_WORDS)})') AS ascending
FROM questions WHERE NOT {BLANK_SQL}"""


def _asked(c: DataFrame, intent: str) -> DataFrame:
    return c.where((F.col("status") == "ok") & (F.col("intent") == intent))


def _needed(lines: DataFrame, asked: DataFrame) -> DataFrame:
    """Order lines of the datasets that have at least one question of the intent."""
    return lines.join(asked.select(DATASET_KEY).distinct(), on=BY, how="left_semi")


def answer_region(spark: SparkSession, folder: str) -> DataFrame:
    """Regions of the asked dataset ranked by sales with shares; top N when a count is asked."""
    asked = _asked(classify(questions(spark, folder)), "region_analysis")
    shares = share_of_total(_needed(orders(spark, folder), asked), "region", SALES, by=BY)
    joined = asked.join(shares, on=BY).where(F.col("n").isNull() | (F.col("rank") <= F.col("n")))
    return joined.select("question_id", "rank", F.col("label").alias("region"), "value", "share_pct")


def _intent_cte(intent: str) -> str:
    return f"""qs AS (SELECT question_id, dataset_id, {_count_sql()} AS n,
  regexp_matches(text, '(?i)({"|".join(q.ASCENDING_WORDS)})') AS ascending FROM questions
  WHERE NOT {BLANK_SQL} AND ({_rules_sql()}) = '{intent}')"""


def _share_sql(key: str) -> str:
    return f"""t AS (SELECT dataset_id, sum(sales_amount) AS total FROM orders GROUP BY 1),
g AS (SELECT dataset_id, {key} AS label, coalesce(sum(sales_amount), 0) AS value FROM orders WHERE {key} IS NOT NULL GROUP BY ALL),
s AS (SELECT g.dataset_id, row_number() OVER (PARTITION BY g.dataset_id ORDER BY value DESC, label)::INT AS rank, label, value,
  round_even(100 * value / nullif(total, 0), 1) AS share_pct FROM g JOIN t USING (dataset_id))"""


ANSWER_REGION_SQL = f"""WITH {ORDERS_CTE}, {_intent_cte("region_analysis")}, {_share_sql("region")}
SELECT question_id, rank, label AS region, value, share_pct FROM qs JOIN s USING (dataset_id) WHERE n IS NULL OR rank <= n"""


def answer_category(spark: SparkSession, folder: str) -> DataFrame:
    """Top N categories (default five) of the asked dataset by sales, with shares."""
    asked = _asked(classify(questions(spark, folder)), "category_analysis")
    shares = share_of_total(_needed(orders(spark, folder), asked), "category", SALES, by=BY, n=MAX_N)
    limit = F.coalesce(F.col("n"), F.lit(DEFAULT_N))
    joined = asked.join(shares, on=BY).where(F.col("rank") <= limit)
    return joined.select("question_id", "rank", F.col("label").alias("category"), "value", "share_pct")


ANSWER_CATEGORY_SQL = f"""WITH {ORDERS_CTE}, {_intent_cte("category_analysis")}, {_share_sql("category")}
SELECT question_id, rank, label AS category, value, share_pct FROM qs JOIN s USING (dataset_id) WHERE rank <= coalesce(n, 5)"""


def _both_ends(sums: DataFrame) -> DataFrame:
    """(dataset_id, ascending, rank, label, value): the first ``MAX_N`` labels from the top and from the bottom."""
    ends = [
        rank_within(sums, BY, [F.col("value").asc() if ascending else F.col("value").desc(), "label"])
        .where(F.col("rank") <= MAX_N)
        .withColumn("ascending", F.lit(ascending))
        for ascending in (False, True)
    ]
    return ends[0].unionByName(ends[1])


def answer_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """N best or worst categories (default five) of the asked dataset by sales."""
    asked = _asked(classify(questions(spark, folder)), "top_n_query")
    sums = group_sums(_needed(orders(spark, folder), asked), "category", SALES, BY)
    joined = asked.join(_both_ends(sums), on=[*BY, "ascending"])
    return joined.where(F.col("rank") <= F.coalesce(F.col("n"), F.lit(DEFAULT_N))).select(
        "question_id", "rank", F.col("label").alias("category"), "value"
    )


ANSWER_TOP_N_SQL = f"""WITH {ORDERS_CTE}, {_intent_cte("top_n_query")},
g AS (SELECT dataset_id, category AS label, coalesce(sum(sales_amount), 0) AS value FROM orders WHERE category IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY value DESC, label) AS down,
  row_number() OVER (PARTITION BY dataset_id ORDER BY value ASC, label) AS up FROM g),
j AS (SELECT question_id, CASE WHEN ascending THEN up ELSE down END AS rank, label, value, n FROM qs JOIN r USING (dataset_id))
SELECT question_id, rank::INT AS rank, label AS category, value FROM j WHERE rank <= coalesce(n, 5)"""


def question_intent_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Questions per dataset and intent, with distinct normalized wordings and the latest time asked."""
    qs = questions(spark, folder)
    text = F.col("text")
    tagged = qs.select(
        DATASET_KEY,
        F.coalesce(q.intent(text), F.lit(q.BLANK)).alias("intent"),
        q.normalized_text(text).alias("_norm"),
        "asked_at",
    )
    return tagged.groupBy(DATASET_KEY, "intent").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_distinct("_norm").alias("distinct_texts"),
        F.max("asked_at").alias("last_asked"),
    )


QUESTION_INTENT_MIX_SQL = f"""SELECT dataset_id, coalesce({_rules_sql()}, 'blank') AS intent, count(*) AS questions,
  count(DISTINCT lower(regexp_replace(text, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))) AS distinct_texts, max(asked_at) AS last_asked
FROM questions GROUP BY ALL"""


# ---------------------------------------------------------------- the whole question job


REGION, CATEGORY, TOP_N, TREND = "region_analysis", "category_analysis", "top_n_query", "trend_analysis"
PROFIT, QUALITY, AVERAGES = "profit_analysis", "quality_check", "average_stats"
CORRELATION, REVENUE, SUMMARY = "correlation_query", "revenue_summary", "summary_query"
# The column whose labels an intent's answer ranks or lists.
LABEL_FIELDS = {REGION: "region", CATEGORY: "category", TOP_N: "category", TREND: "month"}
ANSWER = "intent string, ascending boolean, rank int, label string, verdict string, figures map<string,double>"


def _answer(intent: str, rank, label, verdict, **figures) -> Column:
    """One answer row as a struct; absent parts are null."""
    pairs = [x for name, value in figures.items() for x in (F.lit(name), value.cast("double"))]
    values = [F.lit(intent), F.lit(None), rank, label, verdict, F.create_map(*pairs)]
    return F.struct(*values).cast(f"struct<{ANSWER}>")


def _label_answers(lines: DataFrame, intents: set[str]) -> DataFrame:
    """Answers that rank or list sums per label; regions, categories and months are summed in one pass."""
    month = F.date_format("order_date", "yyyy-MM")
    fields = sorted({LABEL_FIELDS[intent] for intent in intents})
    labels = F.array(*[F.struct(F.lit(f).alias("field"), (month if f == "month" else F.col(f)).alias("label")) for f in fields])
    sums = checkpointed(lines.select(DATASET_KEY, SALES, F.inline(labels)).groupBy(DATASET_KEY, "field", "label").agg(sum0(SALES).alias("value")))
    totals = sums.groupBy(DATASET_KEY, "field").agg(F.sum("value").alias("total"))
    named = sums.where(F.col("label").isNotNull()).join(totals, [DATASET_KEY, "field"])
    rank, label, value, none = F.col("rank"), F.col("label"), F.col("value"), F.lit(None)
    share = pct("value", "total", 1)
    parts = []
    if REGION in intents:
        ranked = full_rank(named.where("field = 'region'"), BY)
        parts.append(ranked.select(DATASET_KEY, _answer(REGION, rank, label, none, value=value, share_pct=share).alias("a")))
    if CATEGORY in intents:
        ranked = rank_within(named.where("field = 'category'"), BY, [value.desc(), label]).where(rank <= MAX_N)
        parts.append(ranked.select(DATASET_KEY, _answer(CATEGORY, rank, label, none, value=value, share_pct=share).alias("a")))
    if TOP_N in intents:
        row = _answer(TOP_N, rank, label, none, value=value).withField("ascending", F.col("ascending"))
        parts.append(_both_ends(named.where("field = 'category'")).select(DATASET_KEY, row.alias("a")))
    if TREND in intents:
        latest = rank_within(named.where("field = 'month'"), BY, [label.desc()], "_recent").where(F.col("_recent") <= per_dataset.TREND_MONTHS)
        every = Window.partitionBy(DATASET_KEY)
        verdict = per_dataset.trend_verdict(
            F.count(F.lit(1)).over(every), F.min_by("value", "label").over(every), F.max_by("value", "label").over(every)
        )
        listed = rank_within(latest.withColumn("_verdict", verdict), BY, [label])
        parts.append(listed.select(DATASET_KEY, _answer(TREND, rank, label, F.col("_verdict"), value=value).alias("a")))
    return reduce(DataFrame.unionByName, parts).select(DATASET_KEY, "a.*")


def _figure_answers(lines: DataFrame, intents: set[str]) -> DataFrame:
    """Answers read off one row of statistics per dataset, all taken in one aggregate."""
    columns = [c for c in lines.columns]
    pairs = column_pairs(ORDER_MEASURES)
    aggs = [F.count(F.lit(1)).alias("rows"), sum0(SALES).alias("revenue"), sum0("profit").alias("profit"), F.stddev_samp(SALES).alias("std")]
    aggs += [F.count(F.col(c)).alias(f"present_{c}") for c in columns]
    for c in ORDER_MEASURES:
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"mean_{c}"), F.min(v).alias(f"min_{c}"), F.max(v).alias(f"max_{c}")]
    if CORRELATION in intents:
        aggs += [pearson(F.col(ORDER_MEASURES[i]).cast("double"), F.col(ORDER_MEASURES[j]).cast("double")).alias(f"r_{k}") for k, (i, j) in enumerate(pairs)]
    medians = ORDER_MEASURES if AVERAGES in intents else (SALES,) if REVENUE in intents else ()
    stats = with_quantiles(lines, aggs, medians, [0.5], BY) if medians else lines.groupBy(DATASET_KEY).agg(*aggs)
    if intents & {QUALITY, SUMMARY}:
        counts = prof.quality(lines, by=BY, copy_key=ORDER_KEY).select(DATASET_KEY, "n_columns", "null_cells", "duplicate_rows", "score", "grade")
        stats = stats.join(counts, DATASET_KEY)

    none, one = F.lit(None), F.lit(1)
    median = {c: F.get(F.col(f"q{i}"), 0) for i, c in enumerate(medians)}
    rows: list[Column] = []
    if PROFIT in intents:
        margin = pct("profit", "revenue", 1)
        rows.append(F.array(_answer(PROFIT, one, none, per_dataset.margin_verdict(margin), revenue=F.col("revenue"), profit=F.col("profit"), margin_pct=margin)))
    if AVERAGES in intents:
        for c in ORDER_MEASURES:
            row = _answer(AVERAGES, one, F.lit(c), none, mean=F.col(f"mean_{c}"), min=F.col(f"min_{c}"), max=F.col(f"max_{c}"), median=median[c])
            rows.append(F.array(F.when(F.col(f"present_{c}") > 0, row)))
    if REVENUE in intents:
        figures = {"total": F.col("revenue"), "mean": F.col(f"mean_{SALES}"), "median": median[SALES], "min": F.col(f"min_{SALES}"), "max": F.col(f"max_{SALES}"), "std": F.col("std")}
        row = _answer(REVENUE, one, none, none, **{name: rnd(value, 4) for name, value in figures.items()})
        rows.append(F.array(F.when(F.col(f"present_{SALES}") > 0, row)))
    if SUMMARY in intents:
        figures = {name: F.col(name) for name in ("n_columns", "null_cells", "duplicate_rows", "score")}
        figures |= {f"{c}_{s}": F.col(f"{s}_{c}") for c in ORDER_MEASURES[:3] for s in ("mean", "max")}
        rows.append(F.array(_answer(SUMMARY, one, none, F.col("grade"), n_rows=F.col("rows"), **figures)))
    if CORRELATION in intents:
        r = [rnd(F.col(f"r_{k}"), 3) for k in range(len(pairs))]
        found = F.array(
            *[
                F.when(r[k].isNotNull(), F.struct((-F.abs(r[k])).alias("o"), F.lit(k).alias("k"), r[k].alias("r"), F.lit(f"{ORDER_MEASURES[i]} ~ {ORDER_MEASURES[j]}").alias("l")))
                for k, (i, j) in enumerate(pairs)
            ]
        )
        strongest = F.slice(F.sort_array(F.array_compact(found)), 1, 3)
        rows.append(F.transform(strongest, lambda p, i: _answer(CORRELATION, i + 1, p["l"], correlation_plain_label(p["r"]), r=p["r"])))
    if QUALITY in intents:
        missing = [F.col("rows") - F.col(f"present_{c}") for c in columns]
        gaps = F.array(*[F.when(m > 0, F.struct((-m).alias("m"), F.lit(p).alias("p"), F.lit(c).alias("c"))) for p, (c, m) in enumerate(zip(columns, missing))])
        whole = {"duplicate_rows": F.col("duplicate_rows"), "score": F.col("score")}
        listed = F.transform(
            F.sort_array(F.array_compact(gaps)),
            lambda g, i: _answer(QUALITY, i + 1, g["c"], F.col("grade"), nulls=-g["m"], null_pct=pct(-g["m"], "rows", 1), **whole),
        )
        perfect = F.array(_answer(QUALITY, F.lit(0), none, F.col("grade"), nulls=none, null_pct=none, **whole))
        rows.append(F.when(F.size(listed) > 0, listed).otherwise(perfect))
    return stats.select(DATASET_KEY, F.inline(F.array_compact(F.concat(*rows))))


def answer_table(lines: DataFrame, intents: set[str]) -> DataFrame:
    """Answers to ``intents`` for every dataset: (dataset_id, intent, ascending, rank, label, verdict, figures).

    Two groupings serve all intents: sums per label, and one row of statistics
    per dataset. What nobody asked is not computed.
    """
    parts = []
    if intents & set(LABEL_FIELDS):
        parts.append(_label_answers(lines, intents & set(LABEL_FIELDS)))
    if intents - set(LABEL_FIELDS):
        parts.append(_figure_answers(lines, intents - set(LABEL_FIELDS)))
    if not parts:
        return lines.select(DATASET_KEY, F.from_json(F.lit("{}"), ANSWER).alias("a")).select(DATASET_KEY, "a.*").where("false")
    return reduce(DataFrame.unionByName, parts)


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored question with its intent, parameters and answer rows.

    (question_id, dataset_id, status, intent, n, ascending, rank, label,
    verdict, figures). ``verdict`` is the answer in words where it has one: growing
    or declining, above or below the margin benchmark, a correlation's
    strength, a quality grade. ``figures`` maps the answer's numbers by name.
    Region answers keep the top N when a count is asked; category and
    top/bottom answers keep N (default five); a question whose dataset has no
    answer keeps one row with null answer columns.
    """
    classified = classify(questions(spark, folder))
    asked = classified.where(F.col("status") == "ok")
    intents = {row.intent for row in asked.select("intent").distinct().collect()}
    lines = orders(spark, folder).join(asked.select(DATASET_KEY).distinct(), on=BY, how="left_semi")
    answers = answer_table(lines, intents).withColumnRenamed("ascending", "_ascending")
    limit = F.when(F.col("intent") == REGION, F.col("n")).when(F.col("intent").isin(CATEGORY, TOP_N), F.coalesce(F.col("n"), F.lit(DEFAULT_N)))
    wanted = classified.withColumns({"_limit": limit, "_ascending": F.when(F.col("intent") == TOP_N, F.col("ascending"))})
    same = (
        (wanted[DATASET_KEY] == answers[DATASET_KEY])
        & (wanted["intent"] == answers["intent"])
        & wanted["_ascending"].eqNullSafe(answers["_ascending"])
        & (F.col("_limit").isNull() | (F.col("rank") <= F.col("_limit")))
    )
    return wanted.join(answers, same, "left").select(
        "question_id", wanted[DATASET_KEY], "status", wanted["intent"], "n", "ascending", "rank", "label", "verdict", "figures"
    )
