"""Personal data in texts: fixed formats first, then identifiers their contexts reveal.

E-mail addresses, IP addresses, card and phone numbers are found by format.
They, and long random keys, seed a graph of contexts (the two words before a
token) and instances (the tokens). Scores pass between both sides: a context
is trusted by the share of its instances that are, an instance by its best
context. Instances that end up trusted are reported too, whatever their format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
CONTEXT_KIND = "context"
ROUNDS = 3
MIN_INSTANCES = 3
MIN_SCORE = 0.8

# Stand-ins for a separator between two digits and for a dot between two labels. With
# them, repeated groups become plain character runs, which no text length can overflow.
_JOIN, _DOT = "\x01", "\x02"
_LOCAL = rf"A-Za-z0-9._%+{_DOT}-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]+@[A-Za-z0-9-]+{_DOT}[A-Za-z0-9{_DOT}-]+"
IP = r"(?:\G|(?<![0-9]))[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
CARD = rf"[0-9][0-9{_JOIN}]+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
TOKEN = r"(?<!\S)[^\s0-9@]*[0-9@]\S*"
RANDOM_KEY = r"^[0-9a-fA-F]{32,}$"


def _matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as structs of start, end, value and the text between matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    empty = F.array().cast("array<struct<start: int, end: int, value: string, gap: string>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["value"])
        match = F.struct(
            start.alias("start"), end.alias("end"), item["value"].alias("value"), item["gap"].alias("gap")
        )
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

    return F.aggregate(
        F.arrays_zip(gaps.alias("gap"), found.alias("value")),
        F.struct(F.lit(0).alias("at"), empty.alias("found")),
        step,
        lambda state: state["found"],
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""

    def add(total: Column, back: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - back, F.lit(1)).cast("int")
        doubled = F.when(back % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _spans(text: Column, kind: str, pattern: str, valid: Callable[[Column], Column] | None) -> Column:
    matches = _matches(text, pattern)
    if valid:
        matches = F.filter(matches, lambda m: valid(m["value"]))
    return F.transform(
        matches,
        lambda m: F.struct(
            m["start"].alias("start"), F.lit((*KINDS, CONTEXT_KIND).index(kind)).alias("rank"), m["end"].alias("end")
        ),
    )


def formatted_spans(text: Column) -> Column:
    """Spans of the four fixed formats as sorted structs (start, rank of the kind, end), in code points."""
    plain = F.translate(text, _JOIN + _DOT, "\x03\x03")
    dotted = F.regexp_replace(plain, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _DOT)
    joined = F.regexp_replace(plain, r"(?<=[0-9])[ -](?=[0-9])", _JOIN)
    none = F.array().cast("array<struct<start: int, rank: int, end: int>>")
    email = F.when(F.contains(text, F.lit("@")), _spans(dotted, "email", EMAIL, None)).otherwise(none)
    numbers = F.when(
        text.rlike("[0-9]"),
        F.concat(
            _spans(plain, "ip", IP, lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
            _spans(
                joined, "card", CARD, lambda v: F.length(_digits(v)).between(14, 19) & _luhn(_digits(v))
            ),
            _spans(plain, "phone", PHONE, lambda v: F.length(_digits(v)).between(10, 15)),
        ),
    ).otherwise(none)
    return F.array_sort(F.concat(email, numbers))


def _candidates(text: Column, base: Column) -> Column:
    """Tokens with a digit or @, without outer punctuation, and the two words before each."""

    def candidate(m: Column) -> Column:
        lead = F.length(F.regexp_extract(m["value"], r"^[^\p{L}\p{N}+]*", 0))
        core = F.regexp_replace(F.substring(m["value"], lead + 1, F.length(m["value"])), r"[^\p{L}\p{N}]+$", "")
        start = m["start"] + lead
        before = F.regexp_extract(F.right(m["gap"], F.lit(80)), r"(\S+\s+\S+)\s*$", 1)
        return F.struct(
            F.regexp_replace(F.lower(before), r"\s+", " ").alias("context"),
            core.alias("value"),
            start.alias("start"),
            (start + F.length(core)).alias("end"),
        )

    def known(c: Column) -> Column:
        return F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))

    usable = F.filter(F.transform(_matches(text, TOKEN), candidate), lambda c: (c["context"] != "") & (c["value"] != ""))
    return F.transform(
        usable, lambda c: c.withField("known", known(c)).withField("seed", known(c) | c["value"].rlike(RANDOM_KEY))
    )


def trusted_instances(seen: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Score the graph of ``context`` and ``instance`` rows (``seed`` marks known identifiers).

    Returns the instances, seeds included, that reach ``MIN_SCORE``.
    """
    edges = checkpointed(seen.groupBy("context", "instance").agg(F.max("seed").cast("double").alias("seed")))
    scores = edges.groupBy("instance").agg(F.max("seed").alias("score"))
    for _ in range(rounds):
        contexts = (
            edges.join(scores, "instance")
            .groupBy("context")
            .agg(F.avg("score").alias("trust"), F.count_if(F.col("score") >= MIN_SCORE).alias("support"))
            .where(F.col("support") >= MIN_INSTANCES)
        )
        scores = checkpointed(
            edges.join(contexts, "context", "left")
            .groupBy("instance")
            .agg(F.greatest(F.max("seed"), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score"))
        )
    return scores.where(F.col("score") >= MIN_SCORE).select("instance")


def find_identifiers(df: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and ``spans`` of every row: sorted structs (start, rank, end).

    ``rank`` is the kind's place in ``KINDS``, or their number for identifiers
    found by context. Offsets are code points, ends exclusive. Null and empty
    texts have no spans; repeated rows stay and get equal spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = checkpointed(
        df.select(*keep, F.xxhash64(whole, F.length(whole), F.crc32(whole)).alias("_key"), whole.alias("_text"))
        .withColumn("_base", formatted_spans(F.col("_text")))
        .withColumn("_tokens", F.when(F.col("_text").rlike("[0-9@]"), _candidates(F.col("_text"), F.col("_base"))))
        .drop("_text")
    )
    tokens = found.select("_key", F.explode("_tokens").alias("token")).select(
        "_key", "token.*", F.xxhash64("token.value").alias("instance")
    )
    trusted = trusted_instances(tokens.select("context", "instance", "seed"))
    more = (
        tokens.where(~F.col("known"))
        .join(trusted, "instance", "left_semi")
        .groupBy("_key")
        .agg(F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("rank"), "end")).alias("_more"))
    )
    joined = found.join(more, "_key", "left")
    spans = F.when(F.col("_more").isNull(), F.col("_base")).otherwise(F.array_sort(F.concat("_base", "_more")))
    return joined.select(*keep, spans.alias("spans"))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in (*KINDS, CONTEXT_KIND)])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ","
    )
