"""Removal of lines that many sites repeat.

A line's spread is the number of distinct sites that carry it. HyperLogLog
sketches per line estimate it in one aggregation; lines whose estimate is near
the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

MIN_SITES = 10
SKETCH_BITS = 8
# Six standard errors of a sketch of 2 ** SKETCH_BITS registers.
MARGIN = 6 * 1.04 / 2 ** (SKETCH_BITS / 2)
MAX_SHARE = 0.5


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def widespread_lines(df: DataFrame, text: str = "text", site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (``line``) of the lines that at least ``min_sites`` distinct sites carry.

    Blank lines and null sites don't count.
    """
    hashes = F.array_distinct(
        F.transform(F.filter(F.split(text, "\n"), lambda line: F.trim(line) != ""), _line_hash)
    )
    seen = df.where(F.col(site).isNotNull()).select(F.explode(hashes).alias("line"), F.xxhash64(site).alias("site"))
    spread = checkpointed(
        seen.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN))
    )
    near = spread.where(F.col("sites") < min_sites * (1 + MARGIN)).select("line")
    exact = seen.join(near, "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("sites"))
    sure = spread.where(F.col("sites") >= min_sites * (1 + MARGIN))
    return sure.select("line").union(exact.where(F.col("sites") >= min_sites).select("line"))


def _copied_lines(places: DataFrame) -> DataFrame:
    """Lines (``line``) that have the same line before or after them on more than half of their sites."""
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("before").alias("other")), F.struct(F.lit(1).alias("side"), F.col("after").alias("other")))
    beside = places.select("line", "site", F.explode(sides).alias("beside")).where("beside.other is not null").distinct()
    most = beside.groupBy("line", "beside").count().groupBy("line").agg(F.max("count").alias("most"))
    sites = places.select("line", "site").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("sites"))
    return most.join(sites, "line").where("2 * most > sites").select("line")


def remove_widespread_lines(
    df: DataFrame,
    text: str = "text",
    site: str = "source",
    min_sites: int = MIN_SITES,
    max_share: float = MAX_SHARE,
) -> DataFrame:
    """``df`` with boilerplate lines cut from ``text``, and ``lines_removed``.

    Where widespread lines make up more than ``max_share`` of a text's
    characters, the text itself may have been copied from site to site. Lines
    of a copied text have the same neighbours on most sites and stay there;
    boilerplate stands among different lines and goes. A text without any other
    line stays whole for a near-duplicate step to judge. Null texts stay null,
    and every row is kept.
    """
    common = checkpointed(widespread_lines(df, text, site, min_sites))
    key = F.xxhash64(text, F.length(text), F.crc32(text))
    parts = F.split(text, "\n")
    hashes = F.transform(F.filter(parts, lambda line: F.trim(line) != ""), _line_hash)
    hits = checkpointed(
        df.where(F.col(text).isNotNull())
        .select(key.alias("_text_key"), F.xxhash64(site).alias("site"), hashes.alias("lines"))
        .select("_text_key", "site", "lines", F.posexplode("lines").alias("at", "line"))
        .join(common, "line", "left_semi")
        .select("_text_key", "site", "line", F.when(F.col("at") > 0, F.get("lines", F.col("at") - 1)).alias("before"), F.get("lines", F.col("at") + 1).alias("after"))
    )
    cuts = (
        hits.select("_text_key", "line").distinct()
        .join(_copied_lines(hits).withColumn("copied", F.lit(True)), "line", "left")
        .groupBy("_text_key")
        .agg(F.collect_set("line").alias("_cut"), F.collect_set(F.when(F.col("copied").isNull(), F.col("line"))).alias("_alone"))
    )

    def without(lines: str) -> Column:
        return F.array_join(F.filter(parts, lambda line: ~F.array_contains(lines, _line_hash(line))), "\n")

    found = df.withColumn("_text_key", key).join(cuts, "_text_key", "left")
    shorter = found.withColumns({"_kept": without("_cut"), "_rest": without("_alone")})
    minor = F.length("_kept") >= (1 - max_share) * F.length(text)
    # Only a text with lines of its own is a page with boilerplate.
    result = F.when(F.col("_cut").isNull(), F.col(text)).when(minor, F.col("_kept")).when(F.col("_kept").rlike(r"\S"), F.col("_rest")).otherwise(F.col(text))
    removed = F.coalesce(F.size(parts) - F.size(F.split(result, "\n")), F.lit(0)).cast("long")
    return shorter.withColumns({"lines_removed": removed, text: result}).drop("_text_key", "_cut", "_alone", "_kept", "_rest")
