"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over neighbouring words; masked-out positions may
differ. Every position of the benchmark items and of the corpus is hashed, so
any common passage of ``SPAN`` words meets. Each hit
fixes an alignment, along which words are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

# Word positions that each mask compares.
MASKS = ((0, 1, 3, 6), (0, 2, 3, 5))
SPAN = 7
MIN_SHARE = 0.75
# So many equal words close together are a leak, however long the item is.
MIN_OVERLAP = 20
# Words that a copy may have more or less than the item at one place.
MAX_SHIFT = 3
# Broadcast the benchmark's seeds up to this many (16 bytes each); shuffle beyond.
BROADCAST_SEEDS = 2_000_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _seeds(words: Column) -> Column:
    """Hashes of all masks at every position, mask by mask."""
    last = F.size(words) - SPAN
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

    def hashed(number: int, mask: tuple[int, ...]) -> Column:
        return F.transform(starts, lambda i: F.xxhash64(F.lit(number), *[F.get(words, i + k) for k in mask]))

    return F.concat(*[hashed(number, mask) for number, mask in enumerate(MASKS)])


def _seed_start(at: str, words: str) -> Column:
    """Word position of the ``at``-th seed of a text."""
    return (F.col(at) % (F.size(words) - SPAN + 1)).cast("int")


def find_leaks(
    corpus: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Corpus texts that hold a benchmark item or a long part of it, edited words allowed.

    An item is found if ``min_share`` of its words are there, or of any part of
    it with ``MIN_OVERLAP`` equal words.

    Returns ``key``, ``item_key``, ``start`` (word position of the item in the
    text), ``matched`` and ``share``: the words of the item that equal the
    text's words along the best alignment and those next to it. Items need ``SPAN`` words; null and shorter
    texts match nothing. Repeated rows give repeated keys once.
    """
    items = benchmark.select(F.col(item_key).alias("_item"), _words(F.col(text)).alias("_item_words")).distinct()
    item_seeds = checkpointed(
        items.select("*", F.posexplode(_seeds(F.col("_item_words"))).alias("_item_at", "_seed"))
        .withColumn("_item_start", _seed_start("_item_at", "_item_words"))
        .drop("_item_at")
    )
    wanted = item_seeds.select("_seed", "_item", "_item_start").distinct()
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    hits = (
        corpus.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_text"), _words(F.col(text)).alias("_words"))
        .select("_key", "_text", "_words", F.posexplode(_seeds(F.col("_words"))).alias("_at", "_seed"))
        .join(wanted, "_seed")
        .withColumn("_start", _seed_start("_at", "_words") - F.col("_item_start"))
        .select("_key", "_text", "_item", "_start", "_words")
    )
    length = F.size("_item_words")
    equal = F.filter(
        F.sequence(F.lit(0), length - 1),
        lambda k: (F.col("_start") + k >= 0)
        & F.get("_words", F.greatest(F.col("_start") + k, F.lit(0))).eqNullSafe(F.get("_item_words", k)),
    )
    aligned = hits.join(items, "_item").select("_key", "_text", "_item", "_start", equal.alias("_equal"), length.alias("_length")).distinct()
    # A word more or less in the copy moves the rest of the item to an alignment nearby.
    near = Window.partitionBy("_key", "_text", "_item").orderBy("_start").rangeBetween(-MAX_SHIFT, MAX_SHIFT)
    places = F.array_sort(F.array_distinct(F.flatten(F.collect_list("_equal").over(near))))
    dense = F.exists(
        F.sequence(F.lit(0), F.col("matched").cast("int") - MIN_OVERLAP),
        lambda i: F.get("_places", i + MIN_OVERLAP - 1) - F.get("_places", i) < MIN_OVERLAP / min_share,
    )
    found = (
        aligned.withColumn("_places", places)
        .withColumn("matched", F.size("_places").cast("long"))
        .where((F.col("matched") >= min_share * F.col("_length")) | F.when(F.col("matched") >= MIN_OVERLAP, dense))
    )
    best = found.groupBy("_key", "_item").agg(
        F.max(F.struct("matched", F.size("_equal").alias("own"), (-F.col("_start")).alias("back"), "_length")).alias("best")
    )
    return best.select(
        F.col("_key").alias(key),
        F.col("_item").alias(item_key),
        (-F.col("best.back")).cast("long").alias("start"),
        F.col("best.matched").alias("matched"),
        (F.col("best.matched") / F.col("best._length")).alias("share"),
    )
