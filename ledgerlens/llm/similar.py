"""Exact Jaccard join of word shingles at 0.75, and the groups its links form.

Shingles are ordered: rare ones first, frequent ones last, each class by hash.
Two linked sets differ in so few shingles that, within the first half of
either, they share two with nothing between them in either set. Such
neighbours are the index keys. Few sets share them by chance, and all sets
with a key are linked to one of them, so links grow with the sets, not with
their pairs.

The candidates' connected parts are then verified on the whole sets, in blocks
of bounded size, and only a spanning forest of the links leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.shingles import batch_words, mix, shingle_hashes
from ledgerlens.session import checkpointed

# A shingle is frequent if more texts than this hold it, however large the table. Beyond this
# many frequent shingles only the most common ones count as frequent, which bounds the table
# that is broadcast.
FREQUENT_TEXTS = 16
FREQUENT_SHINGLES = 4_000_000
KEYS_PER_BUCKET = 2_000_000
SETS_PER_BLOCK = 1_000
BROADCAST_ROWS = 4_000_000
_KEEP = np.uint64((1 << 48) - 1)


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text as sorted 48-bit hashes."""
    for _, words, bounds in batch_words(texts):
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield np.unique(shingle_hashes(words[start:end]) & _KEEP)


def _pack(tokens: np.ndarray) -> bytes:
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def frequent_shingles(texts: DataFrame, text: str) -> np.ndarray:
    """Sorted hashes of the shingles that many texts hold.

    Counts come from shingles that repeat within an Arrow batch, so they are
    lower bounds. The class only decides the order of shingles.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, counts = np.unique(np.concatenate([*_sets(batch.column(0)), np.empty(0, np.uint64)]), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[often].astype(np.int64)), pa.array(counts[often].astype(np.int64))], names=["token", "n"]
            )

    counted = texts.select(text).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    often = counted.where(F.col("n") > FREQUENT_TEXTS).orderBy(F.desc("n"), "token").limit(FREQUENT_SHINGLES)
    return np.sort(often.select("token").toArrow()["token"].to_numpy().astype(np.uint64))


def shingle_sets(df: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: ``key``, ``node`` (hash of the set), ``n`` (its size), the packed, ordered ``tokens`` and a ``row`` number."""
    frequent = df.sparkSession.sparkContext.broadcast(frequent_shingles(df, text))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for batch in batches:
            nodes, sizes, packed = [], [], []
            for tokens in _sets(batch.column(1)):
                is_common = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] == tokens if len(common) else np.zeros(len(tokens), bool)
                nodes.append(int(mix(mix(tokens + np.uint64(1)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]))
                sizes.append(len(tokens))
                packed.append(_pack(np.concatenate([tokens[~is_common], tokens[is_common]])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())],
                names=["key", "node", "n", "tokens"],
            )

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), text)
    found = rows.mapInArrow(build, f"key {kind}, node long, n int, tokens binary")
    return checkpointed(found.withColumn("row", F.monotonically_increasing_id()))


def neighbour_keys(tokens: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the neighbouring shingles in the first half of an ordered set of ``n``.

    Linked sets differ in d shingles, a of them in this set, with 2a + (d - a)
    at most n / 2. Their first d + 2 common shingles have d + 1 gaps, so one gap
    is empty in both sets, and those shingles are among this set's first d + a + 2.
    """
    own = tokens[: n // 2 + 2]
    return mix(mix(own[:-1]) + own[1:]) & _KEEP


def linked_by_key(keys: np.ndarray, sizes: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node with the smallest set that shares a key and is reached over sets of fitting sizes."""
    order = np.lexsort((nodes, sizes, keys))
    keys, sizes, nodes = keys[order], sizes[order], nodes[order]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = (keys[1:] != keys[:-1]) | (4 * sizes[:-1].astype(np.int64) < 3 * sizes[1:].astype(np.int64))
    starts = np.flatnonzero(first)
    lowest = np.repeat(nodes[starts], np.diff(np.r_[starts, len(keys)]))
    a, b = nodes[nodes != lowest], lowest[nodes != lowest]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), dtype=bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def _candidates(sets: DataFrame) -> DataFrame:
    """Links ``a``-``b`` that connect all nodes which may be similar."""
    total = sets.agg(F.sum(F.floor(F.col("n") / 2) + 1)).first()[0] or 0
    n_buckets = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // KEYS_PER_BUCKET + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, nodes, sizes, seen = [], [], [], set()
            for node, n, packed in zip(*(column.to_pylist() for column in batch.columns)):
                if n > 1 and node not in seen:
                    seen.add(node)
                    keys.append(neighbour_keys(_unpack(packed[: 6 * (n // 2 + 2)]), n))
                    nodes.append(node)
                    sizes.append(n)
            if keys:
                owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
                key, node, size = np.concatenate(keys), np.array(nodes, np.int64), np.array(sizes, np.int32)
                bucket = (key % np.uint64(n_buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                key, owner, bucket = key[order], owner[order], bucket[order]
                starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
                rows = []
                for start, end in zip(starts, [*starts[1:], len(bucket)]):
                    own, times = np.unique(owner[start:end], return_counts=True)
                    packed = (_pack(key[start:end]), node[own].tobytes(), size[own].tobytes(), times.astype(np.int32).tobytes())
                    rows.append((int(bucket[start]), *packed))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.int64(), *[pa.binary()] * 4])],
                    names=["bucket", "keys", "nodes", "sizes", "times"],
                )

    def meet(group: pa.Table) -> pa.Table:
        node, size, times = (
            np.frombuffer(b"".join(group[name].to_pylist()), dtype=kind)
            for name, kind in (("nodes", np.int64), ("sizes", np.int32), ("times", np.int32))
        )
        a, b = linked_by_key(_unpack(b"".join(group["keys"].to_pylist())), np.repeat(size, times), np.repeat(node, times))
        return pa.table({"a": a, "b": b})

    dealt = sets.select("node", "n", "tokens").mapInArrow(deal, "bucket long, keys binary, nodes binary, sizes binary, times binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "a long, b long")


def _verify(group: pa.Table) -> pa.Table:
    """Spanning forest of the true links among the sets of one block or pair of blocks."""
    nodes = group["node"].to_numpy()
    sets = [_unpack(packed) for packed in group["tokens"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    holders = owner[order]
    starts = np.searchsorted(token[order], np.arange(token.max() + 2))
    ends = np.cumsum(sizes)
    label = np.arange(len(sets))
    for i in range(len(sets)):
        own = token[ends[i] - sizes[i] : ends[i]]
        first, count = starts[own], starts[own + 1] - starts[own]
        at = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        shared = np.bincount(holders[at], minlength=len(sets))
        linked = 100 * shared >= 75 * (sizes[i] + sizes - shared)
        if linked.sum() > 1:
            joined = np.unique(label[linked])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    moved = label != np.arange(len(sets))
    return pa.table({"a": nodes[moved], "b": nodes[label[moved]]})


def link_similar(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``df``: ``key``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key reachable over links of Jaccard
    similarity 0.75 or more. Texts with equal shingle sets are linked. A null
    or blank text has no shingles and is linked with nothing. Rows with a null
    key take part; a group of null keys only has a null id.
    """
    sets = shingle_sets(df, key, text)
    full = sets.where("n > 0")
    parts = components(_candidates(full))
    members = checkpointed(parts.union(parts.select(F.col("root").alias("node"), "root").distinct()))
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / SETS_PER_BLOCK).alias("blocks"))
    # One row stands for all texts of a set, so that its shingles are shuffled once.
    placed = members.join(sizes, "root").join(full.groupBy("node").agg(F.min("row").alias("row")), "node")
    if members.count() <= BROADCAST_ROWS:
        placed = F.broadcast(placed)
    block = F.pmod(F.col("node"), F.col("blocks"))
    blocks = (
        full.select("node", "row", "tokens")
        .join(placed, ["node", "row"])
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("root", F.least(block, "other").alias("i"), F.greatest(block, "other").alias("j"), "node", "tokens")
    )
    links = blocks.groupBy("root", "i", "j").applyInArrow(_verify, "a long, b long")
    rows = sets.select("key", "node", "n")
    roots = rows.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = roots.where("n > 0").groupBy("root").agg(F.min("key").alias("lowest"))
    return roots.join(ids, "root", "left").select(
        F.col("key").alias(key),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("key")).alias("component_id"),
    )
