"""Nearest neighbours over several shifted Hilbert orderings.

Vectors are projected to a few dimensions in several random ways. A Hilbert
curve orders each projection, and vectors close in space tend to be close on
at least one curve. Each curve is cut into segments of equal row counts; a
query meets the rows of its own and the neighbouring segments, and what all
curves find is merged and ranked by true distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

CURVES = 8
DIMENSIONS = 6
BITS = 8
# Each curve has up to this many segments; a query sees its own and REACH on either side.
SEGMENTS = 20
REACH = 2
MIN_SEGMENT_ROWS = 500
ROWS_PER_BLOCK = 5_000


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions of integer points (n, dimensions) on a Hilbert curve of ``bits`` bits per dimension."""
    x = points.astype(np.int64)
    dims = x.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            high = x[:, i] >> level & 1 == 1
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(high, low, swap)
            x[:, i] ^= swap
    for i in range(1, dims):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[:, -1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turn[:, None]
    keys = np.zeros(len(x), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = keys << 1 | (x[:, i] >> level & 1)
    return keys


def _with_curves(rows: DataFrame, width: int, scale: float, seed: int) -> DataFrame:
    """``rows`` (id, vector) with the key of each vector on each curve (``c0``, ``c1``, ...)."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        curves = [(rng.normal(size=(width, DIMENSIONS)), rng.uniform(-0.3, 0.3, DIMENSIONS)) for _ in range(CURVES)]
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().astype(np.float64).reshape(-1, width)
            keys = []
            for axes, shift in curves:
                spread = np.tanh(vectors @ axes / scale + shift)
                keys.append(pa.array(hilbert_keys(((spread + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))))
            yield pa.RecordBatch.from_arrays([*batch.columns, *keys], names=["id", "vector", *[f"c{i}" for i in range(CURVES)]])

    keys = ", ".join(f"c{i} long" for i in range(CURVES))
    return rows.mapInArrow(place, f"id long, vector array<double>, {keys}")


def _nearest(k: int, width: int):
    def search(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        asks = group["is_query"].to_numpy(zero_copy_only=False)
        queries, query_ids = vectors[asks], ids[asks]
        rows, row_ids = vectors[~asks], ids[~asks]
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        norms = (rows**2).sum(1)
        for start in range(0, len(queries) if len(rows) else 0, 256):
            part = queries[start : start + 256]
            rough = norms - 2 * part @ rows.T
            near = np.argpartition(rough, min(4 * k, len(rows)) - 1, axis=1)[:, : 4 * k]
            for query, query_id, found in zip(part, query_ids[start:], near):
                found = found[row_ids[found] != query_id]
                exact = np.sqrt(((rows[found] - query) ** 2).sum(1))
                best = np.lexsort((row_ids[found], exact))[:k]
                out.append((np.full(len(best), query_id), row_ids[found][best], exact[best]))
        query_id, vec_id, score = map(np.concatenate, zip(*out))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    return search


def nearest_neighbours(
    df: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10, seed: int = 0
) -> DataFrame:
    """The ``k`` nearest rows of ``df`` for each row of ``queries``: query_id, rank (from 1), vec_id, score.

    ``score`` is the Euclidean distance; ties go to the smaller key, and a row
    never finds its own key. Vectors that are null, all zero, of another width
    than most or with null or non-finite components take no part, nor do null
    keys. Repeated keys appear once per query and distance.
    """

    def clean(rows: DataFrame) -> DataFrame:
        values = F.transform(vector, lambda x: x.cast("double"))
        usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        named = rows.select(F.col(key).cast("long").alias("id"), values.alias("vector"))
        return named.where(F.col("id").isNotNull() & usable & F.exists("vector", lambda x: x != 0))

    rows = clean(df)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    width, total = rows.agg(F.mode(F.size("vector"), deterministic=True), F.count(F.lit(1))).first()
    if not total:
        return rows.select(
            F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")
        )
    rows = rows.where(F.size("vector") == width)
    scale = 1.5 * (rows.agg(F.avg(norm)).first()[0] or 1.0) ** 0.5

    # Of equal vectors, only the k + 1 smallest keys can be among the nearest of anything.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    placed = checkpointed(_with_curves(distinct, width, scale, seed))
    asked = _with_curves(clean(queries).where(F.size("vector") == width), width, scale, seed)

    n_rows = placed.count()
    n_segments = max(1, min(SEGMENTS, n_rows // MIN_SEGMENT_ROWS))
    n_blocks = n_rows // (n_segments * ROWS_PER_BLOCK) + 1
    names = [f"c{i}" for i in range(CURVES)]
    cuts = placed.approxQuantile(names, [i / n_segments for i in range(1, n_segments)], 0.002) if n_segments > 1 else [[]] * CURVES

    def segments(frame: DataFrame) -> DataFrame:
        """One row per vector and curve, with its segment."""
        places = [
            F.struct(
                F.lit(i).alias("curve"),
                sum((F.when(F.col(name) > cut, 1).otherwise(0) for cut in cuts[i]), F.lit(0)).alias("segment"),
            )
            for i, name in enumerate(names)
        ]
        return frame.select("id", "vector", F.explode(F.array(*places)).alias("place")).select("id", "vector", "place.*")

    held = segments(placed).withColumns(
        {"block": F.pmod(F.xxhash64("id"), F.lit(n_blocks)), "is_query": F.lit(False)}
    )
    wanted = (
        segments(asked)
        .withColumn("segment", F.explode(F.sequence(F.greatest(F.col("segment") - REACH, F.lit(0)), F.least(F.col("segment") + REACH, F.lit(n_segments - 1)))))
        .withColumns({"block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))), "is_query": F.lit(True)})
    )
    found = (
        held.unionByName(wanted)
        .groupBy("curve", "segment", "block")
        .applyInArrow(_nearest(k, width), "query_id long, vec_id long, score double")
        .distinct()
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
