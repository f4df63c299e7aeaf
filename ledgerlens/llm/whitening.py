"""Whitening of vectors: uncorrelated components of unit variance.

Equal vectors are grouped first. The covariance is a matrix product over the
distinct vectors, each weighted by one or by its number of copies and centred
before it is multiplied. Every distinct vector is whitened once and joined
back to its rows. Vectors are whole numbers (``fixed_point``), so groups and
sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workers import written

# Vectors that make up over one in this many rows are joined by broadcast; there can't be more of them.
HOT_SHARE = 1000
# Directions with less than this share of the variance are rounding errors.
NO_VARIANCE = 1e-13


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all are finite numbers."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))), F.lit(False)
    )


def fixed_point(vector: Column, steps: int = 256) -> Column:
    """Entries as whole numbers of 1/``steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long"))


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Moments:
    """Weighted size, sums and covariance of a table of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def moments(vectors: DataFrame, column: str, width: int, weight: str) -> Moments:
    """Moments of ``column`` over rows weighted by ``weight``; tasks send one matrix each to a distributed sum."""
    exact = dict(vectors.dtypes)[column] == "array<bigint>"
    kind = "long" if exact else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(width, dtype=np.int64 if exact else np.float64)
        for batch in batches:
            weights = batch[weight].to_numpy()
            n += int(weights.sum())
            sums += weights @ _matrix(batch, column, width)
        yield pa.record_batch({"cell": pa.array(range(width), pa.int32()), "value": pa.array(sums), "n": pa.array([n] * width, pa.int64())})

    rows = vectors.select(column, weight).mapInArrow(add, f"cell int, value {kind}, n long").groupBy("cell").agg(F.sum("value"), F.sum("n"))
    found = sorted(rows.collect())
    n, sums = found[0][2], np.array([row[1] for row in found])
    means = sums / max(n, 1)
    upper = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = _matrix(batch, column, width) - means
            total += (centred * batch[weight].to_numpy()[:, None]).T @ centred
        yield pa.record_batch({"cell": pa.array(range(len(upper[0])), pa.int32()), "value": pa.array(total[upper])})

    cells = vectors.select(column, weight).mapInArrow(multiply, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect()
    covariance = np.zeros((width, width))
    covariance[upper] = [value / max(n, 1) for _, value in sorted(cells)]
    return Moments(n, sums, covariance + np.triu(covariance, 1).T)


def whiten(df: DataFrame, key: str, vector: Column, components: int = 4, by_copies: bool = False) -> DataFrame:
    """Whitened components of every row: ``key``, component, n, deviation, whitened, explained, identity_error.

    ``vector`` holds whole numbers (``array<bigint>``). ``n`` is the weight of
    all distinct vectors, one each, or their copies with ``by_copies``.
    ``deviation`` (decimal) is the exact squared distance of n times the
    vector from the sum of all. ``explained`` is the component's share of the
    variance, and ``identity_error`` how far the covariance of the result is
    from the identity. Components are numbered by falling variance; without
    variance they are 0 in all rows. Null and empty vectors, and those of
    another length than most, are left out; repeated rows and keys stay.
    """
    rows = df.select(F.col(key).alias("key"), vector.alias("x")).where(F.size("x") > 0)
    width = rows.agg(F.mode(F.size("x"), deterministic=True)).first()[0] or 1
    # Two independent hashes stand for a vector, so that only they are shuffled with the rows.
    rows = rows.where(F.size("x") == width).withColumns({"h1": F.xxhash64("x"), "h2": F.hash("x")})
    grouped = rows.groupBy("h1", "h2").agg(F.first("x").alias("x"), F.count(F.lit(1)).alias("copies"))
    distinct = written(grouped.withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("long")))
    if distinct.isEmpty():
        none = F.lit(None)
        return rows.select(
            F.col("key").alias(key), none.cast("int").alias("component"), none.cast("long").alias("n"), none.cast("decimal(38,0)").alias("deviation"),
            *[none.cast("double").alias(name) for name in ("whitened", "explained", "identity_error")],
        )

    fit = moments(distinct, "x", width, "weight")
    values, axes = np.linalg.eigh(fit.covariance)
    values, axes = np.maximum(values[::-1][:components], 0.0), axes[:, ::-1][:, :components]
    axes = axes * np.where(axes[np.abs(axes).argmax(0), np.arange(axes.shape[1])] < 0, -1.0, 1.0)
    trace = float(np.trace(fit.covariance))
    varied = values > NO_VARIANCE * trace
    scaled = np.where(varied, axes / np.sqrt(np.where(varied, values, 1.0)), 0.0)
    explained = values / trace if trace else values
    means, sums = fit.sums / fit.n, fit.sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, "x", width)
            white = (x - means) @ scaled
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("h1", "h2", "copies", "weight")},
                    "squares": pa.array((x * x).sum(1)),
                    "products": pa.array(x @ sums),
                    "white": pa.ListArray.from_arrays(offsets, pa.array(white.ravel())),
                }
            )

    whitened = written(
        distinct.mapInArrow(
            project, "h1 long, h2 int, copies long, weight long, squares long, products long, white array<double>"
        )
    )
    unit = moments(whitened, "white", len(values), "weight").covariance
    error = float(np.abs(unit - np.eye(len(values)))[np.ix_(varied, varied)].max(initial=0.0))

    def exact(value: Column | int) -> Column:
        return (F.lit(value) if isinstance(value, int) else value).cast("decimal(38,0)")

    total = exact(sum(int(s) ** 2 for s in sums))
    n = F.lit(int(fit.n)).cast("decimal(19,0)")
    square = (n * (n * F.col("squares").cast("decimal(19,0)") - 2 * F.col("products").cast("decimal(19,0)"))).cast("decimal(38,0)")
    results = whitened.select("h1", "h2", "copies", (square + total).cast("decimal(38,0)").alias("deviation"), "white")
    n_rows = distinct.agg(F.sum("copies")).first()[0]
    hot = F.broadcast(results.where(F.col("copies") * HOT_SHARE > n_rows))
    cold = results.where(F.col("copies") * HOT_SHARE <= n_rows)
    rows = rows.select("key", "h1", "h2")
    joined = rows.join(hot, ["h1", "h2"]).unionByName(rows.join(hot, ["h1", "h2"], "left_anti").join(cold, ["h1", "h2"]))
    share = F.array(*[F.lit(float(e)) for e in explained])
    return joined.select("key", "deviation", F.posexplode("white").alias("place", "whitened")).select(
        F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(int(fit.n)).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
