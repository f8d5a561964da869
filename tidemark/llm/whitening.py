"""Whitening of embeddings from exact sums of products, counted in bits.

Vectors are taken as whole 256ths. The products of every two dimensions are summed over all distinct
vectors without rounding: a dimension's values become bit planes, packed across rows into 64-bit
words, and the sum of products is the number of common ones of every two planes, weighted by their
powers of two. The sums are centred as integers, so nothing cancels before the covariance is split
into its components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stored import free_name, stored
from tidemark.sources.tables import read_table

STEPS = 256  # an entry counts in steps of one 256th
# Rows whose bits are packed and counted at a time.
PACKED_ROWS = 8_192
COMPONENTS = 4
# A component with less of the total variance than this has none: it is what rounding leaves.
NO_VARIANCE = 1e-12

# Sums may have more digits than a decimal column: they travel as multiples of PART and a rest.
PART = 10**30
_SUMS = "i int, j int, parts decimal(38,0), rest decimal(38,0)"


def steps(vector: str) -> Column:
    """A vector's entries in whole 256ths, rounded down; null for a null, empty or not finite one."""
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.when((F.size(vector) > 0) & finite, whole)


def cross_products(rows: np.ndarray) -> list[list[int]]:
    """Exact sums of products of every two columns of whole numbers; a last column of ones gives their sums."""
    low = [int(v) for v in rows.min(0)]
    # Shifted to start at zero, for which the sums are corrected below.
    shifted = rows.astype(np.uint64) - rows.min(0).astype(np.uint64)
    bits = [max(1, int(v).bit_length()) for v in shifted.max(0)]
    column = np.repeat(np.arange(len(bits)), bits)
    power = np.concatenate([np.arange(b) for b in bits])
    padded = np.zeros((-len(rows) % 64 + len(rows), len(power) + 1), np.uint8)
    padded[: len(rows), :-1] = shifted[:, column] >> power.astype(np.uint64) & np.uint64(1)
    padded[: len(rows), -1] = 1
    planes = np.packbits(padded, axis=0).T.copy().view(np.uint64)
    n_columns = len(bits) + 1
    column, power = np.append(column, len(bits)), np.append(power, 0)
    total = [[0] * n_columns for _ in range(n_columns)]
    starts = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
    for at, plane in enumerate(planes):
        common = np.bitwise_count(planes & plane).sum(1, dtype=np.uint64)
        i, shift = int(column[at]), int(power[at])
        # Counts stay below 2^13 and most powers below 2^50, so a row of weighted counts fits 64 bits.
        if int(power.max()) < 50:
            sums = np.add.reduceat(common << power.astype(np.uint64), starts)
            for j in range(i, n_columns):
                total[i][j] += int(sums[j]) << shift
        else:
            for j, p, c in zip(column, power, common):
                if j >= i:
                    total[i][j] += int(c) << (int(p) + shift)
    n, last = len(rows), len(bits)
    sums = [total[i][last] for i in range(last)]
    for i in range(last):
        for j in range(i, last):
            total[i][j] += low[j] * sums[i] + low[i] * sums[j] + n * low[i] * low[j]
        total[i][last] += n * low[i]
    return total


def _scatter(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [[0] * (size + 1) for _ in range(size + 1)]
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, size)
            for at in range(0, len(rows), PACKED_ROWS):
                for mine, more in zip(total, cross_products(rows[at : at + PACKED_ROWS])):
                    mine[:] = map(int.__add__, mine, more)
        pairs = [(i, j, *map(Decimal, divmod(total[i][j], PART))) for i in range(size + 1) for j in range(i, size + 1)]
        if total[size][size]:
            types = [pa.int32(), pa.int32(), pa.decimal128(38, 0), pa.decimal128(38, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pairs), types)], ["i", "j", "parts", "rest"])

    return run


@dataclass(frozen=True)
class Whitening:
    """What makes vectors white: ``n`` distinct ones, their ``sums``, components and variances along them."""

    n: int
    sums: list[int]
    components: np.ndarray  # a row each, by falling variance
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The share of the total variance along each component."""
        return self.variances / self.total_variance if self.total_variance else self.variances

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Rows of 256ths less their mean, times ``n``: whole numbers, of Python's kind if they are long."""
        largest = self.n * max(1, int(rows.max(initial=0)), -int(rows.min(initial=0))) + max(map(abs, self.sums))
        kind = np.int64 if largest**2 * len(self.sums) < 2**63 else object
        return self.n * rows.astype(kind) - np.array(self.sums, kind)

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        """Coordinates of unit variance along each component; 0 along one without variance."""
        exists = self.explained > NO_VARIANCE
        scale = np.where(exists, np.sqrt(np.where(exists, self.variances, 1)), np.inf)
        return (deviations / self.n).astype(float) @ self.components.T / scale


def fit_whitening(distinct: DataFrame, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the rows of ``distinct``, whose only column holds ``size`` whole numbers; None without rows.

    Only the sums of products of every two dimensions reach Spark's driver program.
    """
    sums = distinct.mapInArrow(_scatter(size), _SUMS).groupBy("i", "j").agg(F.sum("parts").alias("parts"), F.sum("rest").alias("rest")).collect()
    if not sums:
        return None
    total = {(r.i, r.j): int(r.parts) * PART + int(r.rest) for r in sums}
    n, s = total[size, size], [total[i, size] for i in range(size)]
    covariance = np.empty((size, size))
    for i in range(size):
        for j in range(i, size):
            # Centred as integers; a quotient of integers is rounded only once.
            covariance[i, j] = covariance[j, i] = (n * total[i, j] - s[i] * s[j]) / n**2
    variances, vectors = np.linalg.eigh(covariance)
    best = np.argsort(-variances, kind="stable")[:components]
    return Whitening(n, s, vectors[:, best].T.copy(), np.maximum(variances[best], 0), float(np.trace(covariance)))


def _applied(model: Whitening):
    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def apply(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy().reshape(-1, len(model.sums))
        away = model.deviations(rows)
        squares = [Decimal(int(v)) if v < 10**38 else None for v in (away * away).sum(1)]
        white = model.whiten(away)
        ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(squares, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], ["deviation", "whitened"]
        )

    return apply


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """``vectors`` with ``deviation`` and ``whitened`` added, and the fitted model.

    ``whitened`` has a coordinate for each component: over all distinct vectors (in 256ths) their
    mean is 0, their variance 1 and their covariance 0. ``deviation`` is the squared distance of
    ``n`` times the vector from the sum of all, exactly, or null beyond 38 digits. Rows whose vector is null, empty, holds a
    null or is not finite are left out, as are vectors of another length than most. Columns already
    named like the new ones are replaced. Without any vector the model is None.
    """
    whole = free_name(vectors, "_steps")
    rows = vectors.withColumn(whole, steps(vector)).where(F.col(whole).isNotNull())
    size = rows.agg(F.mode(F.size(whole), True)).first()[0]
    if size is None:
        empty = {"deviation": F.lit(None).cast("decimal(38,0)"), "whitened": F.lit(None).cast("array<double>")}
        return rows.withColumns(empty).drop(whole), None
    rows = rows.where(F.size(whole) == size)
    model = fit_whitening(rows.select(whole).distinct(), size, components)
    found = free_name(vectors, "_found")
    done = rows.withColumn(found, _applied(model)(whole))
    return done.withColumns({"deviation": F.col(found)["deviation"], "whitened": F.col(found)["whitened"]}).drop(whole, found), model


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the covariance of distinct whitened vectors is from the identity, at most over its entries.

    Components without variance are left out.
    """
    axes = [c for c, share in enumerate(model.explained) if share > NO_VARIANCE]
    pairs = [(a, b) for a in axes for b in axes if a <= b]
    if not pairs:
        return 0.0
    w = F.col("whitened")
    entries = whitened.select("whitened").distinct().agg(*[F.covar_pop(w[a], w[b]) for a, b in pairs]).first()
    return max(abs(entry - (a == b)) for entry, (a, b) in zip(entries, pairs))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's coordinates along the four strongest components, one row for each."""
    done, model = whiten(read_table(spark, base, "embeddings").select("vec_id", "embedding"))
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    done = stored(done.select("vec_id", "deviation", "whitened"), "whitened-embeddings")
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    each = done.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(identity_error(done, model)).alias("identity_error"),
    )
