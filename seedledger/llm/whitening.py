"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are taken as whole 256ths, so that all sums are exact and every run gives the same
result.  The covariance is that of the distinct vectors, so copies have no say.  Spark
sums it up in parts, its leading eigenvectors come from ``feast``, and every vector is
projected on them.

Rows whose vector is null or holds nulls, infinities or NaN are left out, and so are rows
whose vectors are not as long as most.  Entries beyond 2^44 count as 2^44.  Repeated rows
and ids stay.  There are fewer components where the vectors span fewer dimensions; a
single distinct vector or an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedledger.llm.feast import leading
from seedledger.llm.storage import stored

SCALE = 256
LARGEST = 1 << 52
_EXACT = pa.decimal128(38, 0)
_SUM = pa.schema([("row", pa.int32()), ("sums", pa.list_(_EXACT))])


@dataclass(frozen=True)
class Whitening:
    """Count and sums of the distinct vectors, their components (one a column) with the
    eigenvalues, and the share of the whole variance that each explains."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: list[float]


def fixed_point(vector: str = "embedding") -> Column:
    """The vector in whole 256ths; null if an entry is missing or not finite."""
    c = F.col(vector)
    whole = F.transform(c, lambda v: F.floor(F.greatest(F.least(v.cast("double") * SCALE, F.lit(float(LARGEST))),
                                                        F.lit(-float(LARGEST)))))
    broken = F.exists(c, lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) == float("inf")))
    return F.when(~broken, whole)


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``row`` (all columns) and ``x`` (the vector in whole 256ths) of the rows that can be whitened."""
    found = rows.select(F.struct("*").alias("row"), fixed_point(vector).alias("x")).where("size(x) > 0")
    lengths = found.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size("x") == (lengths["length"] if lengths else 0))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _products(x: np.ndarray) -> np.ndarray:
    """Exact ``x.T @ x``: by floating point where no sum can exceed 2^53."""
    if len(x) * int(np.abs(x).max()) ** 2 < 1 << 53:
        return (x.T.astype(float) @ x).astype(np.int64).astype(object)
    return x.T.astype(object) @ x.astype(object)


def _add_up(centre: list[int] | None):
    """Sums over the vectors of a task: of each dimension in row -1 and, with a ``centre``
    to subtract first, of the products of each dimension with the others."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0)) - np.array(centre or 0, np.int64)
                found = {-1: x.astype(object).sum(axis=0)} | (dict(enumerate(_products(x))) if centre else {})
                total = {i: total.get(i, 0) + s for i, s in found.items()}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([[Decimal(int(v)) for v in s] for s in total.values()], _SUM.field(1).type)],
            schema=_SUM)

    return add


def _sums(points: DataFrame, centre: list[int] | None = None) -> dict[int, list[int]]:
    """The merged sums: as many rows as the vectors have dimensions, and one more."""
    merged = (points.select("x").mapInArrow(_add_up(centre), "row int, sums array<decimal(38,0)>")
              .select("row", F.posexplode("sums")).groupBy("row", "pos").agg(F.sum("col").alias("sum"))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("pos", "sum"))).alias("sums")))
    return {r["row"]: [int(s["sum"]) for s in r["sums"]] for r in merged.collect()}


def fit(points: DataFrame, n_components: int = 4) -> Whitening:
    """The whitening of the distinct vectors ``x`` in ``points``."""
    n = points.count()
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), [])
    sums = _sums(points)[-1]
    centre = [round(s / n) for s in sums]
    products = _sums(points, centre)
    rest = products.pop(-1)  # what rounding the centre has left
    covariance = np.array([[(n * p - a * b) / n ** 2 for b, p in zip(rest, products[i])] for i, a in enumerate(rest)])
    values, vectors = leading(covariance, n_components)
    return Whitening(n, sums, vectors, values, [float(v / np.trace(covariance)) for v in values])


def whitened(x: Column, by: Whitening) -> Column:
    """Struct of ``deviation`` (the squared distance from the mean times n squared, null from
    38 digits on) and ``components`` (the whitened vector)."""
    n, sums, scale = by.n, by.sums, by.vectors / np.sqrt(by.values)
    kind = pa.struct([("deviation", _EXACT), ("components", pa.list_(pa.float64()))])

    def project(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        small = len(sums) * (n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))) ** 2 < 1 << 63
        away = n * x.astype(np.int64 if small else object) - np.array(sums, np.int64 if small else object)
        deviation = [Decimal(int(d)) if d < 10 ** 38 else None for d in (away * away).sum(axis=1)]
        found = (away.astype(float) / n) @ scale
        return pa.array([{"deviation": d, "components": c} for d, c in zip(deviation, found.tolist())], kind)

    return F.arrow_udf(project, "deviation decimal(38,0), components array<double>")(x)


def identity_error(points: DataFrame, by: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity at most."""
    k = len(by.values)
    found = points.select(whitened(F.col("x"), by)["components"].alias("c"))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    row = found.agg(*[F.covar_pop(F.get("c", F.lit(i)), F.get("c", F.lit(j))) for i, j in pairs]).first()
    return max(math.fabs(v - (i == j)) for (i, j), v in zip(pairs, row))


def whiten(rows: DataFrame, n_components: int = 4, vector: str = "embedding") -> DataFrame:
    """One row for each usable row of ``rows`` and component.

    ``row`` holds the columns of ``rows``; beside it stand ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``.
    """
    usable = usable_vectors(rows, vector)
    points = stored(usable.select("x").distinct())
    by = fit(points, n_components)
    if not len(by.values):
        return rows.sparkSession.createDataFrame([], usable.select(
            "row", F.lit(1).alias("component"), F.lit(1).cast("long").alias("n"), F.lit(1).cast("decimal(38,0)").alias("deviation"),
            *[F.lit(1.0).alias(c) for c in ("whitened", "explained", "identity_error")]).schema)
    error = identity_error(points, by)
    found = usable.select("row", whitened(F.col("x"), by).alias("found"))
    shares = F.array(*[F.lit(e) for e in by.explained])
    return (found.select("row", "found.deviation", F.posexplode("found.components").alias("place", "whitened"))
            .select("row", (F.col("place") + 1).alias("component"), F.lit(by.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, "place").alias("explained"), F.lit(error).alias("identity_error")))
