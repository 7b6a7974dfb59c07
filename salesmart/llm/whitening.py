"""Whitening of embeddings along the exact principal components of their covariance.

Entries are rounded down to multiples of 1 / ``scale`` and taken as integers,
so sums over any number of rows and tasks are exact and do not depend on their
order. From n rows x with sum S come the scatter n * sum(x x') - S S', an
integer matrix, its characteristic polynomial, and from that the components.
Only sums cross the driver: a few numbers for each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.characteristic import characteristic_polynomial, largest_roots, null_vectors
from salesmart.llm.stored import stored

_LARGEST = 2.0**62  # of the scaled entries, so that they fit a long
_PART = 10**30  # sums are added up in two parts, which decimals hold at any number of rows
_EXACT = pa.decimal128(38, 0)


def _usable(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """The vectors without missing or infinite entries, of the length that most of them have, and this length."""
    whole = vectors.filter(
        F.forall("vector", lambda c: c.isNotNull() & (F.abs(c.cast("double")) * scale < _LARGEST))
    ).withColumn("size", F.size("vector")).filter("size > 0")
    lengths = whole.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    return whole.filter(F.col("size") == size).select("id", "vector"), size


def _integers(column: pa.Array, size: int, scale: int) -> np.ndarray:
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(entries * scale).astype(np.int64).reshape(-1, size)


def _products(x: np.ndarray) -> np.ndarray:
    """The exact x' x as Python integers."""
    largest = int(np.abs(x).max(initial=1))
    rows = 2**53 // largest**2
    if not rows:
        whole = x.astype(object)
        return whole.T @ whole
    out = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for first in range(0, len(x), rows):
        part = x[first : first + rows].astype(np.float64)  # every sum stays below 2**53
        out += (part.T @ part).astype(np.int64).astype(object)
    return out


def _sums(vectors: DataFrame, size: int, scale: int) -> tuple[int, list[int], list[list[int]]]:
    """The number of rows, the sum of each dimension, and the sums of products of each two."""
    upper = np.triu_indices(size)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, totals, products = 0, np.zeros(size, dtype=object), np.zeros((size, size), dtype=object)
        for batch in batches:
            x = _integers(batch.column(0), size, scale)
            count += len(x)
            totals += x.astype(object).sum(0) if np.abs(x).max(initial=0) > 2**40 else x.sum(0).astype(object)
            products += _products(x)
        if count:
            parts = [divmod(int(v), _PART) for v in [count, *totals, *products[upper]]]
            columns = [pa.array([Decimal(p[i]) for p in parts], _EXACT) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(parts)), pa.int32()), *columns], names=["cell", "high", "low"]
            )

    cells = vectors.select("vector").mapInArrow(partial, "cell int, high decimal(38,0), low decimal(38,0)")
    rows = cells.groupBy("cell").agg(F.sum("high"), F.sum("low")).orderBy("cell").collect()
    values = [int(high) * _PART + int(low) for _, high, low in rows]
    products = np.zeros((size, size), dtype=object)
    products[upper] = values[size + 1 :]
    products.T[upper] = values[size + 1 :]
    return values[0], values[1 : size + 1], products.tolist()


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8, scale: int = 1024
) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for each vector and component.

    Components are numbered from 1 by falling variance; ``n`` is the number of
    vectors. ``deviation`` is the exact squared distance of n times the scaled
    vector from the sum of all (NULL beyond 38 digits), ``explained`` the
    component's share of the variance, and ``identity_error`` how far the covariance of the result is
    from the identity at most.

    Vectors that are NULL or empty, hold entries that are NULL, not finite or
    beyond 2**62 / ``scale``, or differ in length from most are left out.
    Directions without variance are no components, so equal vectors, a single
    one and an empty table give no rows. Repeated rows count each time and ids
    may repeat or be NULL. Other columns are not read.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    kind = given.schema["id"].dataType.simpleString()
    names = (
        f"`{id_col}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
        "identity_error double"
    )
    usable, size = _usable(given, scale)
    if not size:
        return spark.createDataFrame([], names)
    n, totals, products = _sums(usable, size, scale)
    scatter = [[n * products[i][j] - totals[i] * totals[j] for j in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    if not trace:
        return spark.createDataFrame([], names)
    values = largest_roots(characteristic_polynomial(spark, scatter), components)
    directions = np.array(null_vectors(scatter, values), dtype=np.float64).T
    scaled = directions / np.sqrt(np.array([float(v) for v in values]))
    sums = np.array(totals, dtype=object)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch.column(1), size, scale)
            reach = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max())
            # Python's integers take over where a long would overflow.
            centred = n * x - sums.astype(np.int64) if reach < 2**62 else n * x.astype(object) - sums
            squares = centred if reach**2 * size < 2**63 else centred.astype(object)
            deviations = (squares * squares).sum(1)
            whitened = centred.astype(np.float64) @ scaled
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array([Decimal(int(v)) if v < 10**38 else None for v in deviations], _EXACT),
                    pa.array(whitened.tolist(), pa.list_(pa.float64())),
                ],
                names=["id", "deviation", "whitened"],
            )

    rows = stored(usable.mapInArrow(projected, f"id {kind}, deviation decimal(38,0), whitened array<double>"))
    axes = range(len(values))
    covariances = rows.agg(*(
        F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i in axes for j in axes if i <= j
    )).first()
    wanted = [float(i == j) for i in axes for j in axes if i <= j]
    error = max(abs(found - want) for found, want in zip(covariances, wanted, strict=True))
    explained = F.array(*(F.lit(float(v / trace)) for v in values))
    return rows.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
