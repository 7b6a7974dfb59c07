"""Exact characteristic polynomials of symmetric integer matrices, and their largest eigenpairs.

The polynomial is computed modulo many primes, each on its own in a Spark
task, and put together by the Chinese remainder theorem. All its roots are
real, so the sign changes of its coefficients after a shift by ``a`` count
the roots above ``a`` exactly, repeated ones included. Halving isolates each
root with integers alone.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_ROOT_BITS = 70  # of each eigenvalue; vectors get the rest from inverse iteration
_DIGITS = 60  # of the inverse iteration


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that leave no doubt below 3.2 thousand million."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        power = pow(base, odd, n)
        if power not in (1, n - 1) and all((power := power * power % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """Primes below 2**31, from the largest, until their product passes ``bound``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo the prime ``p``, that of x**0 first, after reduction to Hessenberg form."""
    h, n = matrix.copy(), len(matrix)
    for k in range(1, n - 1):
        filled = np.flatnonzero(h[k:, k - 1])
        if not len(filled):
            continue
        pivot = k + filled[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(1)) % p
    # Row k holds the polynomial of the leading block of size k.
    leading = np.zeros((n + 1, n + 1), np.int64)
    leading[0, 0] = 1
    for k in range(n):
        leading[k + 1, 1:] = leading[k, :-1]
        below = 1
        for i in range(k, -1, -1):
            leading[k + 1] = (leading[k + 1] - h[i, k] * below % p * leading[i]) % p
            if i:
                below = below * int(h[i, i - 1]) % p
    return leading[n]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), that of x**0 first, for a symmetric matrix without negative eigenvalues."""
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # Eigenvalues add up to the trace, and each coefficient is largest where they are all equal.
    mean = -(-trace // size)
    primes = primes_beyond(2 * max(math.comb(size, k) * mean**k for k in range(size + 1)))
    shared = spark.sparkContext.broadcast(matrix)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array(shared.value, dtype=object)
        for batch in batches:
            found = [polynomial_modulo((whole % p).astype(np.int64), p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["p", "residues"]
            )

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    given = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    product = math.prod(primes)
    sums = [0] * (size + 1)
    for row in given.mapInArrow(residues, "p long, residues array<long>").collect():
        others = product // row.p
        weight = others * pow(others, -1, row.p)
        sums = [total + weight * r for total, r in zip(sums, row.residues, strict=True)]
    return [(total + product // 2) % product - product // 2 for total in sums]


def _roots_above(coefficients: np.ndarray, at: Fraction) -> int:
    """How many roots are larger than ``at`` > 0, repeated ones counted each time."""
    degree = len(coefficients) - 1
    scaled = np.array(
        [c * at.numerator**i * at.denominator ** (degree - i) for i, c in enumerate(coefficients)], dtype=object
    )[::-1]
    for length in range(degree + 1, 1, -1):
        scaled[:length] = np.add.accumulate(scaled[:length])
    signs = [c > 0 for c in scaled if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(coefficients: list[int], count: int) -> list[Fraction]:
    """The ``count`` largest positive roots, falling, each to 70 bits; fewer if there are fewer."""
    zeros = next(i for i, c in enumerate(coefficients) if c)
    reduced = np.array(coefficients[zeros:], dtype=object)
    roots: list[Fraction] = []
    top = Fraction(2) ** (abs(coefficients[-2]).bit_length() + 1) if len(coefficients) > 1 else Fraction(1)
    for k in range(1, min(count, len(reduced) - 1) + 1):
        high = top
        while _roots_above(reduced, high / 2) < k:
            high /= 2
        top, low = high, high / 2
        for _ in range(_ROOT_BITS):
            middle = (low + high) / 2
            if _roots_above(reduced, middle) < k:
                high = middle
            else:
                low = middle
        roots.append((low + high) / 2)
    return roots


def null_vectors(matrix: list[list[int]], roots: list[Fraction]) -> list[list[Decimal]]:
    """A unit eigenvector for each root, at right angles to those before it, by inverse iteration."""
    found: list[np.ndarray] = []
    size = len(matrix)
    with localcontext() as context:
        context.prec = _DIGITS
        whole = np.array([[Decimal(v) for v in row] for row in matrix], dtype=object)
        draw = random.Random(1)
        for root in roots:
            value = Decimal(root.numerator) / Decimal(root.denominator)
            reduced = whole - np.diag([value] * size) if size > 1 else whole - value
            tiny = value.scaleb(-_DIGITS)
            order = list(range(size))
            for k in range(size):
                pivot = k + max(range(size - k), key=lambda i: abs(reduced[k + i, k]))
                reduced[[k, pivot]] = reduced[[pivot, k]]
                order[k], order[pivot] = order[pivot], order[k]
                reduced[k, k] = reduced[k, k] or tiny
                reduced[k + 1 :, k] = reduced[k + 1 :, k] / reduced[k, k]
                reduced[k + 1 :, k + 1 :] -= np.outer(reduced[k + 1 :, k], reduced[k, k + 1 :])
            vector = np.array([Decimal(draw.randint(1, 1000)) for _ in range(size)], dtype=object)
            for _ in range(4):
                vector = vector[order]
                for k in range(1, size):
                    vector[k] -= reduced[k, :k] @ vector[:k]
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - reduced[k, k + 1 :] @ vector[k + 1 :]) / reduced[k, k]
                vector = vector / (vector @ vector).sqrt()
                for _ in range(2):
                    for other in found:
                        vector = vector - (vector @ other) * other
                    vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return [v.tolist() for v in found]
