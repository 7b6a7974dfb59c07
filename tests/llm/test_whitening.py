"""Whitened embeddings against numpy, and characteristic polynomials against known ones."""

import numpy as np

from salesmart.llm.characteristic import characteristic_polynomial, largest_roots, null_vectors
from salesmart.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, id string"


def test_polynomial_and_eigenpairs_of_known_matrices(spark):
    assert characteristic_polynomial(spark, [[2, 1], [1, 2]]) == [3, -4, 1]
    repeated = [[4, 0, 0], [0, 4, 0], [0, 0, 0]]
    found = characteristic_polynomial(spark, repeated)
    assert found == [0, 16, -8, 1]
    roots = largest_roots(found, 8)
    assert np.allclose([float(r) for r in roots], [4, 4])
    vectors = np.array(null_vectors(repeated, roots), float)
    assert np.allclose(vectors @ vectors.T, np.eye(2), atol=1e-15) and np.allclose(vectors[:, 2], 0)
    assert largest_roots([0, 0, 1], 2) == []


def test_whitened_rows_equal_numpy_and_unusable_ones_are_left_out(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [3, 1, 1, 0.5, 2, 0.1] + 5).astype(np.float32)
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), 0, "x")]
    odd = [None, [], [1.0] * 5, [None] * 6, [float("nan")] * 6, [float("inf")] + [1.0] * 5, [3e38] * 6]
    df = spark.createDataFrame(rows + [(1000 + i, v, 0, "x") for i, v in enumerate(odd)], SCHEMA).repartition(5)
    got = whiten(df, components=3).toPandas()

    x = np.floor(1024 * np.array([v for _, v, *_ in rows], float)).astype(np.int64) + 100_000
    n, mean = len(x), x.mean(0)
    values, axes = np.linalg.eigh((x - mean).T @ (x - mean) / n)
    assert set(got.vec_id) == set(range(300)) and set(got.n) == {n} and len(got) == 3 * n
    assert got.identity_error.max() < 1e-9
    deviations = {i: int(((n * row - x.sum(0)) ** 2).sum()) for (i, *_), row in zip(rows, x, strict=True)}
    assert all(int(d) == deviations[i] for i, d in zip(got.vec_id, got.deviation, strict=True))
    for k in (1, 2, 3):
        part = got[got.component == k].drop_duplicates("vec_id").set_index("vec_id")
        want = (x[:300] - mean) @ axes[:, -k] / np.sqrt(values[-k])
        have = part.whitened.loc[range(300)].to_numpy()
        assert np.allclose(have, want, atol=1e-9) or np.allclose(-have, want, atol=1e-9)
        assert np.allclose(part.explained, values[-k] / values.sum())


def test_very_large_entries_stay_exact(spark):
    rows = [(1, [2.0**50, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.vec_id, r.component): r for r in whiten(df).collect()}
    x = [[2**60, 0], [0, 1024], [0, 0]]
    sums = [2**60, 1024]
    assert len(got) == 6
    for (vec_id, _), row in got.items():
        assert int(row.deviation) == sum((3 * a - s) ** 2 for a, s in zip(x[vec_id - 1], sums, strict=True))
    assert abs(got[1, 1].whitened) > 1.4 and got[1, 1].identity_error < 1e-6


def test_no_variance_gives_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0])]):
        found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
        assert found.collect() == [] and found.columns[:3] == ["vec_id", "component", "n"]
