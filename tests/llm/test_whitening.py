"""Whitened vectors and eigenvectors against plain numpy, with vectors made up for the test."""

import numpy as np
import pytest

from windvane.llm.whitening import refined_eigenvectors, whitened_embeddings


def rotation(size, seed=0):
    """An orthogonal matrix in extended precision."""
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q @ (1.5 * np.eye(size) - 0.5 * q.T @ q)
    return q


@pytest.mark.parametrize(
    ("values", "tolerance"),
    [
        (np.linspace(100, 1, 64), 1e-15),
        (np.geomspace(1e3, 1e-6, 40), 1e-8),
        (np.concatenate([50 - np.arange(4) * 1e-9, np.linspace(20, 1, 30)]), 1e-7),
        (np.array([3.0]), 0),
    ],
)
def test_eigenvectors_are_found_also_in_clusters(values, tolerance):
    right = rotation(len(values))
    found, vectors = refined_eigenvectors((right * values.astype(np.longdouble)) @ right.T)
    assert np.allclose(found, values, rtol=1e-12, atol=1e-15)
    assert np.minimum(np.abs(vectors - right), np.abs(vectors + right)).max() <= tolerance


def test_equal_eigenvalues_give_orthonormal_vectors():
    values, right = np.repeat([5.0, 2.0, 0.0], 3), rotation(9)
    matrix = ((right * values) @ right.T).astype(float)
    found, vectors = refined_eigenvectors(matrix)
    assert np.allclose(found, values, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(9), atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-14)


def test_whitened_vectors_equal_numpy(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(400, 20)) @ random.normal(size=(20, 20)) / 4).astype(np.float32).tolist()
    vectors[50:90] = [vectors[50]] * 40
    odd = [None, [], [None] * 20, [float("nan")] * 20, [1.0] * 19 + [float("-inf")], [1.0, 2.0]]
    rows = [(i, v, 0) for i, v in [*enumerate(vectors), (7, vectors[7]), *enumerate(odd, 1000)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int")
    found = whitened_embeddings(table.repartition(3)).toPandas()
    assert len(found) == 401 * 16 and found["vec_id"].max() < 1000

    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - sums / n) @ directions[:, :16] / np.sqrt(values[:16])
    assert set(found["n"]) == {n} and found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9
    for component, rows in found.drop_duplicates(["vec_id", "component"]).sort_values("vec_id").groupby("component"):
        right = expected[:, component - 1]
        assert min(np.abs(rows["whitened"] - right).max(), np.abs(rows["whitened"] + right).max()) < 1e-7
        assert np.allclose(rows["explained"], values[component - 1] / values.sum())
        assert rows["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_vectors_without_variance_give_no_rows(spark):
    equal = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<float>")
    assert whitened_embeddings(equal).count() == 0
    assert whitened_embeddings(equal.limit(0)).count() == 0
    line = equal.union(spark.createDataFrame([(3, [1.5, 0.25]), (None, [1.5, 0.25])], equal.schema))
    assert sorted(round(row.whitened ** 2, 12) for row in whitened_embeddings(line).collect()) == [1.0] * 4
