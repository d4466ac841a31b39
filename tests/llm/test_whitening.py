import numpy as np
import pytest

from loomstar.llm.spectrum import Inertia, leading_eigenpairs
from loomstar.llm.whitening import whiten


@pytest.mark.parametrize("spectrum", [np.linspace(1, 3, 50), [5.0] * 10 + [1.0] * 25 + [0.0] * 15, [2.0] * 50, 10.0 ** -np.arange(50)])
def test_eigenvectors_match_a_plain_solver(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((50, 50)))
    matrix = turn * spectrum @ turn.T
    values, vectors = leading_eigenpairs(matrix, 30)
    plain = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(values, plain[:30], rtol=0, atol=1e-13 * plain[0])
    assert np.allclose(vectors.T @ vectors, np.eye(30), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * plain[0])


def test_inertia_counts_eigenvalues():
    matrix = np.random.default_rng(2).standard_normal((20, 20))
    matrix += matrix.T
    values = np.linalg.eigvalsh(matrix)
    assert [Inertia(matrix).below(value) for value in np.linspace(-12, 12, 50)] == [(values < value).sum() for value in np.linspace(-12, 12, 50)]


def test_whitened_rows_match_brute_force(spark):
    vectors = (np.random.default_rng(3).standard_normal((300, 6)) * [9, 7, 5, 3, 2, 1]).astype(np.float32)
    vectors[40:90] = vectors[7]
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [float("-inf")] * 6), (904, [1.0] * 5), (905, [])]
    rows = [(k, row, "x") for k, row in [*enumerate(vectors.tolist()), *odd]]
    table = spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<float>, n string")
    found = whiten(table, components=4).toPandas()
    x = np.floor(64 * np.concatenate((vectors, vectors[:1])).astype(float)).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    assert len(found) == 4 * n and set(found["vec_id"]) == set(range(300)) and set(found["n"]) == {n}
    assert 0 <= found["identity_error"].max() < 1e-9
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for component in range(1, 5):
        part = found[found["component"] == component].sort_values("vec_id", kind="stable").drop_duplicates("vec_id")
        expected = (centred @ directions[:, -component] / np.sqrt(values[-component]))[:300]
        sign = np.sign(part["whitened"].iloc[0] * expected[0])
        assert np.allclose(part["whitened"] * sign, expected, atol=1e-9)
        assert np.allclose(part["explained"], values[-component] / np.trace(covariance))
        assert part["deviation"].tolist() == deviation[:300].tolist()


def test_tables_without_variance_or_with_huge_values(spark):
    kind = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).count() == 0
    flat = whiten(spark.createDataFrame([(k, [float(k), 3.0, float(2 * k)]) for k in range(5)], kind)).collect()
    assert {row["component"] for row in flat} == {1} and len(flat) == 5
    huge = whiten(spark.createDataFrame([(None, [1e300, 1.0]), (2, [-1e300, 4.0]), (3, [0.0, 9.0])], kind)).collect()
    assert {row["deviation"] for row in huge if row["vec_id"] == 2} == {None}
