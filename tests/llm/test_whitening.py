import math

import numpy as np
import pytest

from recordflow.llm.queries import whitened_embeddings
from recordflow.llm.whitening import fit_whitening, leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, x string, whitened string"


def made(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "w") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("matrix", [np.eye(30), np.diag([5.0] * 6 + [1.0] * 40), np.diag(np.linspace(1, 1.001, 60)), np.array([[2.0]]), np.diag(np.arange(3.0))])
def test_eigenvectors_are_exact_to_double_precision(matrix):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal(matrix.shape))[0]
    matrix = turn @ matrix @ turn.T
    values, vectors = leading_eigenvectors(lambda v: matrix @ v, len(matrix), 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=0, atol=1e-13 * values[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_each_distinct_vector_counts_once_and_unusable_ones_not(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 6)).astype(np.float32).tolist()
    odd = [vectors[0]] * 9 + [None, [], [1.0] * 5, [*vectors[1][:5], None], [*vectors[1][:5], math.nan], [*vectors[1][:5], math.inf]]
    rows = made(spark, vectors + odd)
    model = fit_whitening(rows, components=3)
    x = np.floor(np.array(vectors) * 256).astype(np.int64)
    assert model.n == 60 and model.sums == x.sum(axis=0).tolist()
    found = {r.vec_id: r for r in whiten(rows, model).collect()}
    assert sorted(found) == list(range(69))
    assert [int(found[i].deviation) for i in range(60)] == ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    white = np.array([found[i].whitened for i in range(60)])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(3), atol=1e-9) and model.identity_error < 1e-9
    assert found[60].whitened == found[0].whitened


def test_deviations_beyond_64_bits_are_exact(spark):
    rows = made(spark, [[2.0**30, 1.0], [-(2.0**30), 0.0], [0.0, 5.0]])
    model = fit_whitening(rows, components=2)
    x = [[2**38, 256], [-(2**38), 0], [0, 1280]]
    expected = [sum((3 * a - s) ** 2 for a, s in zip(v, (0, 1536), strict=True)) for v in x]
    assert [int(r.deviation) for r in whiten(rows, model).orderBy("vec_id").collect()] == expected


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_that_do_not_vary_have_no_components(spark, vectors):
    rows = made(spark, vectors) if vectors else spark.createDataFrame([], SCHEMA)
    model = fit_whitening(rows)
    assert len(model.values) == 0
    assert [r.whitened for r in whiten(rows, model).collect()] == [[] for v in vectors if v]


def test_query_equals_dense_solution(spark, sf01):
    found = whitened_embeddings(spark, sf01).toPandas().sort_values(["vec_id", "component"])
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").toPandas().sort_values("vec_id")
    x = np.floor(np.stack(rows.embedding).astype(float) * 256)
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    expected = (x - fit.mean(axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = found.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(found.explained.to_numpy()[:4], values[:-5:-1] / np.trace(covariance), rtol=1e-9)
