import numpy as np
import pytest

from feedcast.llm import whitening
from feedcast.llm.queries import embedding_whitening
from feedcast.llm.singular import right_singular_vectors


def matrices():
    rng = np.random.default_rng(4)
    turned = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    same = rng.normal(size=(40, 12))
    same[:, 3], same[:, 7] = same[:, 4], 0
    return {
        "random": rng.normal(size=(40, 40)), "one": np.array([[-2.0]]), "zero": np.zeros((4, 4)), "equal": np.eye(9),
        "two blocks": np.diag([3.0, 0, 3, 1]), "graded": (turned * 10.0 ** -np.arange(30)) @ turned.T,
        "cluster": (turned * np.r_[np.full(4, 3.0), np.full(4, 3 + 1e-9), np.arange(1, 23) / 20]) @ turned,
        "dependent columns": np.linalg.qr(same, mode="r"), "few rows": np.vstack([rng.normal(size=(3, 8)), np.zeros((5, 8))]),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_vectors(name):
    matrix = matrices()[name]
    values, vectors = right_singular_vectors(matrix)
    scale = max(1.0, values[0])
    assert np.allclose(values, np.linalg.svd(matrix, compute_uv=False) ** 2, rtol=0, atol=1e-13 * scale)
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values).max() < 1e-13 * scale * len(matrix)


def test_whitening_of_a_table(spark, tmp_path):
    rng = np.random.default_rng(6)
    good = (rng.normal(size=(300, 12)) * np.linspace(3, 0.2, 12)).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(good)]
    odd = [None, [float("nan")] * 12, [None] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0], []]
    table = spark.createDataFrame(rows + [(900 + i, v, 1) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, n int")
    table.repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_whitening(spark, str(tmp_path)).toPandas()
    assert len(found) == 300 * 8 and set(found.n) == {300} and found.identity_error.iloc[0] < 1e-10

    grid = np.floor(1024 * good.astype(float)).astype(int) + 100000
    values, vectors = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    wanted = (grid - grid.mean(axis=0)) @ vectors[:, :8] / np.sqrt(values[:8])
    assert np.allclose(np.abs(white), np.abs(wanted), atol=1e-9)
    assert np.allclose(found.drop_duplicates("component").sort_values("component").explained, values[:8] / values.sum())
    deviation = ((300 * grid - grid.sum(axis=0)) ** 2).sum(axis=1)
    assert found.drop_duplicates("vec_id").sort_values("vec_id").deviation.tolist() == deviation.tolist()


def test_few_or_no_vectors(spark, tmp_path):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.fit_whitening(none) is None
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], "vec_id long, embedding array<float>")
    found = whitening.whiten(same, whitening.fit_whitening(same)).orderBy("vec_id").collect()
    assert [r.deviation for r in found] == [1024 ** 2] * 2
    assert [[round(abs(r.whitened[0]), 9), r.whitened[1]] for r in found] == [[1.0, None]] * 2
