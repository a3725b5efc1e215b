import numpy as np
import pytest

from martwright.llm import whitening


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, weights array<bigint>")


def test_decomposition_equals_eigenvectors():
    rng = np.random.default_rng(3)
    for size, rank in [(1, 1), (2, 2), (7, 7), (9, 4), (24, 24)]:
        rows = rng.normal(size=(rank + 20, rank)) @ rng.normal(size=(rank, size))
        matrix = rows.T @ rows
        factor = whitening.pivoted_cholesky(matrix)
        assert factor.shape[1] == rank and np.allclose(factor @ factor.T, matrix)
        columns = whitening.orthogonal_columns(factor)
        values, directions = np.linalg.eigh(matrix)
        assert np.allclose((columns**2).sum(0), values[::-1][:rank], rtol=1e-10)
        unit = columns / np.linalg.norm(columns, axis=0)
        assert np.allclose(np.abs((unit * directions[:, ::-1][:, :rank]).sum(0)), 1, atol=1e-9)


def test_pairs_cover_every_pair_once():
    for size in (0, 1, 2, 5, 8):
        pairs = [tuple(sorted(p)) for a, b in whitening._disjoint_pairs(size) for p in zip(a.tolist(), b.tolist(), strict=True)]
        assert sorted(pairs) == [(i, j) for i in range(size) for j in range(i + 1, size)]


def test_whitened_vectors_against_plain_numpy(spark):
    rng = np.random.default_rng(5)
    made = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 90).astype(int).tolist()
    # Copies, a repeated id, a vector that ends early and a null one.
    rows = [(i, v) for i, v in enumerate(made)] + [(1000 + i, made[0]) for i in range(200)] + [(5, made[7]), (6, [40, 3]), (7, None)]
    fitted, error = whitening.fit(vectors(spark, rows), 3)
    distinct = np.array(sorted({tuple(v) for v in made} | {(40, 3, 0, 0, 0, 0)}))
    n, sums = len(distinct), distinct.sum(0)
    assert fitted.count == n and fitted.sums == sums.tolist() and error < 1e-10
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert np.allclose(fitted.variances, values[::-1][:3]) and np.isclose(fitted.total, values.sum())
    out = whitening.whiten(vectors(spark, rows), fitted).collect()
    assert len(out) == 3 * (len(rows) - 1)
    by_vector = {}
    for r in out:
        by_vector.setdefault((r.vec_id, r.deviation), {})[r.component] = r.whitened
    x = np.array(made[9])
    got = by_vector[9, int(((n * x - sums) ** 2).sum())]
    expected = (x - sums / n) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs([got[c] for c in (1, 2, 3)]), np.abs(expected))


def test_deviations_beyond_64_bits():
    rows = np.array([[1 << 30, 0], [3, 4]])
    assert whitening._deviation(rows, 4, [0, 0]).to_pylist() == [16 << 60 if 16 << 60 < 1 << 63 else None, 400]
    assert whitening._deviation(np.array([[3, 4]]), 1 << 40, [1, 0]).to_pylist() == [None]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [5, 5])], [(1, [5, 5]), (2, [5, 5])]])
def test_vectors_without_variance_have_no_whitening(spark, rows):
    assert whitening.fit(vectors(spark, rows), 4) == (None, None)


def test_report_over_tables(spark, tmp_path):
    rows = [(1, [0.5, 0.25]), (2, [0.5, float("nan")]), (3, None), (4, [-0.5, 0.0]), (5, [0.1, None]), (6, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitening_report(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in (1, 4, 6) for c in (1, 2)]
    assert {r.n for r in got} == {3} and abs(sum({r.explained for r in got}) - 1) < 1e-9
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whitening.whitening_report(spark, f"{tmp_path}/none").collect() == []
