from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, make_df
from zonelevy.llm import jobs, whitening
from zonelevy.llm.whitening import VectorBlocks, fit_whitening, whiten

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
CONFLICTING_COLUMNS = ("key", "vector", "number", "values", "whitened_key", "a.b")
INVALID_VECTORS = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [nan], [1.0] * 5 + [-inf]]


def make_correlated_vectors(n_rows: int, offset: float = 0.0) -> np.ndarray:
    """Generate six-dimensional vectors with correlated components."""
    rng = np.random.default_rng(n_rows)
    return rng.normal(size=(n_rows, 6)) @ rng.normal(size=(6, 6)) + offset


def table(spark, vectors):
    df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(i % 50 or None, vector) for i, vector in enumerate(vectors)],
    )
    return df.repartition(3).selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def reference_svd_whitening(
    distinct_vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the variances and whitening matrix by SVD, without forming a covariance matrix."""
    _, singular_values, components = np.linalg.svd(
        distinct_vectors - distinct_vectors.mean(axis=0), full_matrices=False
    )
    signs = [np.sign(max(component, key=abs)) for component in components]
    return singular_values**2 / len(
        distinct_vectors
    ), components.T * signs / singular_values * np.sqrt(len(distinct_vectors))


def test_whitening_handles_large_offset_and_counts_duplicates_once(spark, monkeypatch):
    monkeypatch.setattr(whitening, "PARTITION_BYTES", 2**13)
    distinct_vectors = make_correlated_vectors(700, offset=1e7)
    df = table(
        spark,
        [
            *distinct_vectors.tolist(),
            *distinct_vectors[:1].tolist() * 400,
            *INVALID_VECTORS,
            [1.0, 2.0],
        ],
    )
    variances, matrix = reference_svd_whitening(distinct_vectors)
    model = fit_whitening(df)
    assert model.n == 700 and model.variances == pytest.approx(variances, rel=1e-9)
    assert model.explained.sum() == pytest.approx(1)

    result = whiten(df, model)
    assert result.columns == [*df.columns, "whitened"]
    result = result.collect()
    assert len(result) == 1106 and all(
        row[name] == name for row in result for name in CONFLICTING_COLUMNS
    )
    vectors, whitened = map(
        np.array,
        zip(*((row.embedding, row.whitened) for row in result if row.whitened)),
    )
    assert len(vectors) == 1100
    np.testing.assert_allclose(
        whitened, (vectors - distinct_vectors.mean(axis=0)) @ matrix, atol=1e-5
    )


def test_scatter_matrix_computation_is_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "PARTITION_BYTES", 2**14)
    blocks = VectorBlocks(
        table(
            spark, [[1.0, *vector] for vector in make_correlated_vectors(2000).tolist()]
        )
    )
    partitions = blocks.partial_scatters(np.zeros(7)).blocks.glom().collect()
    assert [len(partition) for partition in partitions] == [1] * 9
    row_counts = [matrix[0, 0] for ((_, matrix),) in partitions]
    assert sum(row_counts) == 2000 and max(row_counts) < 300


def test_tree_aggregation_of_scatter_matrices_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(whitening, "PARTITION_BYTES", 2**11)
    monkeypatch.setattr(whitening, "_FAN_IN", 2)
    variances, matrix = reference_svd_whitening(make_correlated_vectors(500))
    model = fit_whitening(table(spark, make_correlated_vectors(500).tolist()))
    assert model.variances == pytest.approx(variances, rel=1e-9)
    np.testing.assert_allclose(model.matrix, matrix, atol=1e-8)


def test_drops_zero_variance_components(spark):
    collinear_model = fit_whitening(
        table(spark, [[step, 2.0 * step, 5.0] for step in (-1.0, 0.0, 1.0)])
    )
    assert collinear_model.variances == pytest.approx([10 / 3])
    constant_df = table(spark, [[1.0, 2.0], [1.0, 2.0], None])
    assert sorted(
        str(row.whitened)
        for row in whiten(constant_df, fit_whitening(constant_df)).collect()
    ) == ["None", "[]", "[]"]


def test_report_matches_numpy_reference(spark, tmp_path):
    vectors = (make_correlated_vectors(300) / 10).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:100], np.nextafter(vectors[:20], 9)])
    embeddings = make_arrow_table(
        "vec_id long, embedding array<float>",
        list(enumerate([*vectors.tolist(), *INVALID_VECTORS])),
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    report = (
        jobs.whitened_embeddings(spark, str(tmp_path))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )

    quantized = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    distinct_vectors = np.unique(quantized, axis=0)
    variances, matrix = reference_svd_whitening(distinct_vectors)
    assert report.component.tolist() == [1, 2, 3, 4] * len(vectors) and set(
        report.n
    ) == {300}
    assert (
        report.deviation[::4].tolist()
        == ((300 * quantized - distinct_vectors.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    np.testing.assert_allclose(
        report.whitened,
        ((quantized - distinct_vectors.mean(axis=0)) @ matrix[:, :4]).ravel(),
        atol=1e-10,
    )
    np.testing.assert_allclose(report.explained[:4], variances[:4] / variances.sum())
    assert (
        report.identity_error.nunique() == 1 and 0 < report.identity_error.max() < 1e-10
    )
