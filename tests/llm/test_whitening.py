"""Test that whitening matches a dense NumPy reference and stays accurate where the reference loses precision."""

import math
from fractions import Fraction

import numpy as np
import pytest

from callveil.llm.jacobi import pivoted_cholesky, principal_axes
from callveil.llm.whitening import Whitening, fit_whitening, identity_error
from callveil.objects import ObjectFolder
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, vectors, element_type="double"):
    embeddings = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return spark.createDataFrame(
        list(enumerate(embeddings)), f"vec_id bigint, embedding array<{element_type}>"
    )


def random_correlated_vectors(seed: int, count: int, size: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, size)) @ rng.normal(size=(size, size))


def dense_whitening(
    centred: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened vectors and explained variance ratios, making each axis's largest-magnitude entry positive."""
    eigenvalues, axes = np.linalg.eigh(centred.T @ centred / len(centred))
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(len(axes))])
    top_k = np.argsort(-eigenvalues)[:components]
    return (
        centred @ axes[:, top_k] / np.sqrt(eigenvalues[top_k]),
        eigenvalues[top_k] / eigenvalues.sum(),
    )


@pytest.mark.parametrize(
    ("count", "size"), [(50, 1), (50, 2), (200, 33), (300, 96), (5, 12), (20, 64)]
)
def test_cholesky_factor_is_triangular_and_principal_axes_are_eigenvectors(count, size):
    vectors = random_correlated_vectors(size, count, size)
    scatter = vectors.T @ vectors
    rank = min(count, size)
    factor, pivots = pivoted_cholesky(scatter)
    assert (
        factor.shape == (size, rank)
        and not np.triu(factor, 1).any()
        and (np.diff(factor.diagonal()) <= 0).all()
    )
    np.testing.assert_allclose(
        factor @ factor.T, scatter[pivots][:, pivots], atol=1e-13 * scatter.max()
    )
    eigenvalues, axes = principal_axes(scatter)
    np.testing.assert_allclose(
        eigenvalues,
        np.linalg.eigvalsh(scatter)[::-1][:rank],
        atol=1e-13 * eigenvalues[0],
    )
    np.testing.assert_allclose(
        scatter @ axes, axes * eigenvalues, atol=1e-13 * eigenvalues[0]
    )
    np.testing.assert_allclose(axes.T @ axes, np.eye(rank), atol=1e-14)


def test_small_eigenvalues_stay_accurate_when_dimensions_differ_in_scale():
    vectors = np.random.default_rng(1).normal(size=(100, 8))
    scales = 10.0 ** np.array([-9, 3, 0, -6, 9, -3, 6, -12])
    scatter = vectors.T @ vectors
    eigenvalues, _ = principal_axes(scatter * np.outer(scales, scales))
    assert eigenvalues.prod() == pytest.approx(
        np.linalg.det(scatter) * scales.prod() ** 2, rel=1e-12, abs=0
    )


def test_whitens_vectors_with_large_mean_to_double_precision(spark):
    vectors = np.floor(10 * random_correlated_vectors(2, 301, 10)).astype(int) + 10**12
    means = [Fraction(sum(column), len(column)) for column in vectors.T.tolist()]
    centred = np.array(
        [
            [float(x - mean) for x, mean in zip(vector, means)]
            for vector in vectors.tolist()
        ]
    )
    df = make_embeddings_df(spark, vectors, "bigint")
    model = fit_whitening(df, components=6)
    whitened_df, (expected, explained) = model.apply(df), dense_whitening(centred, 6)
    np.testing.assert_allclose(
        [row.whitened for row in sorted(whitened_df.collect())], expected, atol=1e-11
    )
    np.testing.assert_allclose(model.explained, explained, rtol=1e-12)
    assert identity_error(whitened_df) < 1e-13
    assert "Exchange" not in get_physical_plan(whitened_df)


def test_invalid_vectors_yield_null_and_duplicates_are_counted(spark):
    valid = random_correlated_vectors(3, 20, 3).tolist()
    valid += valid[:1] * 10
    invalid = [
        None,
        [],
        [1.0, None, 2.0],
        [1.0, math.nan, 2.0],
        [-math.inf, 0.0, 0.0],
        [1.0, 2.0],
        [1.0] * 5000,
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, valid + invalid)
    ).withColumnRenamed("key", "whitened")
    model = fit_whitening(df)
    result_df = model.apply(df)
    assert model.count == 30 and result_df.columns == [
        *df.drop("whitened").columns,
        "whitened",
    ]
    whitened = [row.whitened for row in result_df.orderBy("vec_id").collect()]
    np.testing.assert_allclose(
        whitened[:30], dense_whitening(valid - np.mean(valid, axis=0), 3)[0], atol=1e-10
    )
    assert whitened[30:] == [None] * len(invalid)


def test_tied_eigenvalues_and_constant_dimensions_yield_identity_covariance(spark):
    df = make_embeddings_df(
        spark, [[x, y, 0.1, 0.0] for x in (-1.0, 0.0, 1.0) for y in (-1.0, 0.0, 1.0)]
    )
    model = fit_whitening(df)
    assert (
        model.explained == pytest.approx([0.5, 0.5])
        and identity_error(model.apply(df)) < 1e-14
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([None, []], [None, None]), ([[0.1, 0.7]] * 7, [[]] * 7)],
    ids=str,
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    df = make_embeddings_df(spark, vectors)
    whitened_df = fit_whitening(df).apply(df)
    assert [
        value for (value,) in rows(whitened_df, "whitened")
    ] == expected and identity_error(whitened_df) == 0


@pytest.mark.parametrize("count", [40, 0])
def test_reloaded_model_matches_original_on_unseen_vectors(spark, tmp_path, count):
    model = fit_whitening(
        make_embeddings_df(spark, random_correlated_vectors(4, count, 5)), components=3
    )
    folder = ObjectFolder(str(tmp_path))
    model.save(folder)
    loaded = Whitening.load(folder)
    unseen_df = make_embeddings_df(spark, random_correlated_vectors(5, 9, 5))
    assert rows(loaded.apply(unseen_df)) == rows(model.apply(unseen_df))
    assert (
        loaded.count == count and loaded.explained.tolist() == model.explained.tolist()
    )
