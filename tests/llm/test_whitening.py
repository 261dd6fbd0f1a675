import math

import numpy as np
import pytest

from lawledger.llm.jacobi_davidson import largest_eigenpairs, minres
from lawledger.llm.queries import whitened_embeddings
from lawledger.llm.whitening import Whitening, fit_whitening, whiten, whitening_drift
from tests.llm.corpus import embeddings, stored

SPECTRA = {
    "flat": np.linspace(1, 1.2, 300),
    "falling": 1 / np.arange(1, 301) ** 2,
    "repeated": np.array([10.0] + [3.0] * 9 + [1.0] * 150 + [0.0] * 40),
    "close": np.append(1 + 1e-9 * np.arange(20), np.linspace(0, 0.9, 100)),
    "low rank": np.array([5.0, 2.0, 1.0] + [0.0] * 60),
    "zero": np.zeros(30),
    "small": np.array([2.0, 1.0]),
}


def fit_dense_pca(
    vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean, all variances and the leading principal components, using the full covariance matrix."""
    unique_vectors = np.unique(vectors, axis=0)
    variances, components = np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    components = components[:, ::-1][:, :n_components]
    signs = np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(n_components)]
    )
    return unique_vectors.mean(axis=0), variances[::-1], components * signs


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(3).standard_normal((len(eigenvalues), len(eigenvalues)))
    )[0]
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def test_whitened_embeddings_match_dense_pca(spark, archive):
    ids, vectors = zip(*sorted(stored(archive, "embeddings", "vec_id", "embedding")))
    quantized = np.floor(64 * np.array(vectors)).astype(np.int64)
    mean, variances, components = fit_dense_pca(quantized, 16)
    unique_vectors = np.unique(quantized, axis=0)

    result_df = whitened_embeddings(spark, archive)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(ids), 16)
        for name in table.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, 17)
    ).all()
    assert (actual["n"] == len(unique_vectors)).all()
    assert (
        actual["deviation"].T
        == np.square(len(unique_vectors) * quantized - unique_vectors.sum(axis=0)).sum(
            axis=1
        )
    ).all()
    assert (
        np.abs(
            actual["whitened"]
            - (quantized - mean) @ components / np.sqrt(variances[:16])
        ).max()
        < 1e-10
    )
    assert (
        np.abs(actual["explained"] * variances.sum() / variances[:16] - 1).max() < 1e-13
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-13
    )


def test_excludes_invalid_rows_and_fits_on_distinct_vectors(spark):
    points = (
        np.random.default_rng(1).standard_normal((60, 40)) * np.arange(1, 41) + 5000
    ).astype(np.float32)
    valid_rows = list(enumerate([*points.tolist(), *[points[0].tolist()] * 30]))
    invalid_rows = [
        (100, None),
        (101, [None] * 40),
        (102, [math.nan] * 40),
        (103, [math.inf] * 40),
        (None, [1.0] * 40),
    ]
    df = embeddings(spark, valid_rows + valid_rows[:5] + invalid_rows)
    model = fit_whitening(df, n_components=3)
    mean, variances, components = fit_dense_pca(points.astype(float), 3)
    assert model.n == 60 and model.variances == pytest.approx(variances[:3], rel=1e-13)

    actual = sorted(whiten(df, model).collect())
    assert [row.vec_id for row in actual] == sorted(
        i for i, _ in valid_rows + valid_rows[:5]
    )
    expected = (
        (np.array([row.embedding for row in actual]) - mean)
        @ components
        / np.sqrt(variances[:3])
    )
    assert np.abs([row.whitened for row in actual] - expected).max() < 1e-10


def test_imputes_missing_entries_with_mean_and_drops_zero_variance_components(spark):
    df = embeddings(
        spark, [(1, [4.0, 10.0, 7.0]), (2, [-4.0, 30.0, 7.0]), (3, [0.0]), (4, [])]
    )
    model = fit_whitening(df)
    assert model.explained == pytest.approx([1.0])
    actual = {row.vec_id: row.whitened[0] for row in whiten(df, model).collect()}
    assert actual == pytest.approx({1: -math.sqrt(2), 2: math.sqrt(2), 3: 0, 4: 0})


def test_reloaded_model_whitens_new_vectors_identically_and_reports_drift(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    train_vectors = (rng.standard_normal((90, 5)) * np.arange(1, 6)).astype(np.float32)
    new_vectors = (
        rng.standard_normal((70, 5)) @ rng.standard_normal((5, 5)) + 3
    ).astype(np.float32)
    model = fit_whitening(
        embeddings(spark, enumerate(train_vectors.tolist())), n_components=3
    )
    model.save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))

    loaded = Whitening.load(spark, str(tmp_path))
    df = embeddings(spark, enumerate([*new_vectors.tolist() * 2, None]))
    assert loaded.centre == model.centre and loaded.explained == model.explained
    assert sorted(whiten(df, loaded).collect()) == sorted(whiten(df, model).collect())

    mean, variances, components = fit_dense_pca(train_vectors.astype(float), 3)
    whitened = (new_vectors - mean) @ components / np.sqrt(variances[:3])
    covariance = np.cov(whitened.T, bias=True)
    max_off_diagonal = [
        np.abs(np.delete(row, n)).max() for n, row in enumerate(covariance)
    ]
    expected = np.column_stack(
        [[1, 2, 3], whitened.mean(axis=0), covariance.diagonal(), max_off_diagonal]
    )
    assert np.abs(whitening_drift(df, loaded).collect() - expected).max() < 1e-10
    assert whitening_drift(embeddings(spark, [(1, None)]), loaded).isEmpty()


def test_model_fitted_on_empty_input_can_be_saved_and_loaded(spark, tmp_path):
    fit_whitening(embeddings(spark, [])).save(spark, str(tmp_path))
    loaded = Whitening.load(spark, str(tmp_path))
    df = embeddings(spark, [(1, [2.0])])
    assert (
        whiten(df, loaded).first().whitened == []
        and whitening_drift(df, loaded).isEmpty()
    )


def test_whitening_handles_equal_variances(spark):
    unit_vectors = np.vstack([np.eye(6), -np.eye(6)]).tolist()
    model = fit_whitening(embeddings(spark, enumerate(unit_vectors)), n_components=4)
    assert (
        model.explained == pytest.approx([1 / 6] * 4) and model.identity_error < 1e-13
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]]
)
def test_zero_variance_input_returns_no_rows(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    eigenvalues, eigenvectors = largest_eigenpairs(matrix.__matmul__, len(matrix), 16)
    scale = max(SPECTRA[name])
    assert (
        np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1][:16]).max() <= 1e-13 * scale
    )
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        <= 1e-13 * scale
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )


@pytest.mark.parametrize("size", [25, 40, 49, 64, 72])
def test_skips_matrix_products_for_corrections_that_complete_the_basis(size):
    matrix = make_matrix_with_spectrum(np.linspace(1, 1.2, size))
    blocks = []
    eigenvalues, eigenvectors = largest_eigenpairs(
        lambda block: blocks.append(block) or matrix @ block, size, 16
    )
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        <= 1e-13
    )
    assert (
        eigenvalues == pytest.approx(np.linspace(1, 1.2, size)[::-1][:16], abs=1e-13)
        and len(blocks) <= 7
    )


def test_inexact_matrix_products_relax_tolerance_instead_of_stalling():
    matrix = make_matrix_with_spectrum(np.linspace(0, 1, 100))
    rng = np.random.default_rng(0)
    eigenvalues, _ = largest_eigenpairs(
        lambda block: matrix @ block + rng.normal(0, 1e-13, block.shape), 100, 5
    )
    assert eigenvalues == pytest.approx(np.linspace(0, 1, 100)[::-1][:5], abs=1e-11)


def test_minres_solves_indefinite_systems_column_by_column():
    matrix = make_matrix_with_spectrum(np.arange(1.0, 21))
    shifts = np.array([0.0, 7.5, 3.3])
    rhs = np.random.default_rng(2).standard_normal((20, 3)) * [1, 1, 0]
    solution = minres(
        lambda block: matrix @ block - block * shifts,
        rhs,
        most_steps=60,
        tolerance=1e-12,
    )
    assert np.abs(matrix @ solution - solution * shifts - rhs).max() < 1e-10
