"""Test whitening against dense linear algebra reference results. All vectors are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from starloom.llm.eigenpairs import leading_eigenpairs, minres
from starloom.llm.queries import whitened_embeddings
from starloom.llm.whitening import fit_whitening, load_whitening, save_whitening, whiten

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_ROWS = [
    (-1, None),
    (-2, []),
    (-3, [1.0, None, 2.0]),
    (-4, [np.nan] * 3),
    (-5, [np.inf, 0.0, 0.0]),
    (-6, [1.0]),
]
SPECTRA = {
    "flat": np.linspace(1, 1.2, 300),
    "steep": 0.7 ** np.arange(120),
    "tied": np.repeat([5.0, 2.0, 1.0, 0.5], [3, 4, 30, 113]),
    "low rank": np.append([3.0, 2.0], np.zeros(60)),
    "barely larger than a block": np.arange(1.0, 22),
    "smaller than asked": np.array([2.0, 1.0]),
}


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, VECTOR_SCHEMA).repartition(3)
    return df.selectExpr("*", "'mine' AS vector", "'mine' AS n", "'mine' AS sums")


def make_symmetric_matrix(eigenvalues, seed=0):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    return rotation * eigenvalues @ rotation.T


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    matrix = make_symmetric_matrix(SPECTRA[name])
    expected = np.sort(SPECTRA[name])[::-1][:10]
    eigenvalues, eigenvectors = leading_eigenpairs(
        lambda block: matrix @ block, len(matrix), 10
    )
    np.testing.assert_allclose(eigenvalues, expected, atol=1e-13 * expected[0])
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-13 * expected[0]
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-13
    )


def test_minres_solves_indefinite_and_trivial_systems():
    matrix = make_symmetric_matrix(np.array([-3.0, -1.0, 0.5, 2.0, 4.0, 7.0]))
    rhs = np.column_stack(
        [np.arange(6.0), np.zeros(6), np.linalg.eigh(matrix)[1][:, 0]]
    )
    solution = minres(lambda block: matrix @ block, rhs, max_steps=20, reduction=1e-13)
    np.testing.assert_allclose(solution, np.linalg.solve(matrix, rhs), atol=1e-10)


def test_whitened_embeddings_query_matches_dense_eigendecomposition(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    scaled = len(x) * x - x.sum(axis=0)
    centred = scaled / len(x)
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / len(x))
    )
    expected = centred @ eigenvectors[:, :32] / np.sqrt(eigenvalues[:32])

    actual = (
        whitened_embeddings(spark, small_dir)
        .toArrow()
        .sort_by([(c, "ascending") for c in ("vec_id", "component")])
    )
    actual = {
        name: actual[name].to_numpy().reshape(len(x), 32)
        for name in actual.column_names
    }
    np.testing.assert_allclose(
        actual["whitened"],
        expected * np.sign(expected[0] * actual["whitened"][0]),
        atol=1e-10,
    )
    np.testing.assert_allclose(
        actual["explained"][7], eigenvalues[:32] / eigenvalues.sum(), rtol=1e-12
    )
    assert (actual["deviation"].T == np.square(scaled).sum(axis=1)).all()
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(x)
    ).all()
    assert actual["identity_error"].max() < 1e-12


def test_fit_excludes_invalid_rows_and_counts_duplicates(spark):
    points = np.random.default_rng(1).normal(size=(40, 3)) * [3, 1, 0] + 1e9
    points = np.vstack([points, points[:1].repeat(20, axis=0)])
    rows = [
        (None if i == 5 else min(i, 40), point)
        for i, point in enumerate(points.tolist())
    ]
    vectors_df = make_vectors_df(spark, rows + INVALID_ROWS)
    model = fit_whitening(vectors_df)
    assert model.n == 60 and model.identity_error < 1e-12
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(points.T - 1e9, bias=True))[:0:-1],
        1e-12,
    )
    whitened_df = whiten(vectors_df, model)
    assert whitened_df.columns == vectors_df.columns
    actual = whitened_df.collect()
    assert {row.vec_id for row in actual if row.embedding is None} == {
        i for i, _ in INVALID_ROWS
    }
    coordinates = np.array([row.embedding for row in actual if row.embedding])
    np.testing.assert_allclose(coordinates.T @ coordinates / 60, np.eye(2), atol=1e-12)


def test_fit_handles_tied_variances(spark):
    rows = [
        (i, point)
        for i, point in enumerate(np.vstack([np.eye(4), -np.eye(4)]).tolist())
    ]
    model = fit_whitening(make_vectors_df(spark, rows), n_components=3)
    assert model.explained == pytest.approx([0.25] * 3) and model.identity_error < 1e-12


def test_high_dimensional_fit_converges_with_iterative_corrections(spark):
    points = np.random.default_rng(2).normal(size=(300, 96)) @ make_symmetric_matrix(
        0.5 ** np.arange(96)
    )
    model = fit_whitening(
        make_vectors_df(spark, list(enumerate(points.tolist()))), n_components=2
    )
    covariance = np.cov(points.T, bias=True)
    np.testing.assert_allclose(
        model.variances, np.linalg.eigvalsh(covariance)[:-3:-1], rtol=1e-12
    )
    np.testing.assert_allclose(
        covariance @ model.components, model.components * model.variances, atol=1e-13
    )


def test_saved_model_round_trips_and_whitens_new_vectors(spark, output):
    with pytest.raises(FileNotFoundError):
        load_whitening(spark, output)
    points = np.random.default_rng(3).normal(size=(30, 3)) * [3, 2, 1]
    for rows in ([], list(enumerate(points[:20].tolist()))):
        model = fit_whitening(make_vectors_df(spark, rows), n_components=2)
        save_whitening(spark, model, output)
        np.testing.assert_equal(vars(load_whitening(spark, output)), vars(model))
    whitened_df = whiten(
        make_vectors_df(spark, list(enumerate(points[20:].tolist()))),
        load_whitening(spark, output),
    )
    actual = [row.embedding for row in whitened_df.orderBy("vec_id").collect()]
    np.testing.assert_allclose(actual, model.transform(points[20:]), atol=1e-12)


@pytest.mark.parametrize(
    "rows", [[], INVALID_ROWS[:5], [(i, [0.1, 7.3]) for i in range(7)]]
)
def test_zero_variance_yields_no_components(spark, tmp_path, rows):
    make_vectors_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
