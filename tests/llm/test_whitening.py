"""Test whitening against exact rational arithmetic and NumPy's eigensolver, including cases beyond double precision."""

import math
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import sorted_rows
from trackmill.llm import jobs
from trackmill.llm.exact_spectrum import (
    chinese_remainder,
    select_crt_primes,
    largest_roots,
    null_space,
    polynomial_modulo,
)
from trackmill.llm.whitening import fit_whitening, identity_error, whiten
from trackmill.sources.tables import table_path

# The rows are orthogonal and each has norm 3.
ROTATION = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], object)


def embeddings(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )


def charpoly_via_crt(matrix):
    primes = select_crt_primes(matrix)
    return chinese_remainder(
        [polynomial_modulo(matrix, prime) for prime in primes], primes
    )


def charpoly_via_traces(matrix):
    """Compute the characteristic polynomial using the Faddeev-LeVerrier recurrence."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // step)
    return coefficients


@settings(database=None, deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(*[st.integers(-1, 1) | st.integers(-(2**70), 2**70)] * 5), min_size=1
    )
)
def test_characteristic_polynomial_is_exact(rows):
    matrix = np.array(rows, object).T @ np.array(rows, object)
    assert charpoly_via_crt(matrix) == charpoly_via_traces(matrix)


@pytest.mark.parametrize(
    "values", [(7, 5, 2), (4, 4, 1), (3, 3, 3), (6, 0, 0), (10**30 + 1, 10**30, 1)]
)
def test_handles_repeated_close_small_and_zero_eigenvalues(values):
    matrix = ROTATION.T @ np.diag(np.array(values, object)) @ ROTATION
    roots = largest_roots(charpoly_via_crt(matrix), 3)
    assert [
        round(root.value / 9) for root in roots for _ in range(root.multiplicity)
    ] == [v for v in values if v]
    for root in roots:
        expected_basis = (
            ROTATION[np.array(values) == round(root.value / 9)].astype(float) / 3
        )
        actual_basis = null_space(matrix, root)
        assert actual_basis.T @ actual_basis == pytest.approx(
            expected_basis.T @ expected_basis, abs=1e-15
        )


def test_largest_roots_returns_only_top_k_nonzero_roots():
    assert largest_roots([1, -9, 24, -16, 0], 1) == [(Fraction(4), 1)]
    assert largest_roots([1, 0, 0], 2) == []


def test_handles_large_means_and_ill_conditioned_covariance_for_any_partitioning(spark):
    samples = np.random.default_rng(0).normal(size=(300, 3))
    vectors = (samples * [1e7, 1.0, 0.01]) @ ROTATION.astype(float) / 3 + [
        1e11,
        -1e11,
        0,
    ]
    source_df = embeddings(spark, vectors.tolist())
    model, repartitioned_model = (
        fit_whitening(source_df.repartition(n), 8) for n in (1, 7)
    )
    assert (
        model.components.tolist() == repartitioned_model.components.tolist()
        and len(model.components) == 3
    )
    assert model.sums == [
        sum(math.floor(1024 * entry) + 100_000 for entry in column)
        for column in vectors.T
    ]
    assert identity_error(whiten(source_df, model), 3) < 1e-5
    assert whiten(source_df, model).filter("deviation IS NOT NULL").count() < 10


def test_handles_edge_case_rows(spark):
    valid_vectors = [
        [0.0, 1.0, 5.0],
        [0.0, 1.0, 5.0],
        [-0.3, 2.0, 5.0],
        [4.0, 4.0, 5.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
        [1e300, 0.0, 0.0],
    ]
    source_df = embeddings(spark, valid_vectors + invalid_vectors)
    source_df = source_df.union(source_df.filter("vec_id = 3")).union(
        source_df.withColumn("vec_id", lit(None))
    )
    source_df = source_df.withColumns(
        {name: lit(name) for name in ("vector", "whitened", "deviation", "length", "n")}
    )
    model = fit_whitening(source_df, 8)
    points = np.floor(1024 * np.array(valid_vectors + valid_vectors[3:])).astype(int)
    deviations = np.square(5 * points - points.sum(axis=0)).sum(axis=1).tolist()
    assert sorted_rows(whiten(source_df, model), "vec_id", "deviation") == list(
        zip([0, 1, 2, 3, 3], deviations)
    )
    assert len(model.components) == 2 and model.explained.sum() == pytest.approx(1)
    assert identity_error(whiten(source_df, model), 2) < 1e-12


@pytest.mark.parametrize(
    "vectors", [[], [None], [[1.0, 2.0]] * 3], ids=["empty", "unusable", "equal"]
)
def test_input_without_variance_has_no_components(spark, tmp_path, vectors):
    source_df = embeddings(spark, vectors)
    whitened = sorted_rows(whiten(source_df, fit_whitening(source_df, 8)))
    assert whitened == [
        (vec_id, [], 0) for vec_id, vector in enumerate(vectors) if vector
    ]
    source_df.write.parquet(table_path(str(tmp_path), "embeddings"))
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitened_embeddings_job_matches_numpy_on_sample_data(spark, sample_dir):
    table = pq.read_table(table_path(sample_dir, "embeddings")).sort_by("vec_id")
    points = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(int) + 100_000
    )
    variances, components = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((points - points.mean(axis=0)) @ components / np.sqrt(variances))[
        :, :-9:-1
    ]

    result = (
        jobs.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 8) for name in result.column_names
    }
    assert actual["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * actual["whitened"][0]), abs=1e-9
    )
    assert actual["explained"][-1] == pytest.approx(
        variances[:-9:-1] / variances.sum(), rel=1e-12
    )
    assert (
        actual["deviation"].T
        == np.square(len(points) * points - points.sum(axis=0)).sum(axis=1)
    ).all()
    assert (actual["component"] == range(1, 9)).all() and (
        actual["n"] == len(points)
    ).all()
    assert actual["identity_error"].max() < 1e-12
