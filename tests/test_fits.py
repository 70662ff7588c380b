"""Check that iterative fits either converge or raise, and that each task emits its partial sums only once."""

from types import SimpleNamespace

import numpy as np
import pytest

from strandloom.errors import ConvergenceError
from strandloom.operators import matrices, mixture, population


@pytest.mark.parametrize("fit", [population._top_eigenpairs, population._k_means])
def test_fit_raises_when_max_iterations_exceeded(fit, monkeypatch):
    points = np.random.default_rng(1).standard_normal((200, 200))
    gram = points @ points.T
    gram_operator = SimpleNamespace(
        size=200, times=gram.dot, squared_norms=gram.diagonal
    )
    fit(gram_operator, 3)
    monkeypatch.setattr(population, "_MAX_ITERATIONS", 1)
    with pytest.raises(ConvergenceError):
        fit(gram_operator, 3)


def test_slowly_converging_eigenpairs_are_accurate_with_bounded_basis_size(monkeypatch):
    points = np.random.default_rng(2).standard_normal((400, 4000))
    gram = points @ points.T
    expected_values, expected_vectors = np.linalg.eigh(gram)
    widths, original_eigh = [], np.linalg.eigh
    monkeypatch.setattr(
        np.linalg,
        "eigh",
        lambda matrix: widths.append(len(matrix)) or original_eigh(matrix),
    )
    eigenvalues, eigenvectors = population._top_eigenpairs(
        SimpleNamespace(size=400, times=gram.dot), 2
    )
    assert eigenvalues == pytest.approx(expected_values[:-3:-1])
    assert np.abs(eigenvectors.T @ expected_vectors[:, :-3:-1]) == pytest.approx(
        np.eye(2), abs=1e-6
    )
    assert (
        len(widths) > 2 * population._BASIS_BLOCKS
        and max(widths) == population._BASIS_BLOCKS * widths[0]
    )


def test_nonnegative_least_squares_raises_when_max_steps_exceeded(monkeypatch):
    monkeypatch.setattr(mixture, "_MAX_STEPS_PER_WEIGHT", 0)
    with pytest.raises(ConvergenceError):
        mixture.nonnegative_least_squares(np.eye(2), np.ones(2))


def test_pairwise_sums_emits_each_pair_once_per_task_across_batches(spark, monkeypatch):
    entries_expr = "array(struct(int(id % 3) AS member_no, 1D AS value)) AS entries"
    df = spark.range(35_000, numPartitions=1).selectExpr(entries_expr)
    outputs, map_in_arrow = [], type(df).mapInArrow
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda *args: outputs.append(map_in_arrow(*args)) or outputs[-1],
    )
    sums_df = matrices.pairwise_sums(df, 3, {"dot": matrices.product})
    assert sums_df.groupBy().sum("dot").first()[0] == 35_000 and outputs[0].count() == 6
