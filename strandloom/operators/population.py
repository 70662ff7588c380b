"""Population structure from a cohort's dosages: relatedness, linkage disequilibrium, PCA and clustering.

The dosage matrix has one row per variant and stays distributed. Only per-sample results, or pairwise
results for a cohort whose size has been checked, are collected to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.errors import ConvergenceError
from strandloom.execution import materialize
from strandloom.operators.cohort import cohort_samples, build_dosage_rows
from strandloom.operators.grids import create_literal_df, index_members
from strandloom.operators.matrices import (
    column_blocks,
    to_dense_block,
    collect_symmetric_matrix,
    name_pairs,
    pairwise_sums,
    product,
)

MAX_LOCAL_SAMPLES = 2048

_LINKAGE_BLOCK = 512
_LINKAGE_COLUMNS = (
    "pos_a",
    "pos_b",
    "n_samples",
    "covariance",
    "variance_a",
    "variance_b",
)
_BASIS_BLOCKS = 8
_RESTARTS = 64
_MAX_ITERATIONS = 1000
_EPSILON = 1e-10


def sample_relatedness(records: DataFrame) -> DataFrame:
    """Compute pairwise genotype distance and kinship (Manichaikul et al. 2010) over variants called in both samples."""
    samples, n_samples = index_members(cohort_samples(records))
    measures = {
        "called": lambda a, b: product(a >= 0, b >= 0),
        "both_het": lambda a, b: product(a == 1, b == 1),
        "opposite": lambda a, b: product(a == 0, b == 2) + product(a == 2, b == 0),
        "hets": lambda a, b: product(a == 1, b >= 0) + product(a >= 0, b == 1),
    }
    return name_pairs(
        pairwise_sums(build_dosage_rows(records, samples), n_samples, measures),
        samples,
        "sample",
    ).selectExpr(
        "sample_a",
        "sample_b",
        "bigint(called) AS n_variants",
        "bigint(both_het) AS n_both_het",
        "bigint(opposite) AS n_opposite",
        "try_divide(hets - 2 * both_het + 2 * opposite, 2 * called) AS distance",
        "try_divide(both_het - 2 * opposite, hets) AS kinship",
    )


def _dosage_moments(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return n (samples called in both) and n^2 times the covariance and variances for each row pair of ``a`` and ``b``."""
    called_a = (a >= 0).astype(float)
    called_b = (b >= 0).astype(float)
    a, b = np.nan_to_num(a), np.nan_to_num(b)
    n = called_a @ called_b.T
    sum_a = a @ called_b.T
    sum_b = called_a @ b.T
    return (
        n,
        n * (a @ b.T) - sum_a * sum_b,
        n * (a**2 @ called_b.T) - sum_a**2,
        n * (called_a @ (b**2).T) - sum_b**2,
    )


def _find_linked_pairs(
    variants: pa.RecordBatch,
    n_left: int,
    n_samples: int,
    max_distance: int,
    min_r2: float,
) -> np.ndarray:
    """Return ``_LINKAGE_COLUMNS`` for linked pairs whose left variant is among the first ``n_left`` sorted variants."""
    pos = variants["pos"].to_numpy()
    pairs = [np.empty((len(_LINKAGE_COLUMNS), 0), np.int64)]
    for left_start in range(0, n_left, _LINKAGE_BLOCK):
        left = slice(left_start, min(left_start + _LINKAGE_BLOCK, n_left))
        left_dosages = to_dense_block(variants[left], 0, n_samples)
        for right_start in range(
            left_start,
            int(np.searchsorted(pos, pos[left][-1] + max_distance, "right")),
            _LINKAGE_BLOCK,
        ):
            right = slice(right_start, right_start + _LINKAGE_BLOCK)
            moments = _dosage_moments(
                left_dosages, to_dense_block(variants[right], 0, n_samples)
            )
            _, covariance, variance_a, variance_b = moments
            distance = pos[right] - pos[left, None]
            variance_product = variance_a * variance_b
            is_correlated = (variance_product > 0) & (
                covariance**2 >= (min_r2 - _EPSILON) * variance_product
            )
            a, b = np.nonzero(
                (distance > 0) & (distance <= max_distance) & is_correlated
            )
            pairs.append(
                np.stack(
                    [
                        pos[left][a],
                        pos[right][b],
                        *(moment[a, b].astype(np.int64) for moment in moments),
                    ]
                )
            )
    return np.concatenate(pairs, axis=1)


def linked_variants(
    records: DataFrame, max_distance: int = 10_000, min_r2_percent: int = 80
) -> DataFrame:
    """Find pairs of nearby single-variant positions in strong linkage disequilibrium, measured by dosage correlation.

    Each task gets two adjacent bins of ``max_distance`` bases, so at most twice that many variants,
    and compares them by matrix multiplication. Only linked pairs are emitted as rows.
    """
    samples, n_samples = index_members(cohort_samples(records))

    def find_pairs_in_bin(key: tuple[pa.Scalar, ...], variants: pa.Table) -> pa.Table:
        bin_id, chrom = key
        sorted_variants = variants.sort_by("pos").combine_chunks().to_batches()[0]
        n_left = int(
            np.searchsorted(sorted_variants["pos"], (bin_id.as_py() + 1) * max_distance)
        )
        pairs = _find_linked_pairs(
            sorted_variants, n_left, n_samples, max_distance, min_r2_percent / 100
        )
        return pa.table(
            [pa.repeat(chrom, pairs.shape[1]), *pairs], ["chrom", *_LINKAGE_COLUMNS]
        )

    bin_sql = f"floor(pos / {max_distance})"
    # Tasks prefilter in floating point with a tolerance; decimal arithmetic then applies the exact threshold.
    xy, xx, yy = (
        F.col(name).cast("decimal(16, 0)")
        for name in ("covariance", "variance_a", "variance_b")
    )
    return (
        build_dosage_rows(records, samples)
        .groupBy("pos", "chrom")
        .agg(F.count("*").alias("n_variants"), F.first("entries").alias("entries"))
        .where("n_variants = 1")
        .selectExpr(
            "chrom",
            "pos",
            "entries",
            f"explode(array({bin_sql} - 1, {bin_sql})) AS stretch",
        )
        .groupBy("stretch", "chrom")
        .applyInArrow(
            find_pairs_in_bin,
            ", ".join(
                ["chrom string", *(f"{name} bigint" for name in _LINKAGE_COLUMNS)]
            ),
        )
        .where(100 * xy * xy >= min_r2_percent * xx * yy)
        .selectExpr(
            "chrom",
            "pos_a",
            "pos_b",
            "n_samples",
            "pow(covariance, 2) / (double(variance_a) * variance_b) AS r2",
        )
    )


class SampleGramMatrix:
    """Gram matrix of the samples' centred dosage vectors, used to compute distances and principal components.

    For up to ``MAX_LOCAL_SAMPLES`` samples, the matrix is computed in one pass and stored on the driver in
    ``local``. A larger matrix is never materialized, and each multiplication takes a pass over the variants.
    PCA and k-means use only the resulting products, so they work the same way in both modes.
    """

    def __init__(self, records: DataFrame):
        self.spark = records.sparkSession
        self.samples, self.size = index_members(cohort_samples(records))
        non_null_dosages = "array_compact(entries.value)"
        n_called = f"{self.size} - size(entries) + size({non_null_dosages})"
        mean = f"try_divide(aggregate({non_null_dosages}, 0D, (total, dosage) -> total + dosage), {n_called})"
        rows = build_dosage_rows(records, self.samples).selectExpr(
            "entries", f"{mean} AS mean"
        )
        if self.size <= MAX_LOCAL_SAMPLES:
            self.local = collect_symmetric_matrix(
                pairwise_sums(rows, self.size, {"dot": product}), self.size, "dot"
            )
        else:
            self.local, self._rows = None, materialize(rows)

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the Gram matrix by the given column vectors."""
        if self.local is not None:
            return self.local @ vectors
        blocks = column_blocks(self.size)

        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            loadings = sum(
                to_dense_block(batch, *block) @ vectors[slice(*block)]
                for block in blocks
            )
            return np.concatenate(
                [to_dense_block(batch, *block).T @ loadings for block in blocks]
            )

        return self._sum_over_variants(multiply_batch)

    def squared_norms(self) -> np.ndarray:
        """Return the diagonal of the Gram matrix."""
        if self.local is not None:
            return np.diag(self.local)
        blocks = column_blocks(self.size)

        def sum_squares(batch: pa.RecordBatch) -> np.ndarray:
            return np.concatenate(
                [(to_dense_block(batch, *block) ** 2).sum(axis=0) for block in blocks]
            )

        return self._sum_over_variants(sum_squares)[:, 0]

    def _sum_over_variants(
        self, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
    ) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.ravel(sum((batch_fn(batch) for batch in batches), 0.0))
            yield pa.record_batch([np.arange(len(total)), total], ["cell", "value"])

        cells = (
            self._rows.mapInArrow(sum_partition, "cell bigint, value double")
            .groupBy("cell")
            .agg(F.sum("value").alias("value"))
        )
        return (
            cells.toArrow().sort_by("cell")["value"].to_numpy().reshape(self.size, -1)
        )

    def per_sample(self, values: np.ndarray, *names: str) -> DataFrame:
        """Convert an array with one row per sample to a DataFrame of ``sample_id`` and the named columns."""
        schema = ", ".join(["member_no int", *(f"{name} double" for name in names)])
        values_df = create_literal_df(
            self.spark, ((i, *row) for i, row in enumerate(values.tolist())), schema
        )
        return self.samples.join(values_df, "member_no").select("sample_id", *names)


def _top_eigenpairs(
    gram: SampleGramMatrix, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the largest eigenvalues and their eigenvectors by expanding a block Krylov subspace until convergence.

    At ``_BASIS_BLOCKS`` blocks, a thick restart keeps the top half of the Ritz vectors (Wu and Simon 2000), so
    memory use does not depend on the number of passes.
    """
    if not gram.size:
        return np.empty(0), np.empty((0, 0))
    basis = gram_basis = np.empty((gram.size, 0))
    next_block = np.random.default_rng(0).standard_normal((gram.size, 4 * n_components))
    for _ in range(_MAX_ITERATIONS):
        orthonormal_block = np.linalg.qr(np.hstack([basis, next_block]))[0][
            :, basis.shape[1] :
        ]
        next_block = gram.times(orthonormal_block)
        basis = np.hstack([basis, orthonormal_block])
        gram_basis = np.hstack([gram_basis, next_block])
        ritz_values, rotation = np.linalg.eigh(basis.T @ gram_basis)
        eigenvalues = ritz_values[::-1][:n_components]
        coefficients = rotation[:, ::-1][:, :n_components]
        residual = np.abs(
            gram_basis @ coefficients - basis @ coefficients * eigenvalues
        ).max()
        if residual <= _EPSILON * eigenvalues[0] or basis.shape[1] == gram.size:
            return eigenvalues, basis @ coefficients
        if basis.shape[1] >= _BASIS_BLOCKS * next_block.shape[1]:
            top_half = rotation[:, basis.shape[1] // 2 :]
            basis, gram_basis, next_block = (
                basis @ top_half,
                gram_basis @ top_half,
                next_block - basis @ (basis.T @ next_block),
            )
    raise ConvergenceError(
        f"the principal axes did not settle in {_MAX_ITERATIONS} passes"
    )


def sample_pca(records: DataFrame, n_axes: int = 2) -> DataFrame:
    """Compute each sample's principal component scores and each component's explained variance ratio.

    Each component's sign is chosen so that the score with the largest magnitude is positive.
    """
    gram = SampleGramMatrix(records)
    result = np.zeros((gram.size, 2 * n_axes))
    total_variance = gram.squared_norms().sum()
    variances, eigenvectors = _top_eigenpairs(gram, n_axes)
    for i in np.flatnonzero(variances > _EPSILON * max(total_variance, 1)):
        scores = eigenvectors[:, i] * np.sqrt(variances[i])
        max_abs_index = np.argmax(
            np.abs(scores) >= np.abs(scores).max() * (1 - _EPSILON)
        )
        result[:, i], result[:, n_axes + i] = (
            scores * np.sign(scores[max_abs_index]),
            variances[i] / total_variance,
        )
    return gram.per_sample(
        result, *(f"{name}{i + 1}" for name in ("pc", "share") for i in range(n_axes))
    )


def _distances_to_means(
    gram: SampleGramMatrix, squared_norms: np.ndarray, membership: np.ndarray
) -> np.ndarray:
    """Return each sample's squared distance to the centroid of each ``membership`` column, or infinity if it is empty.

    Distances are rounded so that Spark's floating-point summation order cannot affect tie-breaking.
    """
    sizes = membership.sum(axis=0)
    weights = membership / np.maximum(sizes, 1)
    dot_products = gram.times(weights)
    distances = np.maximum(
        squared_norms[:, None]
        - 2 * dot_products
        + (weights * dot_products).sum(axis=0),
        0,
    )
    digits = 12 - int(np.ceil(np.log10(squared_norms.max() + 2)))
    return np.where(sizes > 0, distances.round(digits), np.inf)


def _k_means(gram: SampleGramMatrix, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels and squared distances of the best k-means++ restart. All restarts share each pass over the data."""
    squared_norms = gram.squared_norms()
    sample_indices = np.arange(gram.size)[:, None]
    rng = np.random.default_rng(0)
    sampling_weights = np.ones((gram.size, _RESTARTS))
    seed_distances = []
    for _ in range(k):
        seeds = np.argmax(
            sampling_weights / rng.exponential(size=sampling_weights.shape), axis=0
        )
        seed_distances.append(
            _distances_to_means(gram, squared_norms, sample_indices == seeds)
        )
        sampling_weights = np.min(seed_distances, axis=0)
    labels = np.argmin(seed_distances, axis=0)
    for _ in range(_MAX_ITERATIONS):
        membership = (labels[:, :, None] == np.arange(k)).reshape(gram.size, -1)
        distances = _distances_to_means(gram, squared_norms, membership).reshape(
            gram.size, _RESTARTS, k
        )
        assigned_distances = np.take_along_axis(distances, labels[:, :, None], axis=2)[
            :, :, 0
        ]
        should_reassign = distances.min(axis=2) < assigned_distances
        if not should_reassign.any():
            break
        labels = np.where(should_reassign, distances.argmin(axis=2), labels)
    else:
        raise ConvergenceError(
            f"samples still changed clusters after {_MAX_ITERATIONS} passes"
        )
    n_empty = np.isinf(distances[0]).sum(axis=1)
    best_restart = np.lexsort((assigned_distances.sum(axis=0), n_empty))[0]
    return labels[:, best_restart], assigned_distances[:, best_restart]


def sample_clusters(records: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Cluster samples by k-means, using each cluster's first sample as its ID. Missing dosages are mean-imputed per variant."""
    gram = SampleGramMatrix(records)
    result = np.empty((0, 2))
    if gram.size:
        labels, distances = _k_means(gram, n_clusters)
        first_members = np.argmax(labels[:, None] == np.arange(n_clusters), axis=0)
        result = np.column_stack([first_members[labels], distances])
    clusters = gram.samples.selectExpr(
        "sample_id AS cluster_id", "double(member_no) AS first_member"
    )
    return (
        gram.per_sample(result, "first_member", "sq_distance")
        .join(clusters, "first_member")
        .select("sample_id", "cluster_id", "sq_distance")
    )
