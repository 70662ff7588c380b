"""Fit each sample's edge coverage as a non-negative mixture of the graph's haplotypes.

Spark aggregates the edges into the normal equations, whose size depends only on the number of haplotypes.
Samples are then hash-partitioned into buckets, each of which receives one copy of the haplotype Gram matrix.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from strandloom.errors import ConvergenceError
from strandloom.execution import materialize, get_parallelism
from strandloom.functions.buffers import split_by_key
from strandloom.functions.walks import path_genome, path_hap
from strandloom.operators.graph import Graph, haplotypes, path_edge_traversals
from strandloom.operators.grids import fill_grid, index_members
from strandloom.operators.matrices import pairwise_sums, product
from strandloom.schemas import EDGE_KEY

_EPSILON = 1e-11
_MAX_STEPS_PER_WEIGHT = 10
_FIT_SCHEMA = pa.schema(
    {
        "sample_id": pa.string(),
        "member_no": pa.int32(),
        "weight": pa.float64(),
        "rmse": pa.float64(),
    }
)


def nonnegative_least_squares(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``w @ gram @ w - 2 * w @ target`` subject to ``w >= 0`` using the Lawson-Hanson active-set method."""
    weights = np.zeros(len(target))
    is_free = np.zeros(len(target), bool)
    for _ in range(_MAX_STEPS_PER_WEIGHT * (len(target) + 1)):
        neg_gradient = np.where(is_free, 0, target - gram @ weights)
        if neg_gradient.max(initial=0) <= _EPSILON * target.max(initial=1):
            return weights
        is_free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(target))
            candidate[is_free] = np.linalg.lstsq(
                gram[np.ix_(is_free, is_free)], target[is_free]
            )[0]
            infeasible = np.flatnonzero(candidate < 0)
            if not len(infeasible):
                break
            step_sizes = weights[infeasible] / (
                weights[infeasible] - candidate[infeasible]
            )
            weights = np.maximum(weights + step_sizes.min() * (candidate - weights), 0)
            is_free[infeasible[step_sizes.argmin()]] = False
        weights = candidate
    raise ConvergenceError(f"the weights of {len(target)} haplotypes did not settle")


def haplotype_mixture(coverage: DataFrame, graph: Graph) -> DataFrame:
    """Estimate each haplotype's ``weight`` in each sample, with the fit's ``rmse`` over the edges traversed by paths."""
    members, n_members = index_members(haplotypes(graph))
    design_matrix = materialize(
        path_edge_traversals(graph.steps)
        .select(*EDGE_KEY, path_genome(), path_hap())
        .join(members, ["genome", "hap"])
        .groupBy(*EDGE_KEY, "member_no")
        .agg(F.count("*").cast("double").alias("value"))
        .groupBy(*EDGE_KEY)
        .agg(F.collect_list(F.struct("member_no", "value")).alias("entries"))
    )
    n_edges = design_matrix.count()

    def fill_moments(
        moments: np.ndarray, sums: pa.Table | pa.RecordBatch
    ) -> np.ndarray:
        a, b, values = (sums[name].to_numpy() for name in ("a", "b", "dot"))
        filled = moments.copy()
        filled[a, b] = filled[b, a] = values
        return filled

    def fit_sample(sample_id: pa.Scalar, moments: np.ndarray) -> pa.Table:
        weights = nonnegative_least_squares(moments[:-1, :-1], moments[-1, :-1])
        # Use exact arithmetic to avoid cancellation: a good fit's residual is a small difference between large sums.
        terms = [
            (i, Fraction(weight)) for i, weight in enumerate([*weights, -1]) if weight
        ]
        squared_error = sum(
            w_i * w_j * Fraction(moments[i, j]) for i, w_i in terms for j, w_j in terms
        )
        rmse = np.sqrt(max(float(squared_error), 0) / n_edges)
        fit = {
            "member_no": np.arange(n_members, dtype=np.int32),
            "weight": weights,
            "rmse": np.full(n_members, rmse),
        }
        return pa.table({"sample_id": pa.repeat(sample_id, n_members), **fit})

    def fit_bucket(sample_sums: pa.Table, haplotype_sums: pa.Table) -> pa.Table:
        gram = fill_moments(np.zeros((n_members + 1, n_members + 1)), haplotype_sums)
        groups = (
            group
            for batch in sample_sums.combine_chunks().to_batches()
            for group in split_by_key(batch, "sample_id")
        )
        return pa.concat_tables(
            [
                _FIT_SCHEMA.empty_table(),
                *(fit_sample(key[0], fill_moments(gram, sums)) for key, sums in groups),
            ]
        )

    samples = materialize(coverage.select("sample_id").distinct())
    # Append the sample's coverage to the design matrix as an extra column after the haplotypes.
    sample_moments = (
        coverage.join(design_matrix, list(EDGE_KEY))
        .selectExpr(
            "sample_id",
            "n_reads",
            f"inline(array_append(entries, struct({n_members} AS member_no, double(n_reads) AS value)))",
        )
        .groupBy(
            "sample_id", F.col("member_no").alias("a"), F.lit(n_members).alias("b")
        )
        .agg(F.expr("sum(value * n_reads) AS dot"))
    )
    n_buckets = max(min(get_parallelism(graph.spark), samples.count()), 1)
    replicated_gram = pairwise_sums(
        design_matrix, n_members, {"dot": product}
    ).selectExpr("*", f"explode(sequence(0, {n_buckets - 1})) AS lot")
    fits = (
        sample_moments.withColumn("lot", F.expr(f"pmod(hash(sample_id), {n_buckets})"))
        .groupBy("lot")
        .cogroup(replicated_gram.groupBy("lot"))
        .applyInArrow(fit_bucket, from_arrow_schema(_FIT_SCHEMA))
    )
    return (
        fill_grid(samples, members, fits)
        .fillna(0)
        .select("sample_id", "genome", "hap", "weight", "rmse")
    )
