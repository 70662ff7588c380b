"""Pairwise column aggregations over a tall matrix, without exploding to one row per column pair and matrix row.

Rows are variants, nodes or edges and scale with genome size. Columns, called *members*, are samples
or haplotypes. Each task multiplies dense blocks of its rows, and Spark sums the partial products.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_MEMBERS = 512
MAX_BUFFER_BYTES = 512 << 20

MemberRange = tuple[int, int]
Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]


def column_blocks(n_members: int) -> list[MemberRange]:
    """Split the members into ranges narrow enough for a dense batch of rows to fit in memory."""
    return [
        (start, min(start + BLOCK_MEMBERS, n_members))
        for start in range(0, n_members, BLOCK_MEMBERS)
    ]


def to_dense_block(batch: pa.RecordBatch, start: int, end: int) -> np.ndarray:
    """Densify columns ``[start, end)`` of sparse rows whose non-zero ``entries`` are ``struct<member_no, value>``.

    Null values become NaN. If the batch has a ``mean`` column, rows are mean-centered and null values become 0.
    """
    entries = pc.list_flatten(batch["entries"])
    row_no = pc.list_parent_indices(batch["entries"]).to_numpy()
    member_no, values = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in ("member_no", "value")
    )
    in_range = (start <= member_no) & (member_no < end)
    block = np.zeros((len(batch), end - start))
    block[row_no[in_range], member_no[in_range] - start] = values[in_range]
    if "mean" in batch.schema.names:
        return np.nan_to_num(
            block - batch["mean"].to_numpy(zero_copy_only=False)[:, None]
        )
    return block


def _buffer_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer a task's batches into lists, flushing on reaching ``MAX_BUFFER_BYTES`` and at the end of the input."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= MAX_BUFFER_BYTES:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer


def pairwise_sums(
    df: DataFrame, n_members: int, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return one row per member pair ``a <= b``, with each measure summed over all input rows.

    A measure takes two ``to_dense_block`` results for the same rows and returns a matrix of shape
    (left columns, right columns). Each task buffers its sparse rows and emits each pair once per buffer.
    """
    blocks = column_blocks(n_members)

    def sum_block_pair(
        buffer: list[pa.RecordBatch], left_range: MemberRange, right_range: MemberRange
    ) -> pa.RecordBatch:
        a, b = np.mgrid[slice(*left_range), slice(*right_range)].astype(np.int32)
        sums = np.zeros((len(measures), *a.shape))
        for batch in buffer:
            left = to_dense_block(batch, *left_range)
            right = (
                left
                if right_range == left_range
                else to_dense_block(batch, *right_range)
            )
            sums += [measure(left, right) for measure in measures.values()]
        return pa.record_batch(
            [a[a <= b], b[a <= b], *sums[:, a <= b]], ["a", "b", *measures]
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in _buffer_batches(batches):
            yield from (
                sum_block_pair(buffer, *ranges)
                for ranges in combinations_with_replacement(blocks, 2)
            )

    schema = ", ".join(["a int", "b int", *(f"{name} double" for name in measures)])
    partial_sums = df.select(
        *(name for name in df.columns if name in ("entries", "mean"))
    ).mapInArrow(sum_partition, schema)
    return partial_sums.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of every column of ``left`` with every column of ``right``."""
    return left.T.astype(np.float64, copy=False) @ right.astype(np.float64, copy=False)


def name_pairs(pairs: DataFrame, members: DataFrame, prefix: str) -> DataFrame:
    """Keep pairs with ``a < b`` and replace the indices with member names in ``<prefix>_a`` and ``<prefix>_b``."""
    named_pairs = pairs.where("a < b")
    for side in ("a", "b"):
        named_pairs = named_pairs.join(members.toDF(f"{prefix}_{side}", side), side)
    return named_pairs.drop("a", "b")


def collect_symmetric_matrix(
    pairs: DataFrame, n_members: int, measure_col: str
) -> np.ndarray:
    """Collect a symmetric measure to the driver as a NumPy matrix. The caller must ensure ``n_members`` is small."""
    table = pairs.select("a", "b", measure_col).toArrow()
    a, b, values = (column.to_numpy() for column in table.columns)
    matrix = np.zeros((n_members, n_members))
    matrix[a, b] = matrix[b, a] = values
    return matrix
