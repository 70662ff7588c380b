"""Hard negative mining for contrastive training: find rows of another label that score just below an anchor's positives.

Anchors are scored against candidate rows by matrix multiplication in tiles of bounded size. Each pair that could
appear in the result is packed into a key that sorts by anchor, descending score and id. One shuffle partitions the
keys by anchor and sorts them, and a single scan produces the result: a positive opens a score window, which collects
subsequent negatives until it is full or scores drop below its lower bound. Only open windows are held in memory.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.execution import materialize, get_parallelism
from strandloom.functions.buffers import find_run_starts

# Approximate number of vector components on each side of a tile (anchors and candidates).
BLOCK_COMPONENTS = 1 << 21
SLAB_SCORES = 1 << 18
KEYS_PER_PARTITION = 1 << 21

_NO_SCORE = np.iinfo(np.int64).min

# Sort key layout: anchor id, descending score, negative flag, row id. Positives sort first on equal scores.
_KEY, _SIGN = ">QQ?Q", 1 << 63

_PAIRS_SCHEMA = "anchor_id bigint, score bigint, vec_id bigint"
_TRIPLES_SCHEMA = """anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint,
    negative_score bigint"""


@dataclass(frozen=True)
class MiningConfig:
    """Mining limits: ``n_positives`` per anchor, each with ``n_negatives`` that reach ``min_percent`` of its score.

    A score is the inner product of two vectors quantized by multiplying by ``scale`` and rounding down.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    scale: int = 256

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives, self.scale) < 1
            or not 0 <= self.min_percent <= 100
        ):
            raise InputError(
                "mining needs positive counts, a positive scale and a percentage from 0 to 100"
            )

    def lowest_score(self, positive_score: int | np.ndarray) -> int | np.ndarray:
        """Return the lower bound of a positive's score window, avoiding 64-bit overflow at every step."""
        return (
            positive_score // 100 * self.min_percent
            + (positive_score % 100 * self.min_percent + 99) // 100
        )


@dataclass(frozen=True)
class _Block:
    """Quantized vectors sorted by id. ``sources`` holds their row indices in the source table."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, scale: int) -> "_Block":
        vectors = np.floor(scale * _pad_lists(table["embedding"], 0.0)).astype(np.int64)
        records = np.column_stack((table["vec_id"], table["label"], vectors))
        order = np.argsort(records[:, 0])
        if len(run_starts := find_run_starts(records[order, 0])) < len(order):
            order = np.lexsort(records.T[::-1])[run_starts]
        return cls(records[order, 0], records[order, 1], vectors[order], order)


def _pad_lists(lists: pa.ChunkedArray, fill_value: float) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=0)), fill_value)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _iter_score_chunks(
    anchors: _Block, candidates: _Block
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of anchors with their exact scores against all candidates."""
    dim = min(anchors.vectors.shape[1], candidates.vectors.shape[1])
    left = anchors.vectors[:, :dim]
    right = candidates.vectors[:, :dim].T
    # Floating-point products are many times faster, and exact as long as no sum needs more than 53 bits.
    if (
        dim * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
        < 1 << 53
    ):
        left = left.astype(float)
        right = right.astype(float)
    chunk_size = max(SLAB_SCORES // len(candidates.ids), 1)
    for start in range(0, len(left), chunk_size):
        yield slice(start, start + chunk_size), (
            left[start : start + chunk_size] @ right
        ).astype(np.int64)


def _first(
    anchor_ids: np.ndarray,
    candidate_ids: np.ndarray,
    scores: np.ndarray,
    mask: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield each anchor's top ``k`` pairs allowed by ``mask``. Candidates are sorted by id, which breaks ties."""
    remaining_scores = np.where(mask, scores, _NO_SCORE)
    anchor_indices = np.arange(len(scores))
    for _ in range(k):
        best_indices = remaining_scores.argmax(axis=1)
        pairs = np.stack(
            (
                anchor_ids,
                remaining_scores[anchor_indices, best_indices],
                candidate_ids[best_indices],
            )
        )
        remaining_scores[anchor_indices, best_indices] = _NO_SCORE
        yield pairs[:, pairs[1] != _NO_SCORE]


def _tile_positives(
    config: MiningConfig, anchor_table: pa.Table, candidate_table: pa.Table
) -> Iterator[np.ndarray]:
    anchors = _Block.of(anchor_table, config.scale)
    candidates = _Block.of(candidate_table, config.scale)
    for chunk, scores in _iter_score_chunks(anchors, candidates):
        is_positive = (anchors.labels[chunk, None] == candidates.labels) & (
            anchors.ids[chunk, None] != candidates.ids
        )
        yield from _first(
            anchors.ids[chunk], candidates.ids, scores, is_positive, config.n_positives
        )


def _tile_negatives(
    config: MiningConfig, anchor_table: pa.Table, candidate_table: pa.Table
) -> Iterator[np.ndarray]:
    """Yield this tile's top-k negatives for each score window. No other pair can be in the global top-k."""
    anchors = _Block.of(anchor_table, config.scale)
    candidates = _Block.of(candidate_table, config.scale)
    positive_scores = _pad_lists(anchor_table["positive_scores"], _NO_SCORE)[
        anchors.sources
    ]
    for chunk, scores in _iter_score_chunks(anchors, candidates):
        is_negative = anchors.labels[chunk, None] != candidates.labels
        for positive_score in positive_scores[chunk].T[:, :, None]:
            in_window = (
                is_negative
                & (scores <= positive_score)
                & (scores >= config.lowest_score(positive_score))
            )
            yield from _first(
                anchors.ids[chunk],
                candidates.ids,
                scores,
                in_window,
                config.n_negatives,
            )


@dataclass(frozen=True)
class _TileGrid:
    """Hash-partitions anchors and candidates into blocks by id, so skewed labels or vectors cannot inflate a tile."""

    n_anchor_blocks: int
    n_row_blocks: int

    def pairs(
        self, anchors: DataFrame, candidates: DataFrame, search: Callable[..., Iterable]
    ) -> DataFrame:
        """Return the distinct pairs that ``search`` finds in each tile."""

        def group_by_tile(
            df: DataFrame,
            block_col: str,
            n_blocks: int,
            other_block_col: str,
            n_other_blocks: int,
        ) -> GroupedData:
            return (
                # Both sides come from one table, so re-alias the columns to avoid ambiguous references in Spark.
                df.toDF(*df.columns)
                .withColumn(block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
                .withColumn(
                    other_block_col,
                    F.explode(F.expr(f"sequence(0L, {n_other_blocks - 1})")),
                )
                .repartition(
                    self.n_anchor_blocks * self.n_row_blocks,
                    "anchor_block",
                    "row_block",
                )
                .groupBy("anchor_block", "row_block")
            )

        def search_tile(anchor_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            matches = (
                search(anchor_table, candidate_table)
                if len(anchor_table) and len(candidate_table)
                else ()
            )
            pairs = pa.table(
                list(np.hstack([np.zeros((3, 0), np.int64), *matches])),
                ["anchor_id", "score", "vec_id"],
            )
            return pairs.group_by(pairs.column_names, use_threads=False).aggregate([])

        anchor_axis = ("anchor_block", self.n_anchor_blocks)
        row_axis = ("row_block", self.n_row_blocks)
        return (
            group_by_tile(anchors, *anchor_axis, *row_axis)
            .cogroup(group_by_tile(candidates, *row_axis, *anchor_axis))
            .applyInArrow(search_tile, _PAIRS_SCHEMA)
        )


def _pack_sort_key(
    anchor_id: int, score: int, vec_id: int, is_negative: bool
) -> tuple[bytes, None]:
    return (
        struct.pack(
            _KEY, _SIGN + anchor_id, _SIGN - 1 - score, is_negative, _SIGN + vec_id
        ),
        None,
    )


@dataclass
class _Window:
    positive_id: int
    top: int
    bottom: int
    n_found: int = 0


def _scan_sorted_keys(
    config: MiningConfig, keys: Iterable[tuple[bytes, None]]
) -> Iterator[tuple]:
    """Yield a result row for each (anchor, positive, negative) triple in a sorted stream of keys."""
    current_anchor_id, windows = None, []
    for key, _ in keys:
        encoded_anchor_id, encoded_score, is_negative, encoded_vec_id = struct.unpack(
            _KEY, key
        )
        anchor_id, score, vec_id = (
            encoded_anchor_id - _SIGN,
            _SIGN - 1 - encoded_score,
            encoded_vec_id - _SIGN,
        )
        if anchor_id != current_anchor_id:
            current_anchor_id, windows = anchor_id, []
        if not is_negative:
            windows.append(_Window(vec_id, score, config.lowest_score(score)))
            continue
        windows = [
            window
            for window in windows
            if window.bottom <= score and window.n_found < config.n_negatives
        ]
        for window in windows:
            window.n_found += 1
            yield anchor_id, window.positive_id, window.n_found, vec_id, window.top, score


def _filter_valid_vectors(
    vectors: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    squared_norm_bound = F.aggregate(
        "embedding",
        F.lit(0.0),
        lambda acc, x: acc + (F.abs(x.cast("double")) * scale + 1) ** 2,
    )
    id_cols = (F.col(name).cast("bigint") for name in ("vec_id", "label"))
    non_null_rows = vectors.select(
        *id_cols, "embedding", is_anchor.alias("is_anchor")
    ).dropna(subset=["vec_id", "label"])
    return non_null_rows.where(squared_norm_bound < 2.0**62)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig
) -> DataFrame:
    """Return each anchor's positives and their ranked negatives, given rows of ``vec_id``, ``label`` and ``embedding``.

    Rows are ranked by descending score, then ascending id. An anchor's positives are the top-ranked other rows with
    its label. A positive's negatives are the top-ranked rows with other labels that score between ``min_percent`` and
    100 percent of its score, so a positive that scores below 0 has none. Every anchor is scored against every row.

    A row is dropped if its id, label, vector or any component is null, if a component is not finite, or if the
    vector's norm is so large that a score could overflow 64 bits. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the smallest by label and then by quantized components. Other columns are ignored,
    and empty input produces an empty result.
    """
    spark = vectors.sparkSession
    candidates = _filter_valid_vectors(vectors, is_anchor, config.scale)
    anchors = candidates.where("is_anchor")
    size_expr = "size(embedding) + 2"
    n_anchors, anchor_size, candidate_size = candidates.selectExpr(
        "count_if(is_anchor)",
        f"coalesce(sum({size_expr}) FILTER (WHERE is_anchor), 1)",
        f"coalesce(sum({size_expr}), 1)",
    ).first()
    grid = _TileGrid(
        math.ceil(anchor_size / BLOCK_COMPONENTS),
        max(math.ceil(candidate_size / BLOCK_COMPONENTS), get_parallelism(spark)),
    )

    rank_window = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = materialize(
        grid.pairs(anchors, candidates, partial(_tile_positives, config))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= config.n_positives)
        .drop("place")
    )
    positive_scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("score").alias("positive_scores")
    )
    negatives = grid.pairs(
        anchors.join(positive_scores.hint("merge"), "vec_id"),
        candidates,
        partial(_tile_negatives, config),
    )

    max_keys = (
        n_anchors * config.n_positives * (1 + config.n_negatives * grid.n_row_blocks)
    )
    n_partitions = max(math.ceil(max_keys / KEYS_PER_PARTITION), get_parallelism(spark))
    triples = (
        positives.withColumn("negative", F.lit(False))
        .union(negatives.withColumn("negative", F.lit(True)))
        .rdd.map(lambda pair: _pack_sort_key(*pair))
        .repartitionAndSortWithinPartitions(
            n_partitions, lambda key: zlib.crc32(key[:8])
        )
        .mapPartitions(partial(_scan_sorted_keys, config))
    )
    return spark.createDataFrame(triples, _TRIPLES_SCHEMA, verifySchema=False)
