"""Tests for hard negative mining on synthetic vectors, against a brute-force ranking for each anchor."""

import math
import random

import pytest
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.llm import hard_negatives
from strandloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_dataframe

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, anchor_stride, config):
    valid_records = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(x) < 1e20 for x in vector
        ):
            record = label, [math.floor(config.scale * x) for x in vector]
            valid_records[vec_id] = min(record, valid_records.get(vec_id, record))
    for anchor_id, (label, vector) in valid_records.items():
        if anchor_id % anchor_stride:
            continue
        scores = {
            other_id: sum(a * b for a, b in zip(vector, other))
            for other_id, (_, other) in valid_records.items()
            if other_id != anchor_id
        }
        ranked_ids = sorted(scores, key=lambda other_id: (-scores[other_id], other_id))
        for positive_id in [
            other_id for other_id in ranked_ids if valid_records[other_id][0] == label
        ][: config.n_positives]:
            positive_score = scores[positive_id]
            candidate_ids = [
                other_id
                for other_id in ranked_ids
                if config.min_percent * positive_score
                <= 100 * scores[other_id]
                <= 100 * positive_score
            ]
            negative_ids = [
                other_id
                for other_id in candidate_ids
                if valid_records[other_id][0] != label
            ][: config.n_negatives]
            yield from (
                (
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    scores[negative_id],
                )
                for rank, negative_id in enumerate(negative_ids, 1)
            )


def assert_mining_matches_brute_force(spark, rows, config):
    expected = list(brute_force(rows, 10, config))
    assert_same_rows(
        mine_hard_negatives(
            make_dataframe(spark, rows, VECTORS_SCHEMA),
            F.col("vec_id") % 10 == 0,
            config,
        ),
        expected,
    )
    return expected


@pytest.mark.parametrize(
    "block, mining",
    [
        (1 << 21, MiningConfig()),
        (150, MiningConfig()),
        (400, MiningConfig(2, 7, 35, 3)),
    ],
)
def test_handles_ties_and_edge_cases_across_block_sizes(
    spark, monkeypatch, block, mining
):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", block)
    monkeypatch.setattr(hard_negatives, "SLAB_SCORES", 100)
    rng = random.Random(block)
    rows = [
        (vec_id, [rng.randint(-3, 3) / 4 for _ in range(4)], rng.choice([0, 0, 1, 2]))
        for vec_id in range(-60, 200)
    ]
    rows += [
        (vec_id, [0.5, 0.25, 0.0, -0.5], vec_id % 3) for vec_id in range(200, 330)
    ] + rows[:30]
    edge_case_vectors = [
        None,
        [],
        [0.5],
        [1.0] * 6,
        [0.0] * 4,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1e30, 1.0],
    ]
    rows += [(400 + 10 * i, vector, 1) for i, vector in enumerate(edge_case_vectors)]
    rows += [
        (None, [1.0] * 4, 1),
        (500, [1.0] * 4, None),
        (510, [1.0] * 4, 77),
        (20, [1.0] * 4, -1),
    ]
    rows += [
        (520, [1.0, 0.0], 8),
        (521, [-0.5, 0.0], 8),
        (-(2**63), [0.75] * 4, 0),
        (2**63 - 1, [0.75] * 4, 1),
    ]
    assert len(assert_mining_matches_brute_force(spark, rows, mining)) > 300


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [
        (vec_id, [4_000_000.0, (vec_id % 7) / 256], vec_id % 3) for vec_id in range(30)
    ]
    assert (
        len(
            {
                row[-1]
                for row in assert_mining_matches_brute_force(
                    spark, rows, MiningConfig()
                )
            }
        )
        > 3
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, [1.0], 0), (1, [1.0], 0)]]
)
def test_returns_no_rows_for_empty_input_no_anchors_or_single_label(spark, rows):
    assert not assert_mining_matches_brute_force(spark, rows, MiningConfig())


def test_rejects_invalid_config():
    with pytest.raises(InputError):
        MiningConfig(min_percent=101)
