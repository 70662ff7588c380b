"""Tests for the bucketed operators that replace large windows, using sparse positions and a skewed key."""

import random
from itertools import accumulate, groupby

import pytest

from strandloom.operators import grids, intervals, ordered, sequences
from tests.comparing import assert_same_rows, collect_rows
from tests.models.dataset import group_by, md5

_chance = random.Random(3)
ROWS = [
    (key, pos, _chance.choice([1, 1, 1, 2]))
    for key, n_rows in (("hot", 120), ("cold", 9), ("lone", 1))
    for pos in sorted(_chance.sample(range(200), n_rows))
]
GROUPS = group_by(ROWS, lambda row: row[0]).values()


@pytest.fixture
def rows(table):
    return table(ROWS, "key string, at bigint, value bigint")


def test_running_totals_accumulate_across_empty_buckets(rows):
    expected = [
        (*row, total)
        for group in GROUPS
        for row, total in zip(group, accumulate((row[2] for row in group), initial=0))
    ]
    assert_same_rows(
        ordered.running_totals(rows, ["key"], "at", {"before": "value"}), expected
    )


def test_neighbours_are_computed_before_filtering(rows):
    result_df = ordered.with_neighbours(
        rows, ["key"], "at", ["at", "value"], "value = 2 OR next IS NULL"
    ).select("key", "at", "previous.at", "next.at")
    expected = []
    for group in GROUPS:
        positions = [None, *(row[1] for row in group), None]
        expected += [
            (key, pos, prev_pos, next_pos)
            for (key, pos, value), prev_pos, next_pos in zip(
                group, positions, positions[2:]
            )
            if value == 2 or next_pos is None
        ]
    assert_same_rows(result_df.toDF("key", "at", "before", "after"), expected)


def test_runs_merge_across_buckets_but_not_across_other_runs(rows):
    runs_df = ordered.merge_runs(
        rows,
        ["key"],
        "at",
        ["at", "value"],
        lambda a, b: f"{a}.value = {b}.value",
        "value",
    )
    expected = [list(run) for _, run in groupby(ROWS, lambda row: (row[0], row[2]))]
    assert_same_rows(
        runs_df.selectExpr("key", "first.at AS lo", "last.at AS hi", "total"),
        [(*run[0][:2], run[-1][1], len(run) * run[0][2]) for run in expected],
    )


def test_asof_join_finds_nearest_match_in_both_directions(rows):
    result_df = ordered.asof_join_nearest(
        rows.select("key", "at"), rows.where("value = 2 AND at % 3 = 0"), ["key"], "at"
    )
    right_rows = [(key, pos) for key, pos, value in ROWS if value == 2 and pos % 3 == 0]
    expected = [
        (
            key,
            pos,
            max(
                (
                    right_pos
                    for k, right_pos in right_rows
                    if k == key and right_pos <= pos
                ),
                default=None,
            ),
            min(
                (
                    right_pos
                    for k, right_pos in right_rows
                    if k == key and right_pos > pos
                ),
                default=None,
            ),
        )
        for key, pos, _ in ROWS
    ]
    assert_same_rows(
        result_df.selectExpr("key", "at", "before.at AS lo", "after.at AS hi"), expected
    )


def test_row_numbers_are_consecutive_across_partitions(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert_same_rows(
            ordered.number_rows(rows, ["key", "at"], "no"),
            [(*row, i) for i, row in enumerate(sorted(ROWS), 1)],
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def random_ranges(seed, lengths):
    rng = random.Random(seed)
    return [
        ("k", start, start + rng.choice(lengths), 1)
        for start in rng.choices(range(0, 3000, 4), k=90)
    ]


def test_overlap_join_emits_each_pair_once(table):
    left = random_ranges(1, [0, 1, 32, 500])
    right = random_ranges(2, [1, 4, 64])
    joined_df = intervals.overlap_join(
        table(left, "key string, a bigint, b bigint"),
        table(right, "key string, c bigint, d bigint"),
        ["key"],
        ("a", "b"),
        ("c", "d"),
    )
    assert_same_rows(
        joined_df,
        [
            ("k", a, b, c, d)
            for _, a, b, _ in left
            for _, c, d, _ in right
            if a < d and c < b
        ],
    )


def test_merge_overlaps_merges_across_bins_and_keeps_adjacent_intervals_separate(table):
    ranges = random_ranges(4, [4] * 10 + [8, 24, 128, 420])
    expected = []
    for key, start, end, _ in sorted(ranges):
        if expected and start < expected[-1][2]:
            expected[-1] = (
                key,
                expected[-1][1],
                max(end, expected[-1][2]),
                expected[-1][3] + 1,
            )
        else:
            expected.append((key, start, end, 1))
    assert_same_rows(
        intervals.merge_overlaps(
            table(ranges, "key string, lo bigint, hi bigint, weight bigint"), ["key"]
        ),
        expected,
    )


@pytest.mark.parametrize("names", [[], ['a"', "é"], ["b", "a", "001", "1", "", "B"]])
def test_cross_join_and_indexing_handle_small_and_large_member_sets(table, names):
    members_df = table([(name,) for name in names], "name string")
    assert_same_rows(
        grids.cross_join_members(table([(1,), (1,), (2,)], "n int"), members_df),
        [(n, name) for n in (1, 1, 2) for name in names],
    )
    indexed_df, size = grids.index_members(members_df)
    assert size == len(names) and sorted(collect_rows(indexed_df)) == [
        (name, i) for i, name in enumerate(sorted(names))
    ]


def test_digest_state_persists_across_arrow_batches(spark, rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        digests_df = sequences.digest_in_order(
            rows.selectExpr("key", "at", "string(value) AS text"),
            ["key"],
            "at",
            "text",
            "md5",
        )
        assert_same_rows(
            digests_df,
            [
                (group[0][0], md5("".join(str(row[2]) for row in group)))
                for group in GROUPS
            ],
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
