"""Test periodic run detection on synthetic texts against a brute-force search over all periods and positions."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandloom.errors import InputError
from strandloom.llm import queries
from strandloom.llm.periodic_runs import PeriodicRunConfig, _process_chunk, find_runs
from strandloom.llm.wavelets import NO_SUCCESSOR, WaveletTree
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_dataframe, edge_case_documents, random_text, words


def brute_force_runs(tokens, config=queries.PERIODIC_RUN_CONFIG):
    token_ids = np.unique(np.array(tokens, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(tokens) // config.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                token_ids[period:] == token_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        long_enough = lengths >= max(config.min_words, config.min_repeats * period)
        for span in zip(starts[long_enough].tolist(), lengths[long_enough].tolist()):
            min_periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def collapsed(tokens, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(token for i, token in enumerate(tokens) if i not in dropped_indices)


def expected_report_row(doc_id, tokens):
    runs = brute_force_runs(tokens)
    max_exponent_run = max(
        runs, key=lambda run: Fraction(run[1], run[2]), default=(None,) * 3
    )
    texts = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ), collapsed(tokens, runs)
    exponent = 1000 * max_exponent_run[1] // max_exponent_run[2] if runs else None
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
    return doc_id, len(runs), *max_exponent_run, exponent, *digests, len(tokens)


def random_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        token
        for _ in range(rng.randint(1, 2))
        for token in random_nested_repeats(rng, depth - 1)
    ]
    repeats = rng.choice([1, 2.9, 3, 3.2, 4.5] + [12, 30] * (depth == 1))
    return (unit * 31)[rng.randrange(len(unit)) :][: round(len(unit) * repeats)]


def assert_kernel_matches_brute_force(texts, config):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [" ".join(tokens) for tokens in texts]}
    )
    for tokens, actual in zip(texts, _process_chunk(batch, config).to_pylist()):
        expected = brute_force_runs(tokens, config)
        assert [tuple(run.values()) for run in actual["runs"]] == expected
        assert actual["collapsed"] == collapsed(tokens, expected)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300), max_size=200),
    st.lists(st.tuples(*[st.integers(0, 600)] * 3), min_size=1),
)
def test_range_successors(values, range_queries):
    range_queries = [
        (*sorted((a % (len(values) + 1), b % (len(values) + 1))), min_value)
        for a, b, min_value in range_queries
    ]
    expected = [
        min((x for x in values[lo:hi] if x >= min_value), default=NO_SUCCESSOR)
        for lo, hi, min_value in range_queries
    ]
    assert (
        WaveletTree(np.array(values, np.int32))
        .successors(*np.array(range_queries).T)
        .tolist()
        == expected
    )


@pytest.mark.parametrize(
    "rule",
    [
        PeriodicRunConfig(24, 3),
        PeriodicRunConfig(1, 3),
        PeriodicRunConfig(22, 3),
        PeriodicRunConfig(10, 4),
        PeriodicRunConfig(100, 3),
    ],
)
def test_nested_and_overlapping_runs(rule):
    rng = random.Random(rule.min_words)
    assert_kernel_matches_brute_force(
        [random_nested_repeats(rng, 1 + i % 4) for i in range(240)], rule
    )


def test_fibonacci_words_and_periodic_blocks():
    previous, current = "a", "ab"
    while len(current) < 3000:
        previous, current = current, current + previous
    padded = [
        list(("a" * offset + "b" + "a" * (n - offset)) * 3)
        for n in (15, 40, 99)
        for offset in range(n)
    ]
    assert_kernel_matches_brute_force(
        [list(current), [], list("a" * 23), list("a" * 24), list("a" * 24), *padded],
        queries.PERIODIC_RUN_CONFIG,
    )


def test_report_handles_edge_cases(spark):
    rng = random.Random(3)
    rows = edge_case_documents(long_words=3000) + [
        (i, "\n ".join(random_nested_repeats(rng, 3))) for i in range(20)
    ]
    rows += [
        (30, "x X " * 12 + "end " + "y z " * 12),
        (31, random_text(rng, 9) + " 😀 é" * 40),
    ]
    assert_same_rows(
        queries.periodic_run_report(make_dataframe(spark, rows)),
        [expected_report_row(doc_id, words(text)) for doc_id, text in rows],
    )
    assert queries.periodic_run_report(make_dataframe(spark, [])).count() == 0


def test_detects_long_period_in_long_text(spark):
    unit = " ".join(f"w{i}" for i in range(70_000))
    text = f"start {unit} {unit} {unit} w0 " + "x " * 200_000
    (actual,) = find_runs(
        make_dataframe(spark, [(1, text)]), queries.PERIODIC_RUN_CONFIG
    ).collect()
    assert list(map(tuple, actual.runs)) == [
        (1, 210_001, 70_000),
        (210_002, 200_000, 1),
    ]
    assert actual.collapsed == f"start {unit} x"


def test_rejects_min_repeats_of_two():
    with pytest.raises(InputError):
        PeriodicRunConfig(min_repeats=2)
