"""Test line deduplication against a brute-force reference, with default-sized and saturated Bloom filters."""

import random
from collections import defaultdict

import pytest

from strandloom.llm import bloom
from strandloom.llm.line_dedup import (
    dedup_lines,
    drop_duplicate_lines,
    find_candidate_lines,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_dataframe,
    ascii_lower,
    edge_case_documents,
    random_text,
)


def dedup_key(line):
    return ascii_lower(line.strip(" \t\n\v\f\r"))


def brute_force(rows):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[dedup_key(line)].add(doc_id)
    canonical_ids = {
        key: max(ids - {None})
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(dedup_key(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), text and "\n".join(
            retained_lines
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    common_lines = [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "x" * 40,
        " \tX" + "x" * 39 + "\r",
        " " + "x" * 40,
        "",
    ]
    rare_lines = [random_text(rng, 12) for _ in range(60)]
    texts = [
        "\n".join(
            [
                *rng.choices(common_lines, k=3),
                *rng.choices(rare_lines, k=2),
                random_text(rng, 12),
            ]
        )
        for _ in range(130)
    ]
    ids = [*range(124), 123, 123, 7, 7, None, None]
    return [
        *zip(ids, texts),
        (7, texts[7]),
        (500, "x" * 40),
        (501, "x" * 40),
        *edge_case_documents(),
    ]


def test_dedup_lines_matches_brute_force(spark, rows):
    assert_same_rows(dedup_lines(make_dataframe(spark, rows)), brute_force(rows))


def test_dedup_with_saturated_bloom_filter_is_exact_and_preserves_other_columns(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(bloom, "SEGMENT_BYTES", 4)
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 16)
    expected = [
        (doc_id, text, *CONFLICTING_COLUMNS) for doc_id, _, _, text in brute_force(rows)
    ]
    assert_same_rows(drop_duplicate_lines(make_dataframe(spark, rows)), expected)


def test_candidates_include_all_duplicates_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "SEGMENT_BYTES", 256)
    rows = [(i, f"{i % 100 if i < 200 else i:040}") for i in range(4000)]
    candidate_ids = {
        row.version.doc_id
        for row in find_candidate_lines(make_dataframe(spark, rows), 40).collect()
    }
    assert candidate_ids >= set(range(200)) and len(candidate_ids) < 300


def test_unique_lines_do_not_saturate_broadcast_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "SEGMENT_BYTES", 256)
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 1024)
    rows = [(i, f"{i % 100 if i < 200 else i:040}") for i in range(20_000)]
    candidate_ids = {
        row.version.doc_id
        for row in find_candidate_lines(make_dataframe(spark, rows), 40).collect()
    }
    assert candidate_ids >= set(range(200)) and len(candidate_ids) < 1000


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_dataframe(spark, [])).collect() == []
