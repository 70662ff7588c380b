"""Tests for the algebraic properties of multiset fingerprints."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandloom.llm.fingerprints import (
    compare_texts,
    digest,
    fingerprint,
    likeness,
    update_fingerprint,
)
from tests.llm.corpora import make_dataframe, edge_case_documents, random_text


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb\nb",
        "b\n\na\nb\n",
        "a\nb",
        "a\na\nb",
        "a b",
        "A\nb",
        "b\n" * 3000,
        "b\n" * 3001,
    ]
    rows = (
        make_dataframe(spark, [*enumerate(texts), *edge_case_documents()])
        .select("text", digest(fingerprint("text")))
        .collect()
    )
    pairs = {
        (tuple(sorted(filter(None, (text or "").split("\n")))), text_digest)
        for text, text_digest in rows
    }
    assert (
        len(pairs)
        == len({paragraphs for paragraphs, _ in pairs})
        == len({text_digest for _, text_digest in pairs})
    )


def test_hash_lanes_are_sums_modulo_power_of_two(spark):
    paragraphs = [f"paragraph {i} é".encode() for i in range(1500)]
    (actual,) = (
        make_dataframe(spark, [(1, b"\n".join(paragraphs).decode())])
        .select(fingerprint("text"))
        .first()
    )
    vectors = [
        np.frombuffer(hashlib.shake_128(text).digest(2048), "<u2").astype(int)
        for text in paragraphs
    ]
    assert np.array_equal(np.frombuffer(actual[:2048], "<u2"), sum(vectors) % 2**16)


def test_incremental_update_matches_recomputed_fingerprint(table):
    edits = [
        ("a\nb\nb", "c\nd", "b\na", "d\nb\nc"),
        (None, "a", None, "a"),
        ("a", "", "a", ""),
    ]
    df = table(edits, "before string, more string, fewer string, after string")
    checks = df.select(
        update_fingerprint(fingerprint("before"), "more", "fewer")
        == fingerprint("after")
    )
    assert all(is_equal for (is_equal,) in checks.collect())
    assert df.select(
        update_fingerprint(F.lit(None).cast("binary"), "more", F.lit(""))
        == fingerprint("more")
    ).first()[0]


def test_similarity_approximates_text_overlap(table):
    rng = random.Random(1)
    original, unrelated = ([random_text(rng, 40) for _ in range(20)] for _ in range(2))
    rows = [
        (
            n_shared / 20,
            "\n".join(original),
            "\n".join(original[:n_shared] + unrelated[n_shared:]),
        )
        for n_shared in (0, 5, 10, 19, 20)
    ]
    pairs = table(
        [*rows, (1.0, None, ""), (0.0, "", "a")], "share double, a string, b string"
    )
    a, b = fingerprint("a"), fingerprint("b")
    for overlap, similarity, b_digest, comparison in pairs.select(
        "share", likeness(a, b), digest(b), compare_texts("a", "b")
    ).collect():
        assert similarity == pytest.approx(overlap, abs=0.15) and (similarity == 1) == (
            overlap == 1
        )
        assert comparison[0].likeness == 1 and tuple(comparison[1]) == (
            b_digest,
            similarity,
        )


def test_empty_input_returns_no_rows(spark):
    assert make_dataframe(spark, []).select(fingerprint("text")).collect() == []
