"""Test SetSketch properties, and check near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from strandloom.llm import near_duplicates, setsketch
from strandloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_dataframe,
    ascii_lower,
    edge_case_documents,
    random_text,
    words,
)


def compute_sketches(sets):
    return setsketch.sketch(np.concatenate(sets), np.array(list(map(len, sets))))


def random_sets(n_sets, size):
    return np.random.default_rng(size).integers(
        2**64, size=(n_sets, size), dtype=np.uint64
    )


@pytest.mark.parametrize("size", [3, 90, 3000])
def test_merged_sketches_equal_sketch_of_union(size):
    (elements,) = random_sets(1, size)
    a, b, union, empty = compute_sketches(
        [elements[: 2 * size // 3], elements[size // 3 :], elements[::-1], elements[:0]]
    )
    assert np.array_equal(setsketch.merged(a, b), union) and not empty.any()


@pytest.mark.parametrize(
    ("own_a", "shared", "own_b"),
    [(1, 8, 1), (0, 400, 100), (300, 200, 500), (50, 0, 50)],
)
def test_collision_rate_and_estimate_match_jaccard_similarity(own_a, shared, own_b):
    unions = random_sets(300, own_a + shared + own_b)
    a = compute_sketches(list(unions[:, : own_a + shared]))
    b = compute_sketches(list(unions[:, own_a:]))
    likelihood = setsketch.JointLikelihood(
        a, b, np.full(300, own_a + shared), np.full(300, shared + own_b)
    )
    similarity = shared / unions.shape[1]
    assert (a == b).mean() == pytest.approx(similarity, abs=0.01)
    assert likelihood.estimate().mean() == pytest.approx(similarity, abs=0.01)
    assert set(likelihood.allows(0.8, near_duplicates.LIKELIHOOD_MARGIN)) == {
        similarity >= 0.8
    }


def brute_force(rows, width):
    tokenized = [words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    edges = [
        (src, dst)
        for ((src, _), a), ((dst, _), b) in combinations(zip(rows, shingle_sets), 2)
        if None not in (src, dst)
        and a
        and 100 * (n_shared := len(a & b)) >= 80 * (len(a) + len(b) - n_shared)
    ]
    for _ in rows:
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def adversarial_texts():
    """Generate texts that are difficult to group correctly.

    Covers exact duplicates, a transitive chain, pairs at the similarity threshold, and dense clusters
    that share a passage and have similarities near or just below the threshold.
    """
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base_tokens = random_text(rng, 110).split()
    passage = random_text(rng, 60)

    def make_variant(n_edits):
        positions = rng.sample(range(len(base_tokens)), n_edits)
        return " ".join(
            f"edit{rng.randrange(2)}" if i in positions else word
            for i, word in enumerate(base_tokens)
        )

    suffixes = [random_text(rng, 25) for _ in range(40)]
    return [
        *["Same  short\ttext", "same short TEXT\n", "same short", "ÉA", "éa"] * 3,
        *(" ".join(vocabulary[start : start + 80]) for start in range(0, 120, 6)),
        *(
            " ".join(vocabulary[start:end])
            for start, end in [(250, 293), (250, 303), (330, 372), (330, 383)]
        ),
        *(make_variant(rng.choice([3, 4, 4])) for _ in range(70)),
        *(f"{passage} {suffix}" for suffix in suffixes),
        *(f"{passage} {suffix} more" for suffix in suffixes[:15]),
    ]


@pytest.mark.parametrize("crowd_blocks", [0, 2, near_duplicates.CROWD_BLOCKS])
def test_groups_match_all_pairs_comparison(spark, monkeypatch, crowd_blocks):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 8)
    monkeypatch.setattr(near_duplicates, "CROWD_BLOCKS", crowd_blocks)
    texts = adversarial_texts()
    rows = [
        *zip(random.Random(6).sample(range(900), len(texts)), texts),
        *edge_case_documents(),
    ]
    assert_same_rows(
        near_duplicate_groups(make_dataframe(spark, rows), SimilarityConfig(width=4)),
        brute_force(rows, 4),
    )


def template_pages(n_pages):
    """Generate pages that share a template and have about 75% Jaccard similarity.

    Each page also shares the start of its non-template text with one other page. Every fourth such pair
    reaches exactly 80%, and the rest fall just below. The last page is almost all template, so even its
    rarest shingles include some found in every page, yet it has no near duplicates.
    """
    template = [f"t{i}" for i in range(99)]

    def make_page(page_id):
        n_shared = 3 if page_id // 2 % 4 else 4
        body_tokens = [
            f"pair{page_id // 2}.{i}" if i < n_shared else f"page{page_id}.{i}"
            for i in range(16 + page_id % 2)
        ]
        return " ".join(template + body_tokens)

    return list(
        enumerate(
            [
                *map(make_page, range(n_pages)),
                " ".join(template + [f"last{i}" for i in range(9)]),
            ]
        )
    )


def test_tile_rows_scale_linearly_for_cluster_just_below_threshold(spark, monkeypatch):
    original_fn = near_duplicates._links_within_tiles
    tile_row_counts = []

    def record_tile_row_count(tiles, config):
        tile_row_counts.append(tiles.count())
        return original_fn(tiles, config)

    monkeypatch.setattr(near_duplicates, "_links_within_tiles", record_tile_row_count)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 8)
    for n_pages in (200, 1600):
        groups_df = near_duplicate_groups(
            make_dataframe(spark, template_pages(n_pages)), SimilarityConfig(width=4)
        )
        expected = [(i, i - (i % 8 == 1)) for i in range(n_pages + 1)]
        assert_same_rows(groups_df.select("doc_id", "component_id"), expected)
        assert tile_row_counts[-1] <= 4 * n_pages
