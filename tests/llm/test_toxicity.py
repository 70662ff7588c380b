"""Test positive-unlabelled learning on synthetic texts that use invented word stems as toxic terms."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strandloom.llm.arrays import GOLDEN_GAMMA
from strandloom.llm.pu_learning import risk_gradient
from strandloom.llm.toxicity import TrainingConfig, drop_toxic, train_toxicity
from strandloom.llm.words import hash_texts
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_dataframe,
    edge_case_documents,
    random_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def corpus(ids, suffixes):
    """Generate documents, adding a few toxic words to every fifth one."""
    rng = random.Random(ids[0])
    toxic_words = [stem + suffix for stem in ("Grumx", "yxqué") for suffix in suffixes]
    return [
        (
            doc_id,
            " ".join(
                [
                    random_text(rng, 80),
                    *rng.choices(toxic_words, k=3 * (doc_id % 5 == 0)),
                ]
            ),
        )
        for doc_id in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with positive labels only, covering a third of the toxic documents."""
    docs_df = make_dataframe(
        spark, corpus(range(600), ["a", "er,", "ing"]) + edge_case_documents()
    )
    labels_df = make_dataframe(
        spark,
        [*((i, 1) for i in range(0, 600, 15)), (0, 1), (1, None), (None, 1)],
        LABELS_SCHEMA,
    )
    return train_toxicity(
        docs_df, labels_df, TrainingConfig(max_unlabelled=500, prior=0.2)
    )


def test_classifies_unseen_documents_with_unseen_word_forms(spark, model):
    rows = corpus(range(1000, 1300), ["ish", "ed!"])
    filtered_df = drop_toxic(
        make_dataframe(spark, rows + edge_case_documents()), model, 0.7
    )
    non_toxic_rows = [row for row in rows if row[0] % 5] + edge_case_documents()
    assert_same_rows(
        filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in non_toxic_rows]
    )


def test_scores_are_probabilities_and_empty_texts_score_lowest(spark, model):
    scores = (
        make_dataframe(spark, edge_case_documents())
        .select("text", model.score("text"))
        .collect()
    )
    assert all(0 < score < 1 for _, score in scores)
    assert {score for text, score in scores if not text} == {
        min(score for _, score in scores)
    }


def test_risk_gradient_matches_finite_differences_and_reverses_for_negative_risk():
    positive = np.array([True, False, False, False])
    unlabelled = np.array([False, True, True, True])

    def compute_risks(margins):
        negative_loss = np.logaddexp(0, margins)
        return (
            0.3 * np.logaddexp(0, -margins[0]),
            negative_loss[1:].mean() - 0.3 * negative_loss[0],
        )

    for margins, objective in [
        ([0.5, 1, -1, 0], sum),
        ([9.0, -4, -4, -4], lambda risks: -risks[1]),
    ]:
        margins = np.array(margins)
        numerical_gradient = [
            (
                objective(compute_risks(margins + step))
                - objective(compute_risks(margins))
            )
            / 1e-6
            for step in 1e-6 * np.eye(4)
        ]
        assert risk_gradient(margins, positive, unlabelled, 0.3) == pytest.approx(
            numerical_gradient, abs=1e-5
        )


def test_estimates_prior_from_texts_when_all_labels_are_positive(spark):
    labels_df = make_dataframe(
        spark, [*((i, 1) for i in range(0, 600, 15)), (1, None)], LABELS_SCHEMA
    )
    trained_model = train_toxicity(
        make_dataframe(spark, corpus(range(600), ["a", "er"])), labels_df
    )
    rows = corpus(range(1000, 1200), ["a"])
    assert_same_rows(
        drop_toxic(make_dataframe(spark, rows), trained_model, 0.7).select("doc_id"),
        [(doc_id,) for doc_id, _ in rows if doc_id % 5],
    )


def test_scores_match_reference_implementation(spark, model):
    weights = dict(zip(model.terms.view(np.uint64).tolist(), model.weights))

    def score(text):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode())
        stems = [
            word[:length]
            for word in words
            for length in (4, 5, 6, 7)
            if len(word) >= length
        ]
        word_hashes, stem_hashes = (
            hash_texts(pa.array(terms, pa.binary())) for terms in (words, stems)
        )
        counts = Counter(
            [*(word_hashes + GOLDEN_GAMMA).tolist(), *stem_hashes.tolist()]
        )
        margin = sum(
            weights.get(term, 0) * min(200 * count / (len(words) + 100), 3)
            for term, count in counts.items()
        )
        return 1 / (1 + math.exp(-margin - model.bias))

    rows = corpus(range(1000, 1030), ["ish"]) + edge_case_documents()
    assert_same_rows(
        make_dataframe(spark, rows).select("text", model.score("text")),
        [(text, score(text)) for _, text in rows],
    )


def test_model_trained_on_empty_input_scores_zero(spark):
    empty_model = train_toxicity(
        make_dataframe(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert (
        make_dataframe(spark, [(1, "Grumxa")])
        .select(empty_model.score("text"))
        .first()[0]
        == 0
    )
    assert drop_toxic(make_dataframe(spark, []), empty_model, 0.7).isEmpty()
