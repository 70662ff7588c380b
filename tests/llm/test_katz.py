"""Test the sharded Katz model against a dict-based reference that normalises by summing over all words."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandloom.llm.good_turing import UNIT, kept_masses
from strandloom.llm.katz import KatzModel
from strandloom.llm.queries import language_model_scores
from strandloom.llm.sharding import pack_records, unpack_records
from strandloom.llm.vocabulary import UNKNOWN
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_dataframe, ascii_lower, edge_case_documents, words

START, END = ("start",), ("end",)


def grams(text, order):
    tokens = [START] * (order - 1) + words(ascii_lower(text)) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def brute_force(train_rows, rows, order):
    counts_by_context = defaultdict(Counter)
    discounted_counts = {}
    for n in range(1, order + 1):
        counts = Counter(ngram for _, text in train_rows for ngram in grams(text, n))
        discounted_counts[n - 1] = kept_masses(Counter(counts.values()))
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
    vocabulary = counts_by_context[()]
    count_freqs = Counter(vocabulary.values())

    @cache
    def observed_probs(context):
        discounted = {
            word: n if n > 5 else discounted_counts[len(context)][n] / UNIT
            for word, n in counts_by_context[context].items()
        }
        total = counts_by_context[context].total()
        return {
            word: mass / (total + (sum(discounted.values()) == total))
            for word, mass in discounted.items()
        }

    @cache
    def backoff_weight(context):
        unseen_mass = 1 - sum(observed_probs(context).values())
        if not context:
            return unseen_mass / max(
                count_freqs[1] * (count_freqs[1] - 1) // (2 * count_freqs[2] + 2), 1
            )
        return unseen_mass / (
            1 - sum(prob(context[1:], word) for word in observed_probs(context))
        )

    def prob(context, word):
        return observed_probs(context).get(word) or backoff_weight(context) * (
            prob(context[1:], word) if context else 1
        )

    def score_ngrams(ngrams):
        counts = [vocabulary[ngram[-1]] for ngram in ngrams]
        base_score = sum(
            math.log10((count + 1) / (n_tokens + len(vocabulary) + 1))
            for count in counts
        )
        return (
            len(ngrams),
            sum(map(bool, counts)),
            base_score,
            sum(math.log10(prob(ngram[:-1], ngram[-1])) for ngram in ngrams),
        )

    n_tokens = vocabulary.total()
    return [(doc_id, *score_ngrams(grams(text, order))) for doc_id, text in rows]


def markov_documents(ids):
    """Generate documents in which each word is usually determined by the previous one."""
    rng, rows = random.Random(ids[0]), []
    for doc_id in ids:
        word_ids = [1]
        for _ in range(30):
            word_ids.append(
                word_ids[-1] * 7 % 23
                if rng.random() < 0.6
                else int(rng.paretovariate(0.4))
            )
        rows.append(
            (doc_id, " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids))
        )
    return rows


TRAINING_DOCS = markov_documents(range(200)) + edge_case_documents(300)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("katz") / "model"
    KatzModel.fit(
        make_dataframe(spark, TRAINING_DOCS),
        order=3,
        folder=model_dir,
        block_bytes=6000,
    )
    return KatzModel.load(spark, model_dir)


def test_scores_match_reference_model_and_beat_unigram_baseline(spark, model):
    rows = [
        *TRAINING_DOCS[:20],
        *markov_documents(range(500, 540)),
        *edge_case_documents(),
    ]
    scores = model.score(make_dataframe(spark, rows)).collect()
    assert model.summary.n_shards > 3
    assert_same_rows(
        [tuple(row) for row in sorted(scores, key=lambda row: row.score)],
        rank_by_score(rows),
    )
    held_out = [row for row in scores if row.doc_id in range(500, 540)]
    assert sum(row.score for row in held_out) > 0.85 * sum(
        row.base_score for row in held_out
    )


def test_language_model_scores_use_trigrams(spark, tmp_path):
    """Both held-out texts have equally frequent bigrams, but only the first occurs as a trigram in the training data."""
    ids = {
        held_out: [i for i in range(80) if (zlib.crc32(b"%d" % i) % 7 == 2) == held_out]
        for held_out in (0, 1)
    }
    train_rows = list(zip(ids[0], ["a x b", "c x d"] * 20))
    held_out_rows = list(zip(ids[1], ["a x b", "a x d"]))
    make_dataframe(spark, train_rows + held_out_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores = dict(
        language_model_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert scores == pytest.approx(
        {
            row[0]: row[-1]
            for row in brute_force(train_rows, train_rows + held_out_rows, 3)
        }
    )
    assert scores[held_out_rows[0][0]] > scores[held_out_rows[1][0]] + 1


@pytest.mark.parametrize("order", [1, 4])
def test_fit_and_score_matches_reference_model(spark, order):
    _, scores_df = KatzModel.fit_and_score(
        make_dataframe(spark, TRAINING_DOCS),
        F.col("doc_id") % 3 > 0,
        order,
        block_bytes=9000,
    )
    expected = brute_force(
        [row for row in TRAINING_DOCS if row[0] and row[0] > 0 and row[0] % 3],
        TRAINING_DOCS,
        order,
    )
    assert_same_rows(
        sorted(collect_rows(scores_df), key=lambda row: row[3]),
        sorted(expected, key=lambda row: row[3]),
    )


def rank_by_score(rows):
    return sorted(brute_force(TRAINING_DOCS, rows, 3), key=lambda row: row[-1])


def test_stored_probabilities_sum_to_one_per_context(model):
    tables = [
        model.grams(1),
        model.grams(2),
        model.contexts(2),
        model.grams(3),
        model.contexts(3),
    ]
    lookups = [
        {row[: len(t.keys)]: row[len(t.keys) :] for row in t.records().collect()}
        for t in tables
    ]
    word_ids = [UNKNOWN, *(word_id for (word_id,) in lookups[0])]
    for context in [
        *list(lookups[4])[::25],
        (UNKNOWN, UNKNOWN),
        (UNKNOWN, word_ids[1]),
    ]:
        key_slices = [slice(2, 3), slice(1, 3), slice(1, 2), slice(0, 3), slice(0, 2)]
        table_values = [
            np.array(
                [
                    lookup.get((*context, word_id)[key_slice], (0,) * len(table.values))
                    for word_id in word_ids
                ]
            ).T
            for table, lookup, key_slice in zip(tables, lookups, key_slices)
        ]
        unknown_prob, *known_probs = 10 ** model.summary.log10_probabilities(
            table_values
        )
        assert sum(
            known_probs
        ) + unknown_prob * model.summary.n_unseen_words == pytest.approx(1, abs=1e-12)


def test_total_discount_equals_singleton_mass():
    count_freqs = [0, 100_000, 25_000, 11_000, 6_200, 4_000, 2_700]
    discounted_counts = kept_masses(count_freqs)
    assert discounted_counts[1] / UNIT == pytest.approx(
        (0.5 - 0.162) / (1 - 0.162), abs=1e-3
    )
    total_discount = sum(
        count_freqs[count] * (count - mass / UNIT)
        for count, mass in enumerate(discounted_counts)
    )
    assert total_discount == pytest.approx(100_000, rel=1e-3)
    assert kept_masses([0] * 7) == [count * UNIT for count in range(6)]


def test_packed_records_round_trip_full_int64_range():
    records = np.array([[2**63 - 1, -(2**63), 0, 5], [0, 0, 0, 0], [-1, 300, 2**40, 7]])
    assert np.array_equal(
        np.hstack(unpack_records(pack_records(records, [0, 3, 3, 4]))), records
    )


def test_fitting_and_scoring_handle_empty_input(spark):
    empty_model = KatzModel.fit(make_dataframe(spark, []))
    assert_same_rows(
        empty_model.score(make_dataframe(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )
    assert empty_model.score(make_dataframe(spark, [])).isEmpty()
