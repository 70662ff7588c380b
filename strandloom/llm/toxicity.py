"""Toxicity classifier trained on confirmed toxic documents and unlabelled text, without negative examples.

Terms are words and their four- to seven-byte prefixes. The prefixes act as language-independent stems, so
one example generalises to other forms of a word. Spark selects the terms that are overrepresented in confirmed
documents, and a positive-unlabelled (PU) classifier learns their weights. Scores depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.execution import materialize, scratch_scope, get_parallelism
from strandloom.llm.arrays import (
    GOLDEN_GAMMA,
    iter_batch_chunks,
    row_indices,
    iter_text_chunks,
)
from strandloom.llm.pu_learning import SparseRows, fit_non_negative_pu, sigmoid
from strandloom.llm.words import Words, null_to_empty, hash_spans

STEM_PREFIX_BYTES = (4, 5, 6, 7)

# A feature value is a term's count per _PER_WORDS words, smoothed by padding the text length and capped at _MAX_VALUE.
_PER_WORDS = 200
_PADDING_WORDS = 100
_MAX_VALUE = 3.0

# Term selection thresholds: document frequency in confirmed texts, lift over the corpus and log-likelihood ratio.
_MIN_TEXTS, _MIN_LIFT, _MIN_NATS = 2, 2.0, 1.5

_TERM_FREQUENCY_SCALE = 1024
_LETTER_BYTES = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
_HASH_FILTER_BITS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits for confirmed and unlabelled documents, which are sampled by a seeded hash of their ids.

    ``prior`` is the fraction of toxic documents in the corpus. If None, it is estimated from the labels, or from
    term frequencies when every labelled document is toxic.
    """

    max_confirmed: int = 4_000
    max_unlabelled: int = 24_000
    prior: float | None = None
    seed: int = 0


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence, and the word count of each row."""
    words = Words.of(pc.utf8_lower(texts), _LETTER_BYTES)
    word_rows = row_indices(words.counts)
    rows = [word_rows]
    hashes = [words.hashes() + GOLDEN_GAMMA]
    for length in STEM_PREFIX_BYTES:
        eligible = np.flatnonzero(words.ends - words.starts >= length)
        rows.append(word_rows[eligible])
        hashes.append(
            hash_spans(
                words.data, words.starts[eligible], words.starts[eligible] + length
            )
        )
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64), words.counts


def _build_sparse_features(
    rows: np.ndarray, columns: np.ndarray, n_words: np.ndarray, n_columns: int
) -> SparseRows:
    flat_indices, counts = np.unique(rows * n_columns + columns, return_counts=True)
    rows, columns = np.divmod(flat_indices, max(n_columns, 1))
    values = np.minimum(
        counts * _PER_WORDS / (n_words[rows] + _PADDING_WORDS), _MAX_VALUE
    )
    return SparseRows(rows, columns, values, (len(n_words), n_columns))


def _vectorize_texts(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Build a sparse feature matrix with one row per text and one column per term. ``terms`` must be sorted."""
    rows, hashes, n_words = _extract_terms(texts)
    hash_filter = np.zeros(1 << _HASH_FILTER_BITS, bool)
    hash_filter[terms & len(hash_filter) - 1] = True
    candidates = np.flatnonzero(hash_filter[hashes & len(hash_filter) - 1])
    columns = np.minimum(np.searchsorted(terms, hashes[candidates]), len(terms) - 1)
    is_match = terms[columns] == hashes[candidates]
    return _build_sparse_features(
        rows[candidates[is_match]], columns[is_match], n_words, len(terms)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted term hashes (``terms``), their ``weights`` and the intercept (``bias``)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic. Null and empty texts get the minimum score."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_chunks(batches):
                yield pa.array(
                    sigmoid(
                        _vectorize_texts(texts, self.terms).times(self.weights)
                        + self.bias
                    )
                )

        return toxicity(null_to_empty(text))


def _sample_training_examples(
    docs: DataFrame, confirmed: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample training documents, flagging membership of the ``positive`` and ``unlabelled`` samples."""

    def sample_ids(ids: DataFrame, limit: int, positive: bool) -> DataFrame:
        sample = ids.orderBy(F.xxhash64("doc_id", F.lit(config.seed)), "doc_id").limit(
            limit
        )
        return sample.withColumn("positive", F.lit(positive))

    ids = docs.select("doc_id").dropna().distinct()
    sampled_ids = materialize(
        sample_ids(
            ids.join(confirmed, "doc_id", "left_semi"), config.max_confirmed, True
        )
        .union(sample_ids(ids, config.max_unlabelled, False))
        .groupBy("doc_id")
        .agg(
            F.bool_or("positive").alias("positive"),
            F.bool_or(~F.col("positive")).alias("unlabelled"),
        )
    )
    return materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .repartition(get_parallelism(docs.sparkSession), "doc_id")
        .groupBy("doc_id", "positive", "unlabelled")
        .agg(null_to_empty(F.max("text")).alias("text"))
        .withColumn("doc_id", F.col("doc_id").cast("bigint"))
    )


def _select_significant_terms(examples: DataFrame, positive_ratio: float) -> pa.Table:
    """Select terms overrepresented in confirmed texts relative to unlabelled ones, most significant first."""

    def compute_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches):
            rows, hashes, n_words = _extract_terms(chunk["text"])
            terms, columns = np.unique(hashes, return_inverse=True)
            features = _build_sparse_features(rows, columns, n_words, len(terms))
            positive, unlabelled = (
                np.asarray(chunk[flag])[features.rows]
                for flag in ("positive", "unlabelled")
            )
            freqs = np.ceil(np.minimum(features.values, 1) * _TERM_FREQUENCY_SCALE)
            sums = (
                np.bincount(features.columns, weights)
                for weights in (positive, positive * freqs, unlabelled * freqs)
            )
            yield pa.record_batch(
                [terms, *(stat.astype(np.int64) for stat in sums)],
                ["term", "texts", "seen", "base"],
            )

    observed = F.sum("seen") / _TERM_FREQUENCY_SCALE
    expected = (F.sum("base") / _TERM_FREQUENCY_SCALE + 1) * positive_ratio
    significant_terms = (
        examples.mapInArrow(
            compute_term_stats, "term bigint, texts bigint, seen bigint, base bigint"
        )
        .groupBy("term")
        .agg(
            F.sum("texts").alias("texts"),
            observed.alias("seen"),
            expected.alias("expected"),
        )
        .where(f"texts >= {_MIN_TEXTS} AND seen > {_MIN_LIFT} * expected")
        .withColumn("nats", F.expr("seen * ln(seen / expected) - seen + expected"))
        .where(F.col("nats") > _MIN_NATS)
    )
    return significant_terms.toArrow().sort_by(
        [("nats", "descending"), ("term", "ascending")]
    )


def _build_feature_matrix(
    examples: DataFrame, ids: np.ndarray, terms: np.ndarray
) -> SparseRows:
    """Collect the examples' features into a sparse matrix with one row per id. ``ids`` must be sorted."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches):
            features = _vectorize_texts(chunk["text"], terms)
            rows = np.searchsorted(ids, chunk["doc_id"].to_numpy())[features.rows]
            yield pa.record_batch(
                {"row": rows, "term": features.columns, "value": features.values}
            )

    entries = examples.mapInArrow(
        vectorize_batches, "row bigint, term bigint, value double"
    ).toArrow()
    sorted_entries = entries.sort_by([("row", "ascending"), ("term", "ascending")])
    return SparseRows(
        *(column.to_numpy() for column in sorted_entries.columns),
        (len(ids), len(terms)),
    )


def _estimate_prior(labels: DataFrame, term_stats: pa.Table) -> float:
    """Estimate the fraction of toxic documents from the labels or, if all are toxic, from the most significant term.

    A term's corpus frequency is at least ``prior`` times its frequency in toxic texts, with equality if it occurs
    only in toxic texts (Blanchard, Lee and Scott 2010).
    """
    doc_labels = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    n_toxic, n_labelled = doc_labels.agg(F.count_if("toxic"), F.count("toxic")).first()
    if n_toxic < n_labelled:
        return (n_toxic + 0.5) / (n_labelled + 2)
    return (
        term_stats["expected"][0].as_py() / term_stats["seen"][0].as_py()
        if len(term_stats)
        else 1 / _MIN_LIFT
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on documents with any ``toxic`` = 1 label and on a corpus sample drawn regardless of labels.

    Other labels are optional and used only to estimate the prior; null labels are ignored.
    Rows with a null id are never sampled. Documents and labels are deduplicated by id, keeping the
    lexicographically greatest text. Other columns are ignored.
    If there are no confirmed documents, for example with empty input, the model scores every text 0.
    """
    with scratch_scope(docs.sparkSession):
        examples = _sample_training_examples(docs, labels.where("toxic = 1"), training)
        sample_flags = (
            examples.select("doc_id", "positive", "unlabelled")
            .toArrow()
            .sort_by("doc_id")
        )
        ids, positive, unlabelled = (
            column.to_numpy() for column in sample_flags.columns
        )
        if not positive.any():
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        term_stats = _select_significant_terms(
            examples, float(positive.sum() / unlabelled.sum())
        )
        terms = np.sort(term_stats["term"])
        prior = training.prior or _estimate_prior(labels, term_stats)
        weights, bias = fit_non_negative_pu(
            _build_feature_matrix(examples, ids, terms), positive, unlabelled, prior
        )
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns."""
    return docs.where(model.score("text") < threshold)
