"""Katz back-off language model (Katz 1987) with sharded counting, storage and lookup.

The probability of an observed n-gram is its Good-Turing discounted count divided by its context's count. The
remaining mass goes to the words unseen in that context, in proportion to their lower-order probability:

    P(w | h) = discounted(h w) / total_mass(h)     if h w was observed
             = weight(h) * P(w | h')               otherwise, with
    weight(h) = (backoff_mass(h) / total_mass(h)) / (1 - shadow(h) / total_mass(h'))

Here h' is h without its first word, and ``shadow(h)`` is the lower-order mass, given h', of the words observed
after h. The tables store these terms as integers, so each context's probabilities sum to 1 regardless of
partitioning. No n-grams are pruned. The mass removed from unigrams by discounting is spread uniformly over
out-of-vocabulary words, whose number is given by the Chao (1984) estimator.

Document blocks go through three exchanges with the shards: word IDs, n-gram counts and context statistics.
The same exchanges build the tables, so training and scoring share a single pass over the corpus.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from strandloom.errors import InputError
from strandloom.execution import (
    eager_shuffle_cleanup,
    new_scratch_path,
    scratch_scope,
    ensure_parallelism,
)
from strandloom.llm.arrays import GOLDEN_GAMMA, counts_to_offsets, row_sums
from strandloom.llm.good_turing import (
    MAX_DISCOUNTED,
    UNIT,
    discounted_mass,
    kept_masses,
    total_and_backoff_mass,
)
from strandloom.llm.sharding import (
    DistinctKeys,
    Exchange,
    ShardRouting,
    ShardedTable,
    iter_rows,
    pack_records,
    read_shards,
    sum_by_slot,
    unpack_records,
)
from strandloom.llm.vocabulary import (
    BLOCK_SCHEMA,
    START,
    training_token_mask,
    build_word_id_exchange,
    split_into_blocks,
    unpack_tokens_and_words,
    with_fields,
)
from strandloom.storage import Storage

MIN_BLOCK_BYTES = 6 << 20

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_CHUNK_NGRAMS = 1 << 15


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata shared with every task. ``masses`` holds each order's discounted masses, once computed."""

    n_shards: int
    block_bytes: int
    n_tokens: int = 0
    n_words: int = 0
    n_unseen_words: int = 1
    lost_by_words: int = 0
    masses: tuple[list[int], ...] = ()

    @property
    def order(self) -> int:
        return len(self.masses)

    def log10_probabilities(self, lookups: list[np.ndarray]) -> np.ndarray:
        """Return the log10 probability of each n-gram's last word, given its values from each table.

        ``lookups`` holds the unigram counts, then the n-gram counts and context statistics of each higher order.
        """
        return np.log10(self._backed_off(lookups, self.order)[0])

    def _backed_off(
        self, lookups: list[np.ndarray], order: int
    ) -> tuple[np.ndarray, np.ndarray | int]:
        """Return back-off probabilities using n-grams up to ``order``, and the total mass of each context."""
        if order == 1:
            total_mass, backoff_mass = total_and_backoff_mass(
                self.n_tokens, self.lost_by_words
            )
            discounted = discounted_mass(lookups[0][0], self.masses[0])
            return (
                np.where(discounted > 0, discounted, backoff_mass / self.n_unseen_words)
                / total_mass,
                total_mass,
            )
        lower_probs, lower_total_mass = self._backed_off(lookups, order - 1)
        (counts,), (total, discount, lower_mass) = lookups[
            2 * order - 3 : 2 * order - 1
        ]
        total_mass, backoff_mass = total_and_backoff_mass(total, discount)
        weights = (
            backoff_mass
            / total_mass
            * lower_total_mass
            / (lower_total_mass - lower_mass)
        )
        return (
            np.where(
                counts > 0,
                discounted_mass(counts, self.masses[order - 1]) / total_mass,
                weights * lower_probs,
            ),
            total_mass,
        )


@dataclass(frozen=True)
class _NgramLevel:
    """A block's distinct n-grams of one order. ``contexts`` and ``endings`` (suffixes) index the level below."""

    words: np.ndarray
    route: ShardRouting
    contexts: np.ndarray | None = None
    endings: np.ndarray | None = None


class _BlockNgrams:
    """A block's n-gram ``levels`` from unigrams up. ``tokens`` holds each token's index in the highest level.

    Each text is padded with start markers, so every token has a full context.
    """

    def __init__(self, block: dict, order: int, n_shards: int):
        tokens, self._numbers = unpack_tokens_and_words(block)
        pad_positions = np.repeat(counts_to_offsets(block["lengths"])[:-1], order - 1)
        slots = tokens = np.insert(
            tokens, pad_positions, np.searchsorted(self._numbers, START)
        )
        hashes = self._numbers.view(np.uint64) * GOLDEN_GAMMA
        self.levels = [
            _NgramLevel(np.arange(len(hashes)), ShardRouting(hashes, n_shards))
        ]
        for _ in range(1, order):
            prev_slots = np.roll(slots, 1)
            ngrams = DistinctKeys([prev_slots, tokens])
            words, contexts, suffixes = (
                values.take(ngrams.examples) for values in (tokens, prev_slots, slots)
            )
            slots, hashes = (
                ngrams.slots,
                (hashes.take(contexts) ^ self._numbers.view(np.uint64).take(words))
                * GOLDEN_GAMMA,
            )
            self.levels.append(
                _NgramLevel(words, ShardRouting(hashes, n_shards), contexts, suffixes)
            )
        self.tokens = np.delete(slots, pad_positions + np.arange(len(pad_positions)))

    def packets(self, order: int, values: list[np.ndarray]) -> pa.RecordBatch:
        """Build per-shard packets of the word IDs and ``values`` of the n-grams of the given order."""
        route, keys = self.levels[order - 1].route, []
        indices = route.order
        for level in self.levels[order - 1 : 0 : -1]:
            keys = [level.words.take(indices), *keys]
            indices = level.contexts.take(indices)
        return route.packets(
            [
                *map(self._numbers.take, [indices, *keys]),
                *(column.take(route.order) for column in values),
            ]
        )

    def restored(self, responses: list[np.ndarray]) -> list[np.ndarray]:
        """Reorder each level's shard responses to align with its n-grams."""
        return [
            level.route.restored(response)
            for level, response in zip(self.levels, responses)
        ]


def _build_count_exchange(order: int, n_shards: int) -> Exchange:
    """Build the exchange that returns global n-gram counts to blocks and marks one block as each n-gram's owner."""

    def build_requests(block: dict) -> Iterator[pa.RecordBatch]:
        ngrams = _BlockNgrams(block, order, n_shards)
        slots = ngrams.tokens
        counts = training_token_mask(block)
        for n, level in reversed(list(enumerate(ngrams.levels, 1))):
            slots, counts = level.endings, sum_by_slot(slots, counts, len(level.words))
            yield ngrams.packets(n, [counts])

    def build_response(
        request_counts: np.ndarray, counts: np.ndarray, slots: np.ndarray
    ) -> list[np.ndarray]:
        nonzero = np.flatnonzero(request_counts)
        owners = np.zeros(len(slots), np.int32)
        is_owner = np.zeros(len(slots), np.int64)
        owners[slots[nonzero]] = nonzero
        is_owner[nonzero] = owners[slots[nonzero]] == nonzero
        return [*counts, is_owner]

    def attach_counts(block: dict, responses: list[np.ndarray]) -> pa.RecordBatch:
        return with_fields(
            block,
            block["fields"]
            + [pack_records(counts)[0] for counts in reversed(responses)],
        )

    return Exchange(
        {f"grams{n}": (n, 1) for n in range(order, 0, -1)},
        build_requests,
        attach_counts,
        from_arrow_schema(BLOCK_SCHEMA),
        build_response,
    )


def _build_score_exchange(summary: ModelSummary) -> Exchange:
    """Build the exchange that aggregates context statistics over each block's owned n-grams and scores documents."""
    orders = range(2, summary.order + 1)

    def load_ngram_counts(block: dict) -> tuple[_BlockNgrams, list[np.ndarray]]:
        ngrams = _BlockNgrams(block, summary.order, summary.n_shards)
        return ngrams, ngrams.restored(unpack_records(block["fields"][2:]))

    def build_requests(block: dict) -> Iterator[pa.RecordBatch]:
        ngrams, ngram_stats = load_ngram_counts(block)
        for n in orders:
            (counts, is_owner), level, n_contexts = (
                ngram_stats[n - 1],
                ngrams.levels[n - 1],
                ngram_stats[n - 2].shape[1],
            )
            owned = np.flatnonzero(is_owner)
            contexts, owned_counts = level.contexts.take(owned), counts.take(owned)
            discount = owned_counts * UNIT - discounted_mass(
                owned_counts, summary.masses[n - 1]
            )
            lower_mass = discounted_mass(
                ngram_stats[n - 2][0].take(level.endings.take(owned)),
                summary.masses[n - 2],
            )
            needs_backoff = (
                np.bincount(level.contexts[counts == 0], minlength=n_contexts) > 0
            )
            context_stats = [
                sum_by_slot(contexts, term, n_contexts)
                for term in (owned_counts, discount, lower_mass)
            ]
            yield ngrams.packets(n - 1, [*context_stats, needs_backoff])

    def build_response(
        request_values: np.ndarray, context_stats: np.ndarray, _: np.ndarray
    ) -> list[np.ndarray]:
        # A block that never backs off from a context needs only its total and whether any mass was discounted.
        (total, discount, lower_mass), needs_backoff = context_stats, request_values[-1]
        return [
            total,
            np.where(needs_backoff, discount, np.sign(discount)),
            needs_backoff * lower_mass,
        ]

    def score_block(block: dict, responses: list[np.ndarray]) -> pa.RecordBatch:
        ngrams, ngram_stats = load_ngram_counts(block)
        context_stats = ngrams.restored(responses)
        scores = np.empty(ngram_stats[-1].shape[1])
        for chunk in np.split(
            np.arange(len(scores)), range(_CHUNK_NGRAMS, len(scores), _CHUNK_NGRAMS)
        ):
            indices, lookups = chunk, []
            for n in reversed(orders):
                level = ngrams.levels[n - 1]
                lookups[:0] = ngram_stats[n - 1][:1].take(
                    indices, axis=1
                ), context_stats[n - 2].take(level.contexts[indices], axis=1)
                indices = level.endings[indices]
            scores[chunk] = summary.log10_probabilities(
                [ngram_stats[0][:1].take(indices, axis=1), *lookups]
            )
        lengths = np.array(block["lengths"])
        tokens = unpack_tokens_and_words(block)[0]
        counts = ngram_stats[0][0]
        base_scores = np.log10((counts + 1) / (summary.n_tokens + summary.n_words + 1))
        return pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "n_tokens": lengths,
                "n_known": row_sums(np.sign(counts).take(tokens), lengths),
                "base_score": row_sums(base_scores.take(tokens), lengths),
                "score": row_sums(scores.take(ngrams.tokens), lengths),
            }
        )

    return Exchange(
        {f"contexts{n}": (n - 1, 3) for n in orders},
        build_requests,
        score_block,
        _SCORES_SCHEMA,
        build_response,
    )


@dataclass(frozen=True)
class KatzModel:
    """A model stored as tables in ``folder``: ``vocabulary``, plus ``grams<n>`` and ``contexts<n>`` per order."""

    spark: SparkSession
    folder: str
    summary: ModelSummary

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        training: Column,
        order: int = 2,
        folder: str | None = None,
        block_bytes: int | None = None,
    ) -> tuple["KatzModel", DataFrame]:
        """Count all n-grams in the full ``text`` of the rows matching ``training``, and ``score`` all rows.

        The model is written to a new folder, by default in scratch space. Null text is treated as empty and still
        gets an end marker. Duplicate rows each count, and other columns are ignored. A model fitted on empty input
        gives every token probability 1. Each task holds one block of ``block_bytes`` of text or one shard of
        similar size, and needs about 40 times that in memory. The default block size scales with the square root
        of the corpus size (100 MB at 100 TB) to avoid small packets.
        """
        if order < 1:
            raise InputError("a language model has an order of 1 or more")
        spark = docs.sparkSession
        n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        block_bytes = block_bytes or max(MIN_BLOCK_BYTES, 10 * math.isqrt(n_bytes))
        unfitted = cls(
            spark,
            str(folder or new_scratch_path(spark)),
            ModelSummary(math.ceil(n_bytes / block_bytes), block_bytes),
        )
        model, scores = unfitted._pass(docs, order, training)
        Storage(spark).create(
            f"{model.folder}/summary.json", json.dumps(asdict(model.summary)).encode()
        )
        return model, scores

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        folder: str | None = None,
        block_bytes: int | None = None,
    ) -> "KatzModel":
        """Fit a model on all rows. See ``fit_and_score``."""
        return cls.fit_and_score(docs, F.lit(True), order, folder, block_bytes)[0]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a model written to ``folder`` by a completed ``fit``."""
        return cls(
            spark,
            str(folder),
            ModelSummary(
                **json.loads(Storage(spark).read_small(f"{folder}/summary.json"))
            ),
        )

    def grams(self, order: int) -> ShardedTable:
        """Return the ``count`` of each n-gram of the given order, keyed by word IDs."""
        shards = read_shards(self.spark, self.folder, f"grams{order}")
        return ShardedTable(shards, tuple(f"word{i}" for i in range(order)), ("count",))

    def contexts(self, order: int) -> ShardedTable:
        """Return the back-off weight terms for each context of the n-grams of the given order."""
        shards = read_shards(self.spark, self.folder, f"contexts{order}")
        return ShardedTable(
            shards,
            tuple(f"word{i}" for i in range(order - 1)),
            ("total", "lost", "shadow"),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities per row.

        ``score`` comes from the model, and ``base_score`` from a unigram baseline with add-one smoothing.
        Texts are not truncated, null is treated as empty, and scores are always finite. Duplicate rows and rows
        with a null ID are each scored. Other columns are ignored, and empty input returns an empty result.
        """
        return self._pass(docs, self.summary.order, None)[1]

    def _pass(
        self, docs: DataFrame, order: int, training: Column | None
    ) -> tuple["KatzModel", DataFrame]:
        """Run the three exchanges on ``docs``, also building the tables if ``training`` is given."""
        model = self
        n_shards = self.summary.n_shards
        is_fitting = training is not None
        run_exchange, is_training_row = (
            (Exchange.build, training.eqNullSafe(True))
            if is_fitting
            else (Exchange.consult, F.lit(False))
        )
        input_df = ensure_parallelism(
            docs.select(
                F.col("doc_id").cast("bigint"),
                is_training_row.alias("training"),
                "text",
            )
        )

        # Nested scopes free each intermediate set of blocks as soon as the next one is written.
        scores_path = new_scratch_path(self.spark)
        with eager_shuffle_cleanup(self.spark), scratch_scope(self.spark):
            counts_path = new_scratch_path(self.spark)
            with scratch_scope(self.spark):
                word_ids_path = new_scratch_path(self.spark)
                with scratch_scope(self.spark):
                    blocks = split_into_blocks(input_df, self.summary.block_bytes)
                    blocks = run_exchange(
                        build_word_id_exchange(n_shards),
                        blocks,
                        self.folder,
                        word_ids_path,
                    )
                blocks = run_exchange(
                    _build_count_exchange(order, n_shards),
                    blocks,
                    self.folder,
                    counts_path,
                )
            if is_fitting:
                model = replace(self, summary=self._with_discounts(order))
            return model, run_exchange(
                _build_score_exchange(model.summary), blocks, self.folder, scores_path
            )

    def _with_discounts(self, order: int) -> ModelSummary:
        """Return the summary with totals and discounts computed from each order's count-of-counts histogram."""
        n_bins = MAX_DISCOUNTED + 3

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in iter_rows(batches):
                *words, counts = unpack_records([shard["packet"]])[0]
                stats = np.append(
                    np.bincount(np.minimum(counts, n_bins - 1), minlength=n_bins),
                    counts.sum(),
                )
                indices = (len(words) - 1) * len(stats) + np.arange(len(stats))
                yield pa.record_batch({"place": indices, "n": stats})

        shards = reduce(
            DataFrame.union, (self.grams(n).shards for n in range(1, order + 1))
        )
        sums = np.zeros((order, n_bins + 1), np.int64)
        for index, total in (
            shards.mapInArrow(compute_histograms, "place bigint, n bigint")
            .groupBy("place")
            .sum("n")
            .collect()
        ):
            sums.flat[index] = total
        (*count_of_counts, n_tokens), masses = sums[0].tolist(), tuple(
            map(kept_masses, sums.tolist())
        )
        singletons, doubletons = count_of_counts[1:3]
        return replace(
            self.summary,
            n_tokens=n_tokens,
            n_words=sum(count_of_counts),
            n_unseen_words=max(
                singletons * (singletons - 1) // (2 * doubletons + 2), 1
            ),
            lost_by_words=sum(
                count_of_counts[count] * (count * UNIT - mass)
                for count, mass in enumerate(masses[0])
            ),
            masses=masses,
        )
