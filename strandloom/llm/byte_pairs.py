"""Byte-level BPE as Spark expressions: encoding merges a word's bytes by rank, and decoding concatenates the pieces.

Words are the matches of the split pattern. A small set of words makes up most of a corpus, so distinct words
are counted, the common ones are encoded once and broadcast, and only rare ones are encoded inline. The texts
are never shuffled.
"""

import base64
import json
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.execution import (
    materialize,
    scratch_scope,
    ensure_parallelism,
    get_parallelism,
)
from strandloom.functions.buffers import build_list_array
from strandloom.functions.columns import prevent_inlining
from strandloom.llm.arrays import (
    iter_batch_chunks,
    counts_to_offsets,
    enable_memory_reuse,
)
from strandloom.llm.rank_files import character_classes, parse_ranks, split_words

# These limits cap the broadcast size. They affect where a word is encoded, never the result.
MAX_COMMON_WORDS = 1 << 19
MAX_COMMON_BYTES = 64

# Merging is quadratic in the byte length, so each word uses the smallest window that gives exact token boundaries.
WINDOWS = [1 << 7, 1 << 11, 1 << 30]

_N_BUCKETS = 1 << 14
_CHUNK_BYTES = 8 << 20


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _lookup_rank(ranks: Column, piece: Column) -> Column:
    """Return the rank of a byte sequence, or null if it is not in the vocabulary."""
    return ranks[F.crc32(piece) % _N_BUCKETS][F.hex(piece)]


def _merge_pairs(ranks: Column, word: Column) -> Column:
    """Split a word into BPE pieces by merging the leftmost lowest-ranked pair until no pair has a rank.

    The accumulator holds the piece boundaries, including both ends, in ``cuts``, and the rank of the pair
    spanning each boundary in ``seams``.
    """

    def slice_word(boundaries: Column, start_idx: Column, end_idx: Column) -> Column:
        return F.substring(
            word,
            F.get(boundaries, start_idx),
            F.get(boundaries, end_idx) - F.get(boundaries, start_idx),
        )

    def remove_boundary(state: Column, i: Column) -> Column:
        pairs = F.array(
            slice_word(state.cuts, i - 2, i + 1), slice_word(state.cuts, i - 1, i + 2)
        )
        adjacent_ranks = F.transform(pairs, lambda pair: _lookup_rank(ranks, pair))
        pair_ranks = F.concat(
            F.slice(state.seams, 1, i - 1),
            adjacent_ranks,
            F.slice(state.seams, i + 3, WINDOWS[-1]),
        )
        return F.struct(
            F.array_remove(state.cuts, state.cuts[i]).alias("cuts"),
            pair_ranks.alias("seams"),
        )

    def merge_once(state: Column, _: Column) -> Column:
        min_rank = F.array_min(state.seams)
        merged = _let(
            F.array_position(state.seams, min_rank).cast("int") - 1,
            lambda i: remove_boundary(state, i),
        )
        return F.when(min_rank.isNull(), state).otherwise(merged)

    def extract_pieces(state: Column) -> Column:
        starts = F.array_remove(state.cuts, F.length(word) + 1)
        return F.transform(
            starts, lambda start, i: F.substring(word, start, state.cuts[i + 1] - start)
        )

    byte_boundaries = F.sequence(F.lit(1), F.length(word) + 1)
    byte_pair_ranks = F.transform(
        byte_boundaries,
        lambda boundary, i: F.when(
            boundary.between(2, F.length(word)),
            _lookup_rank(ranks, F.substring(word, i, 2)),
        ),
    )
    return F.aggregate(
        byte_boundaries,
        F.struct(byte_boundaries.alias("cuts"), byte_pair_ranks.alias("seams")),
        merge_once,
        extract_pieces,
    )


def _ids(ranks: Column, pieces: Column) -> Column:
    return F.transform(pieces, lambda piece: _lookup_rank(ranks, piece))


def _encode_windowed(ranks: Column, word: Column, width: Column) -> Column:
    """Return the token ids of ``_merge_pairs`` using sliding windows, or null if ``width`` is too small to be exact.

    The first half of each window's pieces is emitted, and the next window starts after them. A sequence of pieces
    is a word's encoding if and only if every adjacent pair is the encoding of its own bytes. This holds within a
    window, so it is enough to check that each window starts with the piece the previous one stored in ``expected``.
    Spark copies an accumulator's arrays at every step, so ``kept`` stores the emitted ids as one value of
    comma-separated decimal digits.
    """

    def make_state(
        serialized_ids: Column, n_bytes: Column, expected_piece: Column
    ) -> Column:
        return F.struct(
            serialized_ids.alias("kept"),
            n_bytes.alias("n_bytes"),
            expected_piece.alias("expected"),
        )

    def emit_pieces(state: Column, pieces: Column) -> Column:
        is_last = F.length(word) - state.n_bytes <= width
        n_emitted = F.when(is_last, F.size(pieces)).otherwise(
            F.shiftright(F.size(pieces), 1)
        )
        emitted = F.slice(pieces, 1, n_emitted)
        n_bytes = F.aggregate(
            emitted, state.n_bytes, lambda acc, piece: acc + F.length(piece)
        )
        is_aligned = state.expected.isNull() | (pieces[0] == state.expected)
        serialized_ids = F.concat_ws(
            ",", F.lit(""), _ids(ranks, emitted).cast("array<string>")
        ).cast("binary")
        return F.when(
            is_aligned,
            make_state(
                F.concat(state.kept, serialized_ids), n_bytes, F.get(pieces, n_emitted)
            ),
        )

    def advance_window(state: Column, _: Column) -> Column:
        pieces = _let(
            F.substring(word, state.n_bytes + 1, width),
            lambda window: _merge_pairs(ranks, window),
        )
        next_state = _let(
            pieces, lambda window_pieces: emit_pieces(state, window_pieces)
        )
        return F.when(state.n_bytes < F.length(word), next_state).otherwise(state)

    def parse_ids(state: Column) -> Column:
        ids = F.regexp_extract_all(state.kept.cast("string"), F.lit("[0-9]+"), 0).cast(
            "array<int>"
        )
        return F.when(state.n_bytes == F.length(word), ids)

    initial_state = make_state(F.lit(b""), F.lit(0), F.lit(None).cast("binary"))
    return F.aggregate(
        F.sequence(F.lit(1), F.length(word)), initial_state, advance_window, parse_ids
    )


def _select_common_words(counts_df: DataFrame) -> DataFrame:
    """Select up to ``MAX_COMMON_WORDS`` of the most frequent words that occur more than once."""
    binned_df = materialize(
        counts_df.where(F.length("word") <= MAX_COMMON_BYTES)
        .groupBy("word")
        .agg(F.floor(8 * F.log2(F.sum("n"))).alias("grade"))
        .where("grade > 0")
    )
    bin_sizes = sorted(binned_df.groupBy("grade").count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in bin_sizes)
    cutoff_bin = next(
        (
            freq_bin
            for (freq_bin, _), total in zip(bin_sizes, running_totals)
            if total > MAX_COMMON_WORDS
        ),
        0,
    )
    return binned_df.where(F.col("grade") > cutoff_bin).select("word")


def _encode_common_words(
    words: pa.Array, words_per_text: np.ndarray, lookup: Mapping[str, pa.Array]
) -> pa.ListArray:
    """Return each text as a list of parts: either the ``ids`` of consecutive common words, or one rare ``word``."""
    dict_encoded = words.dictionary_encode()
    lookup_indices = pc.index_in(dict_encoded.dictionary, lookup["word"]).take(
        dict_encoded.indices
    )
    ids = lookup["ids"].take(lookup_indices)
    is_rare_word = np.asarray(lookup_indices.is_null())
    text_offsets = counts_to_offsets(words_per_text)
    boundaries = np.append(is_rare_word, True) | np.append(True, is_rare_word)
    boundaries[text_offsets] = True
    boundaries = np.flatnonzero(boundaries)
    is_rare_part = is_rare_word[boundaries[:-1]]
    part_ids = pa.ListArray.from_arrays(
        ids.offsets.take(boundaries), ids.values, mask=pa.array(is_rare_part)
    )
    parts = pa.StructArray.from_arrays(
        [part_ids, words.take(pa.array(boundaries[:-1], mask=~is_rare_part))],
        ["ids", "word"],
    )
    return build_list_array(np.diff(np.searchsorted(boundaries, text_offsets)), parts)


@dataclass(frozen=True)
class BytePairCodec:
    """A tiktoken-compatible codec without special tokens. ``ranks`` defines both merge order and token ids."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise InputError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: Path | str) -> "BytePairCodec":
        """Load a local ``.tiktoken`` file. The vocabulary reaches executors as part of the query plan."""
        return cls(parse_ranks(Path(path).read_bytes()))

    @cached_property
    def _rank_map(self) -> Column:
        """A literal mapping hex-encoded tokens to ranks, hash-bucketed because Spark map lookups are linear scans."""
        buckets = [{} for _ in range(_N_BUCKETS)]
        for token, rank in self.ranks.items():
            buckets[zlib.crc32(token) % _N_BUCKETS][token.hex().upper()] = rank
        return F.from_json(F.lit(json.dumps(buckets)), "array<map<string, int>>")

    @cached_property
    def _pieces(self) -> Column:
        tokens = {
            rank: base64.b64encode(token).decode() for token, rank in self.ranks.items()
        }
        return F.from_json(
            F.lit(json.dumps([tokens.get(rank) for rank in range(max(tokens) + 1)])),
            "array<binary>",
        )

    def word_ids(self, word: Column) -> Column:
        """Encode one word, given as bytes, into token ids. A word that is already a token is not split."""

        def encode_word(ranks: Column) -> Column:
            windowed_ids = F.aggregate(
                F.lit(WINDOWS),
                F.lit(None).cast("array<int>"),
                lambda acc, width: F.coalesce(
                    acc, _encode_windowed(ranks, word, width)
                ),
            )
            return (
                F.when(
                    _lookup_rank(ranks, word).isNotNull(),
                    F.array(_lookup_rank(ranks, word)),
                )
                .when(
                    F.length(word) <= WINDOWS[0], _ids(ranks, _merge_pairs(ranks, word))
                )
                .otherwise(windowed_ids)
            )

        return F.when(F.length(word) > 0, _let(self._rank_map, encode_word)).otherwise(
            F.array().cast("array<int>")
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize each row's full ``text`` and return its ``doc_id`` and token ``ids``.

        Null text is treated as empty and has no ids. Duplicate rows and rows with a null id are all encoded, other
        columns are ignored, and empty input gives empty output. Words may be of any length. Each text is split in
        one pass, which takes about 15 times its size in task memory.
        """
        spark = docs_df.sparkSession
        texts_df = ensure_parallelism(
            docs_df.select(F.col("doc_id").cast("bigint"), "text")
        )
        char_classes = character_classes()

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            enable_memory_reuse()
            for chunk in iter_batch_chunks(batches, _CHUNK_BYTES):
                yield pa.record_batch(
                    split_words(chunk["text"], char_classes)[0]
                    .value_counts()
                    .flatten(),
                    ["word", "n"],
                )

        with scratch_scope(spark):
            common_words_df = _select_common_words(
                texts_df.mapInArrow(count_words, "word binary, n bigint")
            ).repartition(get_parallelism(spark))
            encoded_words = common_words_df.withColumn(
                "ids", self.word_ids(F.col("word"))
            ).toArrow()
        broadcast_lookup = spark.sparkContext.broadcast(
            {
                name: encoded_words[name].combine_chunks()
                for name in encoded_words.column_names
            }
        )

        def look_up_common_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            enable_memory_reuse()
            for chunk in iter_batch_chunks(batches, _CHUNK_BYTES):
                parts = _encode_common_words(
                    *split_words(chunk["text"], char_classes), broadcast_lookup.value
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "parts": parts})

        ids = F.transform(
            "parts", lambda part: F.coalesce(part.ids, self.word_ids(part.word))
        )
        parts_df = texts_df.mapInArrow(
            look_up_common_words,
            "doc_id bigint, parts array<struct<ids: array<int>, word: binary>>",
        )
        return parts_df.select("doc_id", prevent_inlining(F.flatten(ids)).alias("ids"))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids into bytes. A null array gives null, and unknown ids decode to U+FFFD."""
        # Only strings can be concatenated in linear time. The casts preserve the bytes, even for partial characters.
        pieces = F.transform(
            ids, lambda token_id: F.get(self._pieces.cast("array<string>"), token_id)
        )
        return F.array_join(pieces, "", "\N{REPLACEMENT CHARACTER}").cast("binary")
