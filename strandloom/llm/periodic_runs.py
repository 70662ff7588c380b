"""Detect and collapse periodic runs (consecutive repeats), which are common in generated text and broken scrapes.

Split a text into blocks of B words, for every power of two B. A run with a period between B and 2B contains a
full block and its copy one period later, so each block is searched for in the window from B to 2B words ahead.
These occurrences form an arithmetic progression, which leaves at most four candidate periods regardless of
its length. The algorithm takes O(n log n) time for n words, independent of the periods.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.execution import ensure_parallelism
from strandloom.functions.buffers import build_list_array, find_run_starts
from strandloom.llm.arrays import iter_batch_chunks, row_sums
from strandloom.llm.internal_matching import TextIndex
from strandloom.llm.wavelets import NO_SUCCESSOR
from strandloom.llm.words import null_to_empty

_RESULT_SCHEMA = """doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    collapsed string"""


@dataclass(frozen=True)
class PeriodicRunConfig:
    """A run must span at least ``min_words`` words and repeat its smallest period at least ``min_repeats`` times."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_words < 1 or self.min_repeats < 3:
            raise InputError("a run needs some words and at least three repeats")

    @property
    def lowest_level(self) -> int:
        """The largest level at which even the shortest run contains a block of ``2 ** level`` words and its copy."""
        return ((self.min_words + 2) // 3).bit_length() - 1


def _find_candidate_periods(
    index: TextIndex, level: int, period_start: int, period_stop: int
) -> np.ndarray:
    """Return a two-row array of block positions and their candidate periods in ``[period_start, period_stop)``.

    If a progression has more than two terms, the block is itself periodic, with the progression's step as its
    period. A run of three repeats must then align either the end or the start of that shorter-period region
    with the same boundary of the region around the occurrences.
    """
    blocks = index.repeated_blocks(level)
    first = index.next_occurrences(
        blocks, level, blocks + period_start, blocks + period_stop
    )
    first_matches = blocks, first = (
        blocks[first != NO_SUCCESSOR],
        first[first != NO_SUCCESSOR],
    )
    second = index.next_occurrences(blocks, level, first + 1, blocks + period_stop)
    blocks, first, second = np.stack((blocks, first, second))[:, second != NO_SUCCESSOR]
    shifted_blocks = blocks + second - first
    end_aligned = (
        first
        + index.agree_after(first, second)
        - index.agree_after(blocks, shifted_blocks)
    )
    start_aligned = (
        first
        - index.agree_before(first, second)
        + index.agree_before(blocks, shifted_blocks)
    )
    blocks, copies = np.hstack(
        [
            first_matches,
            (blocks, second),
            (blocks, end_aligned),
            (blocks, start_aligned),
        ]
    )
    periods = copies - blocks
    return np.stack((blocks, periods))[
        :, (period_start <= periods) & (periods < period_stop) & (copies < index.size)
    ]


def _detect_runs(index: TextIndex, config: PeriodicRunConfig) -> np.ndarray:
    """Return a three-row array of run starts, lengths and periods, sorted by start and then period."""
    windows = [
        (level, 1 << level, 2 << level)
        for level in range(config.lowest_level, index.n_levels)
    ]
    if not windows:
        return np.zeros((3, 0), np.int64)
    windows.append((config.lowest_level, 1, 1 << config.lowest_level))
    blocks, periods = np.hstack(
        [_find_candidate_periods(index, *window) for window in windows]
    )
    left_extensions = index.agree_before(blocks, blocks + periods)
    lengths = left_extensions + periods + index.agree_after(blocks, blocks + periods)
    meets_min_length = lengths >= np.maximum(
        config.min_words, config.min_repeats * periods
    )
    runs = np.stack((blocks - left_extensions, lengths, periods))[:, meets_min_length]
    # Deduplicate: the same run is detected from many blocks, and also at multiples of its period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, find_run_starts(*runs[:2])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    parts = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return parts.values.filter(non_empty), row_sums(
        non_empty.astype(np.int64), np.diff(parts.offsets)
    )


def _process_chunk(chunk: pa.RecordBatch, config: PeriodicRunConfig) -> pa.RecordBatch:
    words, word_counts = _split_words(chunk["text"])
    index = TextIndex(words.dictionary_encode().indices.to_numpy(), word_counts)
    starts, lengths, periods = _detect_runs(index, config)
    doc_indices = np.searchsorted(index.starts, starts, "right") - 1
    runs = pa.StructArray.from_arrays(
        [starts - index.starts[doc_indices], lengths, periods],
        ["start", "length", "period"],
    )

    start_counts, end_counts = (
        np.bincount(starts - doc_indices + offset, minlength=len(words) + 1)
        for offset in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    remaining_words = build_list_array(
        row_sums(keep_mask.astype(np.int64), word_counts), words.filter(keep_mask)
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": word_counts,
            "runs": build_list_array(
                np.bincount(doc_indices, minlength=len(word_counts)), runs
            ),
            "collapsed": pc.binary_join(remaining_words, pa.scalar(" ", words.type)),
        }
    )


def find_runs(docs: DataFrame, config: PeriodicRunConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, all ``runs`` in its full text, and the ``collapsed`` text.

    A run is a maximal periodic span of exactly matching words: no adjacent word continues its smallest period.
    Runs are sorted by ``start``, a zero-based word index, and then ``period``; they may overlap and nest. The
    collapsed text drops each run's words after its first period and joins the rest with single spaces.

    A null or blank text has no words, no runs and an empty collapsed text. Duplicate rows and rows with a null id
    each get their own result, other columns are ignored, and empty input gives an empty result. Detection needs
    no shuffle. Each text is indexed in full, which uses up to 300 bytes of task memory per word.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_process_chunk(chunk, config) for chunk in iter_batch_chunks(batches))

    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return ensure_parallelism(texts).mapInArrow(process_batches, _RESULT_SCHEMA)
