"""Tokenize text into words on ASCII whitespace, as column expressions or as hashed byte spans."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from strandloom.functions.buffers import flatten_bytes
from strandloom.llm.arrays import GOLDEN_GAMMA, mixed, concat_ranges, row_sums

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORD_BYTES = bytes(byte not in WHITE_SPACE.encode() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text."""
    return F.size(split_words(text)).cast("bigint")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. The entire span is hashed, in eight-byte chunks."""
    windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mixed(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    offsets = concat_ranges(1, n_extra_chunks) * 8
    remaining = np.repeat(lengths[long_spans], n_extra_chunks) - offsets
    chunks = (
        windows[np.repeat(starts[long_spans], n_extra_chunks) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes[long_spans] += row_sums(
        mixed(mixed(chunks) + offsets.view(np.uint64) * GOLDEN_GAMMA), n_extra_chunks
    )
    return mixed(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full text."""
    data, offsets = flatten_bytes(texts)
    return hash_spans(data, offsets[:-1], offsets[1:])


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``, the bytes of a batch of texts with A-Z lower-cased. ``counts`` is words per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = _WORD_BYTES) -> "Words":
        """Tokenize texts into runs of bytes that the lookup table ``word_bytes`` maps to 1."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)
