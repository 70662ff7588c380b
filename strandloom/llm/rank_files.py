"""Parsing of tiktoken byte-level BPE rank files, and the pre-tokenization applied before byte merges."""

import base64
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from strandloom.functions.buffers import flatten_bytes

# GPT-2 pre-tokenization regex. Defined here because rank files do not include their pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The contraction suffixes and character classes used in SPLIT_PATTERN.
_CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"
_CHAR_CLASSES = r"\s", r"\p{L}", r"\p{N}"

_WHITESPACE_CLASS = 1
_SURROGATES = slice(0xD800, 0xE000)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse lines of ``<base64 token> <rank>`` into a token-to-rank mapping."""
    lines = (line.rpartition(b" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


@cache
def character_classes() -> np.ndarray:
    """Return each code point's 1-based class, or 0 if it has none. Probes tiktoken because Unicode versions differ."""
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    all_chars = (
        np.delete(np.arange(len(classes), dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    for class_id, pattern in enumerate(_CHAR_CLASSES, 1):
        probe = tiktoken.Encoding(
            "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[
            np.frombuffer(
                bytes(probe.encode_ordinary(all_chars)).decode().encode("utf-32-le"),
                "<u4",
            )
        ] = class_id
    return classes


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    class_ids = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data > 127)
    characters = data[non_ascii].tobytes().decode(errors="surrogateescape")
    code_points = np.frombuffer(characters.encode("utf-32-le", "surrogatepass"), "<u4")
    is_invalid = (_SURROGATES.start <= code_points) & (code_points < _SURROGATES.stop)
    class_ids[non_ascii] = np.repeat(
        classes[code_points],
        np.where(is_invalid, 1, 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)),
    )
    return class_ids


def split_words(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened ``SPLIT_PATTERN`` matches and the match count for each text.

    The pattern splits wherever the character class changes, except around whitespace and contractions, so the
    whole batch can be vectorized.
    """
    data, text_offsets = flatten_bytes(texts)
    class_ids = _byte_classes(data, classes)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= class_ids[1:] != class_ids[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    whitespace_ends = (
        np.flatnonzero(
            (is_split[1:] > is_text_boundary[1:]) & (class_ids == _WHITESPACE_CLASS)
        )
        + 1
    )
    last_whitespace = whitespace_ends - 1
    is_split[whitespace_ends] = data[last_whitespace] != ord(" ")
    for _ in range(2):
        last_whitespace -= data[last_whitespace] >> 6 == 0b10
    is_split[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(suffix, 1):
            matches = matches[
                ~is_text_boundary[matches + i]
                & (data.take(matches + i, mode="clip") == byte)
            ]
        is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
    offsets = np.flatnonzero(is_split)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers), np.diff(
        np.searchsorted(offsets, text_offsets)
    )
