"""An array-backed SentencePiece vocabulary: piece bytes, log-probabilities and a lookup trie."""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from strandloom.errors import InputError
from strandloom.functions.buffers import flatten_bytes
from strandloom.llm.arrays import counts_to_offsets

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Contains input that common normalisers change: repeated whitespace, a full-width letter and a ligature.
_PROBE_TEXT = " a  \N{FULLWIDTH LATIN CAPITAL LETTER A}\t\N{LATIN SMALL LIGATURE FI}\n"

_CHUNK_IDS = 1 << 20


@dataclass(frozen=True)
class Pieces:
    """Piece bytes (``spellings``) and ``log_weights`` by id. ``ordinary`` and ``byte_ids`` list the ids of each type."""

    spellings: pa.Array
    log_weights: np.ndarray
    ordinary: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def read(cls, path: Path | str) -> "Pieces":
        """Load a lossless model: one that uses byte fallback, prepends a space and applies no other normalisation.

        Unigram model scores are log-probabilities. BPE model scores are only ranks, so those pieces are
        assigned probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(model.is_byte(byte_ids)) or model.normalize(
            _PROBE_TEXT
        ) != f" {_PROBE_TEXT}".replace(" ", SPACE_MARK):
            raise InputError(
                f"{path} normalises text or lacks byte pieces, so its encodings cannot be decoded exactly"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ordinary_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_bytes = {
            piece_id: model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            for piece_id in ordinary_ids
        }
        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        scores = np.array([model.get_score(piece_id) for piece_id in ordinary_ids])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(ordinary_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_weights = np.full(len(ids), scores.min())
        log_weights[ordinary_ids] = scores
        bytes_by_id = pa.array([piece_bytes.get(piece_id, b"") for piece_id in ids])
        return cls(bytes_by_id, log_weights, np.array(ordinary_ids), np.array(byte_ids))

    def spell(self, encodings: pa.ListArray) -> pa.Array:
        """Decode lists of ids to bytes and strip the leading space. Special, null and unknown ids are skipped."""
        flat_ids = encodings.flatten()
        id_offsets = counts_to_offsets(
            pc.list_value_length(encodings).fill_null(0).to_numpy()
        )
        data = bytearray()
        text_offsets = np.zeros(len(id_offsets), np.int32)
        for start in range(0, len(flat_ids), _CHUNK_IDS):
            ids = flat_ids[start : start + _CHUNK_IDS].fill_null(-1).to_numpy()
            masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
            chunk_bytes, piece_offsets = flatten_bytes(self.spellings.take(masked_ids))
            text_offsets += piece_offsets[(id_offsets - start).clip(0, len(ids))]
            data += chunk_bytes.tobytes()
        decoded = pa.Array.from_buffers(
            pa.binary(),
            len(encodings),
            [None, pa.py_buffer(text_offsets), pa.py_buffer(data)],
        )
        texts = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )
        return pc.if_else(encodings.is_valid(), texts, None)


class PieceTrie:
    """A byte-level trie of the ordinary pieces.

    ``children[256 * state + byte]`` is the next state, or 0. ``pieces[state]`` is the id of the piece ending
    at that state, or -1. ``adjacent[256 * a + b]`` is true if any piece contains the byte bigram (a, b).
    """

    def __init__(self, vocabulary: Pieces):
        data, offsets = flatten_bytes(vocabulary.spellings.take(vocabulary.ordinary))
        byte_values = data.astype(np.int64)
        lengths = np.diff(offsets)
        states = np.zeros(len(lengths), np.int64)
        edges = np.zeros(0, np.int64)
        for depth in range(lengths.max()):
            active = lengths > depth
            new_edges, edge_indices = np.unique(
                256 * states[active] + byte_values[offsets[:-1][active] + depth],
                return_inverse=True,
            )
            states[active] = len(edges) + 1 + edge_indices
            edges = np.concatenate((edges, new_edges))
        self.children = np.zeros(256 * (len(edges) + 1), np.min_scalar_type(len(edges)))
        self.children[edges] = np.arange(1, len(edges) + 1)
        self.pieces = np.full(len(edges) + 1, -1, np.int32)
        self.pieces[states] = vocabulary.ordinary
        self.adjacent = np.zeros(256 * 256, bool)
        self.adjacent[
            np.delete(256 * byte_values[:-1] + byte_values[1:], offsets[1:-1] - 1)
        ] = True
