"""Test sampled encodings against an exhaustive enumeration of segmentations and the SentencePiece decoder."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from strandloom.llm import segmentation
from strandloom.llm.corpus import resolve_tokenizer_file
from strandloom.llm.pieces import Pieces, PieceTrie
from strandloom.llm.segmentation import decoded, sample_encodings, sample_chunk
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_dataframe, edge_case_documents

ALPHA = 0.3
TEXT = "the cat"


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Pieces.read(model_file)


@pytest.fixture(scope="module")
def draw(vocabulary):
    trie = PieceTrie(vocabulary)
    return lambda texts, seeds, n: sample_chunk(
        pa.array(texts), list(seeds), vocabulary, trie, n, ALPHA
    ).to_pylist()


@pytest.fixture(scope="module")
def chances(vocabulary):
    """Return the probability of every segmentation of ``TEXT``."""
    piece_to_id = {
        vocabulary.spellings[piece_id].as_py(): int(piece_id)
        for piece_id in vocabulary.ordinary
    }

    def list_segmentations(suffix):
        piece_lengths = [
            length
            for length in range(1, len(suffix) + 1)
            if suffix[:length] in piece_to_id
        ]
        return (
            [
                (piece_to_id[suffix[:length]], *tail)
                for length in piece_lengths
                for tail in list_segmentations(suffix[length:])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(ALPHA * vocabulary.log_weights[list(ids)].sum())
        for ids in list_segmentations(f" {TEXT}".encode())
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.mark.parametrize("lattice_bytes", [2, 1 << 19])
def test_requesting_excess_samples_returns_each_segmentation_once(
    draw, chances, monkeypatch, lattice_bytes
):
    monkeypatch.setattr(segmentation, "LATTICE_BYTES", lattice_bytes)
    samples = draw([TEXT], [1], len(chances) + 5)
    assert len(samples) == len(chances) > 30
    assert {
        tuple(sample["ids"]): math.exp(sample["log_prob"]) for sample in samples
    } == pytest.approx(chances)
    assert [sample["log_inclusion"] for sample in samples] == pytest.approx(
        [0] * len(chances)
    )


def test_samples_without_replacement_and_inclusion_weighting_is_unbiased(draw, chances):
    n_texts = 6000
    samples = draw([TEXT] * n_texts, range(n_texts), 4)
    sample_counts = Counter(
        (sample["sample_no"], tuple(sample["ids"])) for sample in samples
    )
    weighted_counts = Counter()
    for sample in samples:
        weighted_counts[tuple(sample["ids"])] += math.exp(
            sample["log_prob"] - sample["log_inclusion"]
        )
    for ids, prob in chances.items():
        second_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in chances.items()
            if first_ids != ids
        )
        for count, expected in [
            (sample_counts[0, ids], prob),
            (sample_counts[1, ids], second_prob),
            (weighted_counts[ids], prob),
        ]:
            assert count == pytest.approx(
                expected * n_texts, abs=4 * math.sqrt(expected * n_texts) + 3
            )


def test_peak_memory_for_long_text_is_proportional_to_output_size(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(segmentation, "LATTICE_BYTES", 1 << 15)
    text = " ".join(f"thé{no}th" for no in range(150_000))
    trie = PieceTrie(vocabulary)
    tracemalloc.start()
    samples = sample_chunk(pa.array([text]), [1], vocabulary, trie, 2, ALPHA)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        vocabulary.spell(samples["ids"]).to_pylist() == [text.encode()] * 2
        and peak_bytes < 3 * samples.nbytes
    )


def test_samples_are_independent_of_other_rows_in_batch(draw):
    text = "kalo minerusa towi " * 20
    single_row_ids = [sample["ids"] for sample in draw([text], [7], 3)]
    batch_samples = draw(["other words", text, "", text], [1, 7, 2, 8], 3)
    assert [
        sample["ids"] for sample in batch_samples if sample["row"] == 1
    ] == single_row_ids
    assert [
        sample["ids"] for sample in batch_samples if sample["row"] == 3
    ] != single_row_ids
    assert [sample["ids"] for sample in draw(["", ""], [1, 2], 3)] == [[], []]


def test_edge_case_texts_round_trip_through_both_decoders(spark, model_file):
    rows = [
        *edge_case_documents(),
        (1, "a" * 3000),
        (2, "  two  spaces <s> <0x41> \U0010ffff"),
    ]
    samples = (
        sample_encodings(make_dataframe(spark, rows), model_file)
        .withColumn("text", decoded("ids", model_file))
        .collect()
    )
    expected = [
        (doc_id, text or "", sample_no)
        for doc_id, text in rows
        for sample_no in range(2 if text else 1)
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.sample_no) for row in samples], expected
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    assert all(
        row.round_trip and processor.decode(row.ids) == row.text for row in samples
    )
    assert all(
        np.isfinite(row.log_inclusion) and row.log_inclusion <= 0 for row in samples
    )
    assert len({(row.doc_id, tuple(row.ids)) for row in samples}) == len(set(expected))


def test_decoding_handles_null_special_and_invalid_ids(table, model_file, vocabulary):
    letter_id, invalid_utf8_id = vocabulary.byte_ids[[ord("A"), 0xFF]].tolist()
    df = table(
        [(1, None), (2, [1, None, letter_id, 99_999, -1, 2]), (3, [invalid_utf8_id])],
        "no int, ids array<int>",
    )
    assert_same_rows(
        df.select("no", decoded("ids", model_file)), [(1, None), (2, "A"), (3, "�")]
    )


def test_empty_input_returns_no_encodings(spark, model_file):
    assert sample_encodings(make_dataframe(spark, []), model_file).collect() == []
