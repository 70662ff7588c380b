"""Test the token length histogram against per-document token counts."""

import math
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from strandloom.errors import InputError
from strandloom.llm.corpus import resolve_tokenizer_file
from strandloom.llm.token_counts import LengthHistogram, encoded_length
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_dataframe, edge_case_documents, random_text


@pytest.fixture(scope="module")
def counted(spark):
    """Return a histogram built with the rank file, and sorted lengths from the equivalent Hugging Face tokenizer."""
    rng = random.Random(1)
    rows = [
        *((i, random_text(rng, rng.randrange(12))) for i in range(200)),
        (300, "<|endoftext|>"),
        *edge_case_documents(),
    ]
    hf_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    hf_tokenizer.encode_special_tokens = True
    lengths = sorted(
        len(hf_tokenizer.encode(text or "", add_special_tokens=False))
        for _, text in rows
    )
    return (
        LengthHistogram.of(
            make_dataframe(spark, rows), resolve_tokenizer_file("byte_bpe_50k.tiktoken")
        ),
        lengths,
    )


def test_histogram_aggregates_are_exact_for_each_length(counted):
    histogram, lengths = counted
    expected = [
        (
            length,
            lengths.count(length),
            sum(n_tokens >= length for n_tokens in lengths),
            sum(n_tokens for n_tokens in lengths if n_tokens >= length),
            sum(n_tokens <= length for n_tokens in lengths) / len(lengths),
            sum(min(n_tokens, length) for n_tokens in lengths),
        )
        for length in set(lengths)
    ]
    assert_same_rows(histogram.table, expected)
    assert (histogram.total_docs, histogram.total_tokens) == (
        len(lengths),
        sum(lengths),
    )


def test_supports_arbitrary_truncation_limits_and_quantiles(counted):
    histogram, lengths = counted
    limits = [0, 1, 7, 55, 2048, 10**9]
    quantiles = [0, 0.01, 0.5, 0.99, 1]
    assert histogram.truncated_totals(limits) == [
        sum(min(length, limit) for length in lengths) for limit in limits
    ]
    assert histogram.quantiles(quantiles) == [
        lengths[max(math.ceil(q * len(lengths)), 1) - 1] for q in quantiles
    ]


def test_encoded_length_supports_each_tokenizer_format(spark):
    text = "Ka lo <|endoftext|> mi 😀"
    model_file = resolve_tokenizer_file("piece_bpe_32k.model")
    names = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", model_file.name
    counts = (
        make_dataframe(spark, [(1, text)])
        .select(
            *(encoded_length("text", resolve_tokenizer_file(name)) for name in names)
        )
        .first()
    )
    assert counts[0] == counts[1]
    assert counts[2] == len(
        sentencepiece.SentencePieceProcessor(model_file=str(model_file)).encode(text)
    )
    with pytest.raises(InputError, match="formats"):
        encoded_length("text", "vocabulary.txt")


def test_counts_tokens_in_very_long_whitespace_run(spark):
    length_col = encoded_length("text", resolve_tokenizer_file("byte_bpe_50k.tiktoken"))
    assert (
        make_dataframe(spark, [(1, " " * 1_200_000 + "a")])
        .select(length_col)
        .first()[0]
        == 1_200_000
    )


def test_tokenization_is_consistent_for_short_and_long_texts(spark):
    """Unicode versions disagree on whether U+323B0 is a letter."""
    unit = "a\U000323b0's.\n"
    length_col = encoded_length("text", resolve_tokenizer_file("byte_bpe_50k.tiktoken"))
    counts = dict(
        make_dataframe(spark, [(n, unit * n) for n in (1, 100_000)])
        .select("doc_id", length_col)
        .collect()
    )
    assert counts[100_000] == 100_000 * counts[1]


def test_empty_input_returns_empty_histogram(spark):
    histogram = LengthHistogram.of(
        make_dataframe(spark, []), resolve_tokenizer_file("byte_bpe_50k.tiktoken")
    )
    assert histogram.table.isEmpty() and histogram.total_tokens == 0
    assert histogram.quantiles([0.5]) == [None] and histogram.truncated_totals([8]) == [
        0
    ]
