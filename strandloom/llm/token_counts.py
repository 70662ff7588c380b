"""Exact distribution of document token counts, and the tokens retained under any context limit.

A corpus of N tokens has fewer than sqrt(2N) + 1 distinct lengths, so its histogram is both small and
lossless. Texts are encoded once. Totals, quantiles and truncation are derived from the histogram's suffix sums.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.execution import (
    materialize_and_cleanup,
    materialize,
    ensure_parallelism,
)
from strandloom.llm.arrays import iter_text_chunks
from strandloom.llm.prefix_sums import prefix_sums
from strandloom.llm.rank_files import SPLIT_PATTERN, parse_ranks
from strandloom.llm.words import null_to_empty

# tiktoken pushes a backtracking entry for every character in a whitespace run, and its stack overflows at a million.
# Matching the run in chunks avoids this and gives the same matches.
_CHUNKED_SPLIT_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{4096})*\s{1,4096}(?!\S)"
)

TokenCounter = Callable[[str], int]


def _load_tiktoken_counter(vocabulary: bytes) -> TokenCounter:
    ranks = parse_ranks(vocabulary)
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=_CHUNKED_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text))


def _load_huggingface_counter(vocabulary: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(vocabulary: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}


def encoded_length(text: Column | str, tokenizer_path: Path | str) -> Column:
    """Count the tokens in the full text using a ``.tiktoken``, ``.json`` or SentencePiece ``.model`` file.

    Null text counts as 0. No special tokens are added, and special-token strings are encoded as ordinary text.
    The file is read on the driver and serialized with the tasks.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _COUNTER_LOADERS:
        raise InputError(
            f"{path} is none of the tokenizer formats {', '.join(_COUNTER_LOADERS)}"
        )
    load_counter = _COUNTER_LOADERS[path.suffix]
    vocabulary = path.read_bytes()

    @F.arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter(vocabulary)
        for texts in iter_text_chunks(batches):
            yield pa.array(map(counter, texts.to_pylist()), pa.int64())

    return count_tokens(null_to_empty(text))


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram of document lengths. ``table`` has one row per length ``n_tokens``, with its count ``n_docs``.

    ``docs_at_least`` and ``tokens_at_least`` are totals over documents of that length or longer. ``quantile`` is
    the fraction of documents of that length or shorter, and ``truncated_total`` is the number of tokens left
    after truncating every document to that length.
    """

    table: DataFrame
    total_docs: int
    total_tokens: int

    @classmethod
    def of(cls, docs: DataFrame, tokenizer_path: Path | str) -> "LengthHistogram":
        """Build the histogram by encoding each row's ``text`` without truncation. Other columns are ignored.

        Null and empty texts have length 0, and rows are not deduplicated. Empty input gives an empty histogram
        with totals of 0.
        """
        return cls.of_lengths(
            ensure_parallelism(docs.select("text")).select(
                encoded_length("text", tokenizer_path).alias("n_tokens")
            )
        )

    @classmethod
    def of_lengths(cls, lengths: DataFrame) -> "LengthHistogram":
        """Build the histogram from an ``n_tokens`` column."""
        length = F.col("n_tokens")
        n_docs = F.col("n_docs")

        def compute_suffix_sums() -> DataFrame:
            counts_df = materialize(
                lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
            )
            sum_columns = {"docs_at_least": n_docs, "tokens_at_least": n_docs * length}
            return prefix_sums(counts_df, F.lit(True), [length.desc()], sum_columns)

        sums_df = materialize_and_cleanup(lengths.sparkSession, compute_suffix_sums)
        total_docs, total_tokens = (
            total or 0
            for total in sums_df.agg(
                F.max("docs_at_least"), F.max("tokens_at_least")
            ).first()
        )
        derived_columns = {
            "quantile": (total_docs - F.col("docs_at_least") + n_docs)
            / max(total_docs, 1),
            "truncated_total": total_tokens
            - F.col("tokens_at_least")
            + length * F.col("docs_at_least"),
        }
        return cls(sums_df.withColumns(derived_columns), total_docs, total_tokens)

    def _largest(self, columns: Sequence[Column]) -> list[int | None]:
        return list(self.table.agg(*map(F.max, columns)).first()) if columns else []

    def quantiles(self, probabilities: Sequence[float]) -> list[int | None]:
        """Return the nearest-rank length quantile for each probability. Entries are None if there are no documents."""
        ranks = (
            max(math.ceil(Fraction(str(probability)) * self.total_docs), 1)
            for probability in probabilities
        )
        return self._largest(
            [
                F.when(
                    F.col("docs_at_least") > self.total_docs - rank, F.col("n_tokens")
                )
                for rank in ranks
            ]
        )

    def truncated_totals(self, limits: Sequence[int]) -> list[int]:
        """For each context limit, return the total tokens left after truncating every document to that limit."""
        dropped_tokens = [
            F.when(
                F.col("n_tokens") >= limit,
                F.col("tokens_at_least") - limit * F.col("docs_at_least"),
            )
            for limit in limits
        ]
        return [
            self.total_tokens - (excess or 0)
            for excess in self._largest(dropped_tokens)
        ]
