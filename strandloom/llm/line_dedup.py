"""Deduplicate long boilerplate lines shared by many documents, such as notices and signatures.

The first pass builds two Bloom filters of line hashes: seen once and seen twice. The second pass shuffles
only the candidate lines that match the second filter, and computes exact document counts keyed by SHA-256.
Only documents with lines to remove are then joined with the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.execution import materialize_and_cleanup, materialize
from strandloom.functions.columns import prevent_inlining
from strandloom.llm.arrays import iter_batch_chunks, concat_ranges, row_indices
from strandloom.llm.bloom import build_duplicate_filter, split_by_membership
from strandloom.llm.words import WHITE_SPACE, null_to_empty, hash_texts

_VERSION_TYPE = "struct<doc_id: bigint, content: bigint>"


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for removing a line: its key needs at least ``min_chars`` code points and ``min_docs`` documents.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Of the documents containing
    a key, the one with the highest ``doc_id`` keeps all its lines with that key.
    """

    min_chars: int = 40
    min_docs: int = 5

    def __post_init__(self):
        if self.min_docs < 2:
            raise InputError("a shared line occurs in at least 2 documents")


def _line_count() -> Column:
    text = null_to_empty("text")
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    ).cast("bigint")


def _version_key() -> Column:
    """Build a join key from the ID and text hash, to distinguish texts that share an ID."""
    return F.struct("doc_id", F.xxhash64("text")).cast(_VERSION_TYPE).alias("version")


def _extract_line_keys(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, line number and key of each line whose key has at least ``min_chars`` code points."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    counts = pc.list_value_length(lines).to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE))
    is_long = pc.utf8_length(keys).to_numpy() >= min_chars
    return (
        row_indices(counts)[is_long],
        concat_ranges(0, counts)[is_long],
        keys.filter(is_long),
    )


def find_candidate_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the text ``version``, ``line_no`` and ``key`` digest of each long line that may be a duplicate."""

    def hash_line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            hash_texts(_extract_line_keys(chunk["text"], min_chars)[2])
            for chunk in iter_batch_chunks(batches)
        )

    n_lines = docs.agg(F.sum(_line_count())).first()[0] or 0
    duplicate_filter = build_duplicate_filter(
        docs.select("text"), hash_line_keys, n_lines
    )

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches):
            rows, line_numbers, keys = _extract_line_keys(chunk["text"], min_chars)
            lines = pa.record_batch(
                {
                    "version": chunk["version"].take(rows),
                    "line_no": line_numbers,
                    "key": keys,
                }
            )
            yield lines.filter(duplicate_filter.suspects(hash_texts(keys)))

    return (
        docs.select(_version_key(), "text")
        .mapInArrow(
            extract_candidates, f"version {_VERSION_TYPE}, line_no bigint, key string"
        )
        .selectExpr(
            "version", "int(line_no) AS line_no", "unhex(sha2(key, 256)) AS key"
        )
    )


def _lines_to_drop(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    candidates = materialize(find_candidate_lines(docs, rule.min_chars))
    owners = materialize(
        candidates.select("key", "version.doc_id")
        .distinct()
        .groupBy("key")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("owner"))
        .where(F.col("n_docs") >= rule.min_docs)
    )
    return (
        candidates.join(owners, "key")
        .where("NOT version.doc_id <=> owner")
        .groupBy("version")
        .agg(F.collect_set("line_no").alias("dropped"))
    )


def _rewrite_documents(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Return each input ``row`` as a struct, with ``n_lines``, ``n_dropped`` and the deduplicated ``text``."""
    dropped_lines = materialize_and_cleanup(
        docs.sparkSession, lambda: _lines_to_drop(docs, rule)
    )
    candidate_docs, unchanged_docs = (
        df.select(
            F.struct("*").alias("row"), _version_key(), _line_count().alias("n_lines")
        )
        for df in split_by_membership(
            docs, _version_key(), dropped_lines.select("version")
        )
    )
    deduped_text_sql = r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), no -> lines[no]), '\n')"
    rewritten_docs = (
        candidate_docs.join(dropped_lines, "version", "left")
        .withColumn("lines", prevent_inlining(F.split("row.text", "\n")))
        .selectExpr(
            "row",
            "n_lines",
            "bigint(coalesce(array_size(dropped), 0)) AS n_dropped",
            f"if(dropped IS NULL OR lines IS NULL, row.text, {deduped_text_sql}) AS text",
        )
    )
    return rewritten_docs.unionByName(
        unchanged_docs.selectExpr("row", "n_lines", "0L AS n_dropped", "row.text")
    )


def dedup_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row.

    Texts of any length are split on line feeds. Null or empty text counts as one empty line, and null stays
    null. Rows that share an ID count as one document, as do all rows with a null ID, which rank lowest.
    Other columns are ignored, and empty input returns an empty result.
    """
    return _rewrite_documents(docs.select("doc_id", "text"), rule).select(
        "row.doc_id", "n_lines", "n_dropped", "text"
    )


def drop_duplicate_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines in ``text`` as ``dedup_lines`` does, preserving all rows and columns of ``docs``."""
    return (
        _rewrite_documents(docs, rule)
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )
