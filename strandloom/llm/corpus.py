"""Helpers for reading corpus tables, assigning folds and locating tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.execution import SKEW_SETTINGS, apply_default_settings
from strandloom.storage import literal_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# Limit the Arrow batch size: texts are long, and executors hold several off-heap copies of each batch.
TEXT_SETTINGS = SKEW_SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)
}


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a table from a corpus directory using its declared schema."""
    apply_default_settings(spark, TEXT_SETTINGS)
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        literal_path(f"{corpus_dir}/{table_name}.parquet")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def resolve_tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, filename)
