"""Pipeline that filters, deduplicates, mixes and encodes raw documents into training samples.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last
return the ``documents`` schema. Handling of null, empty, long and duplicate rows is defined by each
stage's operator. Extra columns are passed through, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.execution import materialize_and_cleanup
from strandloom.llm.corpus import read_corpus_table, resolve_tokenizer_file
from strandloom.llm.line_dedup import drop_duplicate_lines
from strandloom.llm.mixing import mix_sources
from strandloom.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from strandloom.llm.queries import (
    MIXTURE_CONFIG,
    PIECE_MODEL,
    LINE_DEDUP_CONFIG,
    TOXICITY_THRESHOLD,
    toxicity_model,
)
from strandloom.llm.segmentation import sample_encodings
from strandloom.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels. Empty texts are kept."""
    return drop_toxic(
        docs,
        toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate frequent lines, keeping each in one document, and recompute ``n_chars``. No rows are dropped."""
    return drop_duplicate_lines(docs, LINE_DEDUP_CONFIG).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster, at 80% similarity of five-word shingles. Texts with no words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to approximate its target, preserving document ids."""
    return mix_sources(docs, MIXTURE_CONFIG)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct encodings per row and verify that they decode to the original text."""
    return sample_encodings(docs, resolve_tokenizer_file(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result under ``spark.checkpoint.dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
