"""Queries that run each operator on a corpus directory with the project's standard settings.

The directory contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``; each query
reads only the tables it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.execution import ensure_parallelism
from strandloom.llm.byte_pairs import BytePairCodec
from strandloom.llm.corpus import in_fold, read_corpus_table, resolve_tokenizer_file
from strandloom.llm.extraction import extract_main_text
from strandloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from strandloom.llm.katz import KatzModel
from strandloom.llm.line_dedup import LineDedupConfig, dedup_lines
from strandloom.llm.mixing import MixtureConfig, cyclic_weights, plan_mix
from strandloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from strandloom.llm.periodic_runs import PeriodicRunConfig, find_runs
from strandloom.llm.quality import classify_quality
from strandloom.llm.segmentation import sample_encodings
from strandloom.llm.token_counts import LengthHistogram
from strandloom.llm.toxicity import ToxicityModel, train_toxicity
from strandloom.llm.words import null_to_empty

RANK_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

MIXTURE_CONFIG = MixtureConfig(cyclic_weights([3, 1, 2]), budget=1.5, max_repeats=2)
LINE_DEDUP_CONFIG = LineDedupConfig(min_chars=40, min_docs=5)
TOXICITY_THRESHOLD = 0.7
PERIODIC_RUN_CONFIG = PeriodicRunConfig(min_words=24, min_repeats=3)
MINING_CONFIG = MiningConfig(n_positives=5, n_negatives=5, min_percent=80, scale=256)
ANCHOR_STRIDE = 100

# (held-out fold, number of folds) for each model.
TOXICITY_HOLDOUT = 1, 3
LANGUAGE_HOLDOUT = 2, 7


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned quality rules."""
    classified = classify_quality(
        *(
            read_corpus_table(spark, corpus_dir, name)
            for name in ("documents", "labels")
        )
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return classified.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def token_length_histogram(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a histogram of document token lengths, with the totals, quantile and truncated total at each length."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    histogram = LengthHistogram.of(
        docs, resolve_tokenizer_file(RANK_FILE, tokenizer_dir)
    )
    totals = {
        "total_docs": histogram.total_docs,
        "total_tokens": histogram.total_tokens,
    }
    return histogram.table.withColumns(
        {name: F.lit(total).cast("bigint") for name, total in totals.items()}
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mixture."""
    return plan_mix(read_corpus_table(spark, corpus_dir, "documents"), MIXTURE_CONFIG)


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80 % Jaccard threshold on four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, corpus_dir, "documents"),
        SimilarityConfig(width=4, percent=80),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity classifier, excluding the held-out fold."""
    is_training = ~in_fold(*TOXICITY_HOLDOUT)
    return train_toxicity(docs.where(is_training), labels.where(is_training))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, its predicted label and whether it was ``held_out`` from training."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    model = toxicity_model(docs, read_corpus_table(spark, corpus_dir, "labels"))
    return (
        ensure_parallelism(docs.select("doc_id", "text"))
        .select(
            "doc_id",
            in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
            model.score("text").alias("score"),
        )
        .withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz trigram model trained without the held-out fold."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    model, scores = KatzModel.fit_and_score(docs, ~is_held_out, order=3)
    train_tokens = F.lit(model.summary.n_tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def sampled_encodings(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return two different SentencePiece encodings per document, with their scores and round-trip checks."""
    return sample_encodings(
        read_corpus_table(spark, corpus_dir, "documents"),
        resolve_tokenizer_file(PIECE_MODEL, tokenizer_dir),
    )


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, corpus_dir, "pages"))


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate lines across documents; return each one's dropped line count and the SHA-256 of its remaining text."""
    deduplicated = dedup_lines(
        read_corpus_table(spark, corpus_dir, "documents"), LINE_DEDUP_CONFIG
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its run with the most repeats, and digests of its runs and collapsed text."""
    max_exponent_run = "aggregate(runs, get(runs, 0), (a, b) -> if(b.length * a.period > a.length * b.period, b, a))"
    serialized_runs = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    return (
        find_runs(docs, PERIODIC_RUN_CONFIG)
        .withColumn("steepest", F.expr(max_exponent_run))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "steepest.*",
            "1000 * steepest.length div steepest.period AS exponent_milli",
            f"sha2({serialized_runs}, 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
            "n_words",
        )
    )


def periodic_runs(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run ``periodic_run_report`` on the ``documents`` table."""
    return periodic_run_report(read_corpus_table(spark, corpus_dir, "documents"))


def byte_pair_encodings(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(
        resolve_tokenizer_file(MULTILINGUAL_RANK_FILE, tokenizer_dir)
    )
    return codec.encode(read_corpus_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids").cast("binary"), F.lit(b"[]")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives, using every hundredth vector as an anchor."""
    return mine_hard_negatives(
        embeddings, F.col("vec_id") % ANCHOR_STRIDE == 0, MINING_CONFIG
    )


def hard_negatives(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run ``training_triples`` on the ``embeddings`` table."""
    return training_triples(read_corpus_table(spark, corpus_dir, "embeddings"))
