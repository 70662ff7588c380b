"""Quality filtering with interpretable rules: two fixed base rules, then a decision list learned from labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.execution import materialize, ensure_parallelism
from strandloom.llm.decision_lists import DecisionList, learn_decision_list
from strandloom.llm.text_stats import RATIOS, text_stats

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

FEATURES = (*RATIOS, "n_words", "n_lines", "n_symbols")


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(stats: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn a decision list from ``text_stats`` rows that pass the base rules and have a ``quality`` label (0 is bad).

    Null labels are ignored. A document with multiple labels is bad if any of them is bad.
    """
    doc_labels = labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    return learn_decision_list(
        stats.where(~_fails_base_rules()).join(doc_labels, "doc_id"), FEATURES
    )


def apply_quality_rules(stats: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by`` (the learned rule that rejected the row, if any)."""
    rejected_by = F.when(~_fails_base_rules(), rules.rejected_by())
    return stats.withColumns(
        {
            "base_failed": _fails_base_rules(),
            "kept": ~_fails_base_rules() & rejected_by.isNull(),
            "rejected_by": rejected_by,
        }
    )


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from the labelled documents and return each row's ``doc_id``, statistics and classification.

    Texts of any length are read once, in full. Null, empty and very short texts fail the base rules.
    Duplicate rows and rows with a null id are classified normally, and other columns are ignored.
    Without labels only the base rules apply, and empty input gives an empty result.
    """
    stats = materialize(text_stats(ensure_parallelism(docs.select("doc_id", "text"))))
    return apply_quality_rules(stats, learn_quality_rules(stats, labels))
