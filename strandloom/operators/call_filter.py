"""Logistic regression that predicts whether a variant call is true, trained on calls tested by a second assay."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.functions.genotypes import genotype_alleles, is_variant_call
from strandloom.operators.cohort import TRANSITIONS, get_latest_records

# SQL expressions for the model's input features. A feature that evaluates to null defaults to 0.
FEATURE_EXPRESSIONS = {
    "log_qual": "ln(1 + least(greatest(nanvl(qual, 0D), 0D), 1e6D))",
    "no_qual": "qual IS NULL",
    "log_gq": "ln(1D + greatest(gq, 0))",
    "no_gq": "gq IS NULL",
    "log_depth": "ln(1D + greatest(dp, 0))",
    "no_depth": "dp IS NULL",
    "log_alt_depth": "ln(1D + greatest(alt_reads, 0))",
    "no_allele_depths": "ad IS NULL",
    "imbalance": "abs(if(entries[0] = entries[1], 1D, 0.5D) - try_divide(alt_reads, all_reads))",
    "heterozygous": "entries[0] != entries[1]",
    "log_length_change": "ln(1D + abs(length(allele) - length(ref_allele)))",
    "indel": "length(allele) != length(ref_allele)",
    "transition": f"concat(ref_allele, allele) IN {TRANSITIONS}",
}

_REGULARISATION = 0.01
_WEIGHT_DIGITS = 6


@dataclass(frozen=True)
class CallModel:
    """A fitted model: the intercept and a weight per feature."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a call is true, for rows from ``extract_call_features``."""
        logit = " + ".join(
            [
                f"{self.intercept!r}D",
                *(f"{weight!r}D * {name}" for name, weight in self.weights.items()),
            ]
        )
        return F.expr(f"1 / (1 + exp(-({logit})))")


def extract_call_features(records: DataFrame) -> DataFrame:
    """Extract features and labels for the latest variant calls. Positions divisible by 3 are ``held_out`` of training."""
    return (
        get_latest_records(records, "qual", "gq", "dp", "ad", "confirmed")
        .where(is_variant_call())
        .withColumn("entries", genotype_alleles())
        .selectExpr(
            "*",
            "get(split(alt_alleles, ','), array_max(entries) - 1) AS allele",
            "get(ad, array_max(entries)) AS alt_reads",
            "aggregate(ad, 0D, (total, n) -> total + coalesce(n, 0)) AS all_reads",
        )
        .selectExpr(
            "sample_id",
            "chrom",
            "pos",
            "pos % 3 = 0 AS held_out",
            "double(confirmed) AS label",
            *(
                f"coalesce(double({expr}), 0D) AS {name}"
                for name, expr in FEATURE_EXPRESSIONS.items()
            ),
        )
    )


def fit_call_model(calls: DataFrame) -> CallModel:
    """Fit a model on the labelled calls that are not held out. If either class is missing, it is intercept-only."""
    training_calls = calls.where("NOT held_out AND label IS NOT NULL")
    n_true, n_false = training_calls.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (n_true and n_false):
        return CallModel(math.log((n_true + 1) / (n_false + 1)), {})
    examples = training_calls.select(
        "label", array_to_vector(F.array(*FEATURE_EXPRESSIONS)).alias("features")
    )
    model = LogisticRegression(regParam=_REGULARISATION).fit(examples)
    # Round away floating-point differences caused by the nondeterministic order in which task results are summed.
    weights = {
        name: round(float(weight), _WEIGHT_DIGITS)
        for name, weight in zip(FEATURE_EXPRESSIONS, model.coefficients.toArray())
    }
    return CallModel(round(model.intercept, _WEIGHT_DIGITS), weights)


def held_out_quality(scored_calls: DataFrame) -> dict[str, float | None]:
    """Evaluate ``p_true`` against the held-out labels, returning class counts, mean squared error and ROC AUC."""
    test_calls = scored_calls.where("held_out AND label IS NOT NULL")
    metrics = test_calls.selectExpr(
        "count_if(label = 1) AS n_true",
        "count_if(label = 0) AS n_false",
        "avg(pow(p_true - label, 2)) AS mean_squared_error",
    ).first()
    has_both_classes = metrics.n_true and metrics.n_false
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="p_true").evaluate(test_calls)
        if has_both_classes
        else None
    )
    return metrics.asDict() | {"area_under_roc": auc}
