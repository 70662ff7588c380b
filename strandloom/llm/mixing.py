"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Each source's documents are assigned consecutive intervals whose lengths are their expected copy counts. The
intervals are shifted by one random offset, and a document is emitted once per integer in its interval
(Madow 1949), so its copy count is the expected value rounded up or down. Because documents are sorted by size,
each source deviates from its target by less than the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.execution import materialize_and_cleanup, materialize
from strandloom.llm.prefix_sums import prefix_sums
from strandloom.llm.words import word_count

# Sum expected copies as decimals so that the results do not depend on partitioning.
_COPIES_TYPE = "decimal(18, 12)"
_OFFSET_STEPS = 10**9

Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for sources missing from ``weights``."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = prefix_sums(
            sources, F.lit(True), [F.asc_nulls_last("source")], {"rank": F.lit(1)}
        )
        weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        )

    return assign_weights


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for allocating ``budget`` times the corpus word count across sources by weight.

    ``weighting`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. Each source is capped
    at ``max_repeats`` times its own word count, and any excess is redistributed to the others by weight.
    If all sources are capped, the mixture stays below the budget.
    """

    weighting: Weighting
    budget: float = 1.0
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_repeats < 1:
            raise InputError(
                "a mixture needs a budget of 0 or more and at least 1 repeat"
            )


def compute_source_targets(sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Aggregate ``size`` by ``source`` and return each source's ``source_size`` and ``target``.

    Uses water-filling: the words per unit of weight increase until no further source reaches its cap.
    Each iteration runs one aggregation.
    """
    totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(mixture.weighting(totals))
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * float(mixture.max_repeats)
    level = 0.0
    while True:
        is_capped = capacity <= level * weight
        remaining_budget = mixture.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source",
                "source_size",
                F.least(capacity, level * weight).alias("target"),
            )
        level = next_level


def add_systematic_copy_counts(
    df: DataFrame,
    group_key: Column,
    order_by: Sequence[Column],
    expected_copies: Column,
    seed: int,
) -> DataFrame:
    """Add a ``copies`` column that rounds ``expected_copies`` up or down by systematic sampling within each group."""
    length = expected_copies.cast(_COPIES_TYPE)
    offset = (
        F.pmod(F.xxhash64(group_key, F.lit(seed)), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    ).cast(_COPIES_TYPE)
    end = F.col("line_end").cast("decimal(30, 12)") + offset
    intervals = prefix_sums(df, group_key, order_by, {"line_end": length})
    return intervals.withColumn(
        "copies", (F.floor(end) - F.floor(end - length)).cast("bigint")
    ).drop("line_end")


def _row_key(docs: DataFrame) -> Column:
    """Build a join key from the ID and a row hash, to distinguish rows with duplicate or null IDs."""
    other_columns = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    content_hash = F.xxhash64(
        "text", F.isnull("text"), F.struct(*other_columns).cast("string")
    )
    return F.struct("doc_id", content_hash.alias("content"))


def _build_sampling_plan(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    sizes = materialize(
        docs.select(
            _row_key(docs).alias("key"), "source", word_count("text").alias("size")
        )
    )
    targets = compute_source_targets(sizes, mixture).withColumnRenamed(
        "source", "of_source"
    )
    sizes_with_targets = sizes.join(
        targets, F.col("source").eqNullSafe(F.col("of_source"))
    ).drop("of_source")
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    order_by = [
        F.col("size"),
        F.xxhash64("key.doc_id", F.lit(mixture.seed)),
        F.col("key"),
    ]
    return add_systematic_copy_counts(
        sizes_with_targets, F.col("source"), order_by, expected_copies, mixture.seed
    )


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``size`` (in words), ``source_size``, ``target``, ``taken``, ``source`` and ``copies``.

    Null and empty texts have size 0, and a source with no words gets no copies. A null source is treated like
    any other. Documents are never truncated. Ties in size are broken by a seeded hash of the ID, so results
    are deterministic. Duplicate rows and rows with a null ID each count. Other columns do not affect the
    result, and empty input returns an empty plan.
    """
    return _build_sampling_plan(docs, mixture).selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Resample ``docs`` according to the copy counts from ``plan_mix``, preserving all columns."""

    def sum_copies_by_key() -> DataFrame:
        return (
            _build_sampling_plan(docs, mixture)
            .groupBy("key")
            .agg(F.sum("copies").alias("copies"))
            .where("copies > 0")
        )

    copy_counts = materialize_and_cleanup(docs.sparkSession, sum_copies_by_key)
    distinct_docs = docs.select(
        _row_key(docs).alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return (
        distinct_docs.join(copy_counts, "key")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
