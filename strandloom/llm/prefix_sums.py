"""Cumulative sums over groups of any size, with a caller-defined row order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandloom.execution import materialize


def prefix_sums(
    df: DataFrame,
    group_key: Column,
    order_by: Sequence[Column],
    value_cols: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named column in ``value_cols``.

    Rows are evenly range-partitioned, so a skewed group is spread across partitions. Each partition computes
    local cumulative sums and adds the group's totals from preceding partitions. ``df`` is read twice, so
    materialize it first if it is expensive to compute.
    """
    partitioned = materialize(
        df.orderBy(group_key, *order_by).select(
            F.struct("*").alias("row"),
            F.struct(group_key.alias("value")).alias("group"),
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("place"),
            F.struct(*(col.alias(name) for name, col in value_cols.items())).alias(
                "amounts"
            ),
        )
    )
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = materialize(
        partitioned.groupBy("group", "range")
        .agg(
            F.struct(
                *(F.sum(F.col("amounts")[name]).alias(name) for name in value_cols)
            ).alias("totals")
        )
        .select(
            "group",
            "range",
            F.struct(
                *(
                    F.sum(F.col("totals")[name]).over(preceding_window).alias(name)
                    for name in value_cols
                )
            ).alias("carried"),
        )
    )
    running_window = (
        Window.partitionBy("group", "range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sums = (
        (
            F.coalesce(F.col("carried")[name], F.lit(0))
            + F.sum(F.col("amounts")[name]).over(running_window)
        ).alias(name)
        for name in value_cols
    )
    return partitioned.join(partition_offsets, ["group", "range"]).select(
        "row.*", *cumulative_sums
    )
