"""Join and merge half-open intervals using equi-joins and window functions over fixed-width bins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.functions.columns import columns

BIN_WIDTH = 512
MERGE_WIDTH = 1 << 18

Range = tuple[str, str]


def explode_bins(
    df: DataFrame, bounds: Range, bin_width: int, bin_col: str = "_bin"
) -> DataFrame:
    """Explode each row into one row per bin its interval overlaps. An empty interval maps to the bin containing it."""
    start, end = bounds
    return df.selectExpr(
        "*",
        f"explode(sequence(({start}) div {bin_width}, greatest({start}, ({end}) - 1) div {bin_width})) AS {bin_col}",
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_range: Range,
    right_range: Range,
    bin_width: int | None = None,
) -> DataFrame:
    """Join rows with equal ``join_keys`` and overlapping intervals. Non-key column names must not collide.

    Each pair is kept only in the bin where its overlap starts, so no deduplication is needed. An empty
    interval matches the intervals that strictly contain it.
    """
    bin_width = bin_width or BIN_WIDTH
    (left_start, left_end), (right_start, right_end) = left_range, right_range
    return (
        explode_bins(left, left_range, bin_width)
        # Force a sort-merge join: Spark's size estimates ignore the exploded rows, so neither side is safe to broadcast.
        .hint("merge")
        .join(explode_bins(right, right_range, bin_width), ["_bin", *join_keys])
        .where(f"""{left_start} < {right_end} AND {right_start} < {left_end}
                AND _bin = greatest({left_start}, {right_start}) div {bin_width}""")
        .drop("_bin")
    )


def merge_overlaps(intervals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Transitively merge overlapping ``[lo, hi)`` intervals and sum their ``weight``.

    Adjacent intervals that do not overlap stay separate. The first pass merges the intervals within each
    bin. The second merges the results that cross a bin boundary, of which there are at most two per bin.
    """

    def merge_within_bins(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_keys, "_bin").orderBy("lo", "hi")
        previous_max_end = F.max("hi").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(
                "_opens",
                F.when(F.col("lo") < previous_max_end, None).otherwise(F.col("lo")),
            )
            .withColumn(
                "lo",
                F.max("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .groupBy(*group_keys, "_bin", "lo")
            .agg(*columns("max(hi) AS hi", "sum(weight) AS weight"))
        )

    per_start = intervals.groupBy(*group_keys, "lo").agg(
        *columns("max(hi) AS hi", "sum(weight) AS weight")
    )
    starts_in_bin = f"lo div {MERGE_WIDTH} = _bin"
    binned = explode_bins(per_start, ("lo", "hi"), MERGE_WIDTH).withColumn(
        "weight", F.expr(f"if({starts_in_bin}, weight, 0)")
    )
    partially_merged = merge_within_bins(binned).withColumn(
        "_bin",
        F.expr(f"if({starts_in_bin} AND (hi - 1) div {MERGE_WIDTH} = _bin, _bin, -1)"),
    )
    return merge_within_bins(partially_merged).drop("_bin")
