"""Order-dependent operators for groups too large for one task, such as the steps of a chromosome.

A plain window sends a whole group to one task. These operators split each group into buckets of
``BUCKET_WIDTH`` positions, process the buckets in parallel, and resolve bucket boundaries in a second
window that sees at most two rows per bucket. That window is partitioned by ``_lane``: a bucket's first
and last rows go to the group's boundary partition, while interior rows stay partitioned by bucket.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandloom.execution import materialize

BUCKET_WIDTH = 1 << 14

_BOUNDARY_BUCKET = -1
_ROW_ID_BITS = 33

Condition = Callable[[str, str], str]


def _with_bucket(df: DataFrame, position: str) -> DataFrame:
    return df.withColumn("_bucket", F.expr(f"({position}) div {BUCKET_WIDTH}"))


def _over_clause(keys: Sequence[str], order_by: str, frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"


def running_totals(
    df: DataFrame, keys: Sequence[str], position: str, amounts: Mapping[str, str]
) -> DataFrame:
    """Add a running sum of each named amount per group, ordered by position and excluding the current row."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding_buckets = _over_clause(keys, "_bucket", frame)
    preceding_rows = _over_clause([*keys, "_bucket"], position, frame)
    bucketed = _with_bucket(df, position)
    bucket_offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*(F.expr(f"sum({amount}) AS _{name}") for name, amount in amounts.items()))
        .selectExpr(
            *keys,
            "_bucket",
            *(
                f"coalesce(sum(_{name}) {preceding_buckets}, 0) AS _{name}"
                for name in amounts
            ),
        )
    )
    # Apply the window first so the join can reuse its sort order. Joining first would make each task hold two sorts.
    partial_sums = bucketed.selectExpr(
        "*",
        *(
            f"coalesce(sum({amount}) {preceding_rows}, 0) AS _{name}_within"
            for name, amount in amounts.items()
        ),
    )
    totals = (f"_{name} + _{name}_within AS {name}" for name in amounts)
    return partial_sums.join(bucket_offsets, [*keys, "_bucket"], "left").selectExpr(
        *df.columns, *totals
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    fields: Sequence[str],
    where: str = "true",
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the adjacent rows' ``fields``, null at the ends of each group.

    Only rows matching the SQL condition ``where`` are returned. Most others are filtered out before the second shuffle.
    """
    row_struct = f"struct({', '.join(fields)})"
    bucket_window = _over_clause([*keys, "_bucket"], position)
    boundary_window = _over_clause([*keys, "_lane"], position)
    is_boundary = f"lag({position}) {bucket_window} IS NULL OR lead({position}) {bucket_window} IS NULL"
    return (
        _with_bucket(df, position)
        .selectExpr(
            "*",
            f"lag({row_struct}) {bucket_window} AS previous",
            f"lead({row_struct}) {bucket_window} AS next",
            f"if({is_boundary}, {_BOUNDARY_BUCKET}, _bucket) AS _lane",
        )
        .where(f"_lane = {_BOUNDARY_BUCKET} OR ({where})")
        .selectExpr(
            *df.columns,
            f"coalesce(previous, lag({row_struct}) {boundary_window}) AS previous",
            f"coalesce(next, lead({row_struct}) {boundary_window}) AS next",
        )
        .where(where)
    )


def asof_join_nearest(
    left: DataFrame, right: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """As-of join each left row to the last right row at or ``before`` it and the first right row ``after`` it.

    Both are structs of the right side's position and other non-key columns, or null if there is no match.
    """
    fields = [
        position,
        *(name for name in right.columns if name not in (*keys, position)),
    ]
    right_structs = right.select(*keys, position, F.struct(*fields).alias("_mark"))
    combined = _with_bucket(
        left.unionByName(right_structs, allowMissingColumns=True), position
    )
    bucket_window = _over_clause([*keys, "_bucket"], f"{position}, _mark IS NULL")
    group_window = _over_clause(keys, "_bucket")
    cross_bucket_matches = (
        combined.groupBy(*keys, "_bucket")
        .agg(F.min("_mark").alias("_first"), F.max("_mark").alias("_last"))
        .selectExpr(
            *keys,
            "_bucket",
            f"lag(_last) IGNORE NULLS {group_window} AS _before",
            f"lead(_first) IGNORE NULLS {group_window} AS _after",
        )
    )
    return (
        combined.join(cross_bucket_matches, [*keys, "_bucket"], "left")
        .selectExpr(
            "*",
            f"coalesce(lag(_mark) IGNORE NULLS {bucket_window}, _before) AS before",
            f"coalesce(lead(_mark) IGNORE NULLS {bucket_window}, _after) AS after",
        )
        .where("_mark IS NULL")
        .select(*left.columns, "before", "after")
    )


def _collapse_runs(
    runs: DataFrame,
    keys: Sequence[str],
    endpoint_cols: tuple[str, str],
    same_run: Condition,
) -> DataFrame:
    """Merge consecutive runs within each ``_lane``. ``endpoint_cols`` hold a run's first and last rows.

    Only runs that start or end a merged run are kept, so each ending run finds its start in the current
    or previous row. The first and last merged runs of each ``_lane`` move to the boundary partition.
    """
    first, last = endpoint_cols
    window = _over_clause([*keys, "_lane"], "_position")
    cumulative_window = _over_clause(
        [*keys, "_lane"], "_position", "ROWS UNBOUNDED PRECEDING"
    )
    run_start = (
        f"struct({first} AS row, _sum - total AS base, _previous IS NULL AS leads)"
    )
    return (
        runs.selectExpr(
            "*",
            f"lag({last}) {window} AS _previous",
            f"lead({first}) {window} AS _next",
            f"sum(total) {cumulative_window} AS _sum",
        )
        .selectExpr(
            "*",
            f"if({same_run('_previous', first)}, NULL, {run_start}) AS _opens",
            f"({same_run(last, '_next')}) IS NOT TRUE AS _closes",
        )
        .where("_opens IS NOT NULL OR _closes")
        .selectExpr("*", f"coalesce(_opens, lag(_opens) {window}) AS _opening")
        .where("_closes")
        .selectExpr(
            *keys,
            "_position",
            f"if(_opening.leads OR _next IS NULL, {_BOUNDARY_BUCKET}, _lane) AS _lane",
            "_opening.row AS first",
            f"{last} AS last",
            "_sum - _opening.base AS total",
        )
    )


def merge_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    fields: Sequence[str],
    same_run: Condition,
    weight: str = "1",
) -> DataFrame:
    """Collapse each group's rows into maximal runs (gaps and islands).

    ``same_run`` takes the names of two consecutive rows' structs of ``fields`` and returns the SQL
    condition under which they belong to one run. Each output row has the run's ``first`` and ``last``
    structs and the ``total`` of its rows' weights.
    """
    single_row_runs = _with_bucket(df, position).selectExpr(
        *keys,
        "_bucket AS _lane",
        f"{position} AS _position",
        f"struct(_bucket, {', '.join(fields)}) AS _row",
        f"{weight} AS total",
    )
    bucket_runs = _collapse_runs(
        single_row_runs,
        keys,
        ("_row", "_row"),
        lambda a, b: f"{a}._bucket = {b}._bucket AND ({same_run(a, b)})",
    )
    # A bucket's two boundary runs are already known to be separate, even if they satisfy same_run.
    merged_runs = _collapse_runs(
        bucket_runs,
        keys,
        ("first", "last"),
        lambda a, b: f"{a}._bucket < {b}._bucket AND ({same_run(a, b)})",
    )
    return merged_runs.select(*keys, "first", "last", "total")


def ordered_concat_agg(position: str, text: str) -> Column:
    """Return an aggregate that concatenates ``text`` in position order. Use only for groups of bounded size."""
    return F.expr(
        f"array_join(sort_array(collect_list(struct({position} AS at, {text} AS text))).text, '')"
    )


def concat_in_order(
    df: DataFrame, keys: Sequence[str], position: str, text_cols: Sequence[str]
) -> DataFrame:
    """Concatenate each text column into a single value per group, in position order. Nulls are skipped.

    Buckets are pre-aggregated, so the final task handles a few long strings instead of every row.
    """

    def concat_groups(parts: DataFrame, order_col: str, *group_cols: str) -> DataFrame:
        sorted_parts = F.expr(
            f"sort_array(collect_list(struct({order_col}, {', '.join(text_cols)}))) AS _pieces"
        )
        return (
            parts.groupBy(*group_cols)
            .agg(sorted_parts)
            .selectExpr(
                *group_cols,
                *(f"array_join(_pieces.{name}, '') AS {name}" for name in text_cols),
            )
        )

    return concat_groups(
        concat_groups(_with_bucket(df, position), position, *keys, "_bucket"),
        "_bucket",
        *keys,
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive global row numbers. ``order_by`` must have no ties. Only one count per partition is collected."""
    ranked = materialize(
        df.orderBy(*order_by).withColumn("_row", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_row", _ROW_ID_BITS).cast("int")
    counts = dict(ranked.groupBy(partition_id).count().collect())
    partition_offsets = list(
        accumulate(
            (counts.get(i, 0) for i in range(max(counts, default=0))), initial=first
        )
    )
    row_offset = F.col("_row").bitwiseAND((1 << _ROW_ID_BITS) - 1)
    return ranked.withColumn(
        output_col,
        F.from_json(F.lit(str(partition_offsets)), "array<bigint>")[partition_id]
        + row_offset,
    ).drop("_row")
