"""Helpers for dense reports with a row for every member (sample or genome), including those with no data."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from strandloom.execution import materialize, prepare_for_skew_join, get_parallelism
from strandloom.operators.ordered import number_rows

MAX_INLINE_MEMBERS = 4096


def _inline_rows(rows: Iterable[Sequence], schema: StructType) -> Column:
    records_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return F.inline(F.from_json(F.lit(records_json), ArrayType(schema)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows in the JVM, without starting Python workers."""
    return spark.range(1, numPartitions=1).select(
        _inline_rows(
            rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    )


def _collect_if_small(members: DataFrame) -> list | None:
    """Collect the members, or return None if there are too many to inline in a query plan."""
    rows = members.limit(MAX_INLINE_MEMBERS + 1).collect()
    return rows if len(rows) <= MAX_INLINE_MEMBERS else None


def cross_join_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``members``, for results that need the full Cartesian product.

    A small member list is inlined as a literal that each task explodes locally. A large one is grouped
    into blocks of bounded size and joined to ``df`` with a salted equi-join.
    """
    member_rows = _collect_if_small(members)
    if member_rows is not None:
        return df.select("*", _inline_rows(member_rows, members.schema))
    members = materialize(members)
    n_blocks = math.ceil(members.count() / MAX_INLINE_MEMBERS)
    n_salts = get_parallelism(df.sparkSession)
    blocks = (
        members.groupBy(
            F.pmod(F.hash(*members.columns), F.lit(n_blocks)).alias("_block")
        )
        .agg(F.collect_list(F.struct(*members.columns)).alias("_members"))
        .selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS _salt")
    )
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(n_salts)))
    return (
        salted.selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS _block")
        .join(blocks.hint("merge"), ["_block", "_salt"])
        .select(*df.columns, F.inline("_members"))
    )


def fill_grid(df: DataFrame, members: DataFrame, values: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``members``, then left join ``values`` on the shared columns (null where unmatched)."""
    grid = cross_join_members(df, members)
    return grid.join(
        prepare_for_skew_join(values),
        [name for name in grid.columns if name in values.columns],
        "left",
    )


def index_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Assign a zero-based ``member_no`` to distinct members in sorted order, and return them with their count."""
    member_rows = _collect_if_small(members)
    if member_rows is None:
        numbered = number_rows(members, members.columns, "member_no", first=0)
        return (
            numbered.withColumn("member_no", F.col("member_no").cast("int")),
            numbered.count(),
        )
    schema = StructType(list(members.schema.fields)).add("member_no", "integer")
    return create_literal_df(
        members.sparkSession,
        ((*row, i) for i, row in enumerate(sorted(member_rows))),
        schema,
    ), len(member_rows)
