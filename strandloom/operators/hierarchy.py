"""Resolve parent-child relationships between gene model features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.execution import materialize, prepare_for_skew_join
from strandloom.functions.columns import columns
from strandloom.functions.gff import get_attribute
from strandloom.operators.traversal import Blocks, edges_on_cycles, nearest_sources


def feature_hierarchy(features: DataFrame) -> DataFrame:
    """Return each feature's ``depth`` below its nearest root, the root's line, and missing-parent and cycle flags.

    Many features may share an ID and many may reference it as their parent. To avoid a many-to-many join,
    links are traversed between IDs rather than features, with each ID keyed by its first line number.
    """
    parents = F.array_remove(F.split(get_attribute("attributes", "Parent"), ","), "")
    parent_refs = materialize(
        features.select("line_no", "id", F.explode_outer(parents).alias("parent"))
    )
    ids = prepare_for_skew_join(
        parent_refs.where("id IS NOT NULL").groupBy("id").agg(F.min("line_no"))
    )
    links = materialize(
        parent_refs.join(ids.toDF("id", "v"), "id", "left").join(
            ids.toDF("parent", "u"), "parent", "left"
        )
    )

    # Exclude leaf IDs from the traversal, since they have no children to propagate to.
    internal_edges = (
        links.select("u", "v")
        .dropna()
        .distinct()
        .join(links.selectExpr("u AS v").distinct(), "v", "left_semi")
    )
    blocks = Blocks.of(internal_edges)
    roots = links.where("parent IS NULL AND v IS NOT NULL").selectExpr(
        "v AS vertex", "0 AS hops", "line_no AS source"
    )
    nearest_root_expr = """min(CASE WHEN parent IS NULL THEN struct(0L AS hops, line_no AS source)
                          WHEN hops IS NOT NULL THEN struct(hops + 1 AS hops, source) END)"""
    return (
        links.join(
            prepare_for_skew_join(nearest_sources(blocks, roots)).withColumnRenamed(
                "vertex", "u"
            ),
            "u",
            "left",
        )
        .join(
            edges_on_cycles(blocks).withColumn("circular", F.lit(True)),
            ["u", "v"],
            "left",
        )
        .groupBy("line_no")
        .agg(
            *columns(
                f"{nearest_root_expr} AS root",
                "max(parent IS NOT NULL AND u IS NULL) AS lost_parent",
                "max(circular IS NOT NULL) AS in_cycle",
            )
        )
        .selectExpr(
            "line_no",
            "int(root.hops) AS depth",
            "root.source AS root_line",
            "lost_parent",
            "in_cycle",
        )
    )
