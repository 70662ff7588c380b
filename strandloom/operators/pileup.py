"""Call variants missing from the graph, using the alignment differences reported by a mapper.

All counts use node coordinates in the node's stored orientation, so they are consistent across
strands and paths.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandloom.execution import materialize, prepare_for_skew_join
from strandloom.functions.columns import prevent_inlining
from strandloom.functions.dna import orient_sequence
from strandloom.operators.coverage import base_coverage
from strandloom.operators.gaf import RECORD
from strandloom.operators.graph import Graph
from strandloom.operators.intervals import overlap_join
from strandloom.operators.sites import backbone

# One cs tag operation: a match, a substitution, an insertion or a deletion.
_CS_OPERATION_PATTERN = r"r':[0-9]{1,18}|\*[ACGTNacgtn]{2}|[+-][ACGTNacgtn]+'"
_TARGET_BASES_SQL = f"""CASE left(op, 1) WHEN ':' THEN least(bigint(substr(op, 2)), {2**32}) WHEN '*' THEN 1
                                     WHEN '-' THEN length(op) - 1 ELSE 0 END"""


def _filter_valid_records(alignments: DataFrame) -> DataFrame:
    """Keep mapped records whose cs tag parses completely into ``ops`` that cover exactly the aligned range."""
    return (
        alignments.where("steps IS NOT NULL")
        .withColumn(
            "ops",
            prevent_inlining(
                f"regexp_extract_all(differences, {_CS_OPERATION_PATTERN}, 0)"
            ),
        )
        .where(
            f"array_join(ops, '') = differences AND aggregate(ops, 0L, (n, op) -> n + {_TARGET_BASES_SQL}) = span"
        )
        .select(*RECORD, "span", "steps", "ops")
    )


def _extract_observations(records: DataFrame) -> DataFrame:
    """Explode records into per-base variant observations: the offset ``at``, the type ``mark`` and the ``bases``.

    An insertion is emitted for both flanking bases. In node orientation, it follows a base only if the
    ``rev`` flag of that base's step equals ``on_rev``.
    """
    preceding_ops = (
        Window.partitionBy(*RECORD)
        .orderBy("op_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_sql = """CASE left(op, 1)
        WHEN '*' THEN array(struct(0 AS shift, boolean(NULL) AS on_rev))
        WHEN '+' THEN array(struct(-1 AS shift, false AS on_rev), struct(0 AS shift, true AS on_rev))
        WHEN '-' THEN transform(sequence(0, length(op) - 2), no -> struct(no AS shift, boolean(NULL) AS on_rev)) END"""
    return (
        records.where("size(ops) > 1 OR NOT startswith(ops[0], ':')")
        .selectExpr(*RECORD, "posexplode(ops) AS (op_no, op)")
        .withColumn(
            "at", F.zeroifnull(F.sum(F.expr(_TARGET_BASES_SQL)).over(preceding_ops))
        )
        .selectExpr(
            *RECORD,
            "at",
            "replace(left(op, 1), '*') AS mark",
            "upper(CASE left(op, 1) WHEN '*' THEN right(op, 1) WHEN '+' THEN substr(op, 2) ELSE '' END) AS bases",
            f"inline({offsets_sql})",
        )
        .where("NOT contains(bases, 'N') AND at + shift >= 0")
        .selectExpr(*RECORD, "at + shift AS at", "mark", "bases", "on_rev")
    )


def novel_variants(
    alignments: DataFrame,
    graph: Graph,
    reference: str,
    min_reads: int = 3,
    min_percent: int = 20,
) -> DataFrame:
    """Call alleles supported by at least ``min_reads`` and ``min_percent`` of a sample's reads at a node position.

    An allele is a base, ``-`` for a deletion, or ``+`` and the bases inserted after the position. ``depth`` counts all
    covering reads, including deletions. ``chrom`` and ``pos`` are set if the reference visits the node exactly once.
    """
    records = materialize(_filter_valid_records(alignments))
    steps = records.selectExpr(*RECORD, "span", "inline(steps)").selectExpr(
        "*", "greatest(lo, 0) AS aligned_lo", "least(hi, span) AS aligned_hi"
    )
    alleles = materialize(
        overlap_join(
            _extract_observations(records),
            steps,
            RECORD,
            ("at", "at + 1"),
            ("aligned_lo", "aligned_hi"),
        )
        .where("(rev != on_rev) IS NOT TRUE")
        .groupBy(
            "node_id",
            "sample_id",
            F.expr("int(if(rev, hi - 1 - at, at - lo)) AS node_pos"),
            F.concat("mark", orient_sequence("bases", "rev")).alias("allele"),
        )
        .agg(F.count("*").alias("n_reads"))
        .where(F.col("n_reads") >= min_reads)
    )
    covered_intervals = steps.join(
        alleles, ["node_id", "sample_id"], "left_semi"
    ).selectExpr(
        "sample_id",
        "node_id",
        "int(if(rev, hi - aligned_hi, aligned_lo - lo)) AS node_start",
        "int(if(rev, hi - aligned_lo, aligned_hi - lo)) AS node_end",
    )
    allele_interval = "node_pos", "node_pos + 1"
    return (
        overlap_join(
            alleles,
            base_coverage(covered_intervals),
            ["node_id", "sample_id"],
            allele_interval,
            ("start_pos", "end_pos"),
        )
        .where(100 * F.col("n_reads") >= min_percent * F.col("depth"))
        .join(prepare_for_skew_join(backbone(graph, reference)), "node_id", "left")
        .selectExpr(
            "sample_id",
            "node_id",
            "node_pos",
            "allele",
            "n_reads",
            "depth",
            "contig AS chrom",
            "if(ref_rev, ref_end - node_pos, ref_start + node_pos + 1) AS pos",
        )
    )
