"""Variant sites, where paths diverge from the reference genome and rejoin it, and their allele sequences.

The *backbone* is the set of nodes that the reference visits exactly once, so each has a unique position.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandloom.execution import materialize, prepare_for_skew_join
from strandloom.functions.columns import columns
from strandloom.functions.dna import orient_sequence
from strandloom.functions.walks import (
    canonical_edge,
    path_in_genome,
    path_contig,
    path_genome,
    path_hap,
    format_step,
    parse_walk,
)
from strandloom.operators import ordered
from strandloom.operators.graph import Graph, haplotypes, step_offsets
from strandloom.operators.grids import fill_grid
from strandloom.operators.intervals import merge_overlaps, overlap_join, explode_bins
from strandloom.schemas import NESTING_COLUMNS, SITE_KEY

_STEPS_PER_BIN = 16
_CROSSING_KEYS = ("path", "after_step", "before_step", "mirrored")
_COLLINEAR_SQL = """contig = next.contig AND reversed = next.reversed
                AND if(reversed, next.ref_start < ref_start, next.ref_start > ref_start)"""


@dataclass(frozen=True)
class AlleleCatalog:
    """The alleles of all polymorphic sites. Sites are keyed by ``(contig, start_pos)``.

    ``alleles`` has one row per allele with its walk, its sequence and a representative crossing; allele 0
    is the reference allele. ``crossings`` has one row per traversal of a site by a path, with its allele.
    """

    alleles: DataFrame
    crossings: DataFrame

    @cached_property
    def edges(self) -> DataFrame:
        """The edges along each allele, materialized on first access."""
        return allele_edges(self.alleles)


def backbone(graph: Graph, reference: str) -> DataFrame:
    """Return each backbone node with its reference ``contig``, range and orientation."""
    steps = step_offsets(graph.only_paths_of(reference))
    repeated_nodes = (
        graph.steps.where(path_in_genome(reference))
        .groupBy("node_id")
        .count()
        .where("count > 1")
    )
    return steps.join(
        prepare_for_skew_join(repeated_nodes), "node_id", "left_anti"
    ).select(
        "node_id",
        path_contig(),
        *columns("start_pos AS ref_start", "end_pos AS ref_end", "rev AS ref_rev"),
    )


def _backbone_hops(
    steps: DataFrame, backbone_nodes: DataFrame, condition: str
) -> DataFrame:
    """Pair each backbone step with the ``next`` one on its path, keeping pairs that match the SQL ``condition``."""
    backbone_steps = steps.join(backbone_nodes, "node_id").withColumn(
        "reversed", F.expr("rev != ref_rev")
    )
    fields = ["step_no", "node_id", "contig", "ref_start", "ref_end", "reversed"]
    return ordered.with_neighbours(
        backbone_steps, ["path"], "step_no", fields, f"next IS NOT NULL AND {condition}"
    )


def _find_oriented_sites(graph: Graph, reference: str) -> DataFrame:
    """Find variant sites, including the reference orientation of both boundary nodes."""
    backbone_nodes = materialize(backbone(graph, reference))
    has_gap = "next.step_no > step_no + 1 OR least(ref_end, next.ref_end) < greatest(ref_start, next.ref_start)"
    excursions = _backbone_hops(
        graph.steps, backbone_nodes, f"{_COLLINEAR_SQL} AND ({has_gap})"
    ).selectExpr(
        "contig",
        "least(ref_start, next.ref_start) AS lo",
        "greatest(ref_start, next.ref_start) AS hi",
        "1 AS weight",
    )
    left_boundaries = backbone_nodes.selectExpr(
        "contig",
        "ref_start AS lo",
        "ref_end AS start_pos",
        "node_id AS left_node",
        "ref_rev AS left_rev",
    )
    right_boundaries = backbone_nodes.selectExpr(
        "contig", "ref_start AS hi", "node_id AS right_node", "ref_rev AS right_rev"
    )
    return (
        merge_overlaps(excursions, ["contig"])
        .join(left_boundaries, ["lo", "contig"])
        .join(right_boundaries, ["hi", "contig"])
        .selectExpr(
            *SITE_KEY,
            "hi AS end_pos",
            "left_node",
            "right_node",
            "weight AS n_excursions",
            "left_rev",
            "right_rev",
        )
    )


def find_sites(graph: Graph, reference: str) -> DataFrame:
    """Find the top-level bubbles, with their boundary nodes and reference ranges.

    An *excursion* is a subpath that diverges from the reference between one backbone node and a later
    one on the same contig and strand. Overlapping excursions are merged into one site.
    """
    return _find_oriented_sites(graph, reference).drop("left_rev", "right_rev")


def path_breakpoints(graph: Graph, reference: str) -> DataFrame:
    """Find non-collinear backbone hops, which form no site: translocations, inversions and backward jumps."""
    graph = graph.with_offsets()
    non_ref_steps = graph.steps.where(~path_in_genome(reference))
    backbone_nodes = prepare_for_skew_join(backbone(graph, reference))
    return _backbone_hops(
        non_ref_steps, backbone_nodes, f"NOT ({_COLLINEAR_SQL})"
    ).selectExpr(
        "path",
        "step_no",
        "end_pos AS pos",
        """CASE WHEN contig != next.contig THEN 'translocation'
                WHEN reversed != next.reversed THEN 'inversion'
                ELSE 'back_jump' END AS kind""",
        "node_id AS from_node",
        "next.node_id AS to_node",
        "contig AS from_contig",
        "next.contig AS to_contig",
    )


def site_crossings(
    sites: DataFrame, steps: DataFrame, keys: tuple[str, ...] = SITE_KEY
) -> DataFrame:
    """Find each subpath from one boundary node of a site to the other that visits neither in between.

    A crossing lies strictly between ``after_step`` and ``before_step``, and is ``mirrored`` if it runs
    from the right boundary to the left one.
    """
    boundaries = sites.selectExpr(
        *keys,
        "stack(2, left_node, left_rev, true, right_node, right_rev, false) AS (node_id, site_rev, is_left)",
    )
    visits = (
        steps.select("path", "step_no", "node_id", "rev")
        .join(boundaries, "node_id")
        .selectExpr(*keys, "path", "step_no", "is_left", "rev != site_rev AS mirrored")
    )
    is_crossing = (
        "is_left != mirrored AND next.is_left = mirrored AND next.mirrored = mirrored"
    )
    # A window partition holds only one path's visits to two nodes, so it needs no bucketing,
    # which avoids a second shuffle for the bucket boundaries.
    path_window = Window.partitionBy(*reversed(keys), "path").orderBy("step_no")
    next_visit = F.lead(F.struct("step_no", "is_left", "mirrored")).over(path_window)
    entries = visits.withColumn("next", next_visit).where(is_crossing)
    return entries.selectExpr(
        *keys,
        "path",
        "step_no AS after_step",
        "next.step_no AS before_step",
        "mirrored",
    )


def crossing_steps(crossings: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the steps of each crossing, oriented from the site's left boundary and indexed by ``place``.

    The left boundary step is included at index 0, so that even a crossing without inner steps has a row.
    """
    step_range = ("after_step + int(mirrored)", "before_step + int(mirrored)")
    matched_steps = overlap_join(
        crossings,
        steps,
        ["path"],
        step_range,
        ("step_no", "step_no + 1"),
        _STEPS_PER_BIN,
    )
    step_index = F.expr("if(mirrored, before_step - step_no, step_no - after_step)")
    return matched_steps.withColumns(
        {"place": step_index, "rev": F.expr("rev != mirrored")}
    )


def walk_key() -> Column:
    """Return an aggregate over ``crossing_steps`` that computes a 128-bit fingerprint of a walk of any length."""
    return F.expr(
        "struct(bit_xor(xxhash64(place, node_id, rev)), bit_xor(xxhash64(rev, node_id, place))) AS walk_key"
    )


def _with_allele_sequences(
    alleles: DataFrame, site_steps: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add the ``walk`` of each row's crossing, and ``padded``, its sequence prefixed with the base before the site.

    The join to ``site_steps`` is bucketed by step index, so that a long crossing does not become a hot key.
    """
    bases_sql = (
        "CASE WHEN place > 0 THEN seq WHEN rev THEN left(seq, 1) ELSE right(seq, 1) END"
    )
    bucketed_steps = site_steps.withColumn(
        "bucket", F.expr(f"place div {ordered.BUCKET_WIDTH}")
    )
    chunks = (
        explode_bins(
            alleles, ("0L", "before_step - after_step"), ordered.BUCKET_WIDTH, "bucket"
        )
        .join(bucketed_steps, ["bucket", *SITE_KEY, *_CROSSING_KEYS])
        .join(nodes, "node_id", "left")
        .withColumn("walk", F.when(F.col("place") > 0, format_step("node_id", "rev")))
        .withColumn("padded", orient_sequence(bases_sql, "rev"))
    )
    return ordered.concat_in_order(chunks, alleles.columns, "place", ["walk", "padded"])


def build_allele_catalog(graph: Graph, reference: str) -> AlleleCatalog:
    """Build a catalog of the distinct walks through each top-level site."""
    return build_catalog_for_sites(
        materialize(_find_oriented_sites(graph, reference)), graph, reference
    )


def build_catalog_for_sites(
    sites: DataFrame, graph: Graph, reference: str
) -> AlleleCatalog:
    """Build a catalog of the distinct walks through the given sites, which must be bounded by backbone nodes.

    The reference allele comes first; the rest are numbered by length, sequence and walk. Different walks with
    the same sequence remain separate alleles, because reads support them through different edges. Crossings are
    grouped by fingerprint and the sequence is built only once per allele, so a full walk is never used as a key.
    """
    steps = graph.steps.select("path", "step_no", "node_id", "rev")
    site_steps = materialize(
        crossing_steps(site_crossings(sites, steps), steps).drop("step_no")
    )
    walks = materialize(
        site_steps.groupBy(*reversed(SITE_KEY), *_CROSSING_KEYS).agg(walk_key())
    )
    distinct_walks = (
        walks.groupBy(*reversed(SITE_KEY), "walk_key")
        .agg(
            F.count("*").alias("n_crossings"),
            F.size(F.collect_set(F.struct(path_genome(), path_hap())))
            .cast("bigint")
            .alias("n_haplotypes"),
            F.max(path_in_genome(reference)).alias("is_reference"),
            F.min(F.struct(*_CROSSING_KEYS)).alias("example"),
        )
        .select("*", "example.*")
        .drop("example")
    )
    site_window = Window.partitionBy("start_pos", "contig")
    rank_window = site_window.orderBy(
        F.desc("is_reference"), F.octet_length("seq"), "seq", "walk"
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    alleles = materialize(
        _with_allele_sequences(distinct_walks, site_steps, graph.nodes)
        .withColumns(
            {
                "base_before": F.expr("left(padded, 1)"),
                "seq": F.expr("substr(padded, 2)"),
            }
        )
        .withColumns(
            {
                "allele": F.row_number().over(rank_window) - 1,
                "n_alleles": F.count("*").over(unbounded_window).cast("int"),
                "has_reference": F.max("is_reference").over(unbounded_window),
            }
        )
        .where("n_alleles > 1 AND has_reference")
        .join(sites.drop("n_excursions"), list(SITE_KEY))
        .drop("padded", "is_reference", "has_reference")
    )
    crossings = walks.join(
        alleles.select(*SITE_KEY, "walk_key", "allele"), [*SITE_KEY, "walk_key"]
    )
    return AlleleCatalog(alleles, crossings.select(*SITE_KEY, "path", "allele"))


def site_alleles(catalog: AlleleCatalog) -> DataFrame:
    """Return each allele with its walk, its sequence, and its crossing and haplotype counts."""
    return catalog.alleles.select(
        *SITE_KEY, "allele", "walk", "seq", "n_crossings", "n_haplotypes"
    )


def allele_edges(alleles: DataFrame) -> DataFrame:
    """Return each allele's canonical edges, including those to both boundary nodes, and its edge count.

    Edges are derived from the allele's walk, so this needs neither the graph's paths nor a shuffle. The result
    is materialized because Spark's size estimates ignore the exploded rows and could trigger a broadcast.
    """
    sources = "array_prepend(inner, struct(left_node AS node_id, left_rev AS rev))"
    targets = "array_append(inner, struct(right_node AS node_id, right_rev AS rev))"
    return materialize(
        alleles.withColumn("inner", parse_walk("walk"))
        .selectExpr(
            *SITE_KEY,
            "allele",
            "size(inner) + 1 AS n_edges",
            f"arrays_zip({sources}, {targets}) AS edges",
        )
        .selectExpr(*SITE_KEY, "allele", "n_edges", "inline(edges) AS (a, b)")
        .select(
            *canonical_edge("a.node_id", "a.rev", "b.node_id", "b.rev"),
            *SITE_KEY,
            "allele",
            "n_edges",
        )
    )


def site_records(alleles: DataFrame) -> DataFrame:
    """Format each site as VCF fields. If allele lengths differ, all are left-padded with the base before the site."""
    nesting_cols = [name for name in NESTING_COLUMNS if name in alleles.columns]
    sites = alleles.groupBy(*SITE_KEY, *nesting_cols).agg(
        *columns(
            "sort_array(collect_list(struct(allele, seq))).seq AS seqs",
            "if(min(octet_length(seq)) = max(octet_length(seq)), '', min(base_before)) AS padding",
        )
    )
    return sites.selectExpr(
        *SITE_KEY,
        *nesting_cols,
        "size(seqs) AS n_alleles",
        "contig AS chrom",
        "start_pos + 1 - length(padding) AS pos",
        "concat(padding, seqs[0]) AS ref_allele",
        "concat(padding, array_join(slice(seqs, 2, size(seqs)), concat(',', padding))) AS alt_alleles",
    )


def graph_variants(catalog: AlleleCatalog, graph: Graph, reference: str) -> DataFrame:
    """Return each non-reference haplotype's allele at each site, or null if it has none or several."""
    genotypes = catalog.crossings.groupBy(*SITE_KEY, path_genome(), path_hap()).agg(
        F.expr("if(min(allele) = max(allele), min(allele), NULL) AS gt")
    )
    non_ref_haplotypes = haplotypes(graph).where(F.col("genome") != reference)
    return fill_grid(
        site_records(catalog.alleles), non_ref_haplotypes, genotypes
    ).select("chrom", "pos", "genome", "hap", "ref_allele", "alt_alleles", "gt")


def structural_variants(
    catalog: AlleleCatalog, genes: DataFrame, min_length_change: int = 50
) -> DataFrame:
    """Find indels of at least ``min_length_change`` net bases, with their carriers and overlapping gene counts."""
    sv_alleles = catalog.alleles.selectExpr(
        *SITE_KEY,
        "allele",
        "end_pos",
        "octet_length(seq) - (end_pos - start_pos) AS length_change",
    )
    sv_alleles = sv_alleles.where(F.abs("length_change") >= min_length_change)
    carriers = (
        catalog.crossings.join(sv_alleles, [*SITE_KEY, "allele"])
        .groupBy(*sv_alleles.columns)
        .agg(F.sort_array(F.collect_set(path_genome())).alias("carriers"))
    )
    gene_ranges = genes.groupBy(
        *columns("seqid AS contig", "start_pos AS gene_start", "end_pos AS gene_end")
    ).count()
    gene_counts = (
        overlap_join(
            sv_alleles.select(*SITE_KEY, "end_pos").distinct(),
            gene_ranges,
            ["contig"],
            ("start_pos", "end_pos"),
            ("gene_start", "gene_end"),
        )
        .groupBy(*SITE_KEY)
        .agg(F.sum("count").alias("n_genes"))
    )
    return carriers.join(gene_counts, list(SITE_KEY), "left").selectExpr(
        *SITE_KEY,
        "allele",
        "end_pos",
        "if(length_change > 0, 'insertion', 'deletion') AS kind",
        "length_change",
        "carriers",
        "coalesce(n_genes, 0) AS n_genes",
    )
