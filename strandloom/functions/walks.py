"""Column expressions for steps, walks, edges and path names.

A step is a node in forward or reverse-complement orientation, and a walk is an array of steps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from strandloom.functions.columns import Expression, to_column, columns


def format_step(node_id: Expression, rev: Expression) -> Column:
    """Format a step as ``>12`` (forward) or ``<12`` (reverse)."""
    return F.concat(
        F.when(to_column(rev), "<").otherwise(">"), to_column(node_id).cast("string")
    )


def format_walk(nodes: str) -> Column:
    """Format an array of signed node ids (negative for reverse) as a walk string such as ``>12<7``."""
    return F.expr(f"replace(concat('>', array_join({nodes}, '>')), '>-', '<')")


def format_steps(walk: str) -> Column:
    """Format an array of steps as a walk string such as ``>12<7``."""
    return F.array_join(
        F.transform(walk, lambda step: format_step(step["node_id"], step["rev"])), ""
    )


def parse_walk(text: str) -> Column:
    """Parse a walk string column into an array of steps. Non-numeric node names give a null ``node_id``."""
    return F.expr(
        f"""transform(regexp_extract_all({text}, '[<>][^<>]+', 0), step ->
                named_struct('node_id', try_cast(substr(step, 2) AS bigint), 'rev', startswith(step, '<')))"""
    )


def canonical_edge(
    src: str = "src",
    src_rev: str = "src_rev",
    dst: str = "dst",
    dst_rev: str = "dst_rev",
) -> list[Column]:
    """Return the four edge columns in canonical form, the smaller of the two equivalent representations.

    An edge from ``a`` to ``b`` is equivalent to an edge from reversed ``b`` to reversed ``a``.
    """
    should_flip = f"{dst} < {src} OR ({dst} = {src} AND {src_rev} AND {dst_rev})"
    return columns(
        f"if({should_flip}, {dst}, {src}) AS src",
        f"if({should_flip}, NOT {dst_rev}, {src_rev}) AS src_rev",
        f"if({should_flip}, {src}, {dst}) AS dst",
        f"if({should_flip}, NOT {src_rev}, {dst_rev}) AS dst_rev",
    )


def path_name(
    genome: Expression = "genome", hap: Expression = "0", contig: Expression = "contig"
) -> Column:
    """Build a path name of the form ``genome#hap#contig``."""
    return F.concat_ws(
        "#", to_column(genome), to_column(hap).cast("string"), to_column(contig)
    ).alias("path")


def path_genome(path: str = "path") -> Column:
    """Extract the genome from a path name."""
    return F.expr(f"substring_index({path}, '#', 1)").alias("genome")


def path_hap(path: str = "path") -> Column:
    """Extract the haplotype number from a path name."""
    return F.expr(
        f"try_cast(substring_index(substring_index({path}, '#', 2), '#', -1) AS int)"
    ).alias("hap")


def path_contig(path: str = "path") -> Column:
    """Extract the contig from a path name, ignoring the optional fourth field that identifies a contig fragment."""
    return F.expr(f"substring_index(substring_index({path}, '#', 3), '#', -1)").alias(
        "contig"
    )


def path_parts(path: str = "path") -> list[Column]:
    """Split a path name into genome, haplotype number and contig columns."""
    return [path_genome(path), path_hap(path), path_contig(path)]


def path_in_genome(genome: str) -> Column:
    """Check whether ``path`` belongs to a genome, using a prefix filter that is pushed down to the Parquet scan."""
    return F.col("path").startswith(f"{genome}#")
