"""Read and write text files in parallel while preserving line order.

Output is a single file regardless of size, unless the caller requests part files. The path is then a directory
of numbered parts that concatenate to the full file, gzipped or not. All readers here accept either layout.
Gzipped output is block-compressed (BGZF), so it is splittable for downstream jobs.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strandloom.execution import materialize, get_parallelism
from strandloom.functions.columns import columns, to_tsv_line
from strandloom.operators.grids import create_literal_df
from strandloom.sources import bgzf
from strandloom.sources.text_parts import export_text_files
from strandloom.storage import Storage, literal_path

# Session config that makes every job write part files, avoiding a single-task copy of very large files.
TEXT_AS_PARTS_KEY = "spark.strandloom.textAsParts"


def resolve_text_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it exists, falling back to the same path with a ``.gz`` suffix."""
    for candidate in (str(path), f"{path}.gz"):
        if Storage(spark).exists(candidate):
            return candidate
    raise FileNotFoundError(f"neither {path} nor {path}.gz exists")


def read_text_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read files keyed by source name as ``(source, line_no, line)`` rows. Line numbers start at 1 in each file."""
    storage = Storage(spark)
    parts = [
        (source, i, part)
        for source, path in paths.items()
        for i, part in enumerate(storage.parts(path))
    ]
    # IDs are consecutive within a split. Materialize them so they stay stable across task retries.
    raw_lines = materialize(
        spark.read.text(
            sorted({literal_path(part) for _, _, part in parts})
        ).selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS id",
            "value AS line",
        )
    )
    preceding_splits = (
        Window.partitionBy("source")
        .orderBy("part_no", "split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = materialize(
        raw_lines.groupBy("uri", "split")
        .agg(*columns("min(id) AS first_id", "count(*) AS n_lines"))
        .withColumn(
            "file",
            F.expr(
                "regexp_replace(url_decode(replace(uri, '+', '%2B')), '^file:/+', 'file:/')"
            ),
        )
        .join(
            create_literal_df(spark, parts, "source string, part_no int, file string"),
            "file",
        )
        .select(
            "uri",
            "split",
            "source",
            (
                F.zeroifnull(F.sum("n_lines").over(preceding_splits))
                + 1
                - F.col("first_id")
            ).alias("shift"),
        )
    )
    return raw_lines.join(split_offsets, ["uri", "split"], "left").selectExpr(
        "source", "id + shift AS line_no", "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as ``(line_no, line)`` rows, falling back to ``<path>.gz`` if it does not exist."""
    return read_text_files(spark, {"": resolve_text_path(spark, path)}).drop("source")


def _should_write_parts(spark: SparkSession, as_parts: bool | None) -> bool:
    return (
        spark.conf.get(TEXT_AS_PARTS_KEY, "false").lower() == "true"
        if as_parts is None
        else as_parts
    )


def write_files(
    lines: DataFrame,
    folder: str,
    order: Sequence[str | Column],
    as_parts: bool | None = None,
) -> None:
    """Write each ``line`` to its ``file``, a new path within ``folder`` that is gzipped if it ends in ``.gz``.

    Lines are sorted globally using range partitioning. Each file is then written by a single task, unless
    ``as_parts`` is set. A long line may span several rows, with ``continued`` set to true on all but the
    last. For uncompressed files, such a line is only reassembled in the task that writes it.
    """
    spark = lines.sparkSession
    export_text_files(
        lines.orderBy("file", *order),
        folder,
        None if _should_write_parts(spark, as_parts) else get_parallelism(spark),
    )


def write_text_blocks(blocks: DataFrame, folder: str, order: Sequence[str]) -> None:
    """Write rows that each hold many lines, as in ``write_files``.

    There are few enough rows to sort in each file's writer task, which avoids a shuffle.
    """
    if _should_write_parts(blocks.sparkSession, None):
        write_files(blocks, folder, order)
    else:
        export_text_files(
            blocks, folder, get_parallelism(blocks.sparkSession), order=order
        )


def _write_single_file(
    sorted_lines: DataFrame, path: str, as_parts: bool | None
) -> None:
    storage = Storage(sorted_lines.sparkSession)
    folder, _, name = storage.qualified(path).rpartition("/")
    storage.require_free(path)
    n_writers = None if _should_write_parts(sorted_lines.sparkSession, as_parts) else 1
    export_text_files(
        sorted_lines.withColumn("file", F.lit(name)),
        folder,
        n_writers,
        name.endswith(".gz"),
    )
    if not storage.exists(path):
        storage.create(path, bgzf.compress(b"") if name.endswith(".gz") else b"")


def write_file(
    lines: DataFrame,
    path: str,
    order: Sequence[str | Column],
    as_parts: bool | None = None,
) -> None:
    """Write lines to one new file, as in ``write_files``. Empty input produces an empty file."""
    _write_single_file(lines.orderBy(*order), path, as_parts)


def union_sections(*sections: DataFrame) -> DataFrame:
    """Union a file's sections, adding a ``section`` index column to sort by."""
    numbered = [df.withColumn("section", F.lit(i)) for i, df in enumerate(sections)]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered
    )


def literal_lines(spark: SparkSession, *lines: str) -> DataFrame:
    """Create a section of constant lines, such as a header."""
    return create_literal_df(spark, [("\n".join(lines),)], "line string")


def _format_report_lines(rows: DataFrame) -> DataFrame:
    body = rows.select(
        F.struct(*rows.columns).alias("rank"),
        to_tsv_line(*map(F.col, rows.columns)).alias("line"),
    )
    return union_sections(
        literal_lines(rows.sparkSession, "\t".join(rows.columns)), body
    )


def write_report(rows: DataFrame, path: str) -> None:
    """Write a DataFrame of any size as TSV with a header, sorted by all columns."""
    write_file(_format_report_lines(rows), path, ["section", "rank"])


def write_summary(rows: DataFrame, path: str) -> None:
    """Write a small TSV report (a few rows per sample or genome), sorted in one task and always as a single file."""
    _write_single_file(
        _format_report_lines(rows)
        .repartition(1)
        .sortWithinPartitions("section", "rank"),
        path,
        as_parts=False,
    )
