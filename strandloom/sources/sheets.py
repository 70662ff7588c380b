"""Read and write a run's sample sheet (CSV) and genome manifest (one name and path per line)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.functions.columns import to_tsv_line
from strandloom.operators.assemblies import manifest_entries
from strandloom.operators.ordered import number_rows
from strandloom.sources.locations import resolve_relative_path
from strandloom.sources.text import (
    literal_lines,
    union_sections,
    read_lines,
    write_file,
)
from strandloom.storage import Storage, literal_path

# Maps sample sheet headers to DataFrame column names.
SHEET_HEADER = {"SampleID": "sample_id", "R1": "r1", "R2": "r2"}


def _escape_csv_cell(name: str) -> Column:
    text = F.coalesce(F.col(name).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]|\A[\x00- ]'), quoted).otherwise(text)


def write_sample_sheet(
    samples: DataFrame, path: str, sort_col: str = "sample_id"
) -> None:
    """Write ``SampleID,R1,R2`` and any extra columns as CSV. Nulls are written as empty cells."""
    extra_cols = [name for name in samples.columns if name not in SHEET_HEADER.values()]
    header = literal_lines(samples.sparkSession, ",".join([*SHEET_HEADER, *extra_cols]))
    rows = samples.select(
        sort_col,
        F.concat_ws(
            ",", *map(_escape_csv_cell, [*SHEET_HEADER.values(), *extra_cols])
        ).alias("line"),
    )
    write_file(union_sections(header, rows), path, ["section", sort_col])


def read_sample_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sample sheet as string columns, plus a ``line_no`` that counts the header as line 1.

    Columns are matched by name. ``R2`` is optional, and extra columns are passed through.
    """
    parts = [literal_path(part) for part in Storage(spark).parts(path)]
    reader = spark.read.options(
        multiLine=True, escape='"', ignoreLeadingWhiteSpace=True
    )
    header = list(reader.csv(parts[0]).first() or ())
    if not {"SampleID", "R1"} <= set(header):
        raise InputError(f"the sample sheet {path} needs the columns SampleID and R1")
    column_names = [
        SHEET_HEADER.get(name, name or f"column_{i}")
        for i, name in enumerate(header, 1)
    ]
    raw_df = reader.schema(
        ", ".join(f"cell_{i} string" for i in range(len(column_names)))
    ).csv(parts)
    indexed_df = raw_df.selectExpr(
        "*", "_metadata.file_path AS part", "monotonically_increasing_id() AS id"
    )
    samples = (
        number_rows(indexed_df, ["part", "id"], "line_no")
        .where("line_no > 1")
        .select("line_no", *raw_df.columns)
        .toDF("line_no", *column_names)
    )
    return (
        samples
        if "r2" in column_names
        else samples.withColumn("r2", F.lit(None).cast("string"))
    )


def write_genome_manifest(entries: DataFrame, path: str) -> None:
    """Write each genome's name and absolute ``fasta_path`` as TSV, resolving paths against the manifest's directory."""
    absolute_path = F.regexp_replace(
        resolve_relative_path(entries.sparkSession, path, "fasta_path"), "^file:/+", "/"
    )
    write_file(
        entries.select("genome", to_tsv_line("genome", absolute_path).alias("line")),
        path,
        ["genome"],
    )


def read_genome_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(genome, fasta_path)`` entries as written and add the resolved path as ``location``."""
    return manifest_entries(read_lines(spark, path)).withColumn(
        "location", resolve_relative_path(spark, path, "fasta_path")
    )
