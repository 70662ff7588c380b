"""Versioned Parquet stores read by downstream jobs and later runs.

Stores are append-only. Each write creates a new version directory and commits it by writing a marker file
last, so a failed job leaves the store unchanged and readers never see a partial update.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strandloom import schemas
from strandloom.errors import MissingOutputError
from strandloom.execution import COMPRESSION_OPTIONS, run_concurrently, write_table
from strandloom.functions.filenames import safe_name
from strandloom.operators.graph import Graph, path_lengths, step_offsets
from strandloom.operators.grids import create_literal_df
from strandloom.operators.index import GraphIndex, IndexSettings, index_graph
from strandloom.storage import Storage, literal_path

FINISHED_MARKER = "_FINISHED"

# Sidecar file listing the earlier versions that a snapshot omits because they were uncommitted when it was taken.
_MISSING_ENTRIES_FILE = "lacking.json"


def read_folders(
    spark: SparkSession, folders: list[str], schema: str | StructType, **options: bool
) -> DataFrame:
    """Read Parquet data from zero or more directories."""
    if not folders:
        return create_literal_df(spark, [], schema).limit(0)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*map(literal_path, folders))
    )


def _require_finished(spark: SparkSession, folder: str, output_name: str) -> None:
    if not Storage(spark).exists(f"{folder}/{FINISHED_MARKER}"):
        raise MissingOutputError(f"there is no finished {output_name} in {folder}")


class VersionedFolder:
    """A directory of write-once versions named ``v1``, ``v2``, and so on."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self._storage = Storage(spark)

    def numbers(self) -> list[int]:
        """Return all allocated version numbers in ascending order."""
        return sorted(
            int(name[1:])
            for name in self._storage.children(self.folder)
            if name[0] == "v" and name[1:].isdigit()
        )

    def path(self, version: int) -> str:
        return f"{self.folder}/v{version}"

    def is_finished(self, version: int) -> bool:
        return self._storage.exists(f"{self.path(version)}/{FINISHED_MARKER}")

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for version in filter(self.is_finished, reversed(self.numbers())):
            return self.path(version)
        raise MissingOutputError(
            f"there is no finished output in {self.folder}; run the job that writes it first"
        )

    @contextmanager
    def new(self) -> Iterator[str]:
        """Allocate the next version directory and commit it only if the block exits without an error."""
        folder = self.path(max(self.numbers(), default=0) + 1)
        self._storage.create(f"{folder}/_STARTED")
        yield folder
        self._storage.create(f"{folder}/{FINISHED_MARKER}")


@dataclass(frozen=True)
class StoreUpdate:
    """An in-progress version of a ``SampleStore``."""

    folder: str
    tables: Mapping[str, str]
    summary: str

    def write(self, table: str, df: DataFrame, *extra_cols: str) -> StructType:
        """Write a table partitioned by sample. Any ``extra_cols`` are stored but hidden from the store's readers."""
        schema = StructType(
            [
                *StructType.fromDDL(self.tables[table]),
                *(df.schema[name] for name in extra_cols),
            ]
        )
        output_df = df.to(schema).withColumn("sample", safe_name("sample_id"))
        # Rebalance to coalesce small samples into few files while still splitting large ones.
        output_df.hint("rebalance", "sample").write.partitionBy("sample").parquet(
            f"{self.folder}/{table}"
        )
        return schema

    def written(self, table: str, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Write a table and read it back, so it can be summarized without materializing a second copy."""
        schema = self.write(table, df, *extra_cols)
        return read_folders(
            df.sparkSession,
            [f"{self.folder}/{table}"],
            schema,
            recursiveFileLookup=True,
        )

    def publish(self, summary: DataFrame) -> None:
        """Write the summary listing the samples that this version replaces.

        A listed sample with no rows becomes empty. Rows of unlisted samples are ignored.
        """
        summary.to(StructType.fromDDL(self.summary)).write.parquet(
            f"{self.folder}/summary"
        )


def _newest(summaries: list[DataFrame]) -> DataFrame:
    if len(summaries) == 1:
        return summaries[0]
    combined_df = reduce(DataFrame.union, summaries)
    return (
        combined_df.groupBy("sample_id")
        .agg(F.max_by(F.struct("*"), "version").alias("row"))
        .select("row.*")
    )


class SampleStore:
    """Tables partitioned by sample, where writing a sample atomically replaces all of its previous rows.

    Each version also has one ``summary`` row per sample, and the latest of these identifies the version holding
    the sample's data. Every update after the first also writes a ``snapshot`` of all samples' latest summary rows, so
    readers never scan the full history. Sample IDs are stored in the rows as well as in partition paths, so they
    always round-trip unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_schemas: Mapping[str, str],
        summary: str,
    ):
        self.spark = spark
        self._versions = VersionedFolder(spark, folder)
        self._tables = table_schemas
        self._summary = summary

    @contextmanager
    def update(self) -> Iterator[StoreUpdate]:
        """Start a new version and commit it if the block exits without an error."""
        with self._versions.new() as folder:
            yield StoreUpdate(folder, self._tables, self._summary)
            version = int(folder.rpartition("/v")[2])
            if version > 1:
                summaries, uncommitted = self._history()
                _newest([*summaries, self._summary_of(version)]).write.parquet(
                    f"{folder}/snapshot"
                )
                missing_versions_json = json.dumps(
                    [other for other in uncommitted if other < version]
                )
                Storage(self.spark).create(
                    f"{folder}/{_MISSING_ENTRIES_FILE}", missing_versions_json.encode()
                )

    def put(self, summary: DataFrame, **tables: DataFrame) -> None:
        """Upsert the samples in ``summary``, replacing their data with their rows in ``tables``, which may be empty."""
        with self.update() as update:
            writes = (partial(update.write, name, df) for name, df in tables.items())
            run_concurrently(self.spark, *writes, partial(update.publish, summary))

    def compact(self) -> None:
        """Rewrite all current rows into a single new version that supersedes all earlier ones.

        This replaces every sample, so it should not run concurrently with another update.
        """
        self.put(self.samples(), **{table: self.read(table) for table in self._tables})

    def _summary_of(self, version: int) -> DataFrame:
        folders = [f"{self._versions.path(version)}/summary"] if version else []
        return read_folders(self.spark, folders, self._summary).withColumn(
            "version", F.lit(version)
        )

    def _history(self) -> tuple[list[DataFrame], list[int]]:
        """Return the DataFrames needed to find each sample's latest summary row, and the uncommitted versions."""
        storage = Storage(self.spark)
        remaining = self._versions.numbers()
        summaries = []
        uncommitted = []
        while remaining:
            folder = self._versions.path(version := remaining.pop())
            if not self._versions.is_finished(version):
                uncommitted.append(version)
            elif not summaries and storage.exists(f"{folder}/{_MISSING_ENTRIES_FILE}"):
                summaries.append(
                    read_folders(
                        self.spark,
                        [f"{folder}/snapshot"],
                        f"{self._summary}, version int",
                    )
                )
                remaining = json.loads(
                    storage.read_small(f"{folder}/{_MISSING_ENTRIES_FILE}")
                )
            else:
                summaries.append(self._summary_of(version))
        return summaries, uncommitted

    def _current(self) -> DataFrame:
        """Return the latest summary row for each sample, with its ``version``."""
        return _newest(self._history()[0] or [self._summary_of(0)])

    def read(self, table: str, ignore_corrupt_files: bool = False) -> DataFrame:
        """Read the current rows of a table. Superseded partitions are neither listed nor scanned."""
        storage = Storage(self.spark)
        folders = []
        partitions_by_folder = defaultdict(set)
        for version, sample in (
            self._current().select("version", safe_name("sample_id")).collect()
        ):
            partitions_by_folder[f"{self._versions.path(version)}/{table}"].add(
                f"sample={sample}"
            )
        for folder, partitions in partitions_by_folder.items():
            folders += [
                f"{folder}/{name}"
                for name in storage.children(folder)
                if unquote(name) in partitions
            ]
        return read_folders(
            self.spark,
            folders,
            self._tables[table],
            ignoreCorruptFiles=ignore_corrupt_files,
        )

    def samples(self) -> DataFrame:
        """Return the current summary row for each stored sample."""
        return self._current().drop("version")


def fastq_store(spark: SparkSession, folder: str) -> SampleStore:
    """Return the store of ingested reads, partitioned by sample."""
    return SampleStore(
        spark,
        folder,
        {"reads": schemas.READS},
        "sample_id string, paired boolean, n_reads bigint",
    )


def alignment_store(spark: SparkSession, folder: str) -> SampleStore:
    """Return the store of alignments, partitioned by sample."""
    return SampleStore(
        spark,
        folder,
        {"alignments": schemas.ALIGNMENTS},
        "sample_id string, n_reads bigint, n_mapped bigint",
    )


def coverage_store(spark: SparkSession, folder: str) -> SampleStore:
    """Return the store of node, edge and per-base coverage by sample. Summary totals let readers detect data loss."""
    table_schemas = {
        "nodes": schemas.NODE_COVERAGE,
        "edges": schemas.EDGE_COVERAGE,
        "bases": schemas.BASE_COVERAGE,
    }
    return SampleStore(
        spark,
        folder,
        table_schemas,
        "sample_id string, covered_bp bigint, n_crossings bigint",
    )


def call_store(spark: SparkSession, folder: str) -> SampleStore:
    """Return the store of a cohort's VCF records, partitioned by sample.

    It also tracks the timestamp of each sample's latest file and, if known, the source file for each contig.
    """
    covers_schema = "sample_id string, chrom string, written_at timestamp, file string"
    table_schemas = {"records": schemas.VCF_RECORDS, "covers": covers_schema}
    return SampleStore(
        spark, folder, table_schemas, "sample_id string, written_at timestamp"
    )


def save_graph(graph: Graph, folder: str) -> Graph:
    """Write nodes, edges, paths and steps with their offsets to a new directory, and return the stored graph."""

    def write_steps_and_paths() -> DataFrame:
        steps = write_table(step_offsets(graph), f"{folder}/steps")
        write_table(
            path_lengths(Graph(graph.nodes, graph.edges, steps)), f"{folder}/paths"
        )
        return steps

    saved_tables = run_concurrently(
        graph.spark,
        partial(write_table, graph.nodes, f"{folder}/nodes"),
        partial(write_table, graph.edges, f"{folder}/edges"),
        write_steps_and_paths,
        lambda: (
            None if graph.names is None else write_table(graph.names, f"{folder}/names")
        ),
    )
    Storage(graph.spark).create(f"{folder}/{FINISHED_MARKER}")
    return Graph(*saved_tables)


def load_graph(spark: SparkSession, folder: str) -> Graph:
    """Load a graph written by ``save_graph``."""
    _require_finished(spark, folder, "graph")
    table_schemas = {
        "nodes": schemas.NODES,
        "edges": schemas.EDGES,
        "steps": schemas.LOCATED_STEPS,
    }
    if Storage(spark).exists(f"{folder}/names"):
        table_schemas["names"] = schemas.SEGMENT_NAMES
    return Graph(
        *(
            read_folders(spark, [f"{folder}/{name}"], schema)
            for name, schema in table_schemas.items()
        )
    )


def save_index(graph: Graph, settings: IndexSettings, folder: str) -> GraphIndex:
    """Build a graph's mapping index directly in a new directory, including step offsets for distance lookups."""
    graph_with_offsets = Graph(
        graph.nodes,
        graph.edges,
        write_table(step_offsets(graph), f"{folder}/step_offsets"),
    )
    index = index_graph(
        graph_with_offsets,
        settings,
        lambda df, name: write_table(df, f"{folder}/{name}", COMPRESSION_OPTIONS),
    )
    storage = Storage(graph.spark)
    storage.create(
        f"{folder}/settings.json",
        json.dumps(asdict(settings) | {"n_tiles": index.n_tiles}).encode(),
    )
    storage.create(f"{folder}/{FINISHED_MARKER}")
    return index


def load_index(spark: SparkSession, folder: str) -> GraphIndex:
    """Load an index written by ``save_index``, with the settings it was built with."""
    _require_finished(spark, folder, "index")
    metadata = json.loads(Storage(spark).read_small(f"{folder}/settings.json"))
    if "n_tiles" not in metadata:
        raise MissingOutputError(
            f"the index in {folder} has an older layout; build it again"
        )
    n_tiles = metadata.pop("n_tiles")
    settings = IndexSettings(**metadata)
    table_schemas = {
        "haplotypes": schemas.HAPLOTYPE_TILES,
        "minimizers": schemas.MINIMIZERS,
        "postings": schemas.POSTINGS,
    }
    if settings.share_walks:
        table_schemas["contexts"] = schemas.CONTEXTS
    tables = (
        read_folders(spark, [f"{folder}/{name}"], schema)
        for name, schema in table_schemas.items()
    )
    return GraphIndex(settings, n_tiles, *tables)
