"""Streaming jobs over a mapping run's alignments. Rows are deduplicated no matter how late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strandloom import schemas
from strandloom.execution import run_concurrently, write_table
from strandloom.functions.columns import columns
from strandloom.operators.alignments import CONFIDENT_MAPQ
from strandloom.operators.coverage import aligned_steps, edge_coverage
from strandloom.operators.genotyping import allele_support, genotype
from strandloom.operators.graph import Graph
from strandloom.operators.sites import build_allele_catalog
from strandloom.schemas import EDGE_KEY, READ_KEY, SITE_KEY
from strandloom.sources.stores import read_folders
from strandloom.storage import Storage
from strandloom.streaming.changelog import ChangeLog
from strandloom.streaming.feeds import AVAILABLE_NOW, StreamSettings, start

NODES_PER_BUCKET = 1 << 20
COVERAGE_BUCKETS = 4096

_IS_MAPPED_EXPR = "(array_size(walk) > 0) IS TRUE"


class MappingProgress:
    """Tracks read counts, mapping rate and mapping quality per sample and UTC hour."""

    SCHEMA = "sample_id string, hour_start timestamp, n_reads bigint, n_mapped bigint, n_mapq30 bigint, mean_mapq double"

    def __init__(self, spark: SparkSession, work_dir: str):
        self._spark, self._work_dir = spark, work_dir
        self._table = ChangeLog(
            spark, f"{work_dir}/progress", self.SCHEMA, ["sample_id", "hour_start"]
        )

    def start(
        self, alignments: DataFrame, settings: StreamSettings = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a query that upserts the hourly aggregates affected by each micro-batch."""
        hourly_stats = (
            alignments.selectExpr(
                *READ_KEY,
                "mapq",
                f"{_IS_MAPPED_EXPR} AS mapped",
                "timestamp_seconds(floor(unix_seconds(aligned_at) / 3600) * 3600) AS hour_start",
            )
            .dropDuplicates(list(READ_KEY))
            .groupBy("sample_id", "hour_start")
            .agg(
                *columns(
                    "count(*) AS n_reads",
                    "count_if(mapped) AS n_mapped",
                    f"count_if(mapped AND mapq >= {CONFIDENT_MAPQ}) AS n_mapq30",
                    "avg(if(mapped, mapq, NULL)) AS mean_mapq",
                )
            )
        )
        return start(
            self._spark,
            hourly_stats.writeStream.outputMode("update").foreachBatch(
                self._table.apply
            ),
            self._work_dir,
            settings,
        )

    def read(self) -> DataFrame:
        """Return the current progress table."""
        return self._table.read()


class MatePairs:
    """Joins both mates of each read into one row, regardless of arrival order or delay."""

    SCHEMA = "sample_id string, read_id bigint, n_mapped int, pair_score bigint, min_mapq int, completed_at timestamp"

    def __init__(self, spark: SparkSession, work_dir: str):
        self._spark = spark
        self._work_dir = work_dir
        self._table = f"{work_dir}/pairs"

    def start(
        self, alignments: DataFrame, settings: StreamSettings = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a query that appends each pair exactly once, as soon as both mates have arrived."""
        mate_expr = f"struct(int({_IS_MAPPED_EXPR}) AS mapped, bigint(score) AS score, coalesce(mapq, 0) AS mapq, aligned_at)"
        first_mates, second_mates = (
            alignments.where(F.col("mate") == mate_number)
            .selectExpr("sample_id", "read_id", f"{mate_expr} AS {alias}")
            .dropDuplicates(["sample_id", "read_id"])
            for mate_number, alias in ((1, "a"), (2, "b"))
        )
        pairs = first_mates.join(second_mates, ["sample_id", "read_id"]).selectExpr(
            "sample_id",
            "read_id",
            "a.mapped + b.mapped AS n_mapped",
            "a.score + b.score AS pair_score",
            "least(a.mapq, b.mapq) AS min_mapq",
            "greatest(a.aligned_at, b.aligned_at) AS completed_at",
        )
        return start(
            self._spark,
            pairs.writeStream.format("parquet").option("path", self._table),
            self._work_dir,
            settings,
        )

    def read(self) -> DataFrame:
        """Return the mate pairs written so far."""
        return read_folders(
            self._spark,
            [self._table] if Storage(self._spark).exists(self._table) else [],
            self.SCHEMA,
        )


class StreamingGenotypes:
    """Incrementally maintains edge coverage and the genotypes called from it."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self._spark, self._work_dir = spark, work_dir
        genotype_schema = "sample_id string, contig string, start_pos bigint, ad array<bigint>, dp bigint, gt string, gq int"
        # Bucket for locality: a batch covers few samples, and node ids in genome order keep a region's edges together.
        bucket_expr = (
            f"pmod(xxhash64(sample_id, src div {NODES_PER_BUCKET}), {COVERAGE_BUCKETS})"
        )
        self._coverage = ChangeLog(
            spark,
            f"{work_dir}/edge_coverage",
            schemas.EDGE_COVERAGE,
            [*EDGE_KEY, "sample_id"],
            bucket_expr,
        )
        self._genotypes = ChangeLog(
            spark,
            f"{work_dir}/genotypes",
            genotype_schema,
            [*reversed(SITE_KEY), "sample_id"],
        )

    def start(
        self,
        alignments: DataFrame,
        graph: Graph,
        reference: str,
        settings: StreamSettings = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start a query that adds each micro-batch to the coverage and re-genotypes only the affected sites."""
        catalog = build_allele_catalog(graph, reference)
        edges = catalog.edges
        sites = catalog.alleles.where("allele = 0").select(*SITE_KEY, "n_alleles")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with Storage(self._spark).staging_folder(self._work_dir) as staging_dir:
                # Materialize the batch once, then read it back in the caller's session, where AQE is enabled.
                batch.write.parquet(f"{staging_dir}/alignments")
                staged_batch = read_folders(
                    self._spark, [f"{staging_dir}/alignments"], schemas.ALIGNMENTS
                )
                coverage_delta = write_table(
                    edge_coverage(aligned_steps(staged_batch, graph.nodes)),
                    f"{staging_dir}/edges",
                )
                self._add(coverage_delta, edges, sites, batch_id, staging_dir)

        deduplicated = alignments.select(
            *READ_KEY, "walk", "walk_start", "walk_end"
        ).dropDuplicates(list(READ_KEY))
        return start(
            self._spark,
            deduplicated.writeStream.foreachBatch(process_batch),
            self._work_dir,
            settings,
        )

    def read(self) -> DataFrame:
        """Return the current genotypes for all sites with nonzero depth."""
        return self._genotypes.read()

    def read_coverage(self) -> DataFrame:
        """Return the current edge coverage."""
        return self._coverage.read()

    def _add(
        self,
        coverage_delta: DataFrame,
        edges: DataFrame,
        sites: DataFrame,
        batch_id: int,
        staging_dir: str,
    ) -> None:
        def merge_coverage(lookup_keys: DataFrame) -> DataFrame:
            """Add the delta to the prior coverage. Reading the pre-batch state keeps replays idempotent."""
            previous = self._coverage.read(
                before=batch_id, matching=lookup_keys.select("sample_id", *EDGE_KEY)
            )
            return (
                previous.unionByName(coverage_delta)
                .groupBy("sample_id", *EDGE_KEY)
                .agg(F.sum("n_reads").alias("n_reads"))
            )

        affected_sites = (
            coverage_delta.join(edges, list(EDGE_KEY))
            .select("sample_id", *SITE_KEY)
            .distinct()
        )
        # Materialize both: they are read several times, and each read would repeat the join against all edges.
        affected_sites = write_table(affected_sites, f"{staging_dir}/sites")
        site_edges = write_table(
            affected_sites.join(edges, list(SITE_KEY)).select("sample_id", *EDGE_KEY),
            f"{staging_dir}/site_edges",
        )
        support = allele_support(merge_coverage(site_edges), edges)
        calls = genotype(
            support.join(affected_sites, affected_sites.columns, "left_semi").join(
                sites, list(SITE_KEY)
            )
        )
        run_concurrently(
            self._spark,
            lambda: self._coverage.apply(merge_coverage(coverage_delta), batch_id),
            lambda: self._genotypes.apply(calls, batch_id),
        )
