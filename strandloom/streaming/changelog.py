"""A keyed Parquet table that supports upserts and deletes from micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.sources.stores import read_folders
from strandloom.storage import Storage

SNAPSHOT_EVERY = 32


class ChangeLog:
    """A merge-on-read table with one folder of changes per batch. Reads return the latest row for each key.

    Each batch folder is committed atomically and only once, so replaying a batch after a failure is
    idempotent. Periodic full snapshots limit how much history readers have to scan.
    Each folder is partitioned by ``bucket_expr`` so that lookups can prune buckets. This SQL expression must
    have a bounded range and always give the same value for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        bucket_expr: str = "0",
    ):
        self._spark = spark
        self._folder = str(folder)
        self._keys = list(keys)
        self._bucket = bucket_expr
        self._schema = f"{schema}, deleted boolean, batch_id bigint"
        self._storage = Storage(spark)

    def _batches(self) -> list[tuple[int, str]]:
        return sorted(
            (int(name.partition("-")[2]), name)
            for name in self._storage.children(self._folder)
        )

    def _changes(
        self, before: int | None, buckets: set[str] | None = None
    ) -> tuple[DataFrame, int]:
        """Return the rows from the latest snapshot onward, optionally pruned to ``buckets``, and the batch count."""
        names = [
            name
            for batch_id, name in self._batches()
            if before is None or batch_id < before
        ]
        snapshot_index = max(
            (i for i, name in enumerate(names) if name.startswith("snapshot")),
            default=0,
        )
        folders = [f"{self._folder}/{name}" for name in names[snapshot_index:]]
        if buckets is not None:
            folders = [
                f"{batch_dir}/{name}"
                for batch_dir in folders
                for name in buckets & {*self._storage.children(batch_dir)}
            ]
        return (
            read_folders(self._spark, folders, self._schema, recursiveFileLookup=True),
            len(names) - snapshot_index,
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*self._keys)
            .agg(F.max_by(F.struct(*changes.columns), "batch_id").alias("row"))
            .select("row.*")
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current table, or its state prior to batch ``before``, optionally semi-joined to ``matching``."""
        if matching is None:
            changes, n_folders = self._changes(before)
        else:
            buckets = {
                f"bucket={bucket}"
                for (bucket,) in matching.selectExpr(self._bucket).distinct().collect()
            }
            changes, n_folders = self._changes(before, buckets)
            changes = changes.join(matching, matching.columns, "left_semi").select(
                *changes.columns
            )
        return (
            (self._newest(changes) if n_folders > 1 else changes)
            .where("NOT deleted")
            .drop("deleted", "batch_id")
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes, one row per key. A row with ``deleted`` set to true deletes its key."""
        if batch_id in dict(self._batches()):
            # Consume the replayed batch anyway: Spark only commits a stateful query's state as its rows are read.
            changes.write.format("noop").mode("append").save()
            return
        history, n_folders = self._changes(batch_id)
        if "deleted" not in changes.columns:
            changes = changes.withColumn("deleted", F.lit(False))
        prefix = "batch"
        changes = changes.withColumn("batch_id", F.lit(batch_id)).to(history.schema)
        if n_folders >= SNAPSHOT_EVERY:
            prefix = "snapshot"
            changes = self._newest(changes.unionByName(history)).where("NOT deleted")
        with self._storage.staging_folder(self._folder) as staging_dir:
            bucketed = changes.withColumn("bucket", F.expr(self._bucket)).hint(
                "rebalance", "bucket"
            )
            bucketed.write.partitionBy("bucket").parquet(f"{staging_dir}/rows")
            self._storage.move(
                f"{staging_dir}/rows", f"{self._folder}/{prefix}-{batch_id}"
            )
