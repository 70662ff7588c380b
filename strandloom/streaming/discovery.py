"""Incremental sample sheet updates as files land in a sequencing archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strandloom import schemas
from strandloom.execution import write_table
from strandloom.functions.filenames import file_name, sample_prefix
from strandloom.operators.samples import discover_samples
from strandloom.storage import Storage
from strandloom.streaming.changelog import ChangeLog
from strandloom.streaming.feeds import AVAILABLE_NOW, StreamSettings, start

FAMILY_BUCKETS = 32

_BUCKET_EXPR = f"pmod(xxhash64(family), {FAMILY_BUCKETS})"


class StreamingSampleSheet:
    """Maintains a sample sheet matching batch discovery over all files so far, plus each sample's ``ready_at`` time.

    A new file can supersede a sample's selected file, or pair with a second mate previously listed as its own sample.
    It only affects names with the same sample prefix (``family``), so each batch reruns discovery for just those families.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self._spark, self._work_dir = spark, work_dir
        self._listing = ChangeLog(
            spark,
            f"{work_dir}/listing",
            f"{schemas.FILES}, family string",
            ["path"],
            _BUCKET_EXPR,
        )
        self._sheet = ChangeLog(
            spark,
            f"{work_dir}/sheet",
            "sample_id string, r1 string, r2 string, ready_at timestamp, family string",
            ["sample_id"],
            _BUCKET_EXPR,
        )

    def start(
        self, files: DataFrame, settings: StreamSettings = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a query that upserts and deletes sample sheet rows for each micro-batch of file listing entries."""
        return start(
            self._spark,
            files.writeStream.foreachBatch(self._update),
            self._work_dir,
            settings,
        )

    def read(self) -> DataFrame:
        """Return the current sample sheet."""
        return self._sheet.read().drop("family")

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        family = sample_prefix(file_name("path")).alias("family")
        latest_entries = batch.groupBy("path").agg(
            F.max(F.struct("modified_at", "is_dir", "size_bytes")).alias("entry")
        )
        self._listing.apply(latest_entries.select("path", "entry.*", family), batch_id)
        affected_families = batch.select(family).distinct()
        with Storage(self._spark).staging_folder(self._work_dir) as staging_dir:
            files = write_table(
                self._listing.read(matching=affected_families), f"{staging_dir}/files"
            )
            previous_samples = self._sheet.read(
                before=batch_id, matching=affected_families
            )
            self._sheet.apply(_compute_sheet_changes(files, previous_samples), batch_id)


def _compute_sheet_changes(files: DataFrame, previous_samples: DataFrame) -> DataFrame:
    """Return upserts for the samples discovered in ``files`` and tombstones for previous samples no longer found."""
    samples = discover_samples(files)
    for mate_col in ("r1", "r2"):
        samples = samples.join(
            files.selectExpr(f"path AS {mate_col}", f"modified_at AS {mate_col}_at"),
            mate_col,
            "left",
        )
    return samples.join(
        previous_samples.select("sample_id"), "sample_id", "full"
    ).withColumns(
        {
            "ready_at": F.greatest("r1_at", "r2_at"),
            "family": sample_prefix("sample_id"),
            "deleted": F.isnull("r1"),
        }
    )
