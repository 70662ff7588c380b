"""Helpers for reading a Parquet folder as a stream and starting streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strandloom.storage import literal_path

# There is no watermark, so state grows with the input. RocksDB keeps it on disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and state store settings for a streaming job.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped; without one, it processes
    the available data and exits. ``state_partitions`` cannot change after the first run, and defaults to the
    session's shuffle partition count.
    """

    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamSettings()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files in ``folder`` and its subfolders as a stream."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(literal_path(folder))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    work_dir: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``work_dir``, then restore the session configuration."""
    conf_overrides = _STATE_SETTINGS | (
        {"spark.sql.shuffle.partitions": str(settings.state_partitions)}
        if settings.state_partitions
        else {}
    )
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    original_conf = {key: spark.conf.get(key, None) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .start()
        )
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
