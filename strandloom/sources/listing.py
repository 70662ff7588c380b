"""Recursive folder listing.

Spark's built-in file sources skip hidden and empty files and hold the whole listing in memory, so they would drop
samples from an archive and could not list a very large one. Mounted folders are listed on the executors. Other
storage is listed in parallel on the driver through the session, and the entries are materialized in batches.
"""

from collections import deque
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from strandloom import schemas
from strandloom.errors import InputError
from strandloom.execution import materialize, write_with_metrics, get_parallelism
from strandloom.operators.grids import create_literal_df
from strandloom.storage import MAX_PARALLEL_CALLS, Storage, parallel_map

# A task descends into subfolders until it has listed this many folders per input folder.
FOLDERS_PER_VISIT = 64

ENTRIES_PER_TABLE = 1 << 19

_ENTRY_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("is_dir", pa.bool_()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
        ("pending", pa.bool_()),
    ]
)


def _scan_folder(start: str) -> Iterator[pa.RecordBatch]:
    """Yield the entries under a folder, plus a ``pending`` row for each subfolder deferred to the next pass."""
    filesystem = fs.LocalFileSystem()
    folders = deque([start])
    for _ in range(FOLDERS_PER_VISIT):
        if not folders:
            return
        rows = []
        for entry in filesystem.get_file_info(
            fs.FileSelector(folders.popleft(), allow_not_found=True)
        ):
            is_dir = entry.type == fs.FileType.Directory
            rows.append(
                {
                    "path": entry.path,
                    "is_dir": is_dir,
                    "size_bytes": entry.size,
                    "modified_at": entry.mtime,
                    "pending": False,
                }
            )
            if is_dir:
                folders.append(entry.path)
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
    yield pa.RecordBatch.from_pylist(
        [{"path": folder, "pending": True} for folder in folders], _ENTRY_SCHEMA
    )


def _list_on_executors(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["path"].to_pylist():
                yield from _scan_folder(folder)

    pending = create_literal_df(spark, [(root,)], "path string")
    n_pending = 1
    while n_pending:
        scan_results = pending.repartition(get_parallelism(spark)).mapInArrow(
            scan_partition, f"{schemas.FILES}, pending boolean"
        )
        entries, n_pending = write_with_metrics(
            scan_results, "count(nullif(pending, false))"
        )
        yield entries.where("NOT pending").drop("pending")
        pending = entries.where("pending").select("path")


def _list_on_driver(spark: SparkSession, root: str) -> Iterator[DataFrame]:
    storage, pending, buffer = Storage(spark), [root], []
    while pending:
        folder_batch = [
            pending.pop()
            for _ in range(min(len(pending), MAX_PARALLEL_CALLS * FOLDERS_PER_VISIT))
        ]
        entries = list(chain.from_iterable(parallel_map(storage.entries, folder_batch)))
        pending += (path for path, is_dir, *_ in entries if is_dir)
        buffer += entries
        if len(buffer) >= (ENTRIES_PER_TABLE if pending else 1):
            table = pa.table(
                list(map(pa.array, zip(*buffer), _ENTRY_SCHEMA.types)),
                _ENTRY_SCHEMA.names[:4],
            )
            yield materialize(spark.createDataFrame(table, schemas.FILES))
            buffer = []


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the entries under ``root`` as ``(path, is_dir, size_bytes, modified_at)`` rows."""
    storage = Storage(spark)
    if not storage.exists(root):
        raise InputError(f"the folder {root} does not exist")
    scheme, _, local_path = (qualified_root := storage.qualified(root)).partition(":")
    tables = (
        _list_on_executors(spark, local_path)
        if scheme == "file"
        else _list_on_driver(spark, qualified_root)
    )
    return reduce(
        DataFrame.unionByName, tables, create_literal_df(spark, [], schemas.FILES)
    )
