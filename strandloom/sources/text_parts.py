"""Export sorted text to named files on any file system available to the Spark session.

Tasks encode and compress their partitions into chunks in parallel. Spark's built-in text writer then writes each
file's chunks to a staging directory, which makes task retries safe, and completed files are moved to their final paths.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.execution import write_with_metrics, limit_arrow_batch_size
from strandloom.functions.buffers import flatten_bytes, squeezed, unsqueezed
from strandloom.sources import bgzf
from strandloom.storage import Storage, parallel_map

# Spark's writer appends a separator to every row, so each chunk is passed without its last byte. That byte
# is a newline in plain text and zero in gzip, where it is the most significant byte of the block length.
_LAST_BYTES = {False: "\n", True: "\0"}

_ROWS_PER_BATCH = 256


def _encode_texts(file: str, texts: pa.Array, gzipped: bool) -> bytes:
    data = flatten_bytes(texts)[0].tobytes() if file.endswith(".gz") == gzipped else b""
    return bgzf.compress(data) if gzipped and data else data


def _encode_partition_chunks(
    batches: Iterator[pa.RecordBatch], gzipped: bool
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's ``text`` into byte chunks per ``file``, ordered by ``rank``.

    Files whose compression does not match ``gzipped`` get empty chunks, so only their names are recorded.
    """
    ranks = count(TaskContext.get().partitionId() << 32)

    def make_chunk(file: str, data: bytes) -> pa.RecordBatch:
        return pa.record_batch({"file": [file], "rank": [next(ranks)], "data": [data]})

    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        ends = runs.run_ends.to_pylist()
        for file, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield make_chunk(
                file, _encode_texts(file, batch["text"][start:end], gzipped)
            )


def _compress_row_chunks(
    batches: Iterator[pa.RecordBatch], gzipped: bool
) -> Iterator[pa.RecordBatch]:
    """Encode each row as one chunk compressed with ``squeezed``, preserving the row's existing ``rank``."""
    for batch in batches:
        files, texts = batch["file"].to_pylist(), batch["text"]
        data = (
            _encode_texts(file, texts[i : i + 1], gzipped)
            for i, file in enumerate(files)
        )
        yield batch.select(["file", "rank"]).append_column(
            "data", squeezed(pa.array(data, pa.binary()))
        )


def _decompress_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[i : i + _ROWS_PER_BATCH]
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_BATCH)
    ):
        data = pa.array(map(unsqueezed, rows["data"].to_pylist()), pa.binary())
        yield rows.drop_columns("data").append_column("data", data)


def _up_to_line_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align plain-text chunks to line boundaries by carrying each trailing partial line into the next chunk."""
    buffer = []
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        lines, newline, remainder = row["data"][0].as_py().rpartition(b"\n")
        if newline:
            yield row.drop_columns("data").append_column(
                "data", pa.array([b"".join([*buffer, lines, newline])])
            )
            buffer = []
        buffer.append(remainder)


def _stage_files(
    lines: DataFrame,
    staging_dir: str,
    gzipped: bool,
    n_writers: int | None,
    order: Sequence[str],
) -> dict[str, str]:
    """Stage either the plain or the gzipped files of an export, and return the staging directory of every file."""
    has_continuations = "continued" in lines.columns
    newline_expr = r"if(continued, '', '\n')" if has_continuations else r"'\n'"

    def write_chunks(chunks: DataFrame) -> None:
        chunks = chunks.select("key", "rank", "data")
        if order:
            # Let Spark size these partitions so that large files are not sorted in the same task.
            chunks = chunks.repartition("key").mapInArrow(
                _decompress_chunks, chunks.schema
            )
        elif has_continuations and not gzipped:
            sorted_chunks = chunks.repartition(
                n_writers or 1, "key"
            ).sortWithinPartitions("key", "rank")
            chunks = sorted_chunks.mapInArrow(_up_to_line_ends, chunks.schema)
        elif n_writers:
            chunks = chunks.repartition(n_writers, "key")
        # Unlike a filter, a generator is not pushed down, so empty chunks still go through the shuffle.
        non_empty_text = "explode(if(length(data) > 0, array(string(substr(data, 1, length(data) - 1))), NULL)) AS text"
        rows = (
            chunks.selectExpr("key", "rank", non_empty_text)
            .sortWithinPartitions("key", "rank")
            .drop("rank")
        )
        writer = rows.write.partitionBy("key").option("maxRecordsPerFile", 0)
        writer.text(
            f"{staging_dir}/{gzipped}", compression="none", lineSep=_LAST_BYTES[gzipped]
        )

    rank_cols = [F.struct(*order).alias("rank")] if order else []
    rank_ddl = (
        lines.select(rank_cols).schema.toNullable().toDDL() if order else "rank bigint"
    )
    _, files = write_with_metrics(
        lines.select(
            "file", F.expr(f"concat_ws('', line, {newline_expr}) AS text"), *rank_cols
        )
        # Add a sentinel row, since Spark prunes empty subplans along with their observed metrics.
        .unionByName(
            lines.sparkSession.sql("SELECT '' AS file, '' AS text"),
            allowMissingColumns=True,
        )
        .mapInArrow(
            partial(
                _compress_row_chunks if order else _encode_partition_chunks,
                gzipped=gzipped,
            ),
            f"file string, {rank_ddl}, data binary",
        )
        .withColumn("key", F.xxhash64("file")),
        "collect_set(struct(file, key))",
        write=write_chunks,
    )
    return {
        row["file"]: f"{staging_dir}/{row['file'].endswith('.gz')}/key={row['key']}"
        for row in files
        if row["file"]
    }


def export_text_files(
    lines: DataFrame,
    folder: str,
    n_writers: int | None,
    gzipped: bool = False,
    order: Sequence[str] = (),
) -> None:
    """Write sorted lines to new files in ``folder``: single files using ``n_writers`` tasks, or part files if unset.

    Plain and gzipped files are written in separate passes, and ``gzipped`` selects which runs first. Complete
    lines written to single files may be unsorted if ``order`` is given.
    """
    storage = Storage(lines.sparkSession)

    def commit_file(file: str) -> None:
        parts = storage.parts(staged[file])
        suffix = ".gz" if file.endswith(".gz") else ""
        if not n_writers:
            parallel_map(
                lambda i: storage.move(parts[i], f"{staged[file]}/part-{i:06}{suffix}"),
                range(len(parts)),
            )
        storage.move(parts[0] if n_writers else staged[file], f"{folder}/{file}")

    with storage.staging_folder(
        storage.qualified(folder)
    ) as staging_dir, limit_arrow_batch_size(lines.sparkSession):
        staged = _stage_files(lines, staging_dir, gzipped, n_writers, order)
        if any(file.endswith(".gz") != gzipped for file in staged):
            _stage_files(lines, staging_dir, not gzipped, n_writers, order)
        parallel_map(lambda file: storage.require_free(f"{folder}/{file}"), staged)
        parallel_map(commit_file, staged)
