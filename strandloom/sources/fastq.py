"""Read and write four-line FASTQ files. Input may be plain, gzip or BGZF.

A quality line may start with ``@``, so record boundaries can only be found by counting lines. A file with multiple
splits is therefore read twice: once to count each split's lines, and once to parse it, starting from the partial
record carried over from the previous split. A missing or corrupt file yields an error row instead of failing the job.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from strandloom.execution import write_with_metrics
from strandloom.operators.grids import create_literal_df
from strandloom.sources import raw
from strandloom.sources.text import write_files

_READ_SCHEMA = pa.schema(
    {"sample_id": pa.string(), "read_id": pa.int64(), "mate": pa.int32()}
    | dict.fromkeys(("read_name", "seq", "qual", "file_error"), pa.string())
)
_SPLIT_FIELDS = {
    "file_no": pa.int32(),
    "part_no": pa.int32(),
    "split": pa.int64(),
    "error": pa.string(),
}
_SPLIT_COUNTS_SCHEMA = pa.schema(
    _SPLIT_FIELDS | {"n_bytes": pa.int64(), "n_lines": pa.int64(), "tail": pa.binary()}
)
_SPLIT_OFFSETS_SCHEMA = pa.schema(
    _SPLIT_FIELDS
    | {"n_before": pa.int64(), "unfinished": pa.binary(), "last": pa.bool_()}
)
_INCOMPLETE_READ_ERROR = "the file cannot be read to its end"


def _last_lines(text: bytes, count: int) -> bytes:
    """Return the last ``count`` complete lines of ``text``, plus any trailing partial line."""
    return b"\n".join(text.rsplit(b"\n", count + 1)[-count - 1 :])


def _records(
    chunks: Iterable[bytes], record_offset: int, is_last_split: bool
) -> Iterator[dict]:
    """Yield complete records as columns. The input must start at a record boundary.

    A record missing its ``@`` or ``+`` marker gets a null ``qual``.
    """
    remainder = b""
    for chunk in chain(chunks, [None] if is_last_split else []):
        if chunk is None:
            chunk = b"\n" if remainder and not remainder.endswith(b"\n") else b""
        lines = pc.split_pattern(
            pa.array([(remainder + chunk).replace(b"\r", b"")]), b"\n"
        ).flatten()
        n_records = (len(lines) - 1) // 4
        header, seq, separator, qual = (
            lines.take(np.arange(line_no, 4 * n_records, 4)).cast(pa.string())
            for line_no in range(4)
        )
        is_well_formed = pc.and_(
            pc.starts_with(header, "@"), pc.starts_with(separator, "+")
        )
        yield {
            "read_id": np.arange(record_offset + 1, record_offset + n_records + 1),
            "read_name": pc.utf8_slice_codeunits(header, 1),
            "seq": seq,
            "qual": pc.if_else(is_well_formed, qual, None),
        }
        remainder = b"\n".join(lines[4 * n_records :].to_pylist())
        record_offset = record_offset + n_records
    if is_last_split and remainder.strip():
        raise OSError("the last record is cut short")


def _parse_read_batches(
    file: Row,
    chunks: Iterable[bytes],
    record_offset: int = 0,
    is_last_split: bool = True,
) -> Iterator[pa.RecordBatch]:
    def build_batch(columns: dict, n_rows: int) -> pa.RecordBatch:
        file_metadata = {"sample_id": file.sample_id, "mate": file.mate}
        default_columns = {
            field.name: pa.repeat(
                pa.scalar(file_metadata.get(field.name), field.type), n_rows
            )
            for field in _READ_SCHEMA
        }
        return pa.RecordBatch.from_pydict(default_columns | columns, _READ_SCHEMA)

    try:
        for records in _records(chunks, record_offset, is_last_split):
            yield build_batch(records, len(records["read_id"]))
    except (OSError, pa.ArrowInvalid) as error:
        yield build_batch({"file_error": [f"{file.path}: {error}"]}, 1)


def _count_lines(split: raw.InputSplit) -> Iterator[pa.RecordBatch]:
    row = {
        "file_no": split.part.file_no,
        "part_no": split.part_no,
        "split": split.start,
        "n_lines": 0,
        "tail": b"",
    }
    try:
        for chunk in split.texts():
            row |= {
                "n_lines": row["n_lines"] + chunk.count(b"\n"),
                "tail": _last_lines(row["tail"] + chunk, 4),
            }
    except OSError as error:
        row["error"] = str(error)
    yield pa.RecordBatch.from_pylist(
        [row | {"n_bytes": split.n_bytes}], _SPLIT_COUNTS_SCHEMA
    )


def _compute_split_offsets(
    part_sizes: Mapping[int, Mapping[int, int]], split_counts: pa.Table
) -> pa.Table:
    """Annotate each split of a file with its record offset, carried-over partial record and any file-level error."""
    splits = split_counts.sort_by(
        [("part_no", "ascending"), ("split", "ascending")]
    ).to_pylist()
    unread_bytes = dict(part_sizes[splits[0]["file_no"]])
    n_lines = 0
    partial_record = b""
    for split in splits:
        split |= {
            "n_before": n_lines // 4,
            "unfinished": partial_record,
            "last": split is splits[-1],
        }
        unread_bytes[split["part_no"]] -= split["n_bytes"]
        n_lines += split["n_lines"]
        partial_record = _last_lines(partial_record + split["tail"], n_lines % 4)
    truncation_error = (
        _INCOMPLETE_READ_ERROR if max(unread_bytes.values()) > 0 else None
    )
    error = next(
        (split["error"] for split in splits if split["error"]), truncation_error
    )
    return pa.Table.from_pylist(
        [split | {"error": error} for split in splits], _SPLIT_OFFSETS_SCHEMA
    )


def _read_in_splits(
    spark: SparkSession, files: Sequence[Row], parts: Mapping[int, raw.FilePart]
) -> tuple[DataFrame, dict[int, str]]:
    """Read file parts in two passes. Return the reads of readable files and the other files' errors by file number."""
    parts_by_file = groupby(parts, lambda part_no: parts[part_no].file_no)
    part_sizes = {
        file_no: {part_no: parts[part_no].size for part_no in part_nos}
        for file_no, part_nos in parts_by_file
    }
    split_offsets, file_statuses = write_with_metrics(
        raw.scan_splits(
            spark,
            parts,
            _count_lines,
            from_arrow_schema(_SPLIT_COUNTS_SCHEMA),
            tolerant=True,
        )
        .groupBy("file_no")
        .applyInArrow(
            lambda split_counts: _compute_split_offsets(part_sizes, split_counts),
            from_arrow_schema(_SPLIT_OFFSETS_SCHEMA),
        ),
        "collect_set(struct(file_no, error))",
    )
    outcomes = dict.fromkeys(part_sizes, _INCOMPLETE_READ_ERROR) | {
        status["file_no"]: status.get("error") for status in file_statuses
    }
    errors = {file_no: error for file_no, error in outcomes.items() if error}

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for _, split_blocks in groupby(
            blocks, lambda block: (block["part_no"], block["split"])
        ):
            first = next(split_blocks)
            chunks = chain(
                [first["unfinished"] + first["text"]],
                (block["text"] for block in split_blocks),
            )
            yield from _parse_read_batches(
                files[first["file_no"]], chunks, first["n_before"], first["last"]
            )

    valid_parts = {
        part_no: part for part_no, part in parts.items() if part.file_no not in errors
    }
    blocks = raw.scan_splits(
        spark, valid_parts, raw.text_blocks, raw.BLOCK_SCHEMA
    ).join(split_offsets, ["part_no", "split"], "left")
    sorted_blocks = blocks.sortWithinPartitions("part_no", "split", "block_no")
    return (
        sorted_blocks.mapInArrow(parse_partition, from_arrow_schema(_READ_SCHEMA)),
        errors,
    )


def _read_stream(
    files: Sequence[Row], split: raw.InputSplit
) -> Iterator[pa.RecordBatch]:
    return _parse_read_batches(files[split.part.file_no], split.texts())


def read_fastq(samples: DataFrame) -> DataFrame:
    """Read each sample's ``r1`` and ``r2`` FASTQ files. ``read_id`` is the 1-based record number within a file.

    Plain and BGZF files are split by ``spark.sql.files.maxPartitionBytes``. Ordinary gzip is not splittable and is
    read once by a single task. A file that cannot be fully read adds a row with ``file_error`` set and no read data.
    """
    spark = samples.sparkSession
    schema = from_arrow_schema(_READ_SCHEMA)
    # Collect to the driver because Spark's readers take their paths as a list.
    files = (
        samples.selectExpr("sample_id", "stack(2, 1, r1, 2, r2) AS (mate, path)")
        .dropna(subset="path")
        .collect()
    )
    parts, errors = raw.find_parts(spark, [file.path for file in files])
    n_parts = np.bincount([part.file_no for part in parts.values()])
    gzip_streams = {
        part_no: part
        for part_no, part in parts.items()
        if part.packing == raw.GZIP and n_parts[part.file_no] == 1
    }
    reads = [
        raw.scan_splits(
            spark, gzip_streams, partial(_read_stream, files), schema, tolerant=True
        )
    ]
    if remaining_parts := {
        part_no: part for part_no, part in parts.items() if part_no not in gzip_streams
    }:
        parsed_reads, split_errors = _read_in_splits(spark, files, remaining_parts)
        reads, errors = [*reads, parsed_reads], errors | split_errors
    error_rows = (
        (
            files[file_no].sample_id,
            None,
            files[file_no].mate,
            None,
            None,
            None,
            f"{files[file_no].path}: {error}",
        )
        for file_no, error in errors.items()
    )
    return reduce(
        DataFrame.union, [*reads, create_literal_df(spark, error_rows, schema)]
    )


def write_fastq_files(reads: DataFrame, folder: str) -> None:
    """Write reads to the files named by their ``file`` column, ordered by ``read_id``. Nulls become empty lines."""
    record_expr = (
        r"array_join(array(concat('@', read_name), seq, '+', qual), '\n', '') AS line"
    )
    write_files(reads.selectExpr("file", "read_id", record_expr), folder, ["read_id"])
