"""Read text files as blocks of bytes from any file system available to the Spark session.

Spark's built-in gzip codec reads a file in a single task and fails the whole job if it is corrupt. Here each file
is mounted under a numeric name, so Spark passes the raw bytes through and the task decompresses them. Corruption
then raises an exception that the task can convert to a row, and BGZF files are as splittable as uncompressed ones.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark import RDD
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strandloom.functions.buffers import flatten_bytes, find_run_starts
from strandloom.operators.grids import create_literal_df
from strandloom.sources import bgzf
from strandloom.storage import Storage, parallel_map

BLOCK_BYTES = 4 << 20
RANGE_BYTES = 16 << 20

PLAIN, GZIP, BLOCKED = "plain", "gzip", "blocked"
BLOCK_SCHEMA = "part_no int, split bigint, block_no int, text binary"

_SEPARATORS = {PLAIN: b"\n", GZIP: b"\n", BLOCKED: bgzf.BLOCK_MARKER}

# Hadoop's no-op codec. Files with this suffix are read in a single split, which a gzip stream requires.
_PASSTHROUGH_SUFFIX = ".passthrough"
_PASSTHROUGH_CODEC_CONF = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"
}


@dataclass(frozen=True)
class FilePart:
    """A non-empty file, or one part file of a multi-part input directory."""

    file_no: int
    path: str
    uri: str
    size: int
    packing: str


def _detect_compression(header: bytes) -> str:
    if not header.startswith(bgzf.HEADER[:2]):
        return PLAIN
    return (
        BLOCKED
        if header.startswith(bgzf.HEADER[:4]) and header.endswith(bgzf.BLOCK_MARKER)
        else GZIP
    )


def find_parts(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[dict[int, FilePart], dict[int, str]]:
    """Return the files' parts, numbered in order, and an error message for each file that cannot be opened."""
    storage = Storage(spark)
    header_size = len(bgzf.HEADER + bgzf.BLOCK_MARKER)

    def inspect_file(file_no: int) -> list[FilePart] | str:
        try:
            return [
                FilePart(
                    file_no,
                    part,
                    storage.uri(part),
                    size,
                    _detect_compression(storage.read_range(part, 0, header_size)),
                )
                for part in storage.parts(paths[file_no])
                if (size := storage.size(part))
            ]
        except Py4JJavaError as error:
            return error.java_exception.toString()
        except IllegalArgumentException as error:
            return str(error)

    results = parallel_map(inspect_file, range(len(paths)))
    errors = {
        file_no: error
        for file_no, error in enumerate(results)
        if isinstance(error, str)
    }
    return (
        dict(
            enumerate(
                chain.from_iterable(
                    parts for parts in results if isinstance(parts, list)
                )
            )
        ),
        errors,
    )


def _mount_parts(parts: Mapping[int, FilePart]) -> tuple[list[str], dict[str, str]]:
    """Return a ViewFS path for each part, named by part number, and the Hadoop config that mounts these paths."""
    mount_table = f"strandloom-{uuid.uuid4().hex}"
    uris_by_name = {
        f"{part_no}{_PASSTHROUGH_SUFFIX * (part.packing == GZIP)}": part.uri
        for part_no, part in parts.items()
    }
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": uri
        for name, uri in uris_by_name.items()
    }
    return [
        f"viewfs://{mount_table}/{name}" for name in uris_by_name
    ], links | _PASSTHROUGH_CODEC_CONF


class InputSplit:
    """The portion of a part read by one task. Concatenating the splits in ``start`` order gives the part's text."""

    def __init__(
        self, part_no: int, part: FilePart, start: int, records: Iterable[pa.Array]
    ):
        self.part_no = part_no
        self.part = part
        self.start = start
        self.n_bytes = 0
        self._records = records

    def _stored_bytes(self) -> Iterator[bytes]:
        """Yield the records with their separators restored: after each text line, or before each gzip fragment."""
        separator = _SEPARATORS[self.part.packing]
        is_plain = self.part.packing == PLAIN
        for records in self._records:
            empty, delimiter = (
                pa.scalar(value, records.type) for value in (b"", separator)
            )
            joined = pc.binary_join_element_wise(
                *((records, empty) if is_plain else (empty, records)), delimiter
            )
            data = flatten_bytes(joined)[0].tobytes()
            is_gzip_start = not (is_plain or self.n_bytes)
            self.n_bytes += len(data)
            yield (
                data
                if not is_gzip_start
                else bgzf.HEADER + data if self.start else data[len(separator) :]
            )
        if self.part.packing == GZIP:
            # Spark drops a trailing separator at the end of the file.
            yield separator * (self.n_bytes == self.part.size)
            if self.n_bytes < self.part.size:
                raise OSError("the file cannot be read to its end")

    def texts(self) -> Iterator[bytes]:
        """Yield the split's decompressed text in blocks. Raises ``OSError`` on corrupt data."""
        buffer, stream = bytearray(), self._stored_bytes()
        if self.part.packing != PLAIN:
            stream = bgzf.inflate(
                stream, len(bgzf.HEADER) * (self.part.packing == BLOCKED)
            )
        for text in stream:
            buffer += text
            while len(buffer) >= BLOCK_BYTES:
                yield bytes(buffer[:BLOCK_BYTES])
                del buffer[:BLOCK_BYTES]
        yield bytes(buffer)


def scan_splits(
    spark: SparkSession,
    parts: Mapping[int, FilePart],
    read_fn: Callable[[InputSplit], Iterable[pa.RecordBatch]],
    schema: str | StructType,
    tolerant: bool = False,
) -> DataFrame:
    """Apply ``read_fn`` to each split of the given parts and return the resulting rows.

    If ``tolerant`` is set, a storage error only truncates the affected split, which is reflected in its ``n_bytes``.
    """

    def slice_by_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], pa.Array]]:
        for batch in batches:
            part_nos = batch["part_no"].to_numpy()
            starts = batch["start"].to_numpy()
            run_starts = find_run_starts(part_nos, starts).tolist()
            for run_start, run_end in zip(run_starts, [*run_starts[1:], len(batch)]):
                yield (int(part_nos[run_start]), int(starts[run_start])), batch[
                    "record"
                ][run_start:run_end]

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (part_no, start), group in groupby(
            slice_by_split(batches), lambda run: run[0]
        ):
            yield from read_fn(
                InputSplit(
                    part_no, parts[part_no], start, (records for _, records in group)
                )
            )

    def scan_records(compression: str) -> DataFrame:
        paths, hadoop_conf = _mount_parts(
            {
                part_no: part
                for part_no, part in parts.items()
                if part.packing == compression
            }
        )
        reader = spark.read.options(
            **hadoop_conf, ignoreCorruptFiles=tolerant, ignoreMissingFiles=tolerant
        )
        return reader.text(paths, lineSep=_SEPARATORS[compression].decode()).selectExpr(
            "int(substring_index(_metadata.file_name, '.', 1)) AS part_no",
            "_metadata.file_block_start AS start",
            "binary(value) AS record",
        )

    scans = [
        scan_records(compression)
        for compression in sorted({part.packing for part in parts.values()})
    ]
    return (
        reduce(DataFrame.union, scans).mapInArrow(read_splits, schema)
        if scans
        else create_literal_df(spark, [], schema)
    )


def text_blocks(split: InputSplit) -> Iterator[pa.RecordBatch]:
    """Yield a split's text as ``BLOCK_SCHEMA`` rows."""
    types = {
        "part_no": pa.int32(),
        "split": pa.int64(),
        "block_no": pa.int32(),
        "text": pa.binary(),
    }
    for block_no, text in enumerate(split.texts()):
        yield pa.record_batch(
            [[split.part_no], [split.start], [block_no], [text]],
            schema=pa.schema(types),
        )


def _read_byte_ranges(spark: SparkSession, part_no: int, part: FilePart) -> RDD:
    """Read an uncompressed part as ``BLOCK_SCHEMA`` rows, ignoring line boundaries.

    Only Hadoop's fixed-length record reader splits a file this way. It rejects a partial final record, so the record
    length is chosen to leave a small remainder in its own split, which is pruned and read separately.
    """
    sc, ([path], hadoop_conf) = spark.sparkContext, _mount_parts({part_no: part})
    record_len = max(int(part.size / (math.ceil(part.size / RANGE_BYTES) + 0.125)), 1)
    split_size_keys = [
        f"mapreduce.input.fileinputformat.split.{bound}size" for bound in ("min", "max")
    ]
    records = sc.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.FixedLengthInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.BytesWritable",
        conf=hadoop_conf
        | dict.fromkeys(
            [*split_size_keys, "fixedlengthinputformat.record.length"], str(record_len)
        ),
        batchSize=1,
    )
    n_full = records.getNumPartitions() - 1
    jvm = spark._jvm
    pruned_rdd = jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
        records._jrdd.rdd(), jvm.PythonUtils.toSeq(list(range(n_full))).toSet()
    )
    remainder = n_full * record_len, Storage(spark).read_range(
        part.path, n_full * record_len, part.size - n_full * record_len
    )
    ranges = RDD(pruned_rdd.toJavaRDD(), sc).union(sc.parallelize([remainder], 1))
    return ranges.map(lambda record: (part_no, record[0], 0, bytes(record[1])))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or gzipped file as ``BLOCK_SCHEMA`` rows of bounded size, regardless of line length."""
    parts, errors = find_parts(spark, [path])
    if errors:
        raise OSError(f"{path}: {errors[0]}")
    blocks = scan_splits(
        spark,
        {part_no: part for part_no, part in parts.items() if part.packing != PLAIN},
        text_blocks,
        BLOCK_SCHEMA,
    )
    ranges = [
        _read_byte_ranges(spark, part_no, part)
        for part_no, part in parts.items()
        if part.packing == PLAIN
    ]
    return (
        blocks.union(
            spark.createDataFrame(spark.sparkContext.union(ranges), BLOCK_SCHEMA)
        )
        if ranges
        else blocks
    )
