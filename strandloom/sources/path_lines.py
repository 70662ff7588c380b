"""Read GFA text into rows of bounded size, even when a path line spans a whole chromosome.

The file is read in byte blocks. A path line is emitted as many short lines, each with the line's leading fields
and a chunk of its steps. The only state a block needs from earlier blocks is therefore the current partial line,
minus its complete steps. That state is computed from short block summaries, then all blocks are split in parallel.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strandloom.execution import materialize
from strandloom.sources.raw import read_blocks

# Path lines are split into chunks of about this many bytes.
WALK_CHUNK_BYTES = 1 << 15

# A block summary keeps this many trailing bytes of a long step list, enough for any segment name.
_MAX_CARRYOVER_BYTES = 4096

_WALK_FIELDS = {b"P\t": 2, b"W\t": 6}
_LAST_STEP_BOUNDARY_PATTERNS = {
    b"P\t": re.compile(rb".*[+-],", re.S),
    b"W\t": re.compile(rb".+(?=[<>])", re.S),
}
_BLOCK_KEY = ["part_no", "split", "block_no"]
_BLOCK_KEY_SCHEMA = "part_no int, split bigint, block_no int"


class _PartialLine:
    """Buffer for an incomplete line. ``continued`` is true if an earlier chunk of it was already emitted."""

    def __init__(self, text: bytes = b"", continued: bool = False):
        self.text = bytearray(text)
        self.continued = continued

    def shed(self) -> bytes | None:
        """Remove a path line's complete steps from the buffer, if any, and return them as a standalone line."""
        record_type = bytes(self.text[:2])
        fields = bytes(self.text).split(b"\t") if record_type in _WALK_FIELDS else []
        if len(fields) <= (walk_index := _WALK_FIELDS.get(record_type, 0)):
            return None
        leading_fields, (walk, *trailing_fields) = (
            fields[:walk_index],
            fields[walk_index:],
        )
        boundary = (
            None
            if trailing_fields
            else _LAST_STEP_BOUNDARY_PATTERNS[record_type].match(walk)
        )
        if not (trailing_fields or boundary):
            return None
        split_pos = boundary.end() if boundary else len(walk)
        self.text, self.continued = (
            bytearray(
                b"\t".join(
                    [*leading_fields, walk[split_pos:], *[b""] * len(trailing_fields)]
                )
            ),
            True,
        )
        return b"\t".join([*leading_fields, walk[:split_pos], *trailing_fields])


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield whether each block contains a newline, and the trailing text it carries over to the next block."""

    def truncate_step_list(field: bytes) -> bytes:
        return (
            field[-_MAX_CARRYOVER_BYTES:]
            if re.search(b"[<>,]", field[-_MAX_CARRYOVER_BYTES:])
            else field
        )

    for batch in batches:
        block_ends = [text.as_py().rpartition(b"\n")[1:] for text in batch["text"]]
        tails = pa.array(
            [
                b"\t".join(map(truncate_step_list, tail.split(b"\t")))
                for _, tail in block_ends
            ],
            pa.binary(),
        )
        has_newline = pa.array([bool(newline) for newline, _ in block_ends], pa.bool_())
        yield batch.select(_BLOCK_KEY).append_column(
            "ends_a_line", has_newline
        ).append_column("tail", tails)


def _compute_block_start_states(summaries: pa.Table) -> pa.Table:
    """Compute the partial line carried into each block, and the block's ``rank`` in the file."""
    sorted_summaries = summaries.sort_by([(name, "ascending") for name in _BLOCK_KEY])
    line = _PartialLine()
    rows = []
    for rank, block in enumerate(sorted_summaries.to_pylist()):
        is_last_block = rank == len(sorted_summaries) - 1
        # Blocks that fall entirely within a long segment line do not need the carried-over text.
        needs_carryover = (
            block["ends_a_line"]
            or is_last_block
            or len(line.text) < 2
            or bytes(line.text[:2]) in _WALK_FIELDS
        )
        rows.append(
            (
                bytes(line.text) if needs_carryover else b"#",
                line.continued,
                rank,
                is_last_block,
            )
        )
        line = _PartialLine() if block["ends_a_line"] else line
        line.text += block["tail"]
        line.shed()
    column_names = [*_BLOCK_KEY, "opening", "continued", "rank", "last"]
    return pa.table(
        [*sorted_summaries.select(_BLOCK_KEY).columns, *map(pa.array, zip(*rows))],
        column_names,
    )


def _split_block_lines(block: dict) -> pa.RecordBatch:
    line = _PartialLine(block["opening"], block["continued"])
    text = block["text"] + b"\n" * block["last"]
    lines, piece_nos = [], []
    for offset in range(0, len(text), WALK_CHUNK_BYTES):
        piece_no, (first, *rest) = (block["rank"] << 32) + offset + 1, text[
            offset : offset + WALK_CHUNK_BYTES
        ].split(b"\n")
        line.text += first
        if rest:
            lines += [bytes(line.text), *rest[:-1]]
            piece_nos += [piece_no * line.continued] + [0] * (len(rest) - 1)
            line = _PartialLine(rest[-1])
        is_continuation = line.continued
        if path_chunk := line.shed():
            lines.append(path_chunk)
            piece_nos.append(piece_no * is_continuation)
    return pa.record_batch(
        {
            "value": pa.array(lines, pa.binary()),
            "piece_no": pa.array(piece_nos, pa.int64()),
        }
    )


def read_chunked_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read GFA lines into a ``value`` column. Chunks of a path line have an increasing ``piece_no``, starting at 0."""

    def split_into_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_block_lines(batch[i : i + 1].to_pylist()[0])
            for batch in batches
            for i in range(len(batch))
        )

    blocks = read_blocks(spark, path)
    start_states = materialize(
        blocks.mapInArrow(
            _summarize_blocks, f"{_BLOCK_KEY_SCHEMA}, ends_a_line boolean, tail binary"
        )
        .groupBy()
        .applyInArrow(
            _compute_block_start_states,
            f"{_BLOCK_KEY_SCHEMA}, opening binary, continued boolean, rank bigint, last boolean",
        )
    )
    lines = blocks.join(start_states, _BLOCK_KEY, "left").mapInArrow(
        split_into_lines, "value binary, piece_no bigint"
    )
    return lines.selectExpr(
        r"trim(TRAILING '\r' FROM string(value)) AS value", "piece_no"
    )
