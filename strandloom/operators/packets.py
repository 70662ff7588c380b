"""Grouping and joining by k-mer, for cases where shuffling one row per k-mer would far exceed the input size.

Rows with the same destination are shuffled as a *packet*, a small Parquet table in one binary value. A *shard* is
a partition of a table by k-mer hash. A *block* is a packet of reads. Overlapping reads are sorted into the same
block, which looks up each distinct k-mer once, so higher sequencing depth adds few lookups.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from strandloom.execution import materialize, eager_shuffle_cleanup, get_parallelism
from strandloom.functions.buffers import (
    build_list_array,
    ragged_range,
    find_run_starts,
    hash_int64,
)
from strandloom.functions.kmers import overlap_key

BLOCK_BYTES = 1 << 22
SHARD_ENTRIES = 1 << 21

_SCATTER_BATCH_BYTES = 1 << 24
_JOIN_BATCH_BYTES = 1 << 25
_ROWS_PER_LIST = 1 << 9
_LISTS_PER_BATCH = 1 << 10
_SAMPLE_ROWS = 1 << 10
_PACKET_SCHEMA = "receiver bigint, sender bigint, packet binary"

# Sender ID for a shard's or block's own rows. It sorts before all other senders.
_SELF_SENDER = -1

PacketStream = Iterator[tuple[int, pa.Table]]
LabelFunction = Callable[[np.ndarray], np.ndarray]


def _is_repetitive(values: pa.ChunkedArray) -> bool:
    """Return whether a column's leading rows are low-cardinality strings or runs of equal integers."""
    sample = values[:_SAMPLE_ROWS]
    if pa.types.is_integer(sample.type):
        return 3 * pc.sum(
            pc.not_equal(sample[1:], sample[:-1]), min_count=0
        ).as_py() < len(sample)
    return pa.types.is_string(sample.type) and 2 * pc.count_distinct(
        sample
    ).as_py() < len(sample)


def _serialize_packet(rows: pa.Table) -> bytes:
    # Use byte stream split encoding for integers, except in repetitive columns, where each stream would repeat the runs.
    repetitive_cols = [name for name in rows.schema.names if _is_repetitive(rows[name])]
    leaf_cols = (
        (
            (f"{name}.list.element", dtype.value_type)
            if pa.types.is_list(dtype)
            else (name, dtype)
        )
        for name, dtype in zip(rows.schema.names, rows.schema.types)
        if name not in repetitive_cols
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=[
            name for name in repetitive_cols if pa.types.is_string(rows[name].type)
        ],
        use_byte_stream_split=[
            name for name, dtype in leaf_cols if pa.types.is_integer(dtype)
        ],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_packet(packet: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(packet.as_buffer())).read(use_threads=False)


def _build_packet_batch(
    receivers: Iterable[int], sender: int, payloads: Iterable[pa.Table]
) -> pa.RecordBatch:
    packets = pa.array(map(_serialize_packet, payloads), pa.binary())
    arrays = pa.array(receivers, pa.int64()), np.full(len(packets), sender), packets
    return pa.record_batch(list(arrays), ["receiver", "sender", "packet"])


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of about ``target_bytes`` each."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        step = math.ceil(len(batch) / math.ceil(batch.nbytes / target_bytes))
        for start in range(0, len(batch), step):
            buffer.append(batch[start : start + step])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_into_shards(
    rows: pa.Table, keys: np.ndarray, n_shards: int, sender: int
) -> pa.RecordBatch:
    shard_ids = (hash_int64(keys) >> np.uint64(32)).astype(np.int64) % n_shards
    order = np.argsort(keys, kind="stable")
    order = order[
        np.argsort(shard_ids[order].astype(np.min_scalar_type(n_shards)), kind="stable")
    ]
    rows = rows.take(order)
    starts = find_run_starts(shard_ids[order])
    return _build_packet_batch(
        shard_ids[order[starts]],
        sender,
        map(rows.slice, starts, np.diff(starts, append=len(rows))),
    )


def _shard_table(
    table: DataFrame, key: str, n_shards: int, label_fn: LabelFunction = np.asarray
) -> DataFrame:
    def scatter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_size(batches, _SCATTER_BATCH_BYTES):
            yield _split_into_shards(
                rows, label_fn(rows[key].to_numpy()), n_shards, _SELF_SENDER
            )

    return table.mapInArrow(scatter_batches, _PACKET_SCHEMA)


def _load_sorted_shard(
    stream: PacketStream, key: str, label_fn: LabelFunction = np.asarray
) -> tuple[pa.Table, np.ndarray]:
    """Return a shard's rows sorted by label, along with the sorted labels."""
    rows = pa.concat_tables(payload for _, payload in stream).combine_chunks()
    labels = label_fn(rows[key].to_numpy())
    order = np.argsort(labels, kind="stable")
    return rows.take(order), labels[order]


def _exchange_packets(
    packets: DataFrame,
    handler: Callable[[int, PacketStream], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle packets by receiver and apply ``handler`` to each group, deserializing lazily in sender order."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2])
        )
        for receiver, group in groupby(rows, itemgetter(0)):
            yield from handler(
                receiver,
                ((sender, _deserialize_packet(packet)) for _, sender, packet in group),
            )

    return (
        packets.repartition("receiver")
        .sortWithinPartitions("receiver", "sender")
        .mapInArrow(process_partition, schema)
    )


def choose_shard_count(table: DataFrame, n_entries: int) -> int:
    """Choose a shard count for ``n_entries`` k-mers or hits that keeps shards small and every core busy."""
    return max(
        math.ceil(n_entries / SHARD_ENTRIES), 2 * get_parallelism(table.sparkSession)
    )


def map_shards(
    table: DataFrame,
    key: str,
    n_shards: int,
    func: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard of a table, sorted by a bigint ``key``. All rows for a key must fit in one shard."""
    return _exchange_packets(
        _shard_table(table, key, n_shards),
        lambda _, stream: func(_load_sorted_shard(stream, key)[0]),
        schema,
    )


def map_local_batches(
    table: DataFrame, func: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to consecutive rows in batches of about ``_SCATTER_BATCH_BYTES``, without a shuffle."""
    return table.mapInArrow(
        lambda batches: chain.from_iterable(
            map(func, _rebatch_by_size(batches, _SCATTER_BATCH_BYTES))
        ),
        schema,
    )


def join_matching_rows(
    table: DataFrame, rows: DataFrame, join_key: str, shard_key: str, n_shards: int
) -> DataFrame:
    """Inner join on a table's unique bigint ``join_key``, returning its rows with bounded lists of matching ``rows``.

    Both sides need a bigint ``shard_key`` determined by the join key. Rows with the same shard key keep their order
    within a packet, so similar adjacent rows compress well. A key with many matches spans several output rows, so only
    the shard of ``table`` has to fit in a task's memory.
    """

    def join_shard(_: int, stream: PacketStream) -> Iterator[pa.RecordBatch]:
        build_rows, build_keys = None, np.arange(0)
        for is_build_side, packets in groupby(
            stream, lambda packet: packet[0] == _SELF_SENDER
        ):
            if is_build_side:
                build_rows, build_keys = _load_sorted_shard(packets, join_key)
                continue
            for chunk in _rebatch_by_size(
                (batch for _, payload in packets for batch in payload.to_batches()),
                _JOIN_BATCH_BYTES,
            ):
                probe_keys = chunk[join_key].to_numpy()
                probe_rows = (
                    chunk.drop_columns([join_key, shard_key])
                    .to_struct_array()
                    .combine_chunks()
                )
                order = np.flatnonzero(np.isin(probe_keys, build_keys))
                order = order[np.argsort(probe_keys[order], kind="stable")]
                offsets = np.append(
                    find_run_starts(
                        probe_keys[order], np.arange(len(order)) // _ROWS_PER_LIST
                    ),
                    len(order),
                )
                for start in range(0, len(offsets) - 1, _LISTS_PER_BATCH):
                    batch_offsets = offsets[start : start + _LISTS_PER_BATCH + 1]
                    match_lists = build_list_array(
                        np.diff(batch_offsets),
                        probe_rows.take(order[batch_offsets[0] : batch_offsets[-1]]),
                    )
                    matched_rows = build_rows.take(
                        np.searchsorted(
                            build_keys, probe_keys[order[batch_offsets[:-1]]]
                        )
                    )
                    yield from matched_rows.append_column(
                        "rows", match_lists
                    ).to_batches()

    packets = _shard_table(table, shard_key, n_shards).union(
        _shard_table(rows, shard_key, n_shards).withColumn("sender", F.lit(0))
    )
    output_schema = table.schema.toNullable().add(
        "rows", ArrayType(rows.drop(join_key, shard_key).schema.toNullable())
    )
    return _exchange_packets(packets, join_shard, output_schema.toDDL())


def build_read_blocks(reads: DataFrame) -> DataFrame:
    """Materialize reads (``seq`` and key columns) in blocks of about ``BLOCK_BYTES``. A pileup may span several blocks."""
    target_bytes = BLOCK_BYTES
    key_cols = [name for name in reads.columns if name != "seq"]

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"packet": [_serialize_packet(rows)]})
            for rows in _rebatch_by_size(batches, target_bytes)
        )

    sort_keys = "_overlap", F.hash(*key_cols)
    sorted_reads = (
        reads.withColumn("_overlap", overlap_key("seq"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = sorted_reads.drop("_overlap").mapInArrow(serialize_blocks, "packet binary")
    with eager_shuffle_cleanup(reads.sparkSession):
        return materialize(
            blocks.select(F.monotonically_increasing_id().alias("block"), "packet")
        )


def split_into_passes(blocks: DataFrame, target_bytes: int) -> list[DataFrame]:
    """Split materialized blocks evenly into one or more passes, each with up to about ``target_bytes`` of reads."""
    n_passes = max(math.ceil(blocks.count() / math.ceil(target_bytes / BLOCK_BYTES)), 1)
    # Add the partition ID (the block ID's upper bits) so the partitions' first blocks do not all land in one pass.
    return [
        blocks.where(f"(block + shiftright(block, 33)) % {n_passes} = {i}")
        for i in range(n_passes)
    ]


def look_up_kmers(
    blocks: DataFrame,
    table: DataFrame,
    n_shards: int,
    extract_kmers: Callable[[pa.Array], np.ndarray],
    combine: Callable[[pa.RecordBatch, pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
    label_fn: LabelFunction = np.asarray,
) -> DataFrame:
    """Look up each block's k-mers in ``table`` and call ``combine`` with the block's reads and the matching rows.

    The table is keyed by ``kmer`` and may have several rows per key. K-mers that ``label_fn`` maps to the same label
    share a single lookup, and all their rows are returned contiguously.
    """
    empty_table = to_arrow_schema(table.schema).empty_table()

    def deduplicate(values: np.ndarray) -> np.ndarray:
        sorted_values = np.sort(values)
        return sorted_values[find_run_starts(sorted_values)]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, packet in zip(batch["block"].to_pylist(), batch["packet"]):
                labels = deduplicate(
                    label_fn(
                        deduplicate(
                            extract_kmers(
                                _deserialize_packet(packet)["seq"].combine_chunks()
                            )
                        )
                    )
                )
                yield _split_into_shards(
                    pa.table({"label": labels}), labels, n_shards, block_id
                )

    def handle_requests(
        shard_id: int, stream: PacketStream
    ) -> Iterator[pa.RecordBatch]:
        shard_rows, shard_labels = empty_table, np.arange(0)
        for is_shard_data, packets in groupby(
            stream, lambda packet: packet[0] == _SELF_SENDER
        ):
            if is_shard_data:
                shard_rows, shard_labels = _load_sorted_shard(packets, "kmer", label_fn)
                continue
            for block_id, request in packets:
                starts, ends = (
                    np.searchsorted(shard_labels, request["label"].to_numpy(), side)
                    for side in ("left", "right")
                )
                if len(match_indices := ragged_range(starts, ends - starts)):
                    yield _build_packet_batch(
                        [block_id], shard_id, [shard_rows.take(match_indices)]
                    )

    def combine_responses(_: int, stream: PacketStream) -> Iterator[pa.RecordBatch]:
        reads, *responses = (rows for _, rows in stream)
        return combine(
            reads.combine_chunks().to_batches()[0],
            pa.concat_tables(responses or [empty_table]).combine_chunks(),
        )

    requests = blocks.mapInArrow(build_requests, _PACKET_SCHEMA)
    responses = _exchange_packets(
        requests.union(_shard_table(table, "kmer", n_shards, label_fn)),
        handle_requests,
        _PACKET_SCHEMA,
    )
    return _exchange_packets(
        responses.union(blocks.select("block", F.lit(_SELF_SENDER), "packet")),
        combine_responses,
        schema,
    )
