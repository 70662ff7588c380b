"""Sharded integer tables with aggregation and lookup by key, stored as one packet of records per Spark row.

A corpus has about as many distinct n-grams as tokens, so one Spark row per n-gram would be several times larger
than the text. Instead, each block of documents sends each shard its distinct keys as one sorted, compressed packet.
Keys are hash-partitioned and pre-aggregated within the block, so frequent words and phrases cause no skew.
Each shard sums its input and replies with the totals, so a single exchange both builds and queries a table.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strandloom.execution import write_table
from strandloom.functions.buffers import find_run_starts
from strandloom.llm.arrays import counts_to_offsets, enable_memory_reuse
from strandloom.sources.stores import read_folders
from strandloom.storage import Storage

SHARDS_SCHEMA = "shard bigint, packet binary"

_PACKETS_SCHEMA = "table string, shard bigint, block bigint, packet binary"
_REPLIES_TABLE = "replies"

# Packet header: field count, record count, and whether the first field is delta-encoded.
_HEADER_FORMAT = "<qq?"


def pack_records(
    records: Sequence[np.ndarray], offsets: Sequence[int] | None = None
) -> list[bytes]:
    """Compress a matrix with one row per field into a single packet, or one packet per pair of adjacent ``offsets``.

    Values are split into byte planes, and all-zero planes are omitted. The first field is delta-encoded if it is
    non-decreasing within every packet.
    """
    offsets = np.array([0, len(records[0])] if offsets is None else offsets)
    fields = [np.ascontiguousarray(field, "<i8") for field in records]
    packet_starts = offsets[offsets < offsets[-1]]
    deltas = np.diff(fields[0], prepend=0)
    deltas[packet_starts] = fields[0][packet_starts]
    if is_delta_encoded := bool(deltas.min(initial=0) >= 0):
        fields[0] = deltas
    plane_mask = (
        np.array([np.bitwise_or.reduce(field) for field in fields]).view(np.uint8) > 0
    )
    planes = [
        fields[plane // 8].view(np.uint8)[plane % 8 :: 8].copy()
        for plane in np.flatnonzero(plane_mask)
    ]
    # The savings come from entropy coding, so keep match finding cheap.
    params = zstandard.ZstdCompressionParameters.from_level(
        1, hash_log=8, min_match=7, window_log=17
    )
    compressor = zstandard.ZstdCompressor(compression_params=params)
    packets = []
    for start, end in pairwise(offsets.tolist()):
        stream = compressor.compressobj()
        chunks = [
            struct.pack(_HEADER_FORMAT, len(fields), end - start, is_delta_encoded),
            plane_mask.tobytes(),
        ]
        for plane in planes:
            chunks += stream.compress(plane[start:end]), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        packets.append(b"".join([*chunks, stream.flush()]))
    return packets


def unpack_and_concat(packets: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decompress packets and return the concatenated records and packet offsets. Missing fields are zero-filled."""
    headers = [struct.unpack_from(_HEADER_FORMAT, packet) for packet in packets]
    decompressor = zstandard.ZstdDecompressor()
    offsets = counts_to_offsets([length for _, length, _ in headers])
    records = np.zeros((max(headers)[0], offsets[-1]), "<i8")
    record_bytes = records.view(np.uint8).reshape(*records.shape, 8)
    for packet, (n_fields, length, is_delta_encoded), start in zip(
        packets, headers, offsets.tolist()
    ):
        body = memoryview(packet)[struct.calcsize(_HEADER_FORMAT) :]
        planes = [plane for plane in range(8 * n_fields) if body[plane]]
        packet_slice = slice(start, start + length)
        payload = np.frombuffer(
            decompressor.decompress(body[8 * n_fields :], len(planes) * length + 1),
            np.uint8,
        )
        for plane, values in zip(planes, payload.reshape(len(planes), length)):
            record_bytes[plane // 8, packet_slice, plane % 8] = values
        if is_delta_encoded:
            np.cumsum(records[0, packet_slice], out=records[0, packet_slice])
    return records, offsets


def unpack_records(packets: Iterable[bytes]) -> list[np.ndarray]:
    """Decompress each packet into its own record matrix."""
    return [unpack_and_concat([packet])[0] for packet in packets]


def _radix_digits(fields: Sequence[np.ndarray], reserved_bits: int) -> list[np.ndarray]:
    """Pack the fields' significant bits into 64-bit words, last field first, leaving the low ``reserved_bits`` free."""
    digits = [np.zeros(len(fields[0]), np.uint64)]
    used_bits = reserved_bits
    for remainder in (field.view(np.uint64) for field in reversed(fields)):
        digits[-1] |= remainder << np.uint64(used_bits)
        used_bits, consumed_bits = (
            used_bits + int(remainder.max(initial=0)).bit_length(),
            64 - used_bits,
        )
        while used_bits > 64:
            remainder = remainder >> np.uint64(consumed_bits)
            digits.append(remainder << np.uint64(reserved_bits))
            used_bits = used_bits - 64 + reserved_bits
            consumed_bits = 64 - reserved_bits
    return digits


class DistinctKeys:
    """The distinct composite keys of the given fields, in ascending order.

    ``examples`` holds one input index per distinct key, and ``slots`` maps each input record to its distinct key.
    """

    def __init__(self, fields: Sequence[np.ndarray]):
        # Sorting digits with their indices packed into the low bits is several times faster than argsort.
        indices = np.arange(len(fields[0]), dtype=np.uint64)
        index_bits = len(fields[0]).bit_length()
        digits, order = _radix_digits(fields, index_bits), None
        for digit in digits:
            packed = (digit if order is None else digit.take(order)) | indices
            packed.sort()
            permutation = (packed & np.uint64((1 << index_bits) - 1)).view(np.int64)
            order = permutation if order is None else order.take(permutation)
        packed >>= np.uint64(index_bits)
        is_new_key = np.append(True, packed[1:] != packed[:-1])
        for sorted_digit in (digit.take(order) for digit in digits[:-1]):
            is_new_key[1:] |= sorted_digit[1:] != sorted_digit[:-1]
        self.examples = order.compress(is_new_key)
        slots = np.empty(len(order), np.int32)
        slots[order] = np.cumsum(is_new_key, dtype=np.int32)
        self.slots = np.subtract(slots, 1, dtype=np.int64)


def sum_by_slot(slots: np.ndarray, values: np.ndarray, n_slots: int) -> np.ndarray:
    """Sum the values in each slot using exact integer arithmetic."""
    sums = np.zeros(n_slots, np.int64)
    np.add.at(sums, slots, values.astype(np.int64, copy=False))
    return sums


class ShardRouting:
    """Hash partitioning of a block's distinct keys. ``order`` is the permutation that sorts them by shard."""

    def __init__(self, hashes: np.ndarray, n_shards: int):
        shards = (hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(
            n_shards
        ) >> np.uint64(32)
        self._shards = shards.astype(np.min_scalar_type(n_shards))
        self.order = np.argsort(self._shards, kind="stable")

    def packets(self, fields: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Pack fields already arranged by ``order`` into ``SHARDS_SCHEMA`` rows."""
        shards = self._shards.take(self.order)
        shard_starts = find_run_starts(shards)
        packets = pack_records(fields, [*shard_starts, len(shards)])
        return pa.record_batch(
            {"shard": shards[shard_starts].astype(np.int64), "packet": packets}
        )

    def restored(self, replies: np.ndarray) -> np.ndarray:
        """Reorder replies from shard order back to the original key order."""
        inverse_order = np.empty(len(self.order), np.int64)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return replies.take(inverse_order, axis=1)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the batches' rows, converting only one row at a time to Python objects."""
    enable_memory_reuse()
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


@dataclass(frozen=True)
class ShardedTable:
    """A table stored in ``shards`` as one packet per shard. ``keys`` and ``values`` name the record fields."""

    shards: DataFrame
    keys: tuple[str, ...]
    values: tuple[str, ...]

    def records(self) -> DataFrame:
        """Unpack the table into a DataFrame with one row per record."""
        names = [*self.keys, *self.values]

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(list(unpack_records([row["packet"]])[0]), names)
                for row in iter_rows(batches)
            )

        return self.shards.mapInArrow(
            unpack, ", ".join(f"{name} bigint" for name in names)
        )


@dataclass(frozen=True)
class Exchange:
    """A request/reply protocol between blocks and table shards. ``tables`` maps names to key and value field counts.

    ``ask`` returns a block's packets for each table: its keys, the increments to their values, and any extra fields.
    ``finish`` converts a shard's sums into the values to store. ``reply`` builds the replies from the fields sent
    with the keys, the keys' totals, and their slots in the shard. ``use`` takes a block and the replies from each
    table, and returns rows matching ``schema``.
    """

    tables: Mapping[str, tuple[int, int]]
    ask: Callable[[dict], Iterable[pa.RecordBatch]]
    use: Callable[[dict, list[np.ndarray]], pa.RecordBatch]
    schema: str | StructType
    reply: Callable[[np.ndarray, np.ndarray, np.ndarray], Sequence[np.ndarray]] = (
        lambda payload, totals, slots: totals
    )
    finish: Callable[[int, np.ndarray], np.ndarray] = lambda shard, sums: sums

    def _requests(self, blocks: DataFrame) -> GroupedData:
        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_rows(batches):
                for table, packets in zip(self.tables, self.ask(block)):
                    table_names = pa.repeat(table, len(packets))
                    block_ids = np.full(len(packets), block["block"])
                    yield packets.add_column(0, "table", table_names).add_column(
                        2, "block", pa.array(block_ids)
                    )

        return blocks.mapInArrow(build_requests, _PACKETS_SCHEMA).groupBy(
            "table", "shard"
        )

    def _answer(self, requests: pa.Table, stored: pa.Table | None) -> pa.Table:
        """Return a shard's reply to each request, plus a row with the shard's records if ``stored`` is None."""
        if not len(requests):
            return requests
        enable_memory_reuse()
        requests, (n_keys, n_values) = (
            requests.sort_by("block"),
            self.tables[requests["table"][0].as_py()],
        )
        records, offsets = unpack_and_concat(
            [
                *requests["packet"].to_pylist(),
                *(stored["packet"].to_pylist() if stored else ()),
            ]
        )
        keys = DistinctKeys(records[:n_keys])
        offsets = offsets[: len(requests) + 1]
        values = np.stack(
            [
                sum_by_slot(keys.slots, field, len(keys.examples))
                for field in records[n_keys:][:n_values]
            ]
        )
        if stored is None:
            values = self.finish(requests["shard"][0].as_py(), values)
        slots = keys.slots[: offsets[-1]]
        reply_fields = self.reply(
            records[n_keys:, : len(slots)], values.take(slots, axis=1), slots
        )
        replies = requests.set_column(
            3, "packet", pa.array(pack_records(reply_fields, offsets))
        )
        if stored is not None:
            return replies
        nonzero = np.flatnonzero(values[0])
        (packet,) = pack_records(
            [
                *records[:n_keys].take(keys.examples[nonzero], axis=1),
                *values.take(nonzero, axis=1),
            ]
        )
        shard_row = (
            replies[:1]
            .set_column(2, "block", pa.nulls(1, pa.int64()))
            .set_column(3, "packet", pa.array([packet]))
        )
        return pa.concat_tables([replies, shard_row])

    def _used(self, blocks: DataFrame, replies: DataFrame) -> DataFrame:
        def apply_replies(block: pa.Table, block_replies: pa.Table) -> pa.Table:
            enable_memory_reuse()
            by_table = (
                block_replies.filter(pc.field("table") == table).sort_by("shard")
                for table in self.tables
            )
            reply_records = [
                unpack_and_concat(rows["packet"].to_pylist())[0] for rows in by_table
            ]
            return pa.table(self.use(block.to_pylist()[0], reply_records))

        return (
            blocks.groupBy("block")
            .cogroup(replies.groupBy("block"))
            .applyInArrow(apply_replies, self.schema)
        )

    def build(self, blocks: DataFrame, folder: str, result_path: str) -> DataFrame:
        """Aggregate the blocks' requests into new tables in ``folder`` and write the ``use`` output to ``result_path``."""
        spark = blocks.sparkSession
        storage = Storage(blocks.sparkSession)
        packets_df = self._requests(blocks).applyInArrow(
            lambda requests: self._answer(requests, None), _PACKETS_SCHEMA
        )
        with storage.staging_folder(folder) as staging:
            tagged_df = packets_df.withColumn(
                "kind", F.expr(f"if(block IS NULL, `table`, '{_REPLIES_TABLE}')")
            )
            tagged_df.write.partitionBy("kind").parquet(f"{staging}/sent")
            partitions = storage.children(f"{staging}/sent")
            for table in self.tables if partitions else ():
                storage.move(f"{staging}/sent/kind={table}", f"{folder}/{table}")
            replies = read_folders(
                spark,
                [f"{staging}/sent/kind={_REPLIES_TABLE}"] if partitions else [],
                _PACKETS_SCHEMA,
            )
            return write_table(self._used(blocks, replies), result_path)

    def consult(self, blocks: DataFrame, folder: str, result_path: str) -> DataFrame:
        """Run the exchange as a read-only lookup against existing tables in ``folder``. Blocks must not add to the values."""
        spark = blocks.sparkSession
        shard_dfs = (
            read_shards(spark, folder, table).withColumn("table", F.lit(table))
            for table in self.tables
        )
        all_shards_df = reduce(
            DataFrame.union,
            shard_dfs,
            read_folders(spark, [], f"{SHARDS_SCHEMA}, table string"),
        )
        cogrouped = self._requests(blocks).cogroup(
            all_shards_df.groupBy("table", "shard")
        )
        replies = cogrouped.applyInArrow(
            lambda requests, stored: self._answer(requests, stored), _PACKETS_SCHEMA
        )
        return write_table(self._used(blocks, replies), result_path)


def read_shards(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the shards of a table built by an exchange. The result is empty if the table received no requests."""
    return read_folders(
        spark, list(filter(Storage(spark).exists, [f"{folder}/{table}"])), SHARDS_SCHEMA
    )
