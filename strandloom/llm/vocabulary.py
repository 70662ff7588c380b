"""Encode a corpus as blocks of word ids, using a sharded vocabulary that need not fit on one machine.

Each text is tokenized into its words, with A-Z lower-cased, plus an end token. Words are identified by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from strandloom.execution import materialize
from strandloom.llm.arrays import iter_batch_chunks, counts_to_offsets
from strandloom.llm.sharding import (
    Exchange,
    ShardRouting,
    pack_records,
    sum_by_slot,
    unpack_records,
)
from strandloom.llm.words import Words

UNKNOWN, START = 0, 1

# A block of whole documents. ``fields`` holds serialized arrays: the dictionary-encoded tokens, the dictionary of
# distinct words that they index into, and any additional per-block data.
BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(("doc_ids", "lengths"), pa.list_(pa.int64()))
    | {
        "training": pa.list_(pa.bool_()),
        "fields": pa.list_(pa.binary()),
        "block": pa.int64(),
    }
)

_END_HASH = 0


def with_fields(block: dict, fields: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([block | {"fields": fields}], BLOCK_SCHEMA)


def unpack_tokens_and_words(block: dict) -> list[np.ndarray]:
    return [field[0] for field in unpack_records(block["fields"][:2])]


def training_token_mask(block: dict) -> np.ndarray:
    """Return a boolean mask of the block's tokens that belong to training documents."""
    return np.repeat(block["training"], block["lengths"])


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer = []
    for chunk in iter_batch_chunks(batches):
        buffer.append(chunk)
        if sum(batch.nbytes for batch in buffer) >= block_bytes:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize rows of ``doc_id``, ``training`` and ``text`` into materialized blocks, storing words as hashes."""

    def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        return (
            np.insert(
                words.hashes().view(np.int64),
                counts_to_offsets(words.counts)[1:],
                _END_HASH,
            ),
            words.counts + 1,
        )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _group_into_blocks(batches, block_bytes):
            hashes, lengths = map(
                np.concatenate, zip(*(hash_tokens(chunk["text"]) for chunk in chunks))
            )
            tokens, table = pa.array(hashes).dictionary_encode(), pa.Table.from_batches(
                chunks
            )
            doc_ids, training = (
                table[name].to_pylist() for name in ("doc_id", "training")
            )
            block = {"doc_ids": doc_ids, "training": training, "lengths": lengths}
            yield with_fields(
                block,
                [
                    pack_records(array.to_numpy()[None])[0]
                    for array in (tokens.indices, tokens.dictionary)
                ],
            )

    blocks = docs.mapInArrow(build_blocks, from_arrow_schema(BLOCK_SCHEMA))
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def build_word_id_exchange(n_shards: int) -> Exchange:
    """Build the exchange that replaces each new block's word hashes with sorted word ids.

    Words absent from the training data map to ``UNKNOWN``. Frequent words get small ids, which keeps packets small:
    each shard ranks its words by frequency, and the ranks are interleaved across shards.
    """

    def build_requests(block: dict) -> Iterator[pa.RecordBatch]:
        tokens, hashes = unpack_tokens_and_words(block)
        routing = ShardRouting(hashes, n_shards)
        counts = sum_by_slot(tokens, training_token_mask(block), len(hashes))
        yield routing.packets([hashes[routing.order], counts[routing.order]])

    def assign_word_ids(shard: int, counts: np.ndarray) -> np.ndarray:
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        return np.where(counts > 0, START + 1 + shard + n_shards * ranks, UNKNOWN)

    def remap_block(block: dict, responses: list[np.ndarray]) -> pa.RecordBatch:
        tokens, hashes = unpack_tokens_and_words(block)
        word_ids, indices = np.unique(
            np.append(ShardRouting(hashes, n_shards).restored(*responses), START),
            return_inverse=True,
        )
        return with_fields(
            block, pack_records([indices.take(tokens)]) + pack_records([word_ids])
        )

    return Exchange(
        {"vocabulary": (1, 1)},
        build_requests,
        remap_block,
        from_arrow_schema(BLOCK_SCHEMA),
        finish=assign_word_ids,
    )
