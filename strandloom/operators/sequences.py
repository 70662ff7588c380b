"""Long sequences stored as chunks ``(keys..., start_pos, seq)``, so that no row holds an entire chromosome."""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from strandloom.functions.buffers import squeezed, unsqueezed
from strandloom.functions.dna import orient_sequence
from strandloom.operators.intervals import explode_bins
from strandloom.operators.ordered import ordered_concat_agg

TILE_SIZE = 1024
DIGEST_TILE_SIZE = 1 << 15


def split_at_tile_boundaries(chunks: DataFrame, size: int) -> DataFrame:
    """Split chunks at every multiple of ``size``. Other columns are copied to each output row."""
    head_len = f"int({size} - start_pos % {size})"
    # A single regex splits in linear time; repeated substr calls would each rescan from the start.
    tail_parts = (
        f"regexp_extract_all(substr(seq, {head_len} + 1), '(?s).{{1,{size}}}', 0)"
    )
    parts = f"if(octet_length(seq) <= {head_len}, array(seq), array_prepend({tail_parts}, left(seq, {head_len})))"
    other_cols = [name for name in chunks.columns if name not in ("start_pos", "seq")]
    return chunks.selectExpr(
        *other_cols, "start_pos", f"posexplode({parts}) AS (_part, seq)"
    ).selectExpr(
        *other_cols,
        f"greatest(start_pos, (start_pos div {size} + _part) * {size}) AS start_pos",
        "seq",
    )


def tile_parts(chunks: DataFrame, size: int, overlap: int = 0) -> DataFrame:
    """Split chunks and assign the parts to tiles. The ``tile`` column holds the tile's start position."""
    if not 0 <= overlap <= size:
        raise ValueError("tiles can overlap by at most their size")
    parts = split_at_tile_boundaries(chunks, size)
    tile = f"start_pos - start_pos % {size}"
    if not overlap:
        return parts.selectExpr("*", f"{tile} AS tile")
    tiles = f"if(start_pos >= {size} AND start_pos % {size} < {overlap}, array({tile}, {tile} - {size}), array({tile}))"
    return parts.selectExpr("*", f"explode({tiles}) AS tile").withColumn(
        "seq", F.expr(f"left(seq, int(tile + {size + overlap} - start_pos))")
    )


def retile(
    chunks: DataFrame, keys: Sequence[str], size: int = TILE_SIZE, overlap: int = 0
) -> DataFrame:
    """Regroup chunks into tiles that start at multiples of ``size`` and extend ``overlap`` bases into the next."""
    return (
        tile_parts(chunks.select(*keys, "start_pos", "seq"), size, overlap)
        # Map-side aggregation would not shrink the shuffle, and would make each task sort its entire input.
        .repartition("tile", *keys)
        .groupBy("tile", *keys)
        .agg(ordered_concat_agg("start_pos", "seq").alias("seq"))
        .selectExpr(*keys, "tile AS start_pos", "seq")
    )


def _tile_slices(
    ranges: DataFrame, tiles: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Join each range to the tiles it overlaps, adding the overlapping bases ``_slice`` and their start ``_from``."""
    lookup = tiles.selectExpr(
        *keys, f"start_pos div {TILE_SIZE} AS _bin", "seq AS _tile"
    )
    return (
        explode_bins(
            ranges, (f"coalesce({start}, 0)", f"coalesce({end}, 0)"), TILE_SIZE
        )
        # Null ranges match nothing; salt their join key to avoid partition skew.
        .withColumn(
            "_bin",
            F.when(F.isnull(start), F.xxhash64(*ranges.columns)).otherwise(
                F.col("_bin")
            ),
        )
        .join(lookup, ["_bin", *keys], "left")
        .withColumn(
            "_from",
            F.expr(f"if(_tile IS NULL, NULL, greatest({start}, _bin * {TILE_SIZE}))"),
        )
        .withColumn(
            "_slice",
            F.expr(
                f"substr(_tile, int(_from % {TILE_SIZE}) + 1, int(least({end} - _from, {TILE_SIZE})))"
            ),
        )
    )


def fetch_sequence(
    ranges: DataFrame,
    tiles: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    output_col: str,
) -> DataFrame:
    """Add the bases from ``start`` to ``end`` as ``output_col``, which is empty where the range is null.

    Rows of ``ranges`` must be distinct, and ``tiles`` must come from ``retile`` with its default size.
    """
    slices = _tile_slices(ranges, tiles, keys, start, end)
    group_cols = [start, *(name for name in ranges.columns if name != start)]
    return (
        slices.groupBy(*group_cols)
        .agg(ordered_concat_agg("_from", "_slice").alias(output_col))
        .select(*ranges.columns, output_col)
    )


def fetch_pieces(
    ranges: DataFrame,
    tiles: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    rev: str,
) -> DataFrame:
    """Return each range's bases as chunks with range-relative offsets, reverse-complemented where ``rev`` is true."""
    return _tile_slices(ranges, tiles, keys, start, end).select(
        *ranges.columns,
        F.expr(
            f"if({rev}, {end} - _from - length(_slice), _from - {start}) AS start_pos"
        ),
        orient_sequence("_slice", rev).alias("seq"),
    )


def digest_in_order(
    chunks: DataFrame,
    keys: Sequence[str],
    order_col: str,
    text_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the MD5 of each group's ordered text, as lowercase hex in ``output_col``.

    Partial MD5 digests cannot be merged, so a group's chunks stream through one task in order.
    That task holds one Arrow batch at a time, regardless of the text's length.
    """
    schema = chunks.select(*keys, F.col(text_col).alias(output_col)).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_record_batch(groups: list) -> pa.RecordBatch:
            rows = [
                dict(zip(arrow_schema.names, (*key, md5.hexdigest())))
                for key, md5 in groups
            ]
            return pa.RecordBatch.from_pylist(rows, arrow_schema)

        groups = []
        for batch in batches:
            for *key, chunk in zip(*(values.to_pylist() for values in batch.columns)):
                if not groups or groups[-1][0] != key:
                    groups.append((key, hashlib.md5(usedforsecurity=False)))
                groups[-1][1].update(unsqueezed(chunk))
            yield to_record_batch(groups[:-1])
            groups = groups[-1:]
        yield to_record_batch(groups)

    compressed = chunks.withColumn(text_col, F.arrow_udf(squeezed, "binary")(text_col))
    sorted_chunks = compressed.repartition(*keys).sortWithinPartitions(*keys, order_col)
    return sorted_chunks.select(*keys, text_col).mapInArrow(hash_groups, schema)


def sequence_digests(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``seq_md5`` of each sequence. Small chunks are concatenated in parallel before hashing."""
    return digest_in_order(
        retile(chunks, keys, DIGEST_TILE_SIZE), keys, "start_pos", "seq", "seq_md5"
    )
