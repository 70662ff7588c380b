"""Helpers for gzip and BGZF (blocked gzip), which stores each 64 KB block as a separate gzip member."""

import struct
import zlib
from collections.abc import Iterable, Iterator

# Each block starts with a 10-byte gzip header, followed by a 6-byte marker that precedes the block size.
HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
BLOCK_MARKER = b"\x06\x00BC\x02\x00"

BLOCK_TEXT = 0xFF00

_BLOCK_OVERHEAD_BYTES = 26
_INPUT_CHUNK_BYTES = 1 << 16


def _block(text: bytes) -> bytes:
    # Use compression level 1: on DNA, the default level is several times slower for little gain.
    body = zlib.compress(text, 1, -zlib.MAX_WBITS)
    size = struct.pack("<H", len(body) + _BLOCK_OVERHEAD_BYTES - 1)
    trailer = struct.pack("<II", zlib.crc32(text), len(text))
    return HEADER + BLOCK_MARKER + size + body + trailer


def compress(text: bytes) -> bytes:
    """Compress text into BGZF blocks plus an empty EOF block. Outputs are valid gzip, even when concatenated."""
    return b"".join(
        [
            *(
                _block(text[offset : offset + BLOCK_TEXT])
                for offset in range(0, len(text), BLOCK_TEXT)
            ),
            _block(b""),
        ]
    )


def inflate(stream: Iterable[bytes], n_trailing_bytes: int = 0) -> Iterator[bytes]:
    """Decompress concatenated gzip members, optionally followed by the first ``n_trailing_bytes`` bytes of another."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    n_input_bytes = 0
    for data in (
        chunk[offset : offset + _INPUT_CHUNK_BYTES]
        for chunk in stream
        for offset in range(0, len(chunk), _INPUT_CHUNK_BYTES)
    ):
        while data := data if n_input_bytes else data.lstrip(b"\0"):
            try:
                yield decompressor.decompress(data)
            except zlib.error as error:
                raise OSError(f"the gzip stream is damaged: {error}") from error
            data, n_input_bytes = decompressor.unused_data, n_input_bytes + len(data)
            if decompressor.eof:
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
                n_input_bytes = 0
    if n_input_bytes not in (0, n_trailing_bytes):
        raise OSError("the gzip stream is cut short")
