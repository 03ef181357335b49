"""Binary format for one block of token ids.

Ids are transposed into planes, each holding the same byte or bit of every id. High-order planes
are far more compressible than low-order ones, so each plane gets its own zstandard frame.

    magic "TPL1" | ids: u32 | bits per plane: u8 | planes: u8 | frame sizes: u32 each | frames

Integers are little-endian and planes are stored least significant first. All-zero high-order
planes are omitted. Every frame includes a checksum.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

BYTE_PLANES, BIT_PLANES = 8, 1

_MAGIC = b"TPL1"
_HEADER = "<4sIBB"


def pack_chunk(ids: np.ndarray, plane_bits: int, compression_level: int) -> bytes:
    compressor = zstandard.ZstdCompressor(level=compression_level, write_checksum=True)
    frames = []
    for shift in range(0, int(ids.max(initial=0)).bit_length(), plane_bits):
        plane = (ids >> shift).astype(np.uint8)
        frames.append(
            compressor.compress(np.packbits(plane & 1) if plane_bits == 1 else plane)
        )
    header = struct.pack(_HEADER, _MAGIC, len(ids), plane_bits, len(frames))
    return b"".join(
        [header, struct.pack(f"<{len(frames)}I", *map(len, frames)), *frames]
    )


def read_chunk(file: BinaryIO) -> np.ndarray:
    """Decode the chunk at the current file position and advance to the next chunk."""
    magic, n_ids, plane_bits, n_planes = struct.unpack(
        _HEADER, file.read(struct.calcsize(_HEADER))
    )
    if magic != _MAGIC:
        raise ValueError(
            "No chunk of token planes starts here; the file or its index is damaged."
        )
    ids = np.zeros(n_ids, "<u4")
    for index, frame_size in enumerate(
        struct.unpack(f"<{n_planes}I", file.read(4 * n_planes))
    ):
        plane = np.frombuffer(zstandard.decompress(file.read(frame_size)), np.uint8)
        values = np.unpackbits(plane, count=n_ids) if plane_bits == 1 else plane
        ids |= values.astype("<u4") << (index * plane_bits)
    return ids
