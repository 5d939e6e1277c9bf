"""Byte-plane and bit-plane compression for unsigned integers.

A plane holds one byte, or one bit, of every value. The high-order planes of token ids have low entropy, so they
compress much better separately than when interleaved with the low-order planes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

_ZSTD_LEVEL = 1


def encode_planes(values: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """Compress each plane into a Zstandard frame, least significant first. All-zero high-order planes are omitted."""
    values = values.astype("<u4")
    bit_width = max(int(values.max(initial=0)).bit_length(), 1)
    planes = values.view(np.uint8).reshape(-1, 4).T[: -(-bit_width // 8)]
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=0, bitorder="little")[:bit_width], axis=1
        )
    return [zstandard.compress(plane.tobytes(), _ZSTD_LEVEL) for plane in planes]


def decode_planes(
    frames: Sequence[bytes], plane_bits: int = 8, count: int | None = None
) -> np.ndarray:
    """Decode the output of `encode_planes`. Bit planes are padded to whole bytes, so they require `count`."""
    planes = np.stack(
        [np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames]
    )
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
        )
    values = planes[0].astype("<u4")
    for byte_index, plane in enumerate(planes[1:], 1):
        values |= plane.astype("<u4") << 8 * byte_index
    return values
