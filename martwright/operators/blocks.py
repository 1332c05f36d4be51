"""Compressed blocks of encoded rows that preserve only the value counts per key.

Counting does not need intact rows, so each column is sorted independently within a key and then
delta-encoded. A duplicate or blank takes one bit, and any other code stores only its delta. Deltas
are written as bit planes, least significant first, so that their leading zeros compress well.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLOCK_CELLS = 2**20


@dataclass(frozen=True)
class BlockCodec:
    """Encodes a block with `pack(codes, keys)`; decodes it with `unpack(num_rows, bitmap, deltas)`.

    `codes` has shape (columns, rows), with at most `most_rows` rows. `keys` holds each row's key
    ID. Within a run of equal keys, each column's codes are decoded in ascending order.
    """

    most_rows: int
    pack: Callable[[np.ndarray, np.ndarray], list[bytes]]
    unpack: Callable[[int, bytes, bytes], np.ndarray]


def make_block_codec(bit_widths: Sequence[int]) -> BlockCodec:
    """Build a codec for columns with the given bit widths. The widest must come first."""
    max_width = bit_widths[0]
    dtype = np.min_scalar_type(2**max_width - 1).newbyteorder("<")
    last_column_by_bit = [
        sum(width > bit for width in bit_widths) - 1 for bit in range(max_width)
    ]

    def pack(codes, keys) -> list[bytes]:
        is_run_start = np.append(True, keys[1:] != keys[:-1])
        run_prefixes = (is_run_start.cumsum() - 1).astype(np.uint64) << np.uint64(
            max_width
        )
        prefixed_codes = run_prefixes | codes
        prefixed_codes.sort()
        deltas = prefixed_codes.astype(dtype) - run_prefixes.astype(dtype)
        deltas[:, 1:] -= deltas[:, :-1] * ~is_run_start[1:]
        has_delta = deltas > 0
        byte_planes = (
            deltas[has_delta].view(np.uint8).reshape(-1, dtype.itemsize).T.copy()
        )
        bit_planes = [
            np.packbits(byte_planes[bit // 8, :size] & (1 << bit % 8))
            for bit, size in enumerate(get_plane_sizes(has_delta))
        ]
        buffers = np.packbits(np.vstack([is_run_start, has_delta])), np.concatenate(
            bit_planes
        )
        return [pa.compress(buffer, "zstd", asbytes=True) for buffer in buffers]

    def unpack(num_rows, bitmap, packed_deltas) -> np.ndarray:
        num_flags = (len(bit_widths) + 1) * num_rows
        flags = np.unpackbits(
            decompress(bitmap, (num_flags + 7) // 8), count=num_flags
        ).view(bool)
        is_run_start = flags[:num_rows]
        has_delta = flags[num_rows:].reshape(-1, num_rows)
        sizes = get_plane_sizes(has_delta)
        ends = np.cumsum((sizes + 7) // 8)
        byte_planes = np.zeros((dtype.itemsize, sizes[0]), np.uint8)
        for bit, plane in enumerate(
            np.split(decompress(packed_deltas, ends[-1]), ends[:-1])
        ):
            byte_planes[bit // 8, : sizes[bit]] |= (
                np.unpackbits(plane, count=sizes[bit]) << bit % 8
            )
        deltas = np.zeros(has_delta.shape, dtype)
        deltas[has_delta] = np.stack(byte_planes, axis=1).view(dtype).ravel()
        # The cumulative sums may overflow, but their differences within a run are exact.
        totals = deltas.cumsum(axis=1, dtype=dtype)
        run_starts = np.flatnonzero(is_run_start)
        run_offsets = (totals - deltas).take(
            run_starts[is_run_start.cumsum() - 1], axis=1
        )
        return totals - run_offsets

    def get_plane_sizes(has_delta) -> np.ndarray:
        return np.cumsum([np.count_nonzero(column) for column in has_delta])[
            last_column_by_bit
        ]

    def decompress(buffer, size) -> np.ndarray:
        return np.frombuffer(pa.decompress(buffer, size, "zstd"), np.uint8)

    return BlockCodec(
        min(_BLOCK_CELLS // len(bit_widths), 2 ** (64 - max_width)), pack, unpack
    )
