"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 256. A block stores each value as a delta from the block's minimum, at a bit
width that fits 90% of the deltas. The high bits of the remaining deltas go to an exception list.

Layout, little-endian, for n blocks:

    header               "PFR1", number of values (u32), bytes per exception (u32)
    minimums             n x u32
    block offsets        (n + 1) x u32, in bit planes; a block's width is the difference to the next offset
    exception offsets    (n + 1) x u32
    bit planes           32 bytes each; plane b of a block holds bit b of its 256 deltas
    exception positions  u8 each, the position within the block
    exception values     the bits above the block's width
"""

import struct

import numpy as np

from shelfwright.llm.batches import lengths_to_offsets

BLOCK_SIZE = 256

_PLANE_BYTES = BLOCK_SIZE // 8
_HEADER_FORMAT = "<4sII"
_MAGIC = b"PFR1"


def pack(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode ``values``, choosing each block's bit width to fit the given percentile of its deltas."""
    blocks = np.concatenate(
        [values, values[-1:].repeat(-len(values) % BLOCK_SIZE)]
    ).reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    rank = int(np.ceil(percentile / 100 * (BLOCK_SIZE - 1)))
    widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank])[1].astype(np.uint8)

    plane_mask = np.arange(widths.max(initial=0)) < widths[:, None]
    planes = np.empty((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    for bit in range(plane_mask.shape[1]):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(delta_bytes & (1 << bit % 8), axis=1)

    overflow = deltas >> widths[:, None]
    block_ids, positions = np.nonzero(overflow)
    exceptions = overflow[block_ids, positions]
    exceptions = exceptions.astype(
        np.min_scalar_type(exceptions.max(initial=0)).newbyteorder("<")
    )
    index = np.concatenate(
        [
            minimums,
            lengths_to_offsets(widths),
            np.searchsorted(block_ids, np.arange(len(blocks) + 1)),
        ]
    )
    sections = (
        index.astype("<u4"),
        planes[plane_mask],
        positions.astype(np.uint8),
        exceptions,
    )
    return struct.pack(
        _HEADER_FORMAT, _MAGIC, len(values), exceptions.itemsize
    ) + b"".join(section.tobytes() for section in sections)


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return ``values[start:stop]`` from the output of ``pack``, decoding only the blocks in that range."""
    magic, n_values, exception_size = struct.unpack_from(_HEADER_FORMAT, data)
    if magic != _MAGIC:
        raise ValueError("not frame-of-reference blocks")
    n_blocks = -(-n_values // BLOCK_SIZE)
    index = np.frombuffer(
        data, "<u4", 3 * n_blocks + 2, struct.calcsize(_HEADER_FORMAT)
    )
    block_offsets, exception_offsets = index[n_blocks:].astype(np.int64).reshape(2, -1)
    body = np.frombuffer(
        data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT) + index.nbytes
    )
    packed_planes, positions, exceptions = np.split(
        body, np.cumsum([block_offsets[-1] * _PLANE_BYTES, exception_offsets[-1]])
    )

    start, stop, _ = slice(start, stop).indices(n_values)
    start_block = start // BLOCK_SIZE
    stop_block = -(-max(start, stop) // BLOCK_SIZE)
    widths = np.diff(block_offsets[start_block : stop_block + 1]).astype(np.uint32)
    plane_mask = np.arange(widths.max(initial=0)) < widths[:, None]
    planes = np.zeros((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    planes[plane_mask] = packed_planes.reshape(-1, _PLANE_BYTES)[
        block_offsets[start_block] : block_offsets[stop_block]
    ]
    delta_bytes = np.zeros((4, stop_block - start_block, BLOCK_SIZE), np.uint8)
    for bit in range(plane_mask.shape[1]):
        delta_bytes[bit // 8] |= np.unpackbits(planes[:, bit], axis=1) * np.uint8(
            1 << bit % 8
        )
    deltas = np.stack(delta_bytes, axis=-1).view("<u4").reshape(-1, BLOCK_SIZE)

    patches = slice(exception_offsets[start_block], exception_offsets[stop_block])
    block_ids = np.repeat(
        np.arange(stop_block - start_block),
        np.diff(exception_offsets[start_block : stop_block + 1]),
    )
    deltas[block_ids, positions[patches]] |= (
        exceptions.view(f"<u{exception_size}")[patches].astype(np.uint32)
        << widths[block_ids]
    )
    return (deltas + index[start_block:stop_block, None]).ravel()[
        start - start_block * BLOCK_SIZE : max(start, stop) - start_block * BLOCK_SIZE
    ]
