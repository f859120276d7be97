"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 256 values relative to the block minimum, bit-packed at the width required by a chosen
percentile. The high bits of outliers are stored in an exception list. Block layout (little-endian):

    minimum       4 bytes
    width         1 byte
    exceptions    1 byte, the exception count
    patch_bytes   1 byte, the size in bytes of each exception's high bits
    bit planes    32 bytes per bit of width, least significant bit first
    positions     1 byte per exception
    patches       ``patch_bytes`` per exception
"""

import math

import numpy as np

from salesmart.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_VALUES = 256

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
_PLANE_DTYPE = np.dtype((np.void, BLOCK_VALUES // 8))


def pack_blocks(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed bytes and block offsets. The length of ``values`` must be a multiple of ``BLOCK_VALUES``."""
    if not 0 < percentile <= 100:
        raise ValueError(
            f"A percentile must be above 0 and at most 100, not {percentile}"
        )
    blocks = values.astype("<u4").reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    blocks -= sorted_blocks[:, :1]
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_VALUES * percentile / 100) - 1]
        - sorted_blocks[:, 0]
    )
    widths = headers["width"].astype(np.int64)
    headers["patch_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - widths + 7
    ) // 8
    outliers = np.flatnonzero(blocks > ((1 << widths) - 1).astype(np.uint32)[:, None])
    headers["exceptions"] = np.bincount(outliers // BLOCK_VALUES, minlength=len(blocks))

    exception_bytes = headers["exceptions"].astype(np.int64) * (
        1 + headers["patch_bytes"]
    )
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + widths * _PLANE_DTYPE.itemsize + exception_bytes
    )
    data = np.zeros(offsets[-1] + _PLANE_DTYPE.itemsize, np.uint8)
    _unaligned_view(data, _HEADER_DTYPE)[offsets[:-1]] = headers
    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            octets = (blocks >> np.uint32(bit)).astype(np.uint8)
        planes = np.packbits(octets & np.uint8(1 << bit % 8), bitorder="little").view(
            _PLANE_DTYPE
        )
        _unaligned_view(data, _PLANE_DTYPE)[
            _plane_starts(offsets[:-1], bit)[widths > bit]
        ] = planes[widths > bit]

    block_indices, position_offsets, patch_offsets = _exception_layout(
        headers, offsets[:-1]
    )
    data[position_offsets] = outliers % BLOCK_VALUES
    patches = blocks.ravel()[outliers] >> widths[block_indices]
    sizes = headers["patch_bytes"][block_indices]
    for byte in range(sizes.max(initial=0)):
        data[patch_offsets[sizes > byte] + byte] = (
            patches[sizes > byte] >> 8 * byte
        ) & 0xFF
    return data[: offsets[-1]], offsets


def unpack_blocks(data: bytes | np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data`` into a flat array of values."""
    data = np.concatenate(
        [np.frombuffer(data, np.uint8), np.zeros(_PLANE_DTYPE.itemsize, np.uint8)]
    )
    zero_plane_offset = len(data) - _PLANE_DTYPE.itemsize
    headers = _unaligned_view(data, _HEADER_DTYPE)[starts]
    widths = headers["width"].astype(np.int64)
    max_width = widths.max(initial=0)

    values = np.repeat(headers["minimum"], BLOCK_VALUES)
    for low_bit in range(0, max_width, 8):
        octets = np.zeros(len(values), np.uint8)
        for bit in reversed(range(low_bit, min(low_bit + 8, max_width))):
            planes = _unaligned_view(data, _PLANE_DTYPE)[
                np.where(widths > bit, _plane_starts(starts, bit), zero_plane_offset)
            ]
            octets += octets
            octets |= np.unpackbits(planes.view(np.uint8), bitorder="little")
        values += octets.astype(np.uint32) << np.uint32(low_bit)

    block_indices, position_offsets, patch_offsets = _exception_layout(headers, starts)
    masks = (1 << 8 * headers["patch_bytes"].astype(np.int64)) - 1
    patches = (
        _unaligned_view(data, np.dtype("<u4"))[patch_offsets] & masks[block_indices]
    ) << widths[block_indices]
    values[block_indices * BLOCK_VALUES + data[position_offsets]] += patches.astype(
        np.uint32
    )
    return values


def _exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each exception's block index and the byte offsets of its position and patch."""
    counts = headers["exceptions"].astype(np.int64)
    block_indices = np.repeat(np.arange(len(headers)), counts)
    ranks = concat_ranges(np.zeros_like(counts), counts)
    list_starts = _plane_starts(starts, headers["width"].astype(np.int64))
    return (
        block_indices,
        list_starts[block_indices] + ranks,
        (list_starts + counts)[block_indices]
        + ranks * headers["patch_bytes"][block_indices],
    )


def _plane_starts(starts: np.ndarray, bit: int | np.ndarray) -> np.ndarray:
    return starts + _HEADER_DTYPE.itemsize + bit * _PLANE_DTYPE.itemsize


def _unaligned_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view whose element ``i`` is the ``dtype`` value starting at byte ``i``."""
    return np.ndarray(len(data) - dtype.itemsize + 1, dtype, data, strides=1)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
