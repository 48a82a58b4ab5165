"""Bit packing for unsigned integers of 1 to 32 bits, least significant bit first."""

import numpy as np


def min_bit_width(n_ids: int) -> int:
    """Return the minimum bit width needed to represent ``n_ids`` distinct ids."""
    return max(1, (n_ids - 1).bit_length())


def pack_bits(ids: np.ndarray, bit_width: int) -> np.ndarray:
    """Pack ids into a byte array, zero-padding the last byte."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"id {ids.max()} does not fit into {bit_width} bits")
    # A block of eight ids fills exactly ``bit_width`` bytes, so each lane has a constant shift.
    blocks = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(blocks), bit_width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * bit_width, 8)
        shifted = (blocks[:, lane].astype("<u8") << shift).view(np.uint8).reshape(-1, 8)
        for byte in range(-(-(shift + bit_width) // 8)):
            packed[:, first_byte + byte] |= shifted[:, byte]
    return packed.ravel()[: -(-len(ids) * bit_width // 8)]


def unpack_bits(
    packed: bytes, bit_width: int, count: int, bit_offset: int = 0
) -> np.ndarray:
    """Unpack ``count`` ids starting at ``bit_offset`` as unsigned 32-bit integers."""
    if bit_offset + count * bit_width > 8 * len(packed):
        raise ValueError(
            f"{len(packed)} bytes cannot hold {count} ids of {bit_width} bits"
        )
    overlapping_words = np.ndarray(
        len(packed) + 1, "<u8", packed + bytes(8), strides=(1,)
    )
    ids = np.empty(count, "<u4")
    for lane in range(min(8, count)):
        first_byte, shift = divmod(bit_offset + lane * bit_width, 8)
        words = overlapping_words[first_byte::bit_width][: len(ids[lane::8])]
        ids[lane::8] = (words >> shift) & (2**bit_width - 1)
    return ids
