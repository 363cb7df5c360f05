"""Fixed-width bit packing for unsigned integers, least significant bit first.

Eight values of ``width`` bits fill exactly ``width`` bytes, so every eighth value has the same bit
offset. Each of these eight lanes is packed or unpacked with one strided operation.
"""

import numpy as np

MAX_WIDTH = 32


def bits_needed(largest: int) -> int:
    """Return the minimum bit width that can represent every value from 0 to ``largest``."""
    return max(1, largest.bit_length())


def pack(values: np.ndarray, width: int) -> bytes:
    """Pack the values into ``width`` bits each, zero-padding the last byte."""
    if len(values) and not 0 <= int(values.min()) <= int(values.max()) < 1 << min(
        width, MAX_WIDTH
    ):
        raise ValueError(f"the values do not fit in {width} bits")
    packed = np.zeros((-(-len(values) // 8), width), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        shifted = values[lane::8].astype(np.uint64) << shift
        for byte in range(-(-(shift + width) // 8)):
            packed[: len(shifted), byte_offset + byte] |= (
                shifted >> (8 * byte)
            ).astype(np.uint8)
    return packed.tobytes()[: -(-len(values) * width // 8)]


def unpack(packed: np.ndarray, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the values at indices ``[start, stop)``, reading only the bytes around that range."""
    first_group = start // 8
    n_groups = -(-stop // 8) - start // 8
    group_bytes = packed[first_group * width : (first_group + n_groups) * width]
    padded = np.zeros((n_groups + 1) * width + 8, np.uint8)
    padded[: len(group_bytes)] = group_bytes
    values = np.empty((n_groups, 8), "<u4")
    for lane in range(8):
        byte_offset, shift = divmod(lane * width, 8)
        words = np.ndarray(n_groups, "<u8", padded, byte_offset, (width,))
        values[:, lane] = words >> shift & (1 << width) - 1
    return values.ravel()[start - 8 * first_group : stop - 8 * first_group]
