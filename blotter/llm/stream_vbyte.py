"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in 1-4 bytes, storing lengths separately.

Each control byte holds the byte lengths, minus one, of four values, starting from the least significant bits. The
data bytes hold the values in little-endian order, with high-order zero bytes omitted.
"""

import numpy as np

_VALUE_DTYPE = np.dtype("<u4")
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Maps each control byte to a mask of the bytes stored, out of the 16 in its four values.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.pad(values.astype(_VALUE_DTYPE), (0, -len(values) % 4)).reshape(-1, 4)
    length_codes = (
        (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, groups.view(np.uint8)[_BYTE_MASKS.take(control, axis=0)]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values, scattering the data bytes with one table lookup per control byte."""
    groups = np.zeros((len(control), 16), np.uint8)
    groups[_BYTE_MASKS.take(control, axis=0)] = data
    return groups.view(_VALUE_DTYPE).ravel()[:count]
