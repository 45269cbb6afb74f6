"""Vectorised geohash encoding, for use on executors."""

import numpy as np
import pyarrow as pa

# The standard geohash base32 alphabet.
ALPHABET = b"0123456789bcdefghjkmnpqrstuvwxyz"
BITS_PER_DIGIT = 5
MAX_LENGTH = 9


class GeohashEncoder:
    """Encodes coordinates by binary search over the cell edges, which are exactly representable as doubles.

    The lookup tables take a few megabytes, so build one encoder per partition.
    """

    def __init__(self, length: int = 7):
        if not 1 <= length <= MAX_LENGTH:
            raise ValueError(
                f"A geohash length must be between 1 and {MAX_LENGTH}, not {length}."
            )
        self.length = length
        self.bits = BITS_PER_DIGIT * length
        self.longitude_axis = self._axis(180.0, first_bit=self.bits - 1)
        self.latitude_axis = self._axis(90.0, first_bit=self.bits - 2)

    @staticmethod
    def _axis(max_degrees: float, first_bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the interior cell edges of one axis and each cell's interleaved bit pattern."""
        bit_patterns = np.zeros(1, dtype=np.int64)
        for bit in range(first_bit % 2, first_bit + 1, 2):
            bit_patterns = np.concatenate([bit_patterns, bit_patterns | (1 << bit)])
        return (
            np.linspace(-max_degrees, max_degrees, len(bit_patterns) + 1)[1:-1],
            bit_patterns,
        )

    def encode(self, latitude: np.ndarray, longitude: np.ndarray) -> pa.Array:
        """Return each point's geohash, or null if it is NaN or out of range. An edge belongs to the upper cell."""
        cell_ids = np.zeros(len(latitude), dtype=np.int64)
        for (edges, bit_patterns), degrees in (
            (self.latitude_axis, latitude),
            (self.longitude_axis, longitude),
        ):
            cell_ids |= bit_patterns[np.searchsorted(edges, degrees, side="right")]
        shifts = np.arange(self.bits - BITS_PER_DIGIT, -1, -BITS_PER_DIGIT)
        digits = np.frombuffer(ALPHABET, dtype=np.uint8)[
            (cell_ids[:, None] >> shifts) & (len(ALPHABET) - 1)
        ]
        is_valid = (np.abs(latitude) <= 90) & (np.abs(longitude) <= 180)
        return pa.array(digits.view(f"S{self.length}").ravel(), mask=~is_valid).cast(
            pa.string()
        )
