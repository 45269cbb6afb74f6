"""Word shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.batches import lengths_to_bounds, slice_by_size
from blotter.llm.words import Words, gram_hashes, mix64

NUM_HASHES = 256
BITS_PER_HASH = 2

# Accepted probability of missing a pair exactly at the similarity threshold. It drops sharply above the threshold.
_FALSE_NEGATIVE_RATE = 2e-6
# Candidate pairs are verified exactly unless their estimate is this many standard errors below the threshold.
_ERROR_MARGIN = 5
# Number of shingles hashed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
_FIELD_LOW_BIT_MASK = np.uint64(sum(1 << bit for bit in range(0, 64, BITS_PER_HASH)))
# Multiplying by an odd number permutes the 32-bit integers.
_PERMUTATIONS = (
    mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the shingle size (``shingle_words``) and Jaccard similarity threshold (``percent``)."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 5 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and percent must lie between 5 and 100."
            )

    @property
    def band_size(self) -> int:
        """The largest number of hashes per LSH band that stays within the accepted false negative rate."""
        threshold = self.percent / 100
        return max(
            size
            for size in range(1, NUM_HASHES + 1)
            if (1 - threshold**size) ** (NUM_HASHES // size) <= _FALSE_NEGATIVE_RATE
        )

    @property
    def least_estimate(self) -> float:
        collision_prob = 2**-BITS_PER_HASH
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        return self.percent / 100 - _ERROR_MARGIN * math.sqrt(
            match_prob * (1 - match_prob) / NUM_HASHES
        ) / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text below the shingle size is one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        shingles = gram_hashes(words.hashes, self.shingle_words)
        sets = []
        for start, stop in pairwise(words.bounds):
            if stop - start >= self.shingle_words:
                sorted_hashes = np.sort(shingles[start : stop - self.shingle_words + 1])
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
            else:
                sets.append(gram_hashes(words.hashes[start:stop], max(stop - start, 1)))
        return sets

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per row and band. Rows share a key if all their hashes in that band match."""
        size = self.band_size
        bands = minhashes[:, : NUM_HASHES // size * size].reshape(
            len(minhashes), NUM_HASHES // size, size
        )
        keys = mix64(np.arange(NUM_HASHES // size, dtype=np.uint64))
        for offset in range(size):
            keys = mix64(keys + bands[:, :, offset])
        return keys.view(np.int64)

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )


def compute_minhashes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's minimum under each permutation, or zeros for an empty set."""
    non_empty_indices = np.flatnonzero([len(shingles) for shingles in shingle_sets])
    bounds = lengths_to_bounds(
        [len(shingle_sets[index]) for index in non_empty_indices]
    )
    elements = np.concatenate(shingle_sets).astype(np.uint32) | 1
    minhashes = np.zeros((len(shingle_sets), NUM_HASHES), np.uint32)
    for set_slice in slice_by_size(bounds, _CHUNK_SIZE):
        chunk, starts = (
            elements[bounds[set_slice.start] : bounds[set_slice.stop]],
            bounds[set_slice] - bounds[set_slice.start],
        )
        minhashes[non_empty_indices[set_slice]] = np.transpose(
            [np.minimum.reduceat(chunk * factor, starts) for factor in _PERMUTATIONS]
        )
    return minhashes


def pack_signatures(minhashes: np.ndarray) -> np.ndarray:
    """Pack the low ``BITS_PER_HASH`` bits of each MinHash value into 64-bit words.

    Values are mixed first because the low bits of a product are not independent.
    """
    fields = (mix64(minhashes.astype(np.uint64)) & (1 << BITS_PER_HASH) - 1).reshape(
        len(minhashes), -1, 64 // BITS_PER_HASH
    )
    return np.bitwise_or.reduce(
        fields << np.arange(0, 64, BITS_PER_HASH, dtype=np.uint64), axis=2
    )


def estimate_similarity(
    left_signatures: np.ndarray, right_signatures: np.ndarray
) -> np.ndarray:
    """Estimate row-wise Jaccard similarity from the fraction of equal b-bit fields, corrected for random collisions."""
    difference = left_signatures ^ right_signatures
    for _ in range(BITS_PER_HASH - 1):
        difference |= difference >> 1
    match_rate = (
        1 - np.bitwise_count(difference & _FIELD_LOW_BIT_MASK).sum(axis=1) / NUM_HASHES
    )
    collision_prob = 2**-BITS_PER_HASH
    return (match_rate - collision_prob) / (1 - collision_prob)
