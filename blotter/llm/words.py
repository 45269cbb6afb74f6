"""Split batches of text on ASCII whitespace and compute a 64-bit hash of each word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from blotter.llm.batches import to_binary_column, lengths_to_bounds, to_flat_bytes

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Words:
    """A flat array of word hashes in input order, with each text's offsets into that array."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, bounds = to_flat_bytes(texts)
        starts, ends = word_offsets(data, bounds)
        words = to_binary_column(
            data[~is_space(data)], lengths_to_bounds(ends - starts)
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return cls(hashes[words.indices.to_numpy()], np.searchsorted(starts, bounds))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_offsets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def gram_hashes(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``ngram_size`` symbols, indexed by start position."""
    ngram_count = max(len(symbols) - ngram_size + 1, 0)
    hashes = np.zeros(ngram_count, np.uint64)
    for offset in range(ngram_size):
        hashes *= _GOLDEN_RATIO
        hashes += symbols[offset : offset + ngram_count]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
