"""Character-level interpolated Kneser-Ney language models (Chen and Goodman, 1998), estimated with Spark.

    P(c | context) = discounted_prob(context + c) + backoff_weight(context) * P(c | context[1:])

The discounted probability (``share``) is an n-gram's discounted count divided by the total for its context. The
highest order uses raw counts; lower orders use continuation counts (the number of distinct preceding characters).
The backoff weight is the probability mass that remains after summing a context's discounted probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    left,
    lit,
    log2,
    right,
    substr,
    xxhash64,
)

from blotter.llm.batches import (
    Batches,
    lengths_to_bounds,
    split_batches_by_bytes,
    limit_arrow_batch_size,
    decode_strings,
)
from blotter.workspace import checkpoint

DISCOUNT = 0.75

# Size of the uniform base distribution that unseen characters back off to.
_ALPHABET_SIZE = 1 << 16
# The 64-bit golden ratio constant, used as the multiplier of the rolling n-gram hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Sorted unique hashes, and the inverse indices that map each input row to its hash.
_Hashes = tuple[np.ndarray, np.ndarray]


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts, each lowercased and padded with newlines.

    ``different`` holds one row of code points per distinct n-gram, ``sequence`` holds the row index of each n-gram
    occurrence in order, and ``bounds`` holds each text's offsets into that sequence.
    """

    different: np.ndarray
    sequence: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], order: int) -> Self:
        padding = "\n" * (order - 1)
        padded = [text.lower() + padding for text in texts]
        windows = np.lib.stride_tricks.sliding_window_view(
            _code_points([padding, *padded]), order
        )
        encoded = pa.array(_hash_rows(windows)).dictionary_encode()
        sequence = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int32)
        unique_indices[sequence] = np.arange(len(sequence), dtype=np.int32)
        return cls(
            windows[unique_indices],
            sequence,
            lengths_to_bounds([len(text) for text in padded]),
        )


@dataclass(frozen=True)
class CharacterModel:
    """One language's discounted probabilities (``shares``) and backoff weights (``leftovers``), sorted by hash."""

    gram_hashes: np.ndarray
    shares: np.ndarray
    context_hashes: np.ndarray
    leftovers: np.ndarray

    @classmethod
    def from_shares(cls, ngrams: Sequence[str], discounted_probs: np.ndarray) -> Self:
        lengths = np.array([len(ngram) for ngram in ngrams], int)
        code_points = _code_points(ngrams)
        starts = lengths_to_bounds(lengths)[:-1]
        hashes, contexts = np.empty((2, len(ngrams)), np.uint64)
        for length in np.unique(lengths):
            rows = code_points[starts[lengths == length, None] + np.arange(length)]
            hashes[lengths == length], contexts[lengths == length] = _hash_rows(
                rows
            ), _hash_rows(rows[:, :-1])
        sort_order = np.argsort(hashes)
        context_hashes, context_indices = np.unique(
            contexts[sort_order], return_inverse=True
        )
        backoff_weights = 1 - np.bincount(context_indices, discounted_probs[sort_order])
        return cls(
            hashes[sort_order],
            discounted_probs[sort_order].astype("f4"),
            context_hashes,
            backoff_weights.astype("f4"),
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last code point given the preceding ones."""
        return self._interpolate(len(ngrams), _hash_suffixes(ngrams))

    def _interpolate(
        self, ngram_count: int, suffix_hashes: list[tuple[_Hashes, _Hashes]]
    ) -> np.ndarray:
        probabilities = np.full(ngram_count, 1 / _ALPHABET_SIZE)
        for contexts, ngrams in suffix_hashes:
            probabilities *= _lookup_sorted(
                self.context_hashes, self.leftovers, contexts, 1
            )
            probabilities += _lookup_sorted(self.gram_hashes, self.shares, ngrams, 0)
        return probabilities


def code_lengths(models: Sequence[CharacterModel], ngrams: NGrams) -> np.ndarray:
    """Return each text's code length in bits under each model. The n-grams are hashed and sorted only once."""
    suffix_hashes = _hash_suffixes(ngrams.different)
    bits_per_model = (
        -np.log2(model._interpolate(len(ngrams.different), suffix_hashes))
        for model in models
    )
    return np.array(
        [
            np.add.reduceat(bits.take(ngrams.sequence), ngrams.bounds[:-1])
            for bits in bits_per_model
        ]
    )


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return ``(label, gram, n)`` counts for ``(label, text)`` rows, pre-aggregating each batch before the shuffle."""
    limit_arrow_batch_size(texts.sparkSession)

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            for label_hash in batch["label_hash"].unique():
                for chunk in split_batches_by_bytes(
                    [batch.filter(pc.equal(batch["label_hash"], label_hash))]
                ):
                    ngrams = NGrams.of(decode_strings(chunk["text"]), order)
                    concatenated = ngrams.different.tobytes().decode("utf-32-le")
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(
                                chunk["label"][0], len(ngrams.different)
                            ),
                            "gram": [
                                concatenated[start : start + order]
                                for start in range(0, len(concatenated), order)
                            ],
                            "n": np.bincount(ngrams.sequence),
                        }
                    )

    schema = (
        f"label {texts.schema['label'].dataType.simpleString()}, gram string, n long"
    )
    partial_counts = texts.select(
        "label", xxhash64("label").alias("label_hash"), "text"
    ).mapInArrow(count_per_batch, schema)
    return partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def estimate_models(
    counts: DataFrame, order: int, max_ngrams: int
) -> dict[str, CharacterModel]:
    """Estimate one model per language from ``(lang, gram, n)`` counts, which may have several rows per n-gram.

    Each model is pruned to at most ``max_ngrams`` of its most frequent n-grams to bound the collect and broadcast
    size. The pruned probability mass moves to the backoff weights, so the probabilities still sum to one.
    """
    highest_order_counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = array(*(right("gram", lit(length)) for length in range(2, order + 1)))
    distinct_suffixes = counts.select(
        "lang", explode(suffixes).alias("extended")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        "lang", substr("extended", lit(2)).alias("gram")
    ).agg(count("*").alias("n"))
    context_window = Window.partitionBy("lang", left("gram", F.length("gram") - 1))
    discounted_prob = (col("n") - DISCOUNT) / F.sum("n").over(context_window)
    frequency_bucket = floor(log2("n"))
    ngram_probs = checkpoint(
        highest_order_counts.union(continuation_counts).select(
            "lang",
            "gram",
            discounted_prob.alias("share"),
            frequency_bucket.alias("octave"),
        )
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("octave"))
    )
    buckets = (
        ngram_probs.groupBy("lang", "octave")
        .count()
        .withColumn("count", cumulative_count)
    )
    top_ngrams = ngram_probs.join(
        buckets.filter(col("count") <= max_ngrams), ["lang", "octave"], "left_semi"
    ).toArrow()
    models = {}
    for language in sorted(top_ngrams["lang"].unique().to_pylist()):
        language_ngrams = top_ngrams.filter(pc.field("lang") == language)
        models[language] = CharacterModel.from_shares(
            language_ngrams["gram"].to_pylist(), language_ngrams["share"].to_numpy()
        )
    return models


def _code_points(texts: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes *= _HASH_MULTIPLIER
        hashes += column
    return hashes


def _hash_suffixes(ngrams: np.ndarray) -> list[tuple[_Hashes, _Hashes]]:
    """Return ``(context hashes, suffix hashes)`` for each suffix length of the n-grams, shortest first."""
    # Sorted lookups improve cache locality, and deduplication avoids repeated lookups of short n-grams.
    return [
        tuple(
            np.unique(_hash_rows(rows), return_inverse=True)
            for rows in (ngrams[:, start:-1], ngrams[:, start:])
        )
        for start in reversed(range(ngrams.shape[1]))
    ]


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: _Hashes, default: float
) -> np.ndarray:
    unique_hashes, inverse_indices = queries
    positions = np.minimum(np.searchsorted(keys, unique_hashes), len(keys) - 1)
    return np.where(keys[positions] == unique_hashes, values[positions], default)[
        inverse_indices
    ]
