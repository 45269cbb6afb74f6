"""Tokenize Arrow batches of text using a public tokenizer file."""

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from blotter.llm.batches import (
    BATCH_BYTES,
    to_binary_column,
    lengths_to_bounds,
    to_flat_bytes,
    slice_by_size,
    decode_strings,
    sanitize_utf8,
)
from blotter.llm.words import is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Token ID columns are binary values holding packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Per-worker segment cache: its memory budget (enough for about 400,000 words) and its number of hash table slots.
_MEMO_BYTES = 12 << 20
_MEMO_SLOTS = 1 << 20
_SEGMENTS_PER_STRING = 64


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a function that tasks call to get its ``Encoder``.

    ``.model`` files are loaded with ``sentencepiece`` and all others with ``tokenizers``. The path defaults to
    ``DEFAULT_TOKENIZER`` under ``TOKENIZER_DIR``. The file does not need to exist on the executors.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    broadcast = spark.sparkContext.broadcast(
        {"arguments": (file.read_bytes(), file.suffix == ".model")}
    )

    def get_encoder() -> Encoder:
        # A worker retains a broadcast value while its tasks use it, so the encoder and its cache persist across tasks.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(*broadcast.value["arguments"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Encode texts to token IDs without added special tokens, truncation or padding.

    The output matches encoding each full text with the underlying library. If tokenization is known to be
    independent across certain boundaries, texts are split at all of them. The library then encodes only short,
    deduplicated segments regardless of text length, which is several times faster than encoding full texts. With
    any other tokenizer, each text is a single segment.
    """

    def __init__(self, model_bytes: bytes, is_sentencepiece: bool = False):
        self._encode = (
            _open_sentencepiece(model_bytes)
            if is_sentencepiece
            else _open_tokenizers(model_bytes)
        )
        config = {} if is_sentencepiece else json.loads(model_bytes)
        self._may_cut = _is_plain_byte_level(config)
        self._token_bytes = _token_bytes(config) if self._may_cut else None
        self._memo = _SegmentCache()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its full ID sequence."""
        data, split_offsets, text_bounds = self._cut(texts)
        byte_counts = [
            np.diff(to_flat_bytes(ids)[1])[indices]
            for ids, indices in self._encode_segments(data, split_offsets)
        ]
        return (
            np.diff(lengths_to_bounds(np.concatenate([[], *byte_counts]))[text_bounds])
            // ID_TYPE.itemsize
        )

    def ids(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, with ``eos_id`` after each text, and the text offsets into that array."""
        data, split_offsets, text_bounds = self._cut(texts)
        chunks = [
            ids.take(indices)
            for ids, indices in self._encode_segments(data, split_offsets)
        ]
        id_bytes, segment_bounds = to_flat_bytes(
            pa.chunked_array(chunks, pa.binary()).combine_chunks()
        )
        bounds = segment_bounds[text_bounds] // ID_TYPE.itemsize
        return np.insert(
            id_bytes.view(ID_TYPE), bounds[1:], eos_id
        ), bounds + np.arange(len(bounds))

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the texts, returning their bytes, the segment byte offsets and the text bounds as segment indices."""
        data, bounds = to_flat_bytes(sanitize_utf8(texts))
        is_boundary = (
            _safe_boundaries(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        return data, split_offsets, np.searchsorted(split_offsets, bounds)

    def _encode_segments(
        self, data: np.ndarray, split_offsets: np.ndarray
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the distinct segments' token IDs and the dictionary indices for each ``BATCH_BYTES`` chunk."""
        for chunk in slice_by_size(split_offsets, BATCH_BYTES):
            segments = to_binary_column(
                data, split_offsets[chunk.start : chunk.stop + 1]
            ).dictionary_encode()
            yield self._memo.look_up(
                segments.dictionary, self._encode_new
            ), segments.indices.to_numpy()

    def _encode_new(self, segments: pa.Array) -> pa.Array:
        if not self._may_cut:
            encoded = self._encode(decode_strings(segments))
            return to_binary_column(
                np.fromiter(chain(*encoded), ID_TYPE),
                lengths_to_bounds([len(ids) for ids in encoded]),
            )
        # The library's per-string overhead is as high as the cost of encoding a word, so concatenate segments that
        # meet at a safe boundary, then recover each segment's token offset from the token byte lengths.
        data, bounds = to_flat_bytes(segments)
        should_split = ~_safe_boundaries(data)[bounds]
        should_split[::_SEGMENTS_PER_STRING] = True
        ids = np.fromiter(
            chain(
                *self._encode(
                    decode_strings(to_binary_column(data, bounds[should_split]))
                )
            ),
            ID_TYPE,
        )
        return to_binary_column(
            ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        )


class _SegmentCache:
    """Cache of token IDs by segment, stored in one contiguous buffer. A dict would use several times the memory.

    Each entry is a segment followed by its token IDs. The segment's hash selects a slot, which stores the index of
    the entry occupying it. Entry 0 is the empty segment and serves as the sentinel for a free slot.
    """

    def __init__(self):
        self._data = np.empty(_MEMO_BYTES, np.uint8)
        self._bounds = np.zeros(3, np.int32)
        self._slots = np.zeros(_MEMO_SLOTS, np.int32)

    def look_up(
        self, segments: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token IDs of each segment, passing only cache misses to ``encode``."""
        hashes = np.fromiter(
            map(hash, segments.to_numpy(zero_copy_only=False)), np.int64, len(segments)
        )
        slots = hashes % len(self._slots)
        entries = self._slots[slots]
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        cached = pa.Array.from_buffers(pa.binary(), len(self._bounds) - 1, buffers)
        is_miss = pc.not_equal(cached.take(2 * entries), segments)
        ids = pc.replace_with_mask(
            cached.take(2 * entries + 1), is_miss, encode(segments.filter(is_miss))
        )
        is_free = entries == 0
        self._remember(slots[is_free], segments.filter(is_free), ids.filter(is_free))
        return ids

    def _remember(self, slots: np.ndarray, segments: pa.Array, ids: pa.Array) -> None:
        interleaved_indices = np.arange(2 * len(slots)).reshape(2, -1).T.ravel()
        data, bounds = to_flat_bytes(
            pa.concat_arrays([segments, ids]).take(interleaved_indices)
        )
        if len(data) > len(self._data) - self._bounds[-1]:
            # Evict the newest entries, since the segments seen first tend to be the most frequent.
            n_retained = np.searchsorted(
                self._bounds[2::2], len(self._data) // 2, "right"
            )
            self._bounds = self._bounds[: 2 * n_retained + 1]
            self._slots[self._slots >= n_retained] = 0
        used_bytes = self._bounds[-1]
        n_to_insert = np.searchsorted(
            bounds[2::2], len(self._data) - used_bytes, "right"
        )
        bounds = bounds[: 2 * n_to_insert + 1]
        self._data[used_bytes : used_bytes + bounds[-1]] = data[: bounds[-1]]
        self._slots[slots[:n_to_insert]] = len(self._bounds) // 2 + np.arange(
            n_to_insert
        )
        self._bounds = np.concatenate(
            [self._bounds, used_bytes + bounds[1:]], dtype=np.int32
        )


def _open_tokenizers(model_bytes: bytes) -> Callable[[list[str]], list[list[int]]]:
    # Disable tokenizer parallelism by default because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _open_sentencepiece(model_bytes: bytes) -> Callable[[list[str]], list[list[int]]]:
    return SentencePieceProcessor(model_proto=model_bytes, num_threads=1).encode


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether this is a standard byte-level BPE with no normalizer and no tokens spanning a split boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config.get("model", {})
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token, indexed by ID. The vocabulary represents each byte as one character."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode())
        for token in config.get("added_tokens", [])
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the byte-level pre-tokenizer always splits, regardless of context.

    These are the start of a whitespace run, and a period or comma that follows an ASCII letter.
    """
    space_mask = is_space(data)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    may_end_space = space_mask.copy()
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    lowercased = data[:-1] | 0x20
    follows_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_period_or_comma = (data[1:] == ord(".")) | (data[1:] == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (space_mask[1:] & ~may_end_space[:-1]) | (
        is_period_or_comma & follows_letter
    )
    return is_boundary
