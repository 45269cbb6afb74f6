"""Pack documents into training sequences using first-fit decreasing within independent, hash-partitioned groups."""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from blotter.llm.batches import (
    Batches,
    to_binary_column,
    split_batches_by_bytes,
    limit_arrow_batch_size,
    concat_ranges,
)
from blotter.llm.tables import read_corpus_table, select_texts
from blotter.llm.tokenizer import ID_TYPE, broadcast_tokenizer

SEQUENCE_TOKENS = 2048
GROUP_BYTES = 16 << 20

# Per-row overhead added to the text size, so that groups of empty texts are also bounded.
_ROW_BYTES = 128
# The low bits of a sequence_id hold its index within the group; the high bits hold the group id.
_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 1,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per chunk: ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids)``.

    Each document is tokenized and terminated with ``eos_id``. Only documents longer than ``capacity`` are split,
    into full-length chunks and a remainder. Chunks are hashed into groups of about ``group_bytes`` of text to balance
    the load and mix sources. Each group is sorted by Spark, then packed independently, one batch at a time.
    Sequence ids are unique but not consecutive. With ``with_ids=False``, only the packing plan is returned and no
    tokens are shuffled.

    A null or empty text yields one chunk containing ``eos_id``. Very long texts span many groups. Rows with null or
    duplicate ids are all packed, and ties are broken by id and content, so the result is deterministic.
    Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}.")
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_texts(docs)
    total_bytes = texts.agg(
        F.sum(zeroifnull(octet_length("text")).cast("long") + _ROW_BYTES)
    ).first()[0]
    n_groups = math.ceil((total_bytes or 1) / group_bytes)
    chunks = _encode_and_split(texts, tokenizer_path, capacity, eos_id).withColumn(
        "ids_crc32", crc32("ids")
    )
    group_key = pmod(
        xxhash64(lit(seed), "doc_id", "start", "ids_crc32", "copy"), lit(n_groups)
    )
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    payload_cols = ["ids"] if with_ids else []
    grouped_chunks = chunks.select(
        group_key.alias("group"), *metadata_cols, *payload_cols
    )

    def assign_sequences(batches: Batches) -> Batches:
        current_group, bins = None, None
        for batch in batches:
            sequence_ids, offsets = np.empty((2, len(batch)), np.int64)
            for row, (group_id, length) in enumerate(
                zip(batch["group"].to_pylist(), batch["length"].to_pylist())
            ):
                if group_id != current_group:
                    current_group, bins = group_id, _BinTree(capacity)
                bin_index, offsets[row] = bins.add(length)
                sequence_ids[row] = (group_id << _SEQUENCE_BITS) + bin_index
            yield batch.append_column(
                "sequence_id", pa.array(sequence_ids)
            ).append_column("offset", pa.array(offsets))

    longest_first = desc("length"), *(asc_nulls_last(name) for name in metadata_cols)
    sorted_chunks = grouped_chunks.repartition("group").sortWithinPartitions(
        "group", *longest_first
    )
    schema = StructType(
        [
            *grouped_chunks.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    return sorted_chunks.mapInArrow(assign_sequences, schema).select(
        *metadata_cols, "sequence_id", "offset", *payload_cols
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Combine chunks into ``(sequence_id, n_tokens, doc_ids, offsets, ids)`` rows, padding ``ids`` to ``capacity``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    doc_ids = col("parts.doc_id").alias("doc_ids")
    offsets = col("parts.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", doc_ids, offsets, padded.alias("ids")
    )


def pack_first_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Apply first-fit bin packing in input order and return the bin indices and offsets."""
    placements = list(map(_BinTree(capacity).add, lengths))
    return [bin_index for bin_index, _ in placements], [
        offset for _, offset in placements
    ]


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the sequence id and offset of every document chunk when packed into 2,048-token sequences."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path, with_ids=False
    )


class _BinTree:
    """Tournament tree whose leaves are bins. Each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._room = [capacity] * 2

    def add(self, length: int) -> tuple[int, int]:
        """Add an item to the first bin with enough capacity and return ``(bin_index, offset)``."""
        if self._room[1] < length:
            self._double()
        remaining = self._room
        n_leaves = len(self._room) // 2
        node = 1
        while node < n_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - n_leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement

    def _double(self) -> None:
        n_leaves = len(self._room) // 2
        remaining = (
            [0] * (2 * n_leaves) + self._room[n_leaves:] + [self._capacity] * n_leaves
        )
        for node in reversed(range(1, 2 * n_leaves)):
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        self._room = remaining


def _encode_and_split(
    texts: DataFrame, tokenizer_path: str | None, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize and chunk texts. ``copy`` numbers a task's duplicate rows and salts the group hash to spread them."""
    load_encoder = broadcast_tokenizer(texts.sparkSession, tokenizer_path)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        encoder, seen = load_encoder(), Counter()
        for batch in split_batches_by_bytes(batches):
            copy_indices = []
            for doc_key in zip(
                batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist()
            ):
                copy_indices.append(seen[doc_key])
                seen[doc_key] += 1
            ids, bounds = encoder.ids(batch["text"], eos_id)
            doc_tokens = np.diff(bounds)
            chunk_counts = (doc_tokens + capacity - 1) // capacity
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_bounds = np.append(
                concat_ranges(bounds[:-1], chunk_counts, capacity), len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "copy": np.array(copy_indices)[doc_indices],
                    "start": chunk_bounds[:-1] - bounds[doc_indices],
                    "length": np.diff(chunk_bounds),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_column(ids, chunk_bounds),
                }
            )

    schema = (
        "doc_id long, copy long, start long, length long, doc_tokens long, ids binary"
    )
    return texts.withColumn("text_hash", xxhash64("text")).mapInArrow(
        tokenize_and_chunk, schema
    )
