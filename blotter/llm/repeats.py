"""Remove repeated passages from a corpus using seed-and-extend matching.

1. Winnowing selects the minimum-hash k-gram of each word window as its anchor. Equal windows have equal anchors.
2. Anchors that occur at multiple locations become seeds. Left and right context is extracted only for seeds.
3. Each seed is joined to one reference occurrence of its anchor (``leader``) and extended in both directions.
4. Two occurrences may share a window that the reference lacks. These unmatched windows are compared by hash.
5. Matches at least one window long are merged into maximal spans.

No step compares all pairs of occurrences, so the cost per occurrence is the same whether a passage appears in two
documents or a third of the corpus. Words are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from blotter.llm.batches import (
    Batches,
    to_binary_column,
    lengths_to_bounds,
    split_batches_by_bytes,
    to_flat_bytes,
    limit_arrow_batch_size,
    concat_ranges,
)
from blotter.llm.expressions import (
    common_prefix_length,
    total_span_length,
    merge_spans,
    span,
)
from blotter.llm.tables import (
    KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    read_corpus_table,
)
from blotter.llm.words import Words, gram_hashes, word_offsets
from blotter.operators.joins import hot_key_join
from blotter.workspace import ScratchSpace, checkpoint

WINDOW_WORDS = 35


class _Anchors(NamedTuple):
    """Parallel arrays of each anchor's hash, text index, word offset in the batch, and left/right context lengths."""

    hashes: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    before: np.ndarray
    after: np.ndarray


def find_repeats(docs: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Return ``(doc_id, n_words, spans, kept_text)`` for each ``(doc_id, text)`` row.

    ``spans`` are the maximal half-open word ranges covered by runs of ``window_size`` words that also occur
    elsewhere, including in the same document. ``kept_text`` omits those words and their trailing whitespace and is
    otherwise unchanged. Every occurrence is removed, including the first.

    Null texts have no words and stay null; empty texts stay empty. Texts are never truncated. Rows with the same id
    and text count as one document rather than as repeats. Duplicate rows and rows with null ids are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    with_spans = select_keyed_texts(docs).join(
        _find_repeated_spans(docs, window_size), "key", "left"
    )
    cleaned = with_spans.select(
        "key.doc_id",
        coalesce("spans", array()).alias("spans"),
        _cut("text", "spans").alias("cut"),
    )
    return cleaned.select("doc_id", "cut.n_words", "spans", "cut.kept_text")


def remove_repeats(docs: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Replace ``text`` with ``kept_text`` from ``find_repeats``, dropping rows whose words are all removed."""
    with_spans = select_keyed_rows(docs).join(
        _find_repeated_spans(docs, window_size), "key", "left"
    )
    # Avoid sending texts without repeats to the Python UDF.
    cleaned = with_spans.withColumn(
        "cut", _cut(when(isnotnull("spans"), col("row.text")), "spans")
    )
    text = coalesce("cut.kept_text", "row.text")
    should_keep = isnull("spans") | (total_span_length("spans") < col("cut.n_words"))
    # A filter would make Spark evaluate the UDF twice per text.
    return cleaned.select(
        inline(when(should_keep, array(col("row").withField("text", text))))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of at least 35 words, and hash the remaining words."""
    repeats = find_repeats(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = trim(regexp_replace(coalesce("kept_text", lit("")), r"\s+", " "))
    return repeats.select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _find_repeated_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return ``(key, spans)`` for documents that contain repeated passages."""
    if window_size < 1:
        raise ValueError(f"window must be at least 1, not {window_size}.")
    limit_arrow_batch_size(docs.sparkSession)
    gram_size = (window_size + 1) // 2
    with ScratchSpace(docs.sparkSession) as scratch:
        seeds = scratch.table(
            _find_seeds(select_keyed_texts(docs), window_size, gram_size, scratch)
        )
        matches = scratch.table(_extend_seeds(seeds, window_size - gram_size))

        full_matches = matches.filter(
            col("left") + gram_size + col("right") >= window_size
        )
        reference_extents = full_matches.groupBy("leader").agg(
            F.max("left").alias("left"), F.max("right").alias("right")
        )
        match_extents = full_matches.select("key", "position", "left", "right")
        extents = match_extents.union(
            reference_extents.select("leader.*", "left", "right")
        )
        start = col("position") - col("left")
        end = col("position") + gram_size + col("right")
        extended_spans = extents.select("key", span(start, end).alias("span"))

        unmatched_windows = matches.select("key", inline("leftovers"))
        repeated = hot_key_join(
            unmatched_windows,
            _find_repeated_hashes(unmatched_windows),
            ["hash"],
            "left_semi",
        )
        window_spans = repeated.select(
            "key", span(col("position"), col("position") + window_size).alias("span")
        )
        spans = (
            extended_spans.union(window_spans)
            .groupBy("key")
            .agg(collect_set("span").alias("spans"))
        )
        return checkpoint(merge_spans(spans))


def _find_seeds(
    texts: DataFrame, window_size: int, gram_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(hash, key, position, leads, has_rivals, before, after)`` per seed, with ``before`` in reverse order."""

    def extract_anchors(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            words = Words.of(batch["text"])
            yield pa.record_batch(
                _build_anchor_columns(
                    batch, words, _winnow(words, window_size, gram_size)
                )
            )

    def add_context(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            words = Words.of(batch["text"])
            flat_seeds = batch["seeds"].flatten()
            doc_indices = np.repeat(
                np.arange(len(batch)), batch["seeds"].value_lengths().to_numpy()
            )
            anchors = _winnow(words, window_size, gram_size)
            seed_indices = np.searchsorted(
                anchors.places,
                words.bounds[doc_indices] + flat_seeds.field("position").to_numpy(),
            )
            seeds = _Anchors(*(column[seed_indices] for column in anchors))
            before = concat_ranges(seeds.places - 1, seeds.before, -1)
            after = concat_ranges(seeds.places + gram_size, seeds.after)
            yield pa.record_batch(
                {
                    **_build_anchor_columns(batch, words, seeds),
                    "leads": flat_seeds.field("leads"),
                    "has_rivals": flat_seeds.field("has_rivals"),
                    "before": pa.ListArray.from_arrays(
                        lengths_to_bounds(seeds.before),
                        words.hashes[before].view(np.int64),
                    ),
                    "after": pa.ListArray.from_arrays(
                        lengths_to_bounds(seeds.after),
                        words.hashes[after].view(np.int64),
                    ),
                }
            )

    anchor_schema = f"hash long, key {KEY_TYPE}, position int"
    anchors = scratch.table(texts.mapInArrow(extract_anchors, anchor_schema))
    repeated_anchors = hot_key_join(
        anchors, scratch.table(_find_repeated_hashes(anchors)), ["hash"]
    )
    seed_info = struct(
        "position",
        (_place() == col("first_place")).alias("leads"),
        (col("n") > 2).alias("has_rivals"),
    )
    seeds_by_doc = scratch.table(
        repeated_anchors.groupBy("key").agg(collect_set(seed_info).alias("seeds"))
    )
    seed_schema = f"{anchor_schema}, leads boolean, has_rivals boolean, before array<long>, after array<long>"
    return texts.join(seeds_by_doc, "key").mapInArrow(add_context, seed_schema)


def _extend_seeds(seeds: DataFrame, context_size: int) -> DataFrame:
    """For each non-reference seed, count the words ``left`` and ``right`` of its anchor that match the reference.

    A window consists of the anchor and ``context_size`` surrounding words. ``leftovers`` holds the seed's windows
    that extend beyond the match; they are only needed if the anchor occurs at least three times.
    """
    reference = struct("key", "position").alias("leader")
    reference_seeds = seeds.filter("leads").select(
        "hash", reference, struct("before", "after").alias("theirs")
    )
    joined = hot_key_join(
        seeds.filter("NOT leads"), reference_seeds.dropDuplicates(["hash"]), ["hash"]
    )
    matches = joined.withColumns(
        {
            "left": common_prefix_length("before", "theirs.before"),
            "right": common_prefix_length("after", "theirs.after"),
        }
    )

    def hash_window(offset: Column) -> Column:
        content_hash = xxhash64(
            "hash",
            offset,
            F.slice("before", 1, offset),
            F.slice("after", 1, context_size - offset),
        )
        return struct(
            content_hash.alias("hash"), (col("position") - offset).alias("position")
        )

    anchor_offsets = sequence(context_size - size("after"), size("before"))
    unmatched_offsets = F.filter(
        anchor_offsets,
        lambda offset: (offset > col("left")) | (context_size - offset > col("right")),
    )
    unmatched_windows = when(
        col("has_rivals"), transform(unmatched_offsets, hash_window)
    )
    return matches.select(
        "key",
        "position",
        "leader",
        "left",
        "right",
        unmatched_windows.alias("leftovers"),
    )


def _find_repeated_hashes(occurrences: DataFrame) -> DataFrame:
    """Return ``(hash, first_place, n)`` for hashes with multiple distinct locations in ``(hash, key, position)``."""
    first = F.min(_place()).alias("first_place")
    last = F.max(_place()).alias("last_place")
    hash_stats = occurrences.groupBy("hash").agg(first, last, count("*").alias("n"))
    return hash_stats.filter("first_place != last_place").drop("last_place")


def _place() -> Column:
    return xxhash64("key", "position")


def _build_anchor_columns(
    batch: pa.RecordBatch, words: Words, anchors: _Anchors
) -> dict:
    return {
        "hash": anchors.hashes.view(np.int64),
        "key": batch["key"].take(anchors.texts),
        "position": (anchors.places - words.bounds[anchors.texts]).astype(np.int32),
    }


def _winnow(words: Words, window_size: int, gram_size: int) -> _Anchors:
    """Select the minimum-hash k-gram in each window, taking the leftmost on ties."""
    hashes = gram_hashes(words.hashes, gram_size)
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    grams_per_window = window_size - gram_size + 1
    while step := min(width, grams_per_window - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window_size + 1, 0)
    )
    min_positions = rolling_min[starts].astype(np.uint32).astype(np.int64)
    # Windows that share an anchor are consecutive.
    first = np.flatnonzero(np.diff(min_positions, prepend=-1))
    last = np.flatnonzero(np.diff(min_positions, append=-1))
    positions = min_positions[first]
    doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
    return _Anchors(
        hashes[positions],
        doc_indices,
        positions,
        positions - starts[first],
        starts[last] + window_size - positions - gram_size,
    )


def _cut(text: Column | str, spans: str) -> Column:
    """Remove the given word spans from a text and return an ``(n_words, kept_text)`` struct."""

    @arrow_udf("n_words long, kept_text string")
    def remove_spans(
        columns: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in split_batches_by_bytes(
            pa.record_batch(list(pair), names=["text", "spans"]) for pair in columns
        ):
            yield _remove_batch_spans(batch["text"], batch["spans"])

    return remove_spans(text, spans)


def _remove_batch_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    data, bounds = to_flat_bytes(texts)
    word_starts = np.append(word_offsets(data, bounds)[0], len(data))
    word_bounds = np.searchsorted(word_starts, bounds)
    doc_indices = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        word_starts[word_bounds[doc_indices] + endpoint.to_numpy()]
        for endpoint in spans.flatten().flatten()
    )
    lengths = np.minimum(ends, bounds[doc_indices + 1]) - starts
    removed_bytes = lengths_to_bounds(lengths)[
        np.searchsorted(doc_indices, np.arange(len(bounds)))
    ]
    cleaned = to_binary_column(
        np.delete(data, concat_ranges(starts, lengths)), bounds - removed_bytes
    ).view(pa.string())
    cleaned = pc.if_else(texts.is_null(), None, cleaned)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(word_bounds)), cleaned], ["n_words", "kept_text"]
    )
