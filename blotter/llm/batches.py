"""Convert Arrow columns to flat NumPy arrays, batching by byte size so long texts cannot exhaust task memory.

Variable-length items are stored contiguously. Their *bounds* are each item's start offset, then the total length.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 1 << 20

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the byte size of the Arrow batches Spark sends to Python, unless the session already sets a limit.

    At the default of 64 MB, intermediate copies use several hundred megabytes of off-heap memory per task. The
    setting is not restored, because results are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, 8 * BATCH_BYTES)


def to_flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of each item in ``values``."""
    offsets = ((bounds - bounds[0]) * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(values[bounds[0] : bounds[-1]]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in column.cast(pa.large_binary()).to_pylist()
    ]


def sanitize_utf8(column: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD, since Spark does not validate string encoding."""
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(decode_strings(column), pa.string())
    return column


def lengths_to_bounds(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` begins at ``starts[i]`` and has ``lengths[i]`` elements."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - step * bounds[:-1], lengths) + step * np.arange(
        bounds[-1]
    )


def slice_by_size(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Split batches so that each has at most ``BATCH_BYTES`` in ``column``, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_size(to_flat_bytes(batch[column])[1], BATCH_BYTES):
            yield batch[row_slice]


def split_columns_by_bytes(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Apply ``split_batches_by_bytes`` to the input of a single-column Arrow UDF."""
    return (
        batch["text"]
        for batch in split_batches_by_bytes(
            pa.record_batch({"text": column}) for column in columns
        )
    )
