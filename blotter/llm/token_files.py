"""Store a corpus as binary token ID files, compressed so that the most frequent IDs take one byte.

The output directory contains ``shards/<start>.bin`` and ``ranks.bin``. Each shard is named after its global token
offset, so sorting by file name gives document order. ``ranks.bin`` lists the token IDs by descending frequency as
unsigned 32-bit integers. It is written last, so a directory without it is incomplete. All numbers are
little-endian. A shard is a sequence of blocks with this layout:

    header    "BTK1", CRC-32 of the body (u32), then token offset, document count, token count, data bytes (i64 each)
    index     one entry per document: document ID (i64), null flag (u8) and token count (u32)
    control   ``stream_vbyte`` control bytes, one per four tokens
    data      ``stream_vbyte`` data bytes, encoding the frequency rank of each token
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, spark_partition_id, xxhash64

from blotter.llm import stream_vbyte
from blotter.llm.batches import (
    Batches,
    to_binary_column,
    lengths_to_bounds,
    split_batches_by_bytes,
    to_flat_bytes,
    limit_arrow_batch_size,
)
from blotter.llm.tables import read_corpus_table, select_texts
from blotter.llm.tokenizer import ID_TYPE, broadcast_tokenizer
from blotter.session import get_shuffle_partitions
from blotter.sources import storage
from blotter.workspace import ScratchSpace, new_folder

SHARD_TOKENS = 16 << 20

_MAGIC = b"BTK1"
_HEADER = "<4sIqqqq"
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    eos_id: int = 2,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize ``(doc_id, text)`` rows, append ``eos_id`` to each, and write them to a new directory by ``doc_id``.

    The texts are sorted and tokenized once. Only token frequencies and partition sizes are collected to the driver.
    Each task writes shards of up to roughly ``shard_tokens`` tokens to hidden temporary files and then renames them.
    Task retries are idempotent.

    A null or empty text produces only ``eos_id``, and a very long text gets its own block. Null document IDs sort
    first. Rows with duplicate IDs are all written, ordered by text hash. Extra columns are ignored, and empty input
    produces a directory with no shards.
    """
    spark = docs_df.sparkSession
    if storage.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    limit_arrow_batch_size(spark)
    storage.make_folder(spark, f"{output_dir}/shards")
    uri = storage.qualify_uri(spark, output_dir)
    with ScratchSpace(spark) as scratch:
        encoded_df = scratch.table(_encode_in_order(docs_df, tokenizer_path, eos_id))
        ids_by_rank = _ids_by_frequency(encoded_df)
        ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, ID_TYPE)
        ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
        partition_sizes = dict(encoded_df.groupBy("part").agg(F.max("end")).collect())
        partition_offsets = lengths_to_bounds(
            [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))]
        )

        def write_shards(batches: Batches) -> Batches:
            for start, blocks in groupby(
                _blocks(batches, partition_offsets, ranks_by_id, shard_tokens),
                itemgetter(0),
            ):
                _write_file(
                    f"{uri}/shards", f"{start:019d}.bin", (block for _, block in blocks)
                )
            yield from ()

        encoded_df.mapInArrow(write_shards, "written long").write.format("noop").mode(
            "append"
        ).save()
    _write_file(uri, "ranks.bin", [ids_by_rank.tobytes()])


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one ``(doc_id, start, n_tokens, ids)`` row per document. A corrupt block fails the read."""
    ranks_row = (
        spark.read.format("binaryFile")
        .load(f"{input_dir}/ranks.bin")
        .select("content")
        .first()
    )
    ids_by_rank = np.frombuffer(ranks_row["content"] if ranks_row else b"", ID_TYPE)

    def read_shards(batches: Batches) -> Batches:
        for batch in batches:
            for content in batch["content"]:
                reader = pa.BufferReader(content.as_buffer())
                while reader.tell() < reader.size():
                    yield _read_block(reader, ids_by_rank)

    shards_df = (
        spark.read.format("binaryFile").load(f"{input_dir}/shards").select("content")
    )
    return shards_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Export all documents to token files, then read back each document's offset, token count and checksum."""
    export_dir = output_dir or new_folder(spark, "token-ids")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), export_dir, tokenizer_path
    )
    return read_token_files(spark, export_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _encode_in_order(
    docs_df: DataFrame, tokenizer_path: str | None, eos_id: int
) -> DataFrame:
    """Range-partition, sort and tokenize the documents, returning ``(part, end, doc_id, ids)``.

    ``part`` is the partition ID and ``end`` is the partition's running token count, including the current document.
    """
    get_encoder = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def encode_partition(batches: Batches) -> Batches:
        encoder, token_offset = get_encoder(), 0
        for batch in split_batches_by_bytes(batches):
            ids, bounds = encoder.ids(batch["text"], eos_id)
            columns = [
                batch["part"],
                pa.array(token_offset + bounds[1:]),
                batch["doc_id"],
                to_binary_column(ids, bounds),
            ]
            yield pa.record_batch(columns, names=["part", "end", "doc_id", "ids"])
            token_offset += len(ids)

    # Use the source partition ID as a tiebreaker so that heavily duplicated rows can be split across partitions.
    keyed_df = select_texts(docs_df).withColumns(
        {"text_hash": xxhash64("text"), "source": spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange(
        get_shuffle_partitions(docs_df.sparkSession), "doc_id", "text_hash", "source"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text_hash")
    texts_df = sorted_df.select(spark_partition_id().alias("part"), "doc_id", "text")
    return texts_df.mapInArrow(
        encode_partition, "part int, end long, doc_id long, ids binary"
    )


def _ids_by_frequency(encoded_df: DataFrame) -> np.ndarray:
    """Collect the distinct token IDs by descending frequency. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "ids"):
            counts = np.bincount(to_flat_bytes(batch["ids"])[0].view(ID_TYPE))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    counts_df = (
        encoded_df.select("ids")
        .mapInArrow(count_tokens, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        counts_df.toArrow()
        .sort_by([("n", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype(ID_TYPE)
    )


def _blocks(
    batches: Batches,
    partition_offsets: np.ndarray,
    ranks_by_id: np.ndarray,
    shard_tokens: int,
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(shard_start, block)`` pairs, rolling over when a shard is full or the offsets are not contiguous."""
    shard_start = expected_start = None
    for batch in split_batches_by_bytes(batches, "ids"):
        ends = partition_offsets[batch["part"].to_numpy()] + batch["end"].to_numpy()
        starts = ends - np.diff(to_flat_bytes(batch["ids"])[1]) // ID_TYPE.itemsize
        for start_row, stop_row in pairwise(
            [0, *(np.flatnonzero(starts[1:] != ends[:-1]) + 1), len(batch)]
        ):
            if (
                starts[start_row] != expected_start
                or starts[start_row] - shard_start >= shard_tokens
            ):
                shard_start = starts[start_row]
            expected_start = ends[stop_row - 1]
            yield shard_start, _block(
                batch[start_row:stop_row], starts[start_row], ranks_by_id
            )


def _block(batch: pa.RecordBatch, start: int, ranks_by_id: np.ndarray) -> bytes:
    id_bytes, bounds = to_flat_bytes(batch["ids"])
    index = np.empty(len(batch), _INDEX_ENTRY)
    index["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    index["is_null"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    index["n_tokens"] = np.diff(bounds) // ID_TYPE.itemsize
    ranks = ranks_by_id.take(id_bytes.view(ID_TYPE))
    control, data = stream_vbyte.encode(ranks)
    body = index.tobytes() + control.tobytes() + data.tobytes()
    return (
        struct.pack(
            _HEADER, _MAGIC, zlib.crc32(body), start, len(batch), len(ranks), len(data)
        )
        + body
    )


def _read_block(reader: pa.BufferReader, ids_by_rank: np.ndarray) -> pa.RecordBatch:
    magic, checksum, start, n_docs, n_tokens, data_bytes = struct.unpack(
        _HEADER, reader.read(struct.calcsize(_HEADER))
    )
    section_bounds = lengths_to_bounds(
        [n_docs * _INDEX_ENTRY.itemsize, (n_tokens + 3) // 4, data_bytes]
    )
    if (
        magic != _MAGIC
        or zlib.crc32(body := reader.read(section_bounds[-1])) != checksum
    ):
        raise ValueError(f"The token block at id {start} is damaged.")
    index, control, data = np.split(np.frombuffer(body, np.uint8), section_bounds[1:-1])
    index = index.view(_INDEX_ENTRY)
    bounds = lengths_to_bounds(index["n_tokens"])
    return pa.record_batch(
        {
            "doc_id": pa.array(index["doc_id"].copy(), mask=index["is_null"].copy()),
            "start": start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": to_binary_column(
                ids_by_rank.take(stream_vbyte.decode(control, data, n_tokens)), bounds
            ),
        }
    )


def _write_file(dir_uri: str, filename: str, chunks: Iterable[bytes]) -> None:
    filesystem, dir_path = storage.get_arrow_filesystem(dir_uri)
    temp_path = f"{dir_path}/_{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        file.writelines(chunks)
    filesystem.move(temp_path, f"{dir_path}/{filename}")
