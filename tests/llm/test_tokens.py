"""Counts, packed pieces and token files hold exactly the ids that the tokenizer libraries give whole texts."""

import random
import tracemalloc
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from blotter.llm import stream_vbyte
from blotter.llm.batches import BATCH_BYTES, split_batches_by_bytes
from blotter.llm.packing import (
    assemble_sequences,
    pack_first_fit,
    pack_documents,
    packing_plan,
)
from blotter.llm.token_counts import count_tokens, document_token_counts
from blotter.llm.token_files import (
    export_token_ids,
    read_token_files,
    write_token_files,
)
from blotter.llm.tokenizer import Encoder
from blotter.session import scoped_settings
from tests.llm.corpus import (
    token_ids_to_bytes,
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, get_physical_plan

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u3000.,'!a1Zé漢😀\u0301",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@cache
def encoder() -> Encoder:
    return Encoder(Path(get_tokenizer_path()).read_bytes())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_cutting_never_changes_the_ids(texts):
    with mock.patch.multiple("blotter.llm.tokenizer", BATCH_BYTES=40, _MEMO_BYTES=2000):
        column = pa.array(["sliced off", *texts], pa.string())[1:]
        ids, bounds = encoder().ids(column, 7)
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
            [*get_reference_token_ids(text), 7] for text in texts
        ]
        assert encoder().lengths(column).tolist() == [
            len(get_reference_token_ids(text)) for text in texts
        ]


def test_bytes_that_are_not_utf8_count_as_replacement_characters():
    # Deliberately corrupted for the test.
    column = pa.array([b"one \xff\xfe two three"]).view(pa.string())
    assert encoder().ids(column, 7)[0].tolist() == [
        *get_reference_token_ids("one \ufffd\ufffd two three"),
        7,
    ]


def test_remembered_segments_take_little_memory():
    fresh = Encoder(Path(get_tokenizer_path()).read_bytes())
    count = 50_000
    column = pa.array([" ".join(f"w{number}" for number in range(count))])
    fresh.lengths(pa.array(["first use"]))
    arrow_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        fresh.lengths(column)
        held = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_before
        )
    finally:
        tracemalloc.stop()
    assert held < 50 * count
    with mock.patch.object(fresh, "_encode_new", wraps=fresh._encode_new) as encode_new:
        fresh.lengths(column)
    assert sum(len(call.args[0]) for call in encode_new.call_args_list) < count / 10


def test_segments_that_share_a_slot_keep_their_own_ids():
    with mock.patch("blotter.llm.tokenizer._MEMO_SLOTS", 3):
        crowded = Encoder(Path(get_tokenizer_path()).read_bytes())
        for text in (
            generate_text(1, 200),
            generate_text(2, 200),
            generate_text(1, 200),
        ):
            assert crowded.ids(pa.array([text]), 7)[0].tolist() == [
                *get_reference_token_ids(text),
                7,
            ]


def test_batches_are_balanced_by_bytes():
    sizes = [BATCH_BYTES // 2] * 3 + [2 * BATCH_BYTES, 0, 1]
    assert [
        len(batch)
        for batch in split_batches_by_bytes(
            [pa.record_batch({"text": ["x" * n for n in sizes]})]
        )
    ] == [2, 1, 1, 2]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_of_odd_rows(spark, name):
    pieces = (
        SentencePieceProcessor(model_file=get_tokenizer_path(name))
        if name.endswith(".model")
        else None
    )
    rows = [*make_edge_case_rows(), (20, " a" * 512), (21, " a" * 513)]
    counts = [
        len(
            pieces.encode(text or "") if pieces else get_reference_token_ids(text, name)
        )
        for _, text in rows
    ]
    expected = [
        (doc_id, len((text or "").encode()), n, n > 512)
        for (doc_id, text), n in zip(rows, counts)
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), get_tokenizer_path(name)), expected
    )


def test_counts_of_the_sample_encode_each_text_once(spark, sample_dir):
    counts = document_token_counts(spark, sample_dir)
    assert get_physical_plan(counts).count("ArrowEvalPython") == 1
    expected = [
        (row["doc_id"], len(get_reference_token_ids(row["text"])))
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    assert_same_rows(counts.select("doc_id", "n_tokens"), expected)


@given(st.lists(st.integers(1, 20), max_size=70))
def test_the_tournament_tree_finds_the_first_bin_with_room(lengths):
    filled, bins, offsets = [0] * len(lengths), [], []
    for length in lengths:
        bins.append(
            next(index for index, used in enumerate(filled) if used + length <= 20)
        )
        offsets.append(filled[bins[-1]])
        filled[bins[-1]] += length
    assert pack_first_fit(lengths, 20) == (bins, offsets)


def assert_packed(pieces, rows, capacity) -> list[int]:
    """Every id is in one piece, and every sequence is gapless and fits. Returns the sizes of the sequences."""
    expected = []
    for doc_id, text in rows:
        ids = [*get_reference_token_ids(text), 1]
        parts = {
            start: ids[start : start + capacity]
            for start in range(0, len(ids), capacity)
        }
        expected += [
            (doc_id, start, len(part), zlib.crc32(token_ids_to_bytes(part)), len(ids))
            for start, part in parts.items()
        ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert max(sizes.values()) <= capacity
    return list(sizes.values())


def test_odd_rows_are_packed_and_assembled(spark):
    packed = pack_documents(
        documents(spark, make_edge_case_rows()), capacity=300, group_bytes=50_000
    )
    pieces = packed.collect()
    assert_packed(pieces, make_edge_case_rows(), 300)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 300, pad_id=9).collect()
    }
    for piece in pieces:
        assert (
            zlib.crc32(
                sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )
    assert all(
        row.ids[4 * row.n_tokens :] == token_ids_to_bytes([9] * (300 - row.n_tokens))
        for row in sequences.values()
    )


def test_the_sample_needs_little_padding(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    sizes = assert_packed(packing_plan(spark, sample_dir).collect(), rows, 2048)
    assert sum(sizes) > 0.99 * 2048 * len(sizes)


def test_groups_are_packed_batch_by_batch_as_if_whole(spark):
    rows = [
        (doc_id if doc_id % 9 else None, generate_text(doc_id, doc_id % 40))
        for doc_id in range(300)
    ]
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        packed = pack_documents(documents(spark, rows), capacity=50, group_bytes=5000)
        pieces = packed.collect()
        some = packed.filter("doc_id < 20").collect()
    assert "FlatMapGroups" not in get_physical_plan(packed)
    assert_packed(pieces, rows, 50)
    assert_same_rows(some, [piece for piece in pieces if piece.doc_id in range(20)])
    groups = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (-piece.length, piece.doc_id is None, *piece[:5])
    ):
        groups[piece.sequence_id >> 32].append(piece)
    assert len(groups) > 10
    for members in groups.values():
        places = [piece.sequence_id % (1 << 32) for piece in members], [
            piece.offset for piece in members
        ]
        assert places == pack_first_fit([piece.length for piece in members], 50)


def test_copies_of_one_row_are_spread_over_the_groups(spark):
    pieces = pack_documents(
        documents(spark, [(1, "the same")] * 2000), group_bytes=30_000
    )
    groups = pieces.groupBy(pieces.sequence_id.bitwiseAND(-(1 << 32))).count().collect()
    assert len(groups) == 10 and max(group["count"] for group in groups) < 400


@given(
    st.lists(
        st.sampled_from([0, 255, 256, 65_535, 65_536, (1 << 24) - 1, 1 << 24])
        | st.integers(0, (1 << 32) - 1)
    )
)
def test_variable_length_coding_round_trip(numbers):
    control, data = stream_vbyte.encode(np.array(numbers, np.uint32))
    assert stream_vbyte.decode(control, data, len(numbers)).tolist() == numbers


def test_variable_length_coding_by_hand():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert control.tolist() == [0b11_10_01_00] and data.tolist() == list(range(1, 11))


def test_odd_rows_come_back_from_token_files_in_id_order(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 30))
        for doc_id in random.Random(1).sample(range(20, 9000), 200)
    ]
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        write_token_files(documents(spark, rows), f"{tmp_path}/ids", shard_tokens=600)
    found = sorted(
        read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, token_ids_to_bytes([*get_reference_token_ids(text), 2]))
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in found], expected)
    assert [row.start for row in found] == [
        0,
        *accumulate(row.n_tokens for row in found[:-1]),
    ]
    assert [row.doc_id for row in found] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    shard_starts = {int(shard.stem) for shard in tmp_path.glob("ids/shards/*")}
    assert len(shard_starts) > 8 and shard_starts <= {row.start for row in found}


def test_the_sample_takes_few_bytes_and_damage_is_noticed(spark, sample_dir, tmp_path):
    listing = export_token_ids(spark, sample_dir, f"{tmp_path}/ids")
    ids = dict(
        sorted(
            (row["doc_id"], [*get_reference_token_ids(row["text"]), 2])
            for row in read_parquet_rows(sample_dir, "documents")
        )
    )
    starts = list(accumulate(map(len, ids.values()), initial=0))
    checksums = (zlib.crc32(token_ids_to_bytes(each)) for each in ids.values())
    assert_same_rows(listing, list(zip(ids, starts, map(len, ids.values()), checksums)))
    shards = sorted(tmp_path.glob("ids/shards/*"))
    assert sum(shard.stat().st_size for shard in shards) < 1.5 * starts[-1]

    # Deliberately corrupted for the test.
    shards[0].write_bytes(shards[0].read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, f"{tmp_path}/ids").collect()
    with pytest.raises(FileExistsError):
        export_token_ids(spark, sample_dir, f"{tmp_path}/ids")


def test_no_rows_give_no_rows(spark, tmp_path):
    nothing = documents(spark, [])
    write_token_files(nothing, f"{tmp_path}/ids")
    for result in (
        count_tokens(nothing),
        pack_documents(nothing),
        read_token_files(spark, f"{tmp_path}/ids"),
    ):
        assert result.collect() == []
