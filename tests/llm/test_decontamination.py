"""Test that winnowing finds the same contaminated windows as a brute-force comparison."""

import random
import re
from unittest import mock

import pytest

from blotter.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from blotter.llm.decontamination_sql import BENCHMARK_CONTAMINATION
from blotter.operators.joins import lookup_join
from blotter.session import scoped_settings
from blotter.sources.tables import table_from_rows
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_SETTINGS, assert_same_rows, get_physical_plan


def benchmark(spark, items):
    return with_conflicting_columns(
        table_from_rows(spark, items, "item_id bigint, text string")
    )


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in windows:
                matched_positions.update(range(start, start + width))
                item_ids.add(str(item_id))
    return len(words), sorted(matched_positions), sorted(item_ids)


@pytest.mark.parametrize(
    "window, lengths, settings",
    [(10, range(6, 30), {}), (4, range(1, 7), LARGE_TABLE_SETTINGS)],
)
def test_small_vocabulary_texts_match_brute_force(spark, window, lengths, settings):
    rng = random.Random(window)

    def make_random_text(length):
        return " ".join(
            rng.choices(["a", "A,", "b", "É", "é"], [4, 4, 8, 1, 1], k=length)
        )

    items = [
        (item_id, make_random_text(length) if length > 1 else "é")
        for item_id, length in enumerate(lengths)
    ]
    rows = [(doc_id, make_random_text(rng.randrange(150))) for doc_id in range(120)] + [
        (500, "a " * 90),
        (501, items[-1][1]),
    ]
    with scoped_settings(spark, settings):
        results = find_contamination(
            documents(spark, rows), benchmark(spark, items), window
        ).collect()
    assert all(
        prev.end < curr.start
        for row in results
        for prev, curr in zip(row.spans, row.spans[1:])
    )
    assert_same_rows(
        [
            (
                *row[:2],
                [index for span in row.spans for index in range(*span)],
                row.item_ids,
            )
            for row in results
        ],
        [
            (doc_id, *brute_force_contamination(text, items, window))
            for doc_id, text in rows
        ],
    )


def test_detects_long_window_at_every_offset(spark):
    words = generate_text(1, 60).split()
    items = [(1, " ".join(words)), (2, generate_text(2, 35))]
    passages = [
        " ".join(words[3:42]),
        " ".join(words[3:43]),
        " ".join(words[5:]),
        generate_text(2, 35),
    ]
    rows = list(
        enumerate(
            "x " * offset + passage for offset in range(8) for passage in passages
        )
    )
    results = find_contamination(
        documents(spark, rows), benchmark(spark, items), 40
    ).collect()
    assert_same_rows(
        [
            (
                *row[:2],
                [index for span in row.spans for index in range(*span)],
                row.item_ids,
            )
            for row in results
        ],
        [
            (doc_id, *brute_force_contamination(text, items, 40))
            for doc_id, text in rows
        ],
    )


def test_clean_texts_avoid_higher_order_functions_and_shuffles(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(1, generate_text(1, 50)), (2, generate_text(2, 50))]
    )
    with (
        scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch(
            "blotter.llm.decontamination.lookup_join", wraps=lookup_join
        ) as join_spy,
    ):
        docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
        clean_df = drop_contaminated(
            docs_df, benchmark(spark, [(1, generate_text(1, 50))])
        )
        assert "lambdafunction" not in get_physical_plan(
            join_spy.call_args_list[0].args[0]
        )
        assert "hashpartitioning" not in get_physical_plan(clean_df)
    assert [row.doc_id for row in clean_df.collect()] == [2]


def make_edge_case_items():
    long_text_suffix = " ".join(generate_text(5, 60_000).split()[-10:]).upper()
    shared_text = generate_text(9, 50)
    return [
        (1, None),
        (2, "..."),
        (3, long_text_suffix),
        (None, generate_text(8, 50)),
        (9, shared_text),
        (9, shared_text),
        (10, shared_text),
    ]


def test_edge_case_rows_match_reference_sql(spark, tmp_path):
    rows = [row for row in make_edge_case_rows() if row[0] != 5]
    data_dir = write_corpus(tmp_path, rows, [*make_edge_case_items(), (4, "one!")])
    assert_matches_corpus_sql(
        benchmark_contamination(spark, data_dir), data_dir, BENCHMARK_CONTAMINATION
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        benchmark_contamination(spark, sample_dir), sample_dir, BENCHMARK_CONTAMINATION
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(spark, make_edge_case_rows())
    clean_df = drop_contaminated(
        docs_df,
        benchmark(spark, [*make_edge_case_items(), (11, generate_text(11, 50))]),
    )
    contaminated_texts = {
        generate_text(5, 60_000),
        *(generate_text(seed, 50) for seed in (8, 9, 11)),
    }
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df,
        [row for row in docs_df.collect() if row.text not in contaminated_texts],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert_same_rows(
        find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, [])),
        [(1, 2, [], [])],
    )
