"""Test that seed-and-extend substring deduplication removes the same words as brute-force window counting."""

import random
from collections import Counter

import pytest

from blotter.llm.repeats import find_repeats, remove_repeats, repeated_passages
from blotter.llm.repeats_sql import REPEATED_PASSAGES
from blotter.session import scoped_settings
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import LARGE_TABLE_SETTINGS, assert_same_rows


def assert_matches_brute_force(spark, rows, window):
    words_by_row = {row: (row[1] or "").encode().split() for row in rows}
    windows_by_row = {
        row: list(zip(*(words[offset:] for offset in range(window))))
        for row, words in words_by_row.items()
    }
    counts = Counter(
        passage for passages in windows_by_row.values() for passage in passages
    )
    expected = []
    for row in rows:
        starts = [
            start
            for start, passage in enumerate(windows_by_row[row])
            if counts[passage] > 1
        ]
        removed_positions = {
            index for start in starts for index in range(start, start + window)
        }
        remaining_words = [
            word
            for index, word in enumerate(words_by_row[row])
            if index not in removed_positions
        ]
        expected.append(
            (row[0], len(words_by_row[row]), sorted(removed_positions), remaining_words)
        )

    results = find_repeats(documents(spark, rows), window).collect()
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
                (row.kept_text or "").encode().split(),
            )
            for row in results
        ],
        expected,
    )


@pytest.mark.parametrize(
    "window, vocabulary, settings",
    [(13, 2, {}), (6, 5, LARGE_TABLE_SETTINGS), (1, 9000, {})],
)
def test_small_vocabulary_texts_match_brute_force(spark, window, vocabulary, settings):
    rng = random.Random(window)
    rows = [
        (
            doc_id,
            " ".join(str(rng.randrange(vocabulary)) for _ in range(rng.randrange(60))),
        )
        for doc_id in range(120)
    ]
    with scoped_settings(spark, settings):
        assert_matches_brute_force(spark, rows, window)


def test_passages_near_threshold_and_edge_case_rows_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(1, 90).split()
    rows = make_edge_case_rows()
    for doc_id in range(100, 140):
        start = rng.randrange(50)
        excerpt = "\n".join(passage[start : start + rng.randrange(25, 40)])
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 3)} {excerpt}\t{generate_text(-doc_id, doc_id % 4)}",
            )
        )
    rows += [
        (200 + n, f"{n} {generate_text(length, length)} {n}")
        for n, length in enumerate([34, 34, 35, 35])
    ]
    rows += [
        (300, "again " * 35),
        (301, "echo " * 36),
        (302, f"{generate_text(2, 40)} and {generate_text(2, 40)}"),
    ]
    rows += [
        (303, generate_text(12, 50).upper()),
        (304, generate_text(5, 60_000)[-400:]),
        (305, generate_text(8, 50)),
    ]
    assert_matches_brute_force(spark, rows, 35)


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        repeated_passages(spark, sample_dir), sample_dir, REPEATED_PASSAGES
    )


def test_remove_repeats_preserves_other_text_and_columns(spark):
    passage = generate_text(1, 40)
    rows = [
        (20, f" Über\n\nall  {passage}\nthe\tend "),
        (21, f"start {passage}"),
        (22, f"\n{passage} "),
    ]
    docs_df = documents(spark, make_edge_case_rows() + rows)
    clean_df = remove_repeats(docs_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [*make_edge_case_rows(), (20, " Über\n\nall  the\tend "), (21, "start ")],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).collect() == []
