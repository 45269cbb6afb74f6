"""Test that anchors are the closed syncmers of a text and are independent of surrounding context."""

import random
import re

import pytest
from pyspark.sql.functions import split

from blotter.llm.expressions import hash_ngrams
from blotter.llm.fingerprints import (
    CHARACTER_PATTERN,
    fingerprint,
    likeness,
    matching_positions,
    with_anchors,
)
from blotter.sources.tables import table_from_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import get_physical_plan


def compare_text_pairs(spark, pairs, **options):
    pairs_df = table_from_rows(spark, pairs, "one string, other string")
    return with_anchors(pairs_df, {"a": "one", "b": "other"}, **options).select(
        "a",
        "b",
        likeness("a", "b").alias("likeness"),
        matching_positions("a", "b").alias("matches"),
    )


@pytest.mark.parametrize("k, s", [(8, 2), (5, 4)])
def test_anchors_match_brute_force_and_have_bounded_gaps(spark, k, s):
    rng = random.Random(k)
    rows = [
        (1, generate_text(1, 800)),
        (2, " ".join(rng.choices("ab", k=300))),
        (3, "same " * 19 + "same"),
    ]
    docs_df = with_anchors(
        documents(spark, rows), {"anchors": "text"}, k, s
    ).withColumn("words", split("text", " "))
    for text, smers, anchors in docs_df.select(
        "text", hash_ngrams("words", s), "anchors"
    ).collect():
        smers_per_kmer = [
            smers[start : start + k - s + 1] for start in range(len(smers) - (k - s))
        ]
        expected = [
            start
            for start, hashes in enumerate(smers_per_kmer)
            if min(hashes) in (hashes[0], hashes[-1])
        ]
        assert [anchor.position for anchor in anchors] == expected
        assert max(curr - prev for prev, curr in zip(expected, expected[1:])) <= k - s
        kmer_hashes = {
            (tuple(text.split()[position : position + k]), value)
            for position, value in anchors
        }
        assert (
            len(kmer_hashes)
            == len({kmer for kmer, _ in kmer_hashes})
            == len({value for _, value in kmer_hashes})
        )


def test_anchors_are_shift_invariant(spark):
    passage = generate_text(1, 100)
    result_df = compare_text_pairs(
        spark, [(passage, f"{generate_text(2, 37)} {passage} {generate_text(3, 20)}")]
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    (row,) = result_df.collect()
    assert [tuple(match) for match in row.matches] == [
        (anchor.position, anchor.position + 37) for anchor in row.a
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"k": 24, "s": 8, "symbol_pattern": CHARACTER_PATTERN}],
    ids=["words", "characters"],
)
def test_similarity_reflects_overlap_ratio(spark, options):
    shared_text = generate_text(1, 500)
    unspaced_text = "".join(chr(0x4E00 + 7 * index) for index in range(2800))
    pairs = [
        (shared_text, shared_text),
        (
            f"{shared_text} {generate_text(2, 500)}",
            f"{shared_text} {generate_text(3, 500)}",
        ),
        (shared_text, generate_text(2, 500)),
        (unspaced_text, unspaced_text[:1400]),
        ("too short", "too short"),
        ("too short", "also short"),
        (None, ""),
        (None, shared_text),
    ]
    similarities = [
        row.likeness for row in compare_text_pairs(spark, pairs, **options).collect()
    ]
    assert similarities == [
        1,
        pytest.approx(1 / 3, abs=0.06),
        0,
        pytest.approx(0.5, abs=0.06),
        1,
        0,
        1,
        0,
    ]


def test_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows())
    anchors_df = with_anchors(docs_df, {"anchors": "text"})
    assert anchors_df.columns == [*docs_df.columns, "anchors"]
    rows = anchors_df.select(
        "text", "anchors", fingerprint("anchors").alias("written"), "symbols"
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and {
        row.symbols for row in rows
    } == {"extra"}
    assert all(bool(row.written) == bool((row.text or "").strip()) for row in rows)
    assert len({row.written for row in rows if row.written}) == len(
        {row.text for row in rows if row.written}
    )
    assert max(anchor.position for row in rows for anchor in row.anchors) > 59_980
    assert with_anchors(documents(spark, []), {"anchors": "text"}).collect() == []
