"""Test Kneser-Ney probabilities, language identification on unseen texts, and rejection of unknown languages."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from blotter.llm.kneser_ney import DISCOUNT, count_ngrams, estimate_models
from blotter.llm.language_id import (
    drop_rejected,
    identify_languages,
    predict_languages,
    train_identifier,
)
from blotter.sources.tables import table_from_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Synthetic languages.
SYLLABLES = {
    "xa": "th er on an re he in ed nd ha at en es of or nt ea ti",
    "xb": "sch ung ei ge ver ä ö ch en er te be",
}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        table_from_rows(spark, rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(100, 250)
    ]
    return train_identifier(
        make_labelled_df(spark, [*rows, (None, "xa"), ("", "xc"), ("unlabelled", None)])
    )


def compute_reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / 65_536
    lower_order_prob = compute_reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_probabilities_match_reference_and_sum_to_one_after_pruning(spark):
    texts = [generate_text(seed, 40) for seed in range(6)] + ["Ä 😀"]
    counts_df = count_ngrams(
        table_from_rows(
            spark, [("xa", text) for text in texts], "label string, text string"
        ),
        3,
    )
    padded = [f"\n\n{text.lower()}\n\n" for text in texts]
    expected = Counter(
        text[start : start + 3] for text in padded for start in range(len(text) - 2)
    )
    assert_same_rows(counts_df, [("xa", *entry) for entry in expected.items()])

    full_model, pruned_model = (
        estimate_models(counts_df.toDF("lang", "gram", "n"), 3, size)["xa"]
        for size in (10_000, 100)
    )
    ngrams = [*list(expected)[:60], "thq", "qth", "qqt", "ä😀ä"]
    probabilities = full_model.probabilities(
        np.array([[ord(char) for char in ngram] for ngram in ngrams], np.uint32)
    )
    assert probabilities == pytest.approx(
        [compute_reference_probability(expected, ngram) for ngram in ngrams], rel=1e-5
    )
    assert len(pruned_model.shares) <= 100 < len(full_model.shares)
    all_continuations = np.array(
        [
            [ord("t"), ord("h"), code_point]
            for code_point in [*range(65_535), ord("😀")]
        ],
        np.uint32,
    )
    assert [
        model.probabilities(all_continuations).sum()
        for model in (full_model, pruned_model)
    ] == pytest.approx([1, 1], rel=1e-5)


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    lang_by_text = {
        generate_text(seed, 3 + 5 * seed, syllables): lang
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    }
    unknown_lang_texts = [
        generate_text(1, 40, "ко ша ми ру ло не"),
        "".join(random.Random(1).choices("qwxzjk0123$%", k=200)),
    ]
    texts = [*lang_by_text, *unknown_lang_texts]
    for row in identify_languages(
        documents(spark, list(enumerate(texts))), identifier
    ).collect():
        text = texts[row.doc_id]
        assert row.lang_pred in SYLLABLES and row.lang_pred == lang_by_text.get(
            text, row.lang_pred
        )
        assert (
            row.rejected == (text in unknown_lang_texts) == (row.score < 0.5)
            and 0 <= row.score <= 1
        )


def test_edge_case_rows(spark, identifier):
    docs_df = documents(spark, [*make_edge_case_rows(), (20, "12 + 3 😀")])
    predictions = identify_languages(docs_df, identifier).collect()
    undetermined = [row for row in predictions if row.lang_pred == "und"]
    assert_same_rows(
        undetermined,
        [(doc_id, "und", 0.0, None, True) for doc_id in (1, 2, 3, None, 20)],
    )
    accepted_df = drop_rejected(docs_df, identifier)
    assert (
        accepted_df.columns == docs_df.columns and len(predictions) == docs_df.count()
    )
    assert Counter(row.doc_id for row in accepted_df.collect()) == Counter(
        [4, 5, None, 9, 9, 10, 10, -(2**63), 2**63 - 1]
    )
    assert identify_languages(documents(spark, []), identifier).collect() == []


def test_breaks_language_ties_alphabetically(spark):
    tied_identifier = train_identifier(
        make_labelled_df(spark, [("same text", "xb"), ("same text", "xa")])
    )
    predictions_df = identify_languages(
        documents(spark, [(1, "same")]), tied_identifier
    )
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("xa", 0.5)])


def test_untrained_identifier_rejects_only_texts_without_letters(spark):
    predictions_df = identify_languages(
        documents(spark, [(1, "text"), (2, "1")]),
        train_identifier(make_labelled_df(spark, [])),
    )
    assert_same_rows(
        predictions_df, [(1, "und", 0.0, None, False), (2, "und", 0.0, None, True)]
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 30), "secret" if is_held_out(doc_id) else "xa")
        for doc_id in range(30)
    ]
    predictions_df = predict_languages(spark, write_corpus(tmp_path, rows)).select(
        "doc_id", "held_out", "lang_pred"
    )
    assert_same_rows(
        predictions_df, [(doc_id, is_held_out(doc_id), "xa") for doc_id in range(30)]
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample_dir, "documents")
    }
    held_out = predict_languages(spark, sample_dir).filter("held_out").collect()
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) > 0.95 * len(held_out)
    assert sum(row.rejected for row in held_out) < 0.03 * len(held_out)
