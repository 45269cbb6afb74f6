"""Test that near-duplicate groups match an exact all-pairs Jaccard comparison, regardless of block size."""

import random
from itertools import combinations

import numpy as np
import pytest

from blotter.llm.linking import link_alike
from blotter.llm.minhash import (
    SimilarityConfig,
    estimate_similarity,
    compute_minhashes,
    pack_signatures,
)
from blotter.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from blotter.llm.near_duplicates_sql import NEAR_DUPLICATE_GROUPS
from blotter.session import scoped_settings
from blotter.workspace import ScratchSpace
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    find_connected_components,
)


def brute_force_near_duplicates(rows):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
                if words
            }
        )
    edges = [(index, index) for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 75 * (
            len(left) + len(right) - len(left & right)
        ):
            edges.append((i, j))
    expected = []
    for component in find_connected_components(edges):
        min_doc_id = min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        expected += [
            (
                rows[index][0],
                len(shingle_sets[index]),
                min_doc_id,
                rows[index][0] == min_doc_id,
            )
            for index in component
        ]
    return expected


def make_similarity_edge_case_rows():
    """Return a near-threshold cluster, a transitive chain, partial overlaps, and pairs at and just below the threshold."""
    rng = random.Random(1)
    base_words = generate_text(1, 120).split()
    chain_words = generate_text(2, 400).split()
    texts = []
    for variant in range(120):
        changed_positions = rng.sample(range(len(base_words)), rng.randrange(6))
        texts.append(
            " ".join(
                f"new{variant}" if index in changed_positions else word
                for index, word in enumerate(base_words)
            )
        )
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{generate_text(3, 80)} {generate_text(100 + variant, 8 + variant)}"
        for variant in range(40)
    ]
    for seed, prefix_length in ((4, 79), (14, 78)):
        texts += [
            generate_text(seed, 104),
            " ".join(generate_text(seed, 104).split()[:prefix_length]),
        ]
    texts += [
        "ONE",
        "one\ttwo  three",
        "One two THREE\n",
        "one two",
        "É",
        "é",
        generate_text(8, 50),
    ]
    return [
        *zip(rng.sample(range(100, 1000), len(texts)), texts),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "block_nodes, settings", [(1024, {}), (16, LARGE_TABLE_SETTINGS)]
)
def test_groups_match_brute_force(spark, block_nodes, settings):
    with scoped_settings(
        spark, {**settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        groups_df = group_near_duplicates(
            documents(spark, make_similarity_edge_case_rows()), block_nodes=block_nodes
        )
    assert_same_rows(
        groups_df, brute_force_near_duplicates(make_similarity_edge_case_rows())
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        near_duplicate_groups(spark, sample_dir), sample_dir, NEAR_DUPLICATE_GROUPS
    )


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [
        (30, generate_text(9, 50).upper()),
        (None, generate_text(10, 50)),
        (31, generate_text(5, 60_000) + " more"),
    ]
    docs_df = documents(spark, make_edge_case_rows() + duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), list(set(make_edge_case_rows()))
    )


def test_small_groups_require_few_wide_shuffles(spark):
    sc, n_partitions = spark.sparkContext, 41
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    rows = [(doc_id, f"{generate_text(1, 80)} end{doc_id % 5}") for doc_id in range(10)]
    sc.setLocalProperty("spark.jobGroup.id", "small groups")
    try:
        with scoped_settings(spark, settings):
            assert_same_rows(
                group_near_duplicates(documents(spark, rows)),
                brute_force_near_duplicates(rows),
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small groups"))
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    assert 0 < sum(stage.numCompletedTasks >= n_partitions for stage in stages) <= 20


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("shared, own", [(0, 50), (6, 1), (300, 50), (100, 50)])
def test_corrected_jaccard_estimate_is_unbiased(shared, own):
    elements = np.random.default_rng(shared).integers(
        0, 1 << 64, (400, shared + 2 * own), np.uint64
    )
    minhashes = [
        compute_minhashes(list(sets))
        for sets in (elements[:, own:], elements[:, :-own])
    ]
    signatures = [pack_signatures(hashes) for hashes in minhashes]
    estimates = estimate_similarity(*signatures)
    true_jaccard = shared / (shared + 2 * own)
    assert signatures[0][0].nbytes == 64
    assert (
        estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
        and estimates.std() < 0.046
    )
    if true_jaccard >= 0.75:
        config = SimilarityConfig()
        assert estimates.min() > config.least_estimate
        assert (
            (config.band_keys(minhashes[0]) == config.band_keys(minhashes[1]))
            .any(axis=1)
            .all()
        )


def test_large_duplicate_group_scales_linearly_with_bounded_tile_size(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(members):
        if np.unique(members["tile"].to_numpy(), return_counts=True)[1].max() > 200:
            raise MemoryError

        def match_all(left, right):
            comparisons.add(len(left))
            return np.ones(len(left), bool)

        return match_all

    nodes_df = spark.range(20_000).selectExpr(
        "7L AS group", "id AS node", "1 AS weight"
    )
    with ScratchSpace(spark) as scratch:
        edges = link_alike(
            nodes_df, nodes_df.select("node"), make_matcher, 100, scratch
        ).links.collect()
    assert find_connected_components(edges) == {frozenset(range(20_000))}
    assert len(edges) < 20_000 and comparisons.value < 21_000


def make_templated_rows(count, get_suffix_length):
    """Return rows that append unique words to a shared template. Every tenth text also gets a near duplicate."""
    template, rows = generate_text(3, 84), []
    for index in range(count):
        suffix = " ".join(
            f"w{index}x{position}" for position in range(get_suffix_length(index))
        )
        rows.append((2 * index, f"{template} {suffix}"))
        if index % 10 == 0:
            rows.append((2 * index + 1, f"{template} {suffix} again"))
    return rows


def test_shared_template_does_not_trigger_all_pairs_comparison(spark):
    comparisons = spark.sparkContext.accumulator(0)

    class CountingSimilarityConfig(SimilarityConfig):
        def holds(self, left, right):
            comparisons.add(1)
            return SimilarityConfig.holds(self, left, right)

    rows = make_templated_rows(1000, lambda index: 20)
    groups_df = group_near_duplicates(
        documents(spark, rows), CountingSimilarityConfig(), block_nodes=64
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"),
        [(doc_id, doc_id // 2 * 2) for doc_id, _ in rows],
    )
    assert comparisons.value < 20 * len(rows)


def test_templated_texts_near_threshold_match_brute_force(spark):
    rows = [
        (doc_id + 1000, text)
        for doc_id, text in make_templated_rows(300, lambda index: 9 + index % 41)
    ]
    rows += make_similarity_edge_case_rows()
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), block_nodes=8),
        brute_force_near_duplicates(rows),
    )
