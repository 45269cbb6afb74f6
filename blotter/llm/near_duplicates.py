"""Near-duplicate document clustering using b-bit MinHash.

1. Compute LSH band keys and a packed signature for each text. Texts with identical shingle sets become one node.
2. Compare the signatures of nodes that share a band key. Likely matches form candidate clusters.
3. Re-read only the candidates' texts, and verify the edges within each cluster against the full shingle sets.
4. Skip pairwise comparison for bands or clusters with many dissimilar texts, such as those sharing a template.
   Repeat steps 2 and 3 for their nodes, using exact prefix-filter buckets keyed on their rarest shingles.
5. Compute the connected components of the verified edges to get the duplicate groups.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from blotter.llm.batches import (
    Batches,
    to_binary_column,
    split_batches_by_bytes,
    split_columns_by_bytes,
    to_flat_bytes,
    limit_arrow_batch_size,
)
from blotter.llm.linking import PairPredicate, link_alike
from blotter.llm.minhash import (
    SimilarityConfig,
    estimate_similarity,
    compute_minhashes,
    pack_signatures,
)
from blotter.llm.prefix_filter import rare_shingle_buckets
from blotter.llm.tables import (
    KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    read_corpus_table,
)
from blotter.operators.components import connected_components
from blotter.operators.joins import broadcast_if_small, lookup_join, apply_bloom_filter
from blotter.workspace import ScratchSpace, checkpoint

BLOCK_NODES = 1024

# Comparing full shingle sets requires smaller blocks, so each node gets a base weight plus a length-based weight.
_TEXT_WEIGHT = 4
_SHINGLES_PER_WEIGHT = 1000
# Above this many blocks of unmatched nodes per group, prefix filtering is cheaper than pairwise comparison.
_UNMATCHED_BLOCKS = 4


def group_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` marks rows with that id. Words
    are split on ASCII whitespace, with A-Z lowercased. The false negative rate is about one in a million at the
    threshold and far lower above it. ``block_nodes`` bounds task memory and does not affect the result.

    Null, empty and blank texts have no shingles and never match. Texts are never truncated, and the threshold is
    inclusive. Duplicate rows are preserved. Null ids sort last; a group with only null ids has a null
    ``component_id`` and is kept. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_components(docs, resemblance, block_nodes).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return the row with the minimum id in each ``group_near_duplicates`` group, with all its columns.

    Exactly one row per group is returned, even with null ids or duplicate rows. Texts without words are only
    deduplicated by exact id and text.
    """
    memberships = _assign_components(docs, resemblance, block_nodes)
    canonical_keys = checkpoint(memberships.filter("is_chosen").groupBy("key").count())
    rows = select_keyed_rows(docs)
    unique_rows = rows.join(canonical_keys.filter("count = 1"), "key", "left_semi")
    deduped_rows = rows.join(
        canonical_keys.filter("count > 1"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return unique_rows.union(deduped_rows).select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group, using a 75% Jaccard similarity threshold on five-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def _assign_components(
    docs: DataFrame, resemblance: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return ``(key, n_shingles, component_id, kept, is_chosen)`` per row, with one canonical key chosen per group."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_keyed_texts(docs)
    # Order documents by id, nulls last.
    sort_key = struct(isnull("key.doc_id").alias("lacks_id"), "key")
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.table(_compute_signatures(texts, resemblance))
        row_aggs = F.min(sort_key).alias("first"), count("*").alias("copies")
        shingle_aggs = (
            first(name).alias(name) for name in ("n_shingles", "bands", "signature")
        )
        nodes = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(*row_aggs, *shingle_aggs)
        )
        nodes = scratch.table(nodes.withColumn("node", monotonically_increasing_id()))

        edges = _LinkSearch(texts, resemblance, block_nodes, scratch).links(nodes)
        # A row with no duplicates or edges is its own canonical row, so it needs no lookup entry.
        duplicates = _with_groups(nodes, edges, "left").filter(
            "group IS NOT NULL OR copies > 1"
        )
        duplicates = scratch.table(
            duplicates.select(
                coalesce("group", "node").alias("group"), "digest", "first"
            )
        )
        canonical_keys = duplicates.groupBy("group").agg(
            F.min("first")["key"].alias("leader")
        )
        digest_lookup = scratch.table(
            lookup_join(duplicates.drop("first"), canonical_keys, ["group"]).drop(
                "group"
            )
        )
        rows = lookup_join(
            signatures.select("key", "n_shingles", "digest"),
            digest_lookup,
            ["digest"],
            "left",
        )
        canonical_key = coalesce("leader", "key")
        return checkpoint(
            rows.select(
                "key",
                "n_shingles",
                canonical_key["doc_id"].alias("component_id"),
                canonical_key["doc_id"].eqNullSafe(col("key.doc_id")).alias("kept"),
                (canonical_key == col("key")).alias("is_chosen"),
            )
        )


@dataclass(frozen=True)
class _LinkSearch:
    """Finds verified ``(source, target)`` edges between nodes, looking up their ``(key, text)`` rows in ``texts``."""

    texts: DataFrame
    resemblance: SimilarityConfig
    block_nodes: int
    scratch: ScratchSpace

    def links(self, nodes: DataFrame) -> DataFrame:
        bands = nodes.select(explode("bands").alias("group"), "node")
        edges, unresolved = self._within(bands, nodes, _UNMATCHED_BLOCKS)
        if not unresolved:
            return edges
        fallback_nodes = nodes.join(
            reduce(DataFrame.union, unresolved).distinct(), "node"
        ).drop("bands")
        return edges.union(self._by_rare_shingles(self.scratch.table(fallback_nodes)))

    def _within(
        self, buckets: DataFrame, nodes: DataFrame, max_unmatched_blocks: float
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the edges within ``(group, node)`` buckets, and the nodes of groups over the unmatched block limit."""
        find_edges = partial(
            link_alike,
            block_weight=self.block_nodes,
            scratch=self.scratch,
            max_stray_blocks=max_unmatched_blocks,
        )
        members = buckets.select("group", "node", lit(1).alias("weight"))
        signatures = broadcast_if_small(nodes.select("node", "signature"))
        estimated = find_edges(
            members, signatures, partial(_compare_signatures, self.resemblance)
        )

        weight = (_TEXT_WEIGHT + col("n_shingles") / _SHINGLES_PER_WEIGHT).alias(
            "weight"
        )
        candidates = _with_groups(nodes, estimated.links).select(
            "group", "node", weight, "first.key", "signature"
        )
        candidates = self.scratch.table(candidates)
        verified = find_edges(
            candidates,
            self._texts_of(candidates),
            partial(_compare_sets, self.resemblance),
        )
        return verified.links, [
            step.unfinished
            for step in (estimated, verified)
            if step.unfinished is not None
        ]

    def _by_rare_shingles(self, nodes: DataFrame) -> DataFrame:
        keys = nodes.select("first.key", "node")
        texts = self.scratch.table(self._texts_of(keys).join(keys, "key").drop("key"))
        buckets = self.scratch.table(
            rare_shingle_buckets(texts, self.resemblance, self.scratch)
        )

        # A group's pivot is its minimum node id, so renumber the nodes to put the most representative texts first.
        by_rarity = (
            buckets.select(col("node").alias("source"), "rarity")
            .distinct()
            .orderBy("rarity", "source")
        )
        id_mapping = self.scratch.table(
            by_rarity.select("source", monotonically_increasing_id().alias("node"))
        )
        buckets, nodes = (
            self.scratch.table(
                df.withColumnRenamed("node", "source").join(id_mapping, "source")
            )
            for df in (buckets, nodes)
        )
        edges, _ = self._within(buckets, nodes, math.inf)
        # Connect each component through a synthetic node, whose negative id cannot collide with a real one.
        return _with_groups(id_mapping, edges).select(
            "source", (-1 - col("group")).alias("target")
        )

    def _texts_of(self, keys: DataFrame) -> DataFrame:
        return (
            apply_bloom_filter(self.texts, keys, ["key"])
            .join(keys, "key", "left_semi")
            .dropDuplicates(["key"])
        )


def _compute_signatures(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            shingle_sets = resemblance.shingle_sets(batch["text"])
            minhashes = compute_minhashes(shingle_sets)
            bands = resemblance.band_keys(minhashes)
            signatures = pack_signatures(minhashes)
            row_bounds = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bands": pa.ListArray.from_arrays(
                        row_bounds * bands.shape[1], bands.ravel()
                    ),
                    "signature": to_binary_column(
                        signatures.ravel(), row_bounds * signatures.shape[1]
                    ),
                }
            )

    schema = f"key {KEY_TYPE}, n_shingles long, digest binary, bands array<long>, signature binary"
    return texts.mapInArrow(compute_batch_signatures, schema)


def _with_groups(nodes: DataFrame, edges: DataFrame, how: str = "inner") -> DataFrame:
    """Add each node's connected component as ``group``. Use a left join to keep nodes without edges."""
    return nodes.join(
        broadcast_if_small(connected_components(edges).toDF("node", "group")),
        "node",
        how,
    )


def _compare_signatures(
    resemblance: SimilarityConfig, members: pa.RecordBatch
) -> PairPredicate:
    signatures = (
        to_flat_bytes(members["signature"])[0].view(np.uint64).reshape(len(members), -1)
    )
    threshold = resemblance.least_estimate
    return (
        lambda left, right: estimate_similarity(signatures[left], signatures[right])
        >= threshold
    )


def _compare_sets(
    resemblance: SimilarityConfig, members: pa.RecordBatch
) -> PairPredicate:
    is_candidate = _compare_signatures(resemblance, members)
    shingle_sets = [
        shingles
        for texts in split_columns_by_bytes([members["text"]])
        for shingles in resemblance.shingle_sets(texts)
    ]

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = is_candidate(left, right)
        mask[mask] = [
            resemblance.holds(shingle_sets[i], shingle_sets[j])
            for i, j in zip(left[mask], right[mask])
        ]
        return mask

    return is_similar
