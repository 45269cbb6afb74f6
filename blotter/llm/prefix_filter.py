"""Exact prefix filtering for MinHash bands skewed by a shared template (Xiao, Wang, Lin and Yu, 2008).

Shingles are ordered by ascending frequency. The first shingle shared by two similar sets must appear early in both,
because every preceding shingle lowers their similarity. Template shingles sort last, so they only group texts with
too little unique content to be dissimilar. Frequencies are counted over every shingle of every text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from blotter.llm.batches import Batches, lengths_to_bounds, split_batches_by_bytes
from blotter.llm.minhash import SimilarityConfig
from blotter.operators.joins import hot_key_join
from blotter.workspace import ScratchSpace


def rare_shingle_buckets(
    texts: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(group, node, rarity)`` for unique ``(node, text)`` rows. Any two similar nodes share a group.

    ``rarity`` approximates the number of shingles unique to a text. The group member with the lowest rarity is the
    most likely to match the others. Texts with no shared shingles, including null and empty texts, are omitted.
    """
    shingle_sets = _shingle_sets(texts, config)
    occurrences = shingle_sets.select(
        "node", "size", explode("shingles").alias("group")
    )
    counts = scratch.table(occurrences.groupBy("group").count().filter("count > 1"))
    sorted_shingles = (
        hot_key_join(occurrences, counts, ["group"])
        .groupBy("node", "size")
        .agg(
            sort_array(collect_list(struct("count", "group")))["group"].alias("shared"),
            (col("size") - F.sum(1 - 1 / col("count"))).alias("rarity"),
        )
    )
    ranked = sorted_shingles.select(
        "node", "size", "rarity", size("shared").alias("n_shared"), posexplode("shared")
    )
    n_skipped = (col("size") - col("n_shared") + col("pos")).alias("skipped")
    members = ranked.select(
        col("col").alias("group"), "node", "size", "rarity", n_skipped
    )

    # Shingles preceding a pair's first shared shingle count toward the union but not the intersection.
    max_overlap = col("size") - col("skipped")
    members = scratch.table(
        members.filter(100 * max_overlap >= config.percent * col("size"))
    )
    min_skipped = members.groupBy("group").agg(
        F.min("skipped").alias("partner_skipped")
    )
    can_meet_threshold = 100 * max_overlap >= config.percent * (
        col("size") + col("partner_skipped")
    )
    return (
        hot_key_join(members, min_skipped, ["group"])
        .filter(can_meet_threshold)
        .select("group", "node", "rarity")
    )


def _shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_shingles(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches):
            shingle_sets = config.shingle_sets(batch["text"])
            sizes = [len(shingle_set) for shingle_set in shingle_sets]
            shingles = pa.ListArray.from_arrays(
                lengths_to_bounds(sizes), np.concatenate(shingle_sets).view(np.int64)
            )
            yield pa.record_batch(
                {"node": batch["node"], "size": sizes, "shingles": shingles}
            )

    return texts.select("node", "text").mapInArrow(
        compute_shingles, "node long, size long, shingles array<long>"
    )
