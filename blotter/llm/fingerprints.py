"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer is k consecutive tokens. It is a closed syncmer if its minimum s-mer is its first or last. Selection depends
only on the k-mer itself, so a passage has the same anchors regardless of its position, and any passage of
2k - s - 1 tokens has at least one.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from blotter.llm.expressions import hash_ngrams, index_range

# Thai, Lao, kana and Han, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."


def with_anchors(
    df: DataFrame,
    text_cols: Mapping[str, str],
    k: int = 8,
    s: int = 2,
    symbol_pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Add an ordered array of ``(position, hash)`` anchors for each ``{output_col: text_col}`` in ``text_cols``.

    About 2 in k - s + 1 positions are anchors. Tokens are the matches of ``symbol_pattern``, and positions are
    token indices. No shuffle is required.

    Null, empty or blank text has no anchors. Any other text too short to contain a syncmer is hashed as a single
    anchor, and long texts are not truncated. A k-mer also qualifies if its first or last s-mer ties for the minimum.
    All rows are preserved, including duplicates. Existing columns are kept unless an output column overwrites them.
    """
    if not 0 < s < k:
        raise ValueError(f"s must lie between 0 and k, not {s} and {k}.")

    def extract_anchors(text_col: str) -> Column:
        return _let(
            regexp_extract_all(coalesce(text_col, lit("")), lit(symbol_pattern), 0),
            lambda tokens: _let(
                hash_ngrams(tokens, s),
                lambda smers: _closed_syncmers(tokens, smers, k - s),
            ),
        )

    return df.withColumns(
        {
            output_col: extract_anchors(text_col)
            for output_col, text_col in text_cols.items()
        }
    )


def fingerprint(anchors_col: str) -> Column:
    """Format anchors as space-separated ``position:hash`` pairs, with hashes in hexadecimal."""
    formatted = transform(
        anchors_col,
        lambda anchor: concat_ws(":", anchor["position"], F.hex(anchor["hash"])),
    )
    return array_join(formatted, " ")


def likeness(left_col: str, right_col: str) -> Column:
    """Return the Jaccard similarity (0 to 1) of two texts' anchor hashes. Two empty texts have similarity 1."""
    left_hashes = col(left_col)["hash"]
    right_hashes = col(right_col)["hash"]
    jaccard = try_divide(
        size(array_intersect(left_hashes, right_hashes)),
        size(array_union(left_hashes, right_hashes)),
    )
    return coalesce(jaccard, lit(1.0))


def matching_positions(left_col: str, right_col: str) -> Column:
    """Return ``(position, other_position)`` for the first occurrences of each shared anchor, sorted by ``position``.

    A moved passage appears as consecutive matches with a constant offset between the two positions.
    """

    def get_first_occurrences(anchors_col: str, side: int) -> Column:
        tagged = transform(
            anchors_col,
            lambda x: struct(x["hash"], lit(side).alias("side"), x["position"]),
        )
        return _let(
            sort_array(tagged),
            lambda ordered: F.filter(
                ordered, lambda x, i: ~x["hash"].eqNullSafe(get(ordered, i - 1)["hash"])
            ),
        )

    def pair_by_hash(merged: Column) -> Column:
        def pair_with_next(anchor: Column, i: Column) -> Column:
            next_anchor = get(merged, i + 1)
            pair = struct(
                anchor["position"], next_anchor["position"].alias("other_position")
            )
            return when(anchor["hash"] == next_anchor["hash"], pair)

        return sort_array(array_compact(transform(merged, pair_with_next)))

    return _let(
        sort_array(
            concat(
                get_first_occurrences(left_col, 0), get_first_occurrences(right_col, 1)
            )
        ),
        pair_by_hash,
    )


def _closed_syncmers(tokens: Column, smers: Column, last_offset: int) -> Column:
    """Return the anchors of ``tokens``. The k-mer at position p covers ``smers`` p to p + ``last_offset`` inclusive."""

    def get_smers(position: Column) -> list[Column]:
        return [get(smers, position + offset) for offset in range(last_offset + 1)]

    def is_closed(position: Column) -> Column:
        smer_hashes = get_smers(position)
        return least(smer_hashes[0], smer_hashes[-1]) == least(*smer_hashes)

    def make_anchor(position: Column, hash_value: Column) -> Column:
        return struct(position.alias("position"), hash_value.alias("hash"))

    def build_anchor_array(positions: Column) -> Column:
        fallback = array(make_anchor(lit(0), xxhash64(tokens)))
        syncmers = transform(
            positions,
            lambda position: make_anchor(position, xxhash64(*get_smers(position))),
        )
        return when((size(positions) == 0) & (size(tokens) > 0), fallback).otherwise(
            syncmers
        )

    return _let(
        F.filter(index_range(size(smers) - last_offset), is_closed), build_anchor_array
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return get(transform(array(value), body), 0)
