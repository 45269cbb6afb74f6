"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Winnowing selects the minimum k-gram hash in each window of words. The selection depends only on the window, so a
window shared by a document and a benchmark item yields the same fingerprint in both. After a join on fingerprint,
each match is extended word by word in both directions. No window is missed, and hash collisions are filtered out.
"""

from functools import reduce
from itertools import pairwise
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode_outer,
    get,
    isnotnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.llm.expressions import (
    ascii_lower,
    common_prefix_length,
    total_span_length,
    merge_spans,
    span,
)
from blotter.llm.tables import select_keyed_rows, select_keyed_texts, read_corpus_table
from blotter.operators.joins import lookup_join
from blotter.workspace import checkpoint

WINDOW_WORDS = 10

# Digits, ASCII letters and all non-ASCII. Java regex uses a lookup for listed characters but tests ranges one by one.
_WORD_PATTERN = rf"[{digits}{ascii_letters}\x{{80}}-\x{{10FFFF}}]+"
# Number of windows winnowed per row, so they can reuse word and k-gram hashes. Much larger values make
# the generated code slower.
_STRIDE = 5
# Longer windows are matched through any sub-window of this many words, which bounds the expression size.
_MAX_WIDTH = 16
# A k-gram's rank is its hash with these low bits replaced by its offset within the row.
_POSITION_MASK = (1 << (_STRIDE + _MAX_WIDTH).bit_length()) - 1


def find_contamination(
    docs_df: DataFrame, items_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Match ``(doc_id, text)`` documents against ``(item_id, text)`` benchmark items.

    Returns ``(doc_id, n_words, spans, item_ids)`` for each document row. Words are sequences of digits, letters
    and non-ASCII characters, with A to Z lower-cased. A window is ``window_size`` consecutive words of an item,
    or the whole item if it is shorter. ``spans`` holds the half-open ranges of document words covered by any
    matching window, and ``item_ids`` holds the ids of the matched items, sorted as strings.

    Null or empty text has no words and never matches. Long texts are not truncated. Rows with null ids and
    duplicate rows are preserved. An item with a null id contributes to ``spans`` but not ``item_ids``, and a
    duplicate item is listed once. Other columns are ignored. An empty ``items_df`` produces no matches, and an
    empty ``docs_df`` produces no rows.
    """
    n_words = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long")
    word_counts_df = select_keyed_texts(docs_df).select("key", n_words.alias("n_words"))
    return word_counts_df.join(
        _find_contaminated_spans(docs_df, items_df, window_size), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
    )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches, preserving all columns and remaining duplicates."""
    contaminated_df = _find_contaminated_spans(docs_df, items_df, window_size).select(
        "key"
    )
    return lookup_join(
        select_keyed_rows(docs_df), contaminated_df, ["key"], "left_anti"
    ).select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    matches_df = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def _find_contaminated_spans(
    docs_df: DataFrame, items_df: DataFrame, window_size: int
) -> DataFrame:
    """Return ``(key, spans, item_ids)`` for documents with at least one match."""
    if window_size < 1:
        raise ValueError(f"window must be at least 1, not {window_size}.")
    item_words_df = items_df.select(
        col("item_id").cast("string"), _extract_words().alias("words")
    ).filter(size("words") > 0)
    # Round a short item's width down to a power of two, so a few distinct widths cover all lengths.
    short_width = F.pow(2, length(F.bin(size("words"))) - 1).cast("int")
    width = least(
        when(size("words") >= window_size, window_size).otherwise(short_width),
        lit(_MAX_WIDTH),
    )
    item_words_df = checkpoint(
        item_words_df.withColumns(
            {"needed": least(size("words"), lit(window_size)), "width": width}
        )
    )
    widths = sorted(
        row["width"] for row in item_words_df.select("width").distinct().collect()
    ) or [window_size]

    item_fingerprints_df = reduce(
        DataFrame.union,
        (
            _winnow(item_words_df.filter(col("width") == w), w, window_size)
            for w in widths
        ),
    )
    item_fingerprints_df = item_fingerprints_df.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    item_fingerprints_df = checkpoint(
        item_fingerprints_df.drop("width", "position").distinct()
    )
    doc_words_df = select_keyed_texts(docs_df).select(
        "key", _extract_words().alias("words")
    )
    doc_fingerprints_df = reduce(
        DataFrame.union, (_winnow(doc_words_df, w, window_size) for w in widths)
    )
    # Semi-join on fingerprints first: without the words, they can be broadcast for a much larger benchmark.
    candidates_df = lookup_join(
        doc_fingerprints_df,
        item_fingerprints_df.select("fingerprint").distinct(),
        ["fingerprint"],
        "left_semi",
    )

    left_length = common_prefix_length("before", "item_before")
    right_length = common_prefix_length("onward", "item_onward")
    matches_df = lookup_join(
        candidates_df, item_fingerprints_df, ["fingerprint"]
    ).filter(left_length + right_length >= col("needed"))
    spans_df = matches_df.groupBy("key").agg(
        collect_set(
            span(col("position") - left_length, col("position") + right_length)
        ).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    # Truncating the lineage forces a new shuffle of this join side, so Spark can split a skewed key on the other.
    return checkpoint(merge_spans(spans_df))


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower("text"), lit(_WORD_PATTERN), 0)


def _winnow(words_df: DataFrame, width: int, window_size: int) -> DataFrame:
    """Explode ``words`` into rows for the minimum-hash k-gram of each ``width`` words, taking the leftmost on ties.

    Each row has the ``fingerprint``, its ``position``, and the context words that an enclosing window can cover:
    ``before`` holds the preceding words in reverse order, and ``onward`` the words starting at that position.
    """
    k = width // 2 + 1
    kgrams_per_window = width - k + 1
    # Each row starts one window early, to detect whether its first window selects a new minimum.
    start = col("first")
    last_window = size("words") - width
    starts = when(last_window >= 0, sequence(lit(-1), last_window - 1, lit(_STRIDE)))
    hashes = {
        f"hash{offset}": xxhash64(get("words", start + offset))
        for offset in range(_STRIDE + width)
    }
    ranks = {
        f"rank{offset}": xxhash64(*list(hashes)[offset : offset + k])
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(offset)
        for offset in range(_STRIDE + kgrams_per_window)
    }
    minima = {
        f"least{offset}": (
            least(*list(ranks)[offset : offset + kgrams_per_window])
            if kgrams_per_window > 1
            else col(f"rank{offset}")
        )
        for offset in range(_STRIDE + 1)
    }
    new_minima = [
        when(
            (start + offset <= last_window)
            & ((col(current) != col(previous)) | (start == -offset)),
            col(current),
        )
        for offset, (previous, current) in enumerate(pairwise(minima), start=1)
    ]
    # Avoid higher-order functions, which Spark interprets, so this all runs in whole-stage codegen and ``words`` is
    # not copied for each row. A non-outer explode could add a filter that tokenises the text again.
    selected_df = (
        words_df.withColumn("first", explode_outer(starts))
        .withColumns(hashes)
        .withColumns(ranks)
        .withColumns(minima)
        .withColumn("least", explode_outer(array(*new_minima)))
        .filter(isnotnull("least"))
        .withColumn(
            "position", start + col("least").bitwiseAND(_POSITION_MASK).cast("int")
        )
    )
    position = col("position")
    max_window_size = (
        window_size if width == _MAX_WIDTH else min(2 * width - 1, window_size)
    )
    lookback = least(position, lit(max_window_size - k))
    return selected_df.select(
        *(name for name in words_df.columns if name != "words"),
        xxhash64(lit(width), col("least").bitwiseAND(~_POSITION_MASK)).alias(
            "fingerprint"
        ),
        "position",
        reverse(F.slice("words", position - lookback + 1, lookback)).alias("before"),
        F.slice("words", position + 1, max_window_size).alias("onward"),
    )
