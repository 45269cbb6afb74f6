"""Allow or block URLs using rules, falling back to gradient-boosted trees on lexical features."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    exp,
    expr,
    get,
    isnull,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.llm.expressions import ascii_lower
from blotter.operators.joins import lookup_join
from blotter.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"
FEATURES = (
    "url_length",
    "host_length",
    "longest_label",
    "host_depth",
    "path_depth",
    "host_hyphens",
    "digit_ratio",
    "host_digit_ratio",
    "entropy",
    "host_entropy",
    "parameters",
    "query_length",
    "suffix_share",
    "suffix_block_rate",
)

# Captures the host, path and query string after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_PRIOR_URLS = 20
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class UrlModel:
    """SQL expressions over ``FEATURES`` that sum to the log odds of blocking, plus per-suffix statistics."""

    trees: tuple[str, ...]
    suffixes: DataFrame
    block_rate: float


def train_url_model(
    labelled_df: DataFrame,
    n_trees: int = 12,
    max_depth: int = 3,
    urls_per_label: int = 50_000,
) -> UrlModel:
    """Train a URL classifier on ``(url, blocked)`` rows.

    Suffix statistics are computed over all rows. The trees are fitted on a hash-based stratified sample of up to
    roughly ``urls_per_label`` distinct URLs per label, weighted by the inverse sampling rate.

    Duplicates and rows with a null URL or label are dropped. If only one label is present, the model always
    predicts it; if the input is empty, the model allows everything. Extra columns are ignored.
    """
    examples_df = checkpoint(
        labelled_df.select("url", col("blocked").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    label_counts = dict(examples_df.groupBy("label").count().collect())
    total = max(sum(label_counts.values()), 1)
    block_rate = label_counts.get(1, 0) / total
    suffix_stats_df = checkpoint(
        _with_url_parts(examples_df)
        .groupBy("suffix")
        .agg(
            (F.count("*") / total).alias("suffix_share"),
            (
                (F.sum("label") + _PRIOR_URLS * block_rate)
                / (F.count("*") + _PRIOR_URLS)
            ).alias("suffix_block_rate"),
        )
    )
    if len(label_counts) < 2:
        return UrlModel(
            ("double('inf')" if block_rate else "double('-inf')",),
            suffix_stats_df,
            block_rate,
        )

    stride = get(
        array(*(lit(-(-label_counts[label] // urls_per_label)) for label in (0, 1))),
        "label",
    )
    sample_df = examples_df.withColumn("weight", stride).filter(
        pmod(xxhash64("url"), "weight") == 0
    )
    features_df = _with_features(
        _with_url_parts(sample_df), suffix_stats_df, block_rate
    )
    train_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(features_df)
    # Boosting makes many short passes. A single sorted partition is fastest and is reproducible across clusters.
    train_df = (
        train_df.select("url", "features", "label", "weight")
        .repartition(1)
        .sortWithinPartitions("url", "label")
    )
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=_LEARNING_RATE,
        weightCol="weight",
        checkpointInterval=-1,
        seed=0,
    )
    return UrlModel(
        trees_as_sql(classifier.fit(checkpoint(train_df))), suffix_stats_df, block_rate
    )


def classify_urls(
    pages_df: DataFrame, model: UrlModel, rules: Mapping[str, str]
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, block_probability)`` for each ``(page_id, url)`` row.

    ``rules`` maps a host and path prefix, such as ``example.org/news/``, to ``allow`` or ``block``. A rule matches
    URLs on that host or its subdomains whose path starts with the prefix. The longest rule takes precedence, with
    ties broken by the longer host. If no rule matches, the URL is blocked when the model's probability exceeds 0.5.
    Classification is a single projection after the suffix lookup join, which avoids shuffling skewed hosts.

    A URL that is null or has no ``://`` gets an empty host and path and is classified by the model. URLs are never
    truncated. Null IDs and duplicate rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}."
        )
    features_df = _with_features(
        _with_url_parts(pages_df.select("page_id", "url")),
        model.suffixes,
        model.block_rate,
    )
    log_odds = sum(map(expr, model.trees))
    scored_df = features_df.withColumns(
        {
            "rule": _longest_matching_rule(rules),
            "block_probability": 1 / (1 + exp(-log_odds)),
        }
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = when(isnull("rule"), col("block_probability") > 0.5).otherwise(
        col("rule").isin(block_rules)
    )
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_probability"
    )


def url_host(url: Column | str) -> Column:
    return ascii_lower(regexp_extract(url, _URL_PARTS, 1))


def trees_as_sql(model: GBTClassificationModel) -> tuple[str, ...]:
    """Convert each tree's log-odds contribution to nested SQL ``if`` expressions so that scoring can use codegen."""

    def parse_subtree(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if line.startswith("Predict:"):
            return f"{line.removeprefix('Predict: ')}D"
        feature_index, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left_sql = parse_subtree(lines)
        _ = next(lines)
        right_sql = parse_subtree(lines)
        return f"if({FEATURES[int(feature_index)]} <= {threshold}D, {left_sql}, {right_sql})"

    # Double the tree weights because the GBT margin is half the log odds.
    return tuple(
        f"{2 * weight}D * {parse_subtree(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    path, query = (regexp_extract(url, _URL_PARTS, group) for group in (2, 3))
    parsed_df = df.withColumns(
        {"url": url, "host": url_host(url), "path": path, "query": query}
    )
    return parsed_df.withColumn("suffix", substring_index("host", ".", -1))


def _with_features(
    parsed_df: DataFrame, suffix_stats_df: DataFrame, block_rate: float
) -> DataFrame:
    def count_matches(column: str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    features = {
        "url_length": length("url"),
        "host_length": length("host"),
        "longest_label": array_max(
            transform(split("host", r"\."), lambda label: length(label))
        ),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": try_divide(count_matches("url", "[0-9]"), length("url")),
        "host_digit_ratio": try_divide(count_matches("host", "[0-9]"), length("host")),
        "entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "parameters": count_matches("query", "[^&;]+"),
        "query_length": length("query"),
        "suffix_share": col("suffix_share"),
        "suffix_block_rate": coalesce("suffix_block_rate", lit(block_rate)),
    }
    joined_df = lookup_join(parsed_df, suffix_stats_df, ["suffix"], "left")
    return joined_df.withColumns(
        {name: zeroifnull(features[name]).cast("double") for name in FEATURES}
    )


def _entropy(column: str) -> Column:
    """Compute the Shannon entropy of each string's character distribution, in bits per character."""

    def add_char_term(acc: Column, char: Column) -> Column:
        count = length(column) - length(replace(column, char))
        return acc + count * log2(count)

    weighted_log_sum = aggregate(
        array_distinct(split(column, "")), lit(0.0), add_char_term
    )
    return log2(length(column)) - try_divide(weighted_log_sum, length(column))


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def matches_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        in_domain = concat(lit("."), "host").endswith(ascii_lower(lit(f".{host}")))
        return in_domain & col("path").startswith(slash + path)

    rules_by_priority = sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    )
    return coalesce(
        *(when(matches_rule(rule), rule) for rule in rules_by_priority),
        lit(None).cast("string"),
    )
