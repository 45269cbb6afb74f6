"""Matching rules take precedence, and the boosted trees classify unseen URLs. All URLs here are synthetic."""

import random
import re
import string

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, exp, expr, randn

from blotter.llm.url_filter import (
    ALLOW,
    BLOCK,
    FEATURES,
    UrlModel,
    classify_urls,
    train_url_model,
    trees_as_sql,
)
from blotter.sources.tables import table_from_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def pages(spark, rows):
    return with_conflicting_columns(
        table_from_rows(spark, rows, "page_id bigint, url string")
    )


def train_model_from_rows(spark, labelled, **options):
    return train_url_model(
        with_conflicting_columns(
            table_from_rows(spark, labelled, "url string, blocked boolean")
        ),
        **options,
    )


def labelled_url(seed):
    """Generate a URL and its label. Bad URLs have several spam signals, but no single signal separates the classes."""
    rng, (name, section, title) = random.Random(seed), re.findall(
        "[a-z]+", generate_text(seed, 3)
    )
    is_bad = seed % 4 == 0
    signals = rng.sample(range(4), rng.choice([3, 4] if is_bad else [0, 1]))
    random_name = "".join(rng.choices(string.ascii_lowercase + string.digits * 2, k=14))
    host = f"{random_name if 0 in signals else name}.{'test' if 1 in signals else 'example'}"
    return (
        f"https://{host}/{section}/{'a/b/c/' * (2 in signals)}{title}{'?a=1&b=2&c=3' * (3 in signals)}",
        is_bad,
    )


def test_model_trained_on_capped_sample_classifies_held_out_urls(spark):
    edge_cases = [
        (None, True),
        ("https://unlabelled.example/", None),
        *[labelled_url(0)] * 500,
    ]
    model = train_model_from_rows(
        spark, [*map(labelled_url, range(3000)), *edge_cases], urls_per_label=600
    )
    held_out = {seed: labelled_url(seed) for seed in range(3000, 4000)}
    classified = classify_urls(
        pages(spark, [(seed, url) for seed, (url, _) in held_out.items()]), model, {}
    )
    assert not re.search(
        "Python|Arrow|Pandas|UDF|hashpartitioning", get_physical_plan(classified)
    )
    assert (
        sum(
            (row.verdict == BLOCK) == held_out[row.page_id][1]
            for row in classified.collect()
        )
        > 970
    )


def test_trees_as_sql_matches_gbt_probabilities(spark):
    feature_columns = {
        name: randn(seed) * 10.0 ** (seed - 6) for seed, name in enumerate(FEATURES)
    }
    df = spark.range(0, 300, 1, 1).withColumns(feature_columns)
    df = df.withColumn("label", (col(FEATURES[0]) * col(FEATURES[-1]) > 0).cast("int"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        df
    )
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(vectors)
    sql_probability = 1 / (1 + exp(-sum(map(expr, trees_as_sql(model)))))
    for expected, actual in (
        model.transform(vectors).select("probability", sql_probability).collect()
    ):
        assert actual == pytest.approx(expected[1])


def test_features_match_known_values(spark):
    url = "http://ab-1.AAbb/x/y/?p=1&q#f&g"
    expected = {
        "url_length": 31,
        "host_length": 9,
        "longest_label": 4,
        "host_depth": 2,
        "path_depth": 2,
        "host_hyphens": 1,
        "digit_ratio": 2 / 31,
        "host_entropy": 2.113283,
        "parameters": 2,
        "query_length": 5,
        "suffix_share": 0.5,
    }
    suffixes = train_model_from_rows(
        spark, [(url, False), ("http://other.example", False)]
    ).suffixes
    for name, value in expected.items():
        model = UrlModel((f"{name} - {value}D",), suffixes, 0.0)
        assert classify_urls(
            pages(spark, [(1, url)]), model, {}
        ).first().block_probability == pytest.approx(0.5), name


@pytest.mark.parametrize(
    "labelled, otherwise", [([], ALLOW), ([("http://only.example/", True)], BLOCK)]
)
def test_rule_matching_and_edge_case_urls(spark, labelled, otherwise):
    long_path = "/de/" + "x" * 100_000
    cases = {
        "https://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/#top": ("notexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net?q=/en/": ("example.net", "", None, otherwise),
        "http://example.net:80/": ("example.net:80", "/", None, otherwise),
        "http://internet/": ("internet", "/", None, otherwise),
        "x://É.org/fr/a://b\n": ("É.org", "/fr/a://b\n", "org/fr/", ALLOW),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/de/",
            BLOCK,
        ),
        "example.net/de/": ("", "", None, otherwise),
        "": ("", "", None, otherwise),
        None: ("", "", None, otherwise),
    }
    model = train_model_from_rows(spark, labelled)
    classified = classify_urls(
        pages(spark, [(None, url) for url in cases] * 2), model, RULES
    )
    assert_same_rows(
        classified.drop("block_probability"),
        [(None, *case) for case in cases.values()] * 2,
    )
    assert classify_urls(pages(spark, []), model, RULES).collect() == []


def test_rule_length_ties_prefer_longer_host(spark):
    classified = classify_urls(
        pages(spark, [(1, "http://a.org/b/")]),
        train_model_from_rows(spark, []),
        {"org/b/": ALLOW, "a.org/": BLOCK},
    )
    assert classified.first().rule == "a.org/"
