"""Classify unknown offence codes from incident text."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    trim,
    zeroifnull,
)

from blotter.functions.text import ascii_upper, words
from blotter.operators.grouping import most_frequent, count_by
from blotter.operators.joins import lookup_join
from blotter.plans.populations import get_code_flags
from blotter.sources.tables import read_tables
from blotter.workspace import checkpoint

_TEXT_COLUMNS = ("primary_type", "description")
# Weight of the global word distribution in each code's distribution (Jelinek-Mercer smoothing).
_WORD_SMOOTHING = 0.1
# Strength of the prior, as a pseudo-count of codes.
_PRIOR_CODES = 0.5


def suggest_missing_codes(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Suggest a known offence code for each incident from its text.

    The model is trained on incidents with a known code that occurred before ``train_before``. All other incidents
    are scored, and the ``matched`` ones serve as a holdout set. Text seen in training gets its most frequent code,
    unseen text is classified by naive Bayes, and text with no known words gets the most frequent code overall.
    """
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    normalised_text = [
        ascii_upper(trim(coalesce(name, lit("")))).alias(name) for name in _TEXT_COLUMNS
    ]
    is_before_cutoff = coalesce(col("occurred_on") < train_before, lit(False))
    deduplicated = incidents.select(
        "id", "iucr", *_TEXT_COLUMNS, is_before_cutoff.alias("is_early")
    ).distinct()
    labelled = checkpoint(
        lookup_join(deduplicated, get_code_flags(codes), ["iucr"], "left").select(
            "id",
            "iucr",
            *normalised_text,
            isnotnull("is_index").alias("matched"),
            "is_early",
        )
    )
    is_training = col("matched") & col("is_early")
    train_df = checkpoint(
        count_by(
            labelled.filter(is_training), *_TEXT_COLUMNS, col("iucr").alias("code")
        )
    )
    scoring_df = labelled.filter(~is_training)
    suggestions = checkpoint(
        classify_descriptions(train_df, scoring_df.select(*_TEXT_COLUMNS).distinct())
    )
    return lookup_join(scoring_df, suggestions, _TEXT_COLUMNS, "left").select(
        "id", "iucr", "matched", "suggested_code"
    )


def classify_descriptions(train_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``suggested_code`` to distinct ``texts``, given training texts with a ``code`` and a count ``n``."""
    exact_matches = train_df.groupBy(*_TEXT_COLUMNS).agg(
        most_frequent("code")["code"].alias("remembered")
    )
    texts = checkpoint(texts.join(exact_matches, list(_TEXT_COLUMNS), "left"))
    predictions = _predict_naive_bayes(train_df, texts.filter(isnull("remembered")))
    fallback_code = (
        train_df.groupBy("code")
        .agg(F.sum("n").alias("n"))
        .agg(most_frequent("code")["code"])
        .scalar()
    )
    return texts.join(predictions, list(_TEXT_COLUMNS), "left").select(
        *_TEXT_COLUMNS,
        coalesce("remembered", "inferred", fallback_code).alias("suggested_code"),
    )


def _predict_naive_bayes(train_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the most likely code, as ``inferred``, for each text that shares a word with the training data.

    With this smoothing, unseen (word, code) pairs contribute nothing to the score, so the model is a sparse table
    and scoring is a join. Each word matches at most one row per known code.
    """
    word = explode(array_distinct(words(concat_ws(" ", *_TEXT_COLUMNS)))).alias("word")
    counts = checkpoint(
        train_df.select("code", "n", word)
        .groupBy("code", "word")
        .agg(F.sum("n").alias("n"))
    )
    code_totals = counts.groupBy("code").agg(F.sum("n").alias("code_n"))
    p_word_given_code = col("n") / col("code_n")
    p_word = F.sum("n").over(Window.partitionBy("word")) / col("all_n")
    word_score = log1p(p_word_given_code / p_word * (1 / _WORD_SMOOTHING - 1))
    model = checkpoint(
        lookup_join(counts, code_totals, ["code"])
        .withColumn("all_n", counts.agg(F.sum("n")).scalar())
        .select("word", "code", "code_n", word_score.alias("evidence"))
    )
    # Round so that floating-point summation order cannot decide a tie.
    scores = (
        lookup_join(texts.select(*_TEXT_COLUMNS, word), model, ["word"])
        .groupBy(*_TEXT_COLUMNS, "code")
        .agg(F.round(log(F.max("code_n")) + F.sum("evidence"), 6).alias("score"))
    )
    return scores.groupBy(*_TEXT_COLUMNS).agg(
        most_frequent("code", count="score")["code"].alias("inferred")
    )


def predict_index_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each code in use is an index offence; ``is_index`` is null for unknown codes.

    A code's features are the most frequent offence group and offence class of its incidents. The estimate is the
    index rate among other known codes matching both features, smoothed towards the mean of the per-feature rates.
    A known code's own label is always excluded, so its row is a leave-one-out evaluation of the model.
    """
    incidents, codes = read_tables(spark, data_dir, "incidents", "offence_codes")
    features = ["primary_type", "fbi_code"]
    unpivoted = (
        incidents.filter(isnotnull("iucr"))
        .unpivot("iucr", features, "trait", "value")
        .fillna("", ["value"])
    )
    profiles = (
        count_by(unpivoted, "iucr", "trait", "value")
        .groupBy("iucr", "trait")
        .agg(most_frequent("value")["value"].alias("value"))
        .groupBy("iucr")
        .pivot("trait", features)
        .agg(F.max("value"))
    )
    profiles = checkpoint(profiles.join(get_code_flags(codes), "iucr", "left"))
    labelled = profiles.filter(isnotnull("is_index"))
    scored = profiles
    for name, keys in {
        "group": features[:1],
        "class": features[1:],
        "both": features,
    }.items():
        count_exprs = count("*").alias(f"{name}_n"), count_if("is_index").alias(
            f"{name}_index"
        )
        scored = lookup_join(
            scored, labelled.groupBy(*keys).agg(*count_exprs), keys, "left"
        )
    prior = (
        _smoothed_peer_rate("group", lit(0.5)) + _smoothed_peer_rate("class", lit(0.5))
    ) / 2
    return scored.select(
        "iucr",
        "is_index",
        _smoothed_peer_rate("both", prior).alias("index_probability"),
    )


def _smoothed_peer_rate(peer_group: str, prior: Column) -> Column:
    peer_count = zeroifnull(f"{peer_group}_n") - isnotnull("is_index").cast("int")
    index_count = zeroifnull(f"{peer_group}_index") - zeroifnull(
        col("is_index").cast("int")
    )
    return (index_count + prior * _PRIOR_CODES) / (peer_count + _PRIOR_CODES)
