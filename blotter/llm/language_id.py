"""Language identification: assign each document the language whose character model has the lowest cross-entropy."""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    percentile,
    pmod,
    struct,
    when,
    xxhash64,
)

from blotter.llm.batches import (
    split_columns_by_bytes,
    limit_arrow_batch_size,
    decode_strings,
)
from blotter.llm.kneser_ney import (
    CharacterModel,
    NGrams,
    code_lengths,
    count_ngrams,
    estimate_models,
)
from blotter.llm.tables import read_corpus_table, select_texts
from blotter.workspace import checkpoint

UNDETERMINED = "und"

# One in this many labelled texts is sampled by hash to calibrate the rejection thresholds.
_CALIBRATION_STRIDE = 10
# Per-text tolerance in bits, so that a single unusual word does not get a short text rejected.
_ALLOWANCE_BITS = 40
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and rejection thresholds (``limits``, in bits per character)."""

    order: int
    models: dict[str, CharacterModel]
    limits: dict[str, float]


def train_identifier(
    docs: DataFrame,
    order: int = 4,
    max_ngrams: int = 1 << 20,
    false_rejection_rate: float = 0.005,
    margin: float = 1.5,
) -> LanguageIdentifier:
    """Train a language identifier on ``(text, lang)`` rows, splitting ``max_ngrams`` evenly across languages.

    For calibration, models trained on 90% of the texts score the remaining 10%. Each language's rejection threshold
    is the ``1 - false_rejection_rate`` quantile of the cross-entropy of its correctly classified texts, and at least
    ``margin`` times the median to avoid dropping rows from a clean corpus. The final models are trained on all texts.

    Rows with null or empty text or a null language are ignored, and duplicate rows count once per occurrence.
    A language with too few texts to calibrate never rejects a text. Extra columns are ignored.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}.")
    labelled = (
        docs.select(col("text").cast("string"), col("lang").cast("string"))
        .dropna()
        .filter("text != ''")
    )
    labelled = labelled.withColumn(
        "calibrates", pmod(xxhash64("text"), lit(_CALIBRATION_STRIDE)) == 0
    )
    counts = count_ngrams(
        labelled.select(struct("lang", "calibrates").alias("label"), "text"), order
    )
    counts = checkpoint(counts.select("label.*", "gram", "n"))
    model_size = max_ngrams // max(counts.select("lang").distinct().count(), 1)

    calibration_identifier = LanguageIdentifier(
        order, estimate_models(counts.filter("NOT calibrates"), order, model_size), {}
    )
    scored = labelled.filter("calibrates").select(
        "lang",
        _build_prediction_column(docs.sparkSession, calibration_identifier).alias(
            "found"
        ),
    )
    # A filter would make Spark score each text twice. Rounding limits the memory used by the exact percentiles.
    entropy_if_correct = when(
        col("found.lang_pred") == col("lang"), F.round("found.cross_entropy", 2)
    )
    threshold = greatest(
        margin * percentile(entropy_if_correct, 0.5),
        percentile(entropy_if_correct, 1 - false_rejection_rate),
    )
    thresholds = dict(
        scored.groupBy("lang").agg(coalesce(threshold, lit(math.inf))).collect()
    )
    return LanguageIdentifier(
        order, estimate_models(counts, order, model_size), thresholds
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, cross_entropy, rejected)`` for each ``(doc_id, text)`` row.

    Predictions use only the text. ``cross_entropy`` is in bits per character. ``score`` is the probability of
    ``lang_pred``, normalised over all languages plus an "unknown" class. A rejected text still reports the closest
    language, with a score below 0.5.

    Null texts and texts without letters are labelled ``und`` with score 0 and rejected. If the identifier has no
    models, other texts are also ``und`` but are not rejected. Texts are never truncated, and ties are broken by
    language name. Rows with null ids and duplicate rows are preserved, extra columns are ignored, and empty input
    yields empty output.
    """
    prediction = _build_prediction_column(docs.sparkSession, identifier).alias("found")
    return select_texts(docs).select("doc_id", prediction).select("doc_id", "found.*")


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, preserving all columns and duplicates."""
    return docs.filter(
        ~_build_prediction_column(docs.sparkSession, identifier)["rejected"]
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds of them and flagging the rest as ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_identifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def _build_prediction_column(
    spark: SparkSession, identifier: LanguageIdentifier
) -> Column:
    limit_arrow_batch_size(spark)
    order = identifier.order
    languages = np.array(list(identifier.models), object)
    thresholds = np.array(
        [identifier.limits.get(language, math.inf) for language in languages]
    )
    # Broadcast plain arrays, because executors can only deserialise types they can import.
    broadcast_arrays = spark.sparkContext.broadcast(
        [astuple(model) for model in identifier.models.values()]
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = [
            CharacterModel(*model_arrays) for model_arrays in broadcast_arrays.value
        ]
        for column in split_columns_by_bytes(columns):
            texts = decode_strings(column)
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            has_prediction = has_letter & bool(models)
            labels = UNDETERMINED
            scores = 0.0
            entropies = np.zeros(len(texts))
            exceeds_threshold = False
            if models:
                best_indices, scores, entropies, exceeds_threshold = _select_best_model(
                    models, thresholds, NGrams.of(texts, order)
                )
                labels = languages[best_indices]
            predictions = {
                "lang_pred": pa.array(
                    np.where(has_prediction, labels, UNDETERMINED), pa.string()
                ),
                "score": np.where(has_prediction, scores, 0.0),
                "cross_entropy": pa.array(entropies, mask=~has_prediction),
                "rejected": ~has_letter | exceeds_threshold,
            }
            yield pa.record_batch(predictions).to_struct_array()

    return predict(col("text").cast("string"))


def _select_best_model(
    models: list[CharacterModel], thresholds: np.ndarray, ngrams: NGrams
) -> tuple[np.ndarray, ...]:
    """Return the best model's index, probability, cross-entropy and rejection flag for each text."""
    lengths = np.diff(ngrams.bounds)
    entropies = code_lengths(models, ngrams) / lengths
    best_indices = entropies.argmin(axis=0)
    min_entropies = entropies.min(axis=0)
    adjusted_thresholds = thresholds[best_indices] + _ALLOWANCE_BITS / lengths
    # Characters in a text are highly correlated, so log-likelihoods are scaled by the square root of its length.
    log_likelihoods = -np.sqrt(lengths) * np.vstack([entropies, adjusted_thresholds])
    scores = np.exp2(
        -np.sqrt(lengths) * min_entropies
        - np.logaddexp2.reduce(log_likelihoods, axis=0)
    )
    return best_indices, scores, min_entropies, min_entropies > adjusted_thresholds
