"""Predict community areas from coordinates, training on incidents with a known area."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    sequence,
)

from blotter.functions.geo import ROW_POINT, is_located
from blotter.operators.grouping import most_frequent, count_by
from blotter.operators.joins import lookup_join
from blotter.sources.tables import read_table
from blotter.workspace import checkpoint

# Base grid cells are about 27 m high. Each level doubles the side length, up to about 14 km.
_CELLS_PER_DEGREE = 4096
_LEVELS = 10
_BASE_CELL_COLUMNS = ("row", "column")
_CELL_COLUMNS = ("level", "cell_row", "cell_column")

# A cell's confidence is its top area's vote share, with a pseudo-count added to the total, minus a per-level penalty.
_UNCERTAINTY_VOTES = 0.1
_UNCERTAINTY_PER_LEVEL = 0.03


def predict_areas(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Add ``predicted_area`` to the geolocated rows in ``scoring_df``, using ``community_area`` from ``train_df``.

    Training labels are counted per cell of a hierarchical grid. Each point gets the most frequent area of its
    highest-confidence enclosing cell. Confidence favours small cells with consistent labels, so predictions follow
    boundaries closely while tolerating isolated mislabelled rows. Points far from all training data fall back to
    the most frequent area overall.
    """
    area_counts_df = checkpoint(
        count_by(train_df, *_base_cell_indices(), col("community_area").alias("area"))
    )
    confidence = (
        F.max("n") / (F.sum("n") + _UNCERTAINTY_VOTES)
        - col("level") * _UNCERTAINTY_PER_LEVEL
    )
    cell_labels_df = checkpoint(
        _with_enclosing_cells(area_counts_df)
        .groupBy(*_CELL_COLUMNS, "area")
        .agg(F.sum("n").alias("n"))
        .groupBy(*_CELL_COLUMNS)
        .agg(most_frequent("area")["area"].alias("area"), confidence.alias("trust"))
    )
    indexed_df = scoring_df.select("*", *_base_cell_indices())
    cell_predictions_df = checkpoint(
        lookup_join(
            _with_enclosing_cells(indexed_df.select(*_BASE_CELL_COLUMNS).distinct()),
            cell_labels_df,
            _CELL_COLUMNS,
        )
        .groupBy(*_BASE_CELL_COLUMNS)
        .agg(most_frequent("level", "area", count="trust")["area"].alias("area"))
    )
    fallback_area = (
        area_counts_df.groupBy("area")
        .agg(F.sum("n").alias("n"))
        .agg(most_frequent("area")["area"])
        .scalar()
    )
    return lookup_join(
        indexed_df, cell_predictions_df, _BASE_CELL_COLUMNS, "left"
    ).select(
        *scoring_df.columns, coalesce("area", fallback_area).alias("predicted_area")
    )


def _base_cell_indices() -> list[Column]:
    return [
        floor(col(axis) * _CELLS_PER_DEGREE).alias(name)
        for axis, name in zip(ROW_POINT, _BASE_CELL_COLUMNS)
    ]


def _with_enclosing_cells(base_cells_df: DataFrame) -> DataFrame:
    levels_df = base_cells_df.withColumn(
        "level", explode(sequence(lit(0), lit(_LEVELS - 1)))
    )
    return levels_df.withColumns(
        {
            f"cell_{name}": expr(f"shiftright(`{name}`, level)")
            for name in _BASE_CELL_COLUMNS
        }
    )


def impute_community_area(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Impute the community area of geolocated incidents from their coordinates.

    The model is trained on incidents before ``train_before`` that have a known area. All other geolocated incidents
    are scored, and those with a known area can be used to evaluate accuracy.
    """
    located_df = read_table(spark, data_dir, "incidents").filter(is_located())
    is_training = coalesce(
        isnotnull("community_area") & (col("occurred_on") < train_before), lit(False)
    )
    columns = ["id", "community_area", *ROW_POINT]
    train_df, scoring_df = (
        located_df.filter(condition).select(*columns).distinct()
        for condition in (is_training, ~is_training)
    )
    return predict_areas(train_df, scoring_df).select(
        "id", "community_area", "predicted_area"
    )
