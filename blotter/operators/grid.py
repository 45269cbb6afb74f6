"""A global 3D grid index that turns proximity joins into equi-joins."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from blotter.functions.geo import ROW_POINT, Point, local_position

AXIS_COLUMNS = ("_east", "_north", "_up")
CELL_COLUMNS = ("_cell_east", "_cell_north", "_cell_up")

# One micrometre, well above the floating-point error of a position.
TOLERANCE_KM = 1e-9


def with_position(df: DataFrame, point: Point = ROW_POINT) -> DataFrame:
    """Add the Cartesian coordinates ``AXIS_COLUMNS``, in kilometres."""
    return df.withColumns(dict(zip(AXIS_COLUMNS, local_position(point))))


def with_cell(
    df: DataFrame, cell_size_km: float, axes: Sequence[str] = AXIS_COLUMNS
) -> DataFrame:
    """Add the ``CELL_COLUMNS`` of the grid cell that contains each row."""
    return df.withColumns(
        {
            cell: _cell_index(col(axis), cell_size_km)
            for cell, axis in zip(CELL_COLUMNS, axes)
        }
    )


def with_nearby_cells(
    df: DataFrame, cell_size_km: float, radius_km: float
) -> DataFrame:
    """Explode each row into one row per cell (``CELL_COLUMNS``) that may contain a point within ``radius_km``."""
    radius_km += TOLERANCE_KM
    for cell, axis in zip(CELL_COLUMNS, map(col, AXIS_COLUMNS)):
        indices = sequence(
            _cell_index(axis - radius_km, cell_size_km),
            _cell_index(axis + radius_km, cell_size_km),
        )
        df = df.withColumn(cell, explode(indices))
    return df


def squared_length(components: Sequence[Column]) -> Column:
    return reduce(add, (component * component for component in components))


def _cell_index(coordinate: Column, cell_size_km: float) -> Column:
    # Centre cells on the origin so that the city, which is nearly flat, fits in a single vertical layer.
    return floor(coordinate / cell_size_km + 0.5)
