"""Version resolution for records with ``id``, ``updated_on`` and ``delivery_id`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, max_by, struct

# Versions are ordered by update time, then by delivery. Nulls sort first, so an undated version is the oldest,
# and an incoming row takes precedence over a stored row (which has no delivery ID) with the same update time.
VERSION_ORDER = ("updated_on", "delivery_id")


def get_latest_versions(
    versions: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the latest version for each key. Map-side aggregation keeps hot keys cheap."""
    value_columns = [name for name in versions.columns if name not in keys]
    latest = max_by(struct(*value_columns), struct(*VERSION_ORDER)).alias("newest")
    return (
        versions.groupBy(*keys)
        .agg(latest)
        .select(*keys, "newest.*")
        .select(*versions.columns)
    )


def filter_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows that have a new ID or are newer than the ``existing`` version.

    Both inputs must be unique by ``id``. Adds a ``replaced`` struct with the superseded version, or null for a new ID.
    """
    replaced = existing.select("id", struct(*existing.columns).alias("replaced"))
    is_newer = struct(*VERSION_ORDER) > struct(
        *(f"replaced.{name}" for name in VERSION_ORDER)
    )
    return incoming.join(replaced, "id", "left").filter(isnull("replaced") | is_newer)
