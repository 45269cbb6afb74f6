"""A merge-on-read table with one row per key, where upsert cost scales with batch size rather than table size."""

import math
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, lit, pmod, row_number
from pyspark.sql.types import BooleanType, LongType, StructType

from blotter.operators.joins import lookup_join
from blotter.operators.ordering import top_rows_per_group
from blotter.schemas import nullable_fields
from blotter.session import scoped_settings, get_shuffle_partitions
from blotter.sources import storage
from blotter.sources.commits import Commit, CommitLog, parse_commit_number

SNAPSHOT = "snapshot"
DELETED_COLUMN = "_deleted"
# Number of upserts a bucket can accumulate before a running job compacts it.
UPSERTS_PER_BUCKET = 50

_COMMIT_COLUMN = "_commit"
_BUCKET_COLUMN = "part"

# With n buckets, each holds about n times this many rows, so bucket size and count grow at the same rate.
_ROWS_PER_BUCKET_SQUARED = 1000
# Compact a bucket once its deltas exceed this fraction of its base rows and are large enough to slow down reads.
_CHANGED_SHARE_THRESHOLD = 0.5
_NEGLIGIBLE_ROWS = 100_000


class _TableManifest(NamedTuple):
    """The bucket count, each bucket's layers as ``(commit folder, row count)``, and the last upsert's label."""

    n_parts: int
    layers: dict[str, list[tuple[str, float]]]
    label: str | None


class KeyedTable:
    """A table hash-bucketed by its first key column and sorted within buckets. Null is a valid key value.

    An upsert writes only the changed rows, as a delta layer in each affected bucket. Reads merge the base
    and delta layers, and ``compact`` rewrites a bucket's layers as a single base layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.log = CommitLog(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)

    def partitions_for(self, num_rows: int) -> int:
        """Return a partition count for hashing new rows by the first key, so each partition maps to one bucket.

        A batch much larger than the table gets several partitions per bucket.
        """
        num_buckets = self._layout().n_parts
        return num_buckets * max(1, _choose_bucket_count(num_rows) // num_buckets)

    def replace(self, df: DataFrame, expected_rows: float | None = None) -> None:
        """Overwrite the table with ``df``, deduplicated by key. An ``expected_rows`` estimate avoids a count."""
        folder = self.log.new_folder()
        num_buckets = _choose_bucket_count(
            df.count() if expected_rows is None else expected_rows
        )
        # Match the partition count to the bucket count so one shuffle both deduplicates and buckets the rows.
        with scoped_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(num_buckets)}
        ):
            bucketed_df = top_rows_per_group(df, self.keys, self.keys, 1).repartition(
                num_buckets, self.keys[0]
            )
            self._write(
                bucketed_df,
                folder,
                SNAPSHOT,
                _TableManifest(num_buckets, {}, self.last_label()),
                is_dealt=True,
            )

    def upsert(
        self, changes_df: DataFrame, label: str, num_partitions: int | None = None
    ) -> None:
        """Insert or replace one row per key. A row whose optional ``_deleted`` flag is true deletes its key.

        Changes already partitioned into ``num_partitions`` (from ``partitions_for``) are written without a shuffle.
        For an empty table, ``num_partitions`` also sets the initial bucket count.
        """
        if label == SNAPSHOT:
            raise ValueError(f"The label {SNAPSHOT!r} is reserved for snapshots.")
        folder = self.log.new_folder()
        manifest = self._layout()._replace(label=label)
        if num_partitions:
            # Spark skips this shuffle if the changes already have this partitioning.
            changes_df = changes_df.repartition(num_partitions, self.keys[0])
            if not manifest.layers:
                manifest = manifest._replace(n_parts=num_partitions)
        self._write(changes_df, folder, label, manifest, is_dealt=bool(num_partitions))

    def last_label(self) -> str | None:
        """Return the last upsert's label, so a restarted writer can check whether its write was committed."""
        return self._layout().label

    def read(self) -> DataFrame:
        manifest = self._layout()
        return self._read_parts(manifest, manifest.layers)

    def read_matching(
        self, keys_df: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Return the current rows matching ``keys_df``, which must contain the leading key columns and no nulls.

        The scan is pruned to the matching buckets and, within them, to the pages in the key range of ``keys_df``.
        If given, ``num_partitions`` sizes the shuffle that merges the layers, hash-partitioning by the first key.
        """
        manifest, key = self._layout(), self.keys[0]
        if not manifest.layers:
            return self._read_parts(manifest, [])
        buckets, min_key, max_key = keys_df.agg(
            collect_set(self._part_of(manifest)), F.min(key), F.max(key)
        ).first()
        pruned_df = self._scan(self._folders(manifest, map(str, buckets))).filter(
            col(key).between(min_key, max_key)
        )
        matched_df = lookup_join(pruned_df, keys_df, keys_df.columns, "left_semi")
        if num_partitions:
            matched_df = matched_df.repartition(num_partitions, key)
        return self._latest(matched_df, max(map(len, manifest.layers.values())))

    def rows_of(self, commit: Commit) -> DataFrame:
        """Return the rows written by a commit."""
        return self._scan([commit.folder]).select(*self.schema.names)

    def compact(self, min_changes: int = 1) -> None:
        """Compact only the buckets with at least ``min_changes`` delta layers or many changed rows.

        The whole table is rebucketed only once it reaches four times the size its bucket count was chosen for.
        """
        folder = self.log.new_folder()
        manifest = self._layout()
        layer_sizes = {
            bucket: [num_rows for _, num_rows in layers]
            for bucket, layers in manifest.layers.items()
        }
        num_buckets = _choose_bucket_count(sum(map(max, layer_sizes.values())))
        if (
            num_buckets >= 2 * manifest.n_parts
            and sum(map(sum, layer_sizes.values())) > _NEGLIGIBLE_ROWS
        ):
            buckets_to_compact = set(layer_sizes)
        else:
            num_buckets = manifest.n_parts
            buckets_to_compact = {
                bucket
                for bucket, (base_size, *delta_sizes) in layer_sizes.items()
                if len(delta_sizes) >= min_changes
                or sum(delta_sizes)
                > max(_CHANGED_SHARE_THRESHOLD * base_size, _NEGLIGIBLE_ROWS)
            }
        if len(buckets_to_compact) == len(layer_sizes) > 1:
            # Every row is rewritten anyway, so use one shuffle to both bucket the rows and merge the layers.
            bucketed_df = self._scan(
                self._folders(manifest, buckets_to_compact)
            ).repartition(num_buckets, self.keys[0])
            latest_df = self._latest(bucketed_df, max(map(len, layer_sizes.values())))
            self._write(
                latest_df,
                folder,
                SNAPSHOT,
                _TableManifest(num_buckets, {}, manifest.label),
                is_dealt=True,
            )
        elif buckets_to_compact:
            retained_layers = {
                bucket: layers
                for bucket, layers in manifest.layers.items()
                if bucket not in buckets_to_compact
            }
            self._write(
                self._read_parts(manifest, buckets_to_compact),
                folder,
                SNAPSHOT,
                _TableManifest(num_buckets, retained_layers, manifest.label),
            )

    def obsolete_folders(self) -> list[str]:
        """Return the committed layer folders superseded by compaction, for a retention job to delete."""
        manifests = [_TableManifest(*commit.state) for commit in self.log.commits()]
        all_folders = {
            folder
            for manifest in manifests
            for folder in self._folders(manifest, manifest.layers)
        }
        return sorted(
            all_folders.difference(
                *(
                    self._folders(manifest, manifest.layers)
                    for manifest in manifests[-1:]
                )
            )
        )

    def _layout(self) -> _TableManifest:
        last_commit = self.log.last()
        return (
            _TableManifest(*last_commit.state)
            if last_commit
            else _TableManifest(1, {}, None)
        )

    def _part_of(self, manifest: _TableManifest) -> Column:
        key_field = self.schema[self.keys[0]]
        return pmod(
            F.hash(col(key_field.name).cast(key_field.dataType)), lit(manifest.n_parts)
        )

    def _folders(
        self,
        manifest: _TableManifest,
        buckets: Iterable[str],
        layer_slice: slice = slice(None),
    ) -> list[str]:
        data_path = self.log.data_path
        return [
            f"{data_path}/{name}/{_BUCKET_COLUMN}={bucket}"
            for bucket in buckets
            for name, _ in manifest.layers.get(bucket, [])[layer_slice]
        ]

    def _read_parts(
        self, manifest: _TableManifest, buckets: Collection[str]
    ) -> DataFrame:
        base_folders, delta_folders = (
            self._folders(manifest, buckets, layer_slice)
            for layer_slice in (slice(1), slice(1, None))
        )
        base_df = self._latest(self._scan(base_folders), 1)
        if not delta_folders:
            return base_df
        delta_df = self._scan(delta_folders)
        unchanged_df = lookup_join(
            base_df, delta_df.select(*self.keys), self.keys, "left_anti", null_safe=True
        )
        return unchanged_df.unionByName(
            self._latest(
                delta_df, max(len(manifest.layers[bucket]) for bucket in buckets) - 1
            )
        )

    def _latest(self, df: DataFrame, num_layers: int) -> DataFrame:
        if num_layers > 1:
            # A key has at most one row per layer, so the window partitions are small.
            version_rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc(_COMMIT_COLUMN))
            )
            df = df.withColumn("_age", version_rank).filter(col("_age") == 1)
        return df.filter(~col(DELETED_COLUMN)).select(*self.schema.names)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                *nullable_fields(
                    **{DELETED_COLUMN: BooleanType(), _COMMIT_COLUMN: LongType()}
                ),
            ]
        )
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _write(
        self,
        df: DataFrame,
        folder: str,
        label: str,
        manifest: _TableManifest,
        is_dealt: bool = False,
    ) -> None:
        """Write and commit ``df`` as a new layer on top of ``manifest``.

        Hashing distributes rows evenly, so each written bucket's row count is estimated as an equal share.
        Set ``is_dealt`` if ``df`` is already partitioned by bucket.
        """
        output_df = df.select(
            *self.schema.names,
            (col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)).alias(
                DELETED_COLUMN
            ),
            lit(parse_commit_number(folder)).cast("long").alias(_COMMIT_COLUMN),
            self._part_of(manifest).alias(_BUCKET_COLUMN),
        )
        if manifest.n_parts > 1 and not is_dealt:
            output_df = output_df.repartition(
                get_shuffle_partitions(self.spark), _BUCKET_COLUMN
            )
        observation = Observation()
        observed_df = output_df.sortWithinPartitions(
            _BUCKET_COLUMN, *self.keys
        ).observe(observation, count("*").alias("rows"))
        observed_df.write.partitionBy(_BUCKET_COLUMN).parquet(folder)
        written_buckets = [
            name.partition("=")[2] for name in storage.list_names(self.spark, folder)
        ]
        layer = (
            (folder.rpartition("/")[2], observation.get["rows"] / len(written_buckets))
            if written_buckets
            else None
        )
        layers = manifest.layers | {
            bucket: [*manifest.layers.get(bucket, []), layer]
            for bucket in written_buckets
        }
        self.log.commit(folder, label, manifest._replace(layers=layers))


def _choose_bucket_count(num_rows: float) -> int:
    return max(1, math.isqrt(int(num_rows / _ROWS_PER_BUCKET_SQUARED)))
