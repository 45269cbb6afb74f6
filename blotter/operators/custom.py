"""Run user-defined Python transforms, aggregations and sinks over Arrow batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import reduce
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

State = TypeVar("State")
Batches = Iterator[pa.RecordBatch]

# A task flushes its partial states once it holds this many keys.
MAX_OPEN_KEYS = 100_000
# The partial states of this many partitions are merged in one group.
MERGE_FAN_IN = 1024


def map_partitions(
    df: DataFrame,
    setup: Callable[[], State],
    transform: Callable[[State, pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Call ``setup`` once per partition, then ``transform`` with its result on each batch of rows."""

    def transform_partition(batches: Batches) -> Batches:
        context = setup()
        for batch in batches:
            yield transform(context, batch)

    return df.mapInArrow(transform_partition, schema)


def write_to_sink(df: DataFrame, sink: Callable[[Batches], None]) -> None:
    """Call ``sink`` on the executors, once per partition, with that partition's batches.

    Delivery is at-least-once: retried or speculative tasks resend their rows, so the sink must tolerate duplicates.
    """

    def write_partition(batches: Batches) -> Batches:
        sink(batches)
        yield from ()

    df.mapInArrow(write_partition, df.schema).write.format("noop").mode("append").save()


@dataclass(frozen=True)
class Aggregator(Generic[State]):
    """A user-defined aggregate function.

    ``step`` updates a state with a batch of one key's rows, starting from a copy of ``start``. ``merge`` combines
    two states; it must be associative and commutative, with ``start`` as its identity. ``finish`` converts
    the final state to a dict of result columns.
    """

    start: State
    step: Callable[[State, pa.RecordBatch], State]
    merge: Callable[[State, State], State]
    finish: Callable[[State], dict[str, Any]]


def as_batch_step(
    step: Callable[[State, dict[str, Any]], State],
) -> Callable[[State, pa.RecordBatch], State]:
    """Adapt a step that takes one row as a dict. Simpler to write than a batch step, but much slower."""
    return lambda state, batch: reduce(step, batch.to_pylist(), state)


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregator: Aggregator,
    schema: str,
    max_open_keys: int = MAX_OPEN_KEYS,
) -> DataFrame:
    """Return one row per key with the result columns of ``aggregator``, as declared in ``schema``.

    Rows are aggregated map-side. Only partial states are shuffled, and they are merged in two stages, so groups
    stay small even for a key that occurs in every partition of a huge table.
    """
    key_fields = [df.schema[key] for key in keys]
    state_schema = StructType([*key_fields, StructField("_state", BinaryType())])
    result_schema = StructType([*key_fields, *StructType.fromDDL(schema)])
    arrow_state_schema = to_arrow_schema(state_schema)
    arrow_result_schema = to_arrow_schema(result_schema)

    def serialise_states(states: dict[tuple, Any]) -> pa.RecordBatch:
        records = [
            {**dict(zip(keys, key)), "_state": pickle.dumps(state)}
            for key, state in states.items()
        ]
        return pa.RecordBatch.from_pylist(records, arrow_state_schema)

    def aggregate_partition(batches: Batches) -> Batches:
        states: dict[tuple, Any] = {}
        for batch in batches:
            for key, group in _split_by_key(batch, keys):
                states[key] = aggregator.step(
                    states[key] if key in states else deepcopy(aggregator.start), group
                )
            if len(states) >= max_open_keys:
                yield serialise_states(states)
                states = {}
        yield serialise_states(states)

    def make_merge_fn(
        to_columns: Callable[[Any], dict[str, Any]], arrow_schema: pa.Schema
    ):
        def merge_states(group: pa.Table) -> pa.Table:
            state = reduce(
                aggregator.merge, map(pickle.loads, group["_state"].to_pylist())
            )
            key = group.select(keys).slice(0, 1).to_pylist()[0]
            return pa.Table.from_pylist([{**key, **to_columns(state)}], arrow_schema)

        return merge_states

    return (
        df.mapInArrow(aggregate_partition, state_schema)
        .withColumn("_branch", floor(spark_partition_id() / MERGE_FAN_IN))
        .groupBy(*keys, "_branch")
        .applyInArrow(
            make_merge_fn(
                lambda state: {"_state": pickle.dumps(state)}, arrow_state_schema
            ),
            state_schema,
        )
        .groupBy(*keys)
        .applyInArrow(
            make_merge_fn(aggregator.finish, arrow_result_schema), result_schema
        )
    )


def _split_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    indexed_keys = pa.table(batch.select(keys)).append_column(
        "_row", pa.array(np.arange(len(batch)))
    )
    groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
        [("_row", "list")]
    )
    for key, row_indices in zip(groups.select(keys).to_pylist(), groups["_row_list"]):
        yield tuple(key.values()), batch.take(row_indices.values)
