"""Streaming deduplication without a watermark, so duplicates are dropped however late they arrive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

# A row id (``_place``) stores the position within the partition in this many low bits, and the partition id above them.
_POSITION_BITS = 33


def deduplicate_stream(
    stream: DataFrame, key: str, exempt: Column | None = None
) -> DataFrame:
    """Keep the first row for each ``key``, plus all ``exempt`` rows. The state holds only keys, which never expire.

    Streaming deduplication has no partial aggregation, so it shuffles every row. Each Arrow batch is therefore
    deduplicated first, so that a record resent millions of times does not overload one task. Exempt rows are
    distinguished by their row id within the micro-batch, so their key must not occur in any other micro-batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_row_id = (TaskContext.get().partitionId() << _POSITION_BITS) + 1
        for batch in batches:
            is_exempt = batch["_place"].to_numpy() != 0
            keep_mask = is_exempt.copy()
            keep_mask[pc.index_in(pc.unique(batch[key]), batch[key]).to_numpy()] = True
            row_ids = np.where(is_exempt, next_row_id + np.arange(len(batch)), 0)
            yield batch.drop_columns("_place").append_column(
                "_place", pa.array(row_ids)
            ).filter(keep_mask)
            next_row_id += len(batch)

    flagged_stream = stream.withColumn(
        "_place", lit(False if exempt is None else exempt).cast("long")
    )
    return (
        flagged_stream.mapInArrow(deduplicate_batches, flagged_stream.schema)
        .dropDuplicates([key, "_place"])
        .drop("_place")
    )
