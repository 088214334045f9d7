"""Run Python functions in Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardtally.sources.shipping import ship_package

SLICE_ROWS = 2048

_SLICE_LENGTH = 1 << 20

Batches = Iterator[pa.RecordBatch]


def map_slices(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` via `mapInArrow` to batch slices of bounded size.

    Each slice has at most `SLICE_ROWS` rows and, excluding its last row, at most 1 Mi bytes or list items in the
    `sized_by` column.
    """

    def process_partition(batches: Batches) -> Batches:
        yield from func(_slice_batches(batches, sized_by))
        # The Python worker outlives the task and would otherwise retain its peak memory while the JVM needs it.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _slice_batches(batches: Batches, sized_by: str) -> Batches:
    for batch in batches:
        values = batch[sized_by]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = np.concatenate([[0], np.cumsum(length_func(values).fill_null(0))])
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + _SLICE_LENGTH),
                start + SLICE_ROWS,
                len(batch),
            )
            yield batch.slice(start, stop - start)
            start = stop
