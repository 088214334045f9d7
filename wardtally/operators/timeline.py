"""Cumulative window functions that stay parallel under key skew.

A window partitioned by patient sorts all of a patient's visits in one task. A `Timeline` range-partitions hot keys
into consecutive slices, runs the window within each slice, and then combines each slice's result with
the aggregate of the preceding slices. Other keys are one slice each, and their rows are shuffled once.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampNTZType

from wardtally.functions.times import epoch_micros
from wardtally.operators.skew import HotKeys, key_hash

_SLICE, _IS_HOT = "_slice", "_is_hot"


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Build one with `Timeline.of`."""

    frame: DataFrame
    hot: HotKeys
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Build a timeline deduplicated on `keys` and `order`. The `order` columns must not be null.

        `df` is scanned twice, so materialize it first if it is a small subset of its source table.
        """
        # Boundaries pass through Python and JSON, which cannot represent every timestamp, so use epoch microseconds.
        sort_cols = [
            (
                epoch_micros(name).alias(name)
                if df.schema[name].dataType == TimestampNTZType()
                else F.col(name)
            )
            for name in order
        ]
        hot = HotKeys.find(df, keys, sort_cols)
        # Sorting makes duplicates adjacent, so only heavily duplicated rows justify an extra shuffle.
        if hot.has_hot_copies:
            df = df.distinct()
        timeline = cls(
            (
                _repartition_slices(_assign_slices(df, hot, sort_cols), keys)
                if hot
                else df
            ),
            hot,
            order,
        )
        window = Window.partitionBy(*timeline._piece).orderBy(*order)
        flagged_df = timeline.frame.withColumn(
            "_first_copy", F.row_number().over(window) == F.rank().over(window)
        )
        return replace(
            timeline, frame=flagged_df.filter("_first_copy").drop("_first_copy")
        )

    def previous(self, **values: Column) -> "Timeline":
        """Add a column for each expression, holding its last non-null value among the key's preceding rows."""
        sort_key = F.struct(*self.order)
        return self._scan(
            values,
            frame_end=-1,
            fold=lambda value: F.last(value, ignorenulls=True),
            slice_total=lambda value: F.max_by(
                value, F.when(value.isNotNull(), sort_key)
            ),
            combine=F.coalesce,
        )

    def highest_before(self, **values: Column) -> "Timeline":
        """Add a column for each expression, holding its maximum over the key's preceding rows."""
        return self._scan(
            values, frame_end=-1, fold=F.max, slice_total=F.max, combine=F.greatest
        )

    def running_total(self, **values: Column) -> "Timeline":
        """Add a column for each non-null expression, holding its cumulative sum per key through the current row."""
        return self._scan(
            values,
            frame_end=Window.currentRow,
            fold=F.sum,
            slice_total=F.sum,
            combine=lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0)),
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far, dropping internal columns."""
        return self.frame.drop(_SLICE, _IS_HOT)

    @property
    def _piece(self) -> list[str]:
        return [*self.hot.keys, _SLICE] if self.hot else list(self.hot.keys)

    def _scan(
        self,
        values: dict[str, Column],
        frame_end: int,
        fold: Callable[[Column], Column],
        slice_total: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Timeline":
        slice_window = _cumulative_window(self._piece, self.order, frame_end)
        windowed_df = self.frame.withColumns(
            {name: fold(value).over(slice_window) for name, value in values.items()}
        )
        if not self.hot:
            return replace(self, frame=windowed_df)

        slice_key = F.struct(*self._piece)
        prefix_window = _cumulative_window(self.hot.keys, [_SLICE], -1)
        prefix_aggregates = (
            self.frame.filter(_IS_HOT)
            .groupBy(*self._piece)
            .agg(*(slice_total(value).alias(name) for name, value in values.items()))
            .withColumns(
                {name: fold(F.col(name)).over(prefix_window) for name in values}
            )
            .select(slice_key.alias("_piece"), F.struct(*values).alias("_before"))
        )
        # Safe to broadcast: one row per slice, and HotKeys bounds the number of slices.
        joined_df = windowed_df.join(
            F.broadcast(prefix_aggregates), slice_key == F.col("_piece"), "left"
        )
        combined_cols = {
            name: combine(F.col(name), F.col("_before")[name]) for name in values
        }
        return replace(
            self, frame=joined_df.withColumns(combined_cols).drop("_piece", "_before")
        )


def _cumulative_window(
    partition_cols: Sequence[str], order: Sequence[str], frame_end: int
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _repartition_slices(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key and slice in one shuffle that both the windows and the slice aggregates reuse.

    The other columns are packed into a struct. Otherwise Spark would prune the shuffle's columns differently for
    each consumer, and then scan the table once for each.
    """
    slice_cols = [*keys, _SLICE]
    payload = F.struct(
        *(col for col in df.columns if col not in slice_cols),
        F.col(_SLICE).isNotNull().alias(_IS_HOT)
    )
    repartitioned_df = df.select(*slice_cols, payload.alias("_others")).repartition(
        *slice_cols
    )
    return repartitioned_df.select(*slice_cols, F.inline(F.array("_others"))).select(
        *df.columns, _IS_HOT
    )


def _assign_slices(df: DataFrame, hot: HotKeys, order: Sequence[Column]) -> DataFrame:
    """Assign each hot-key row a slice id, the number of boundaries at or before it, by bitwise binary search.

    The boundaries are literals in the plan, so slice assignment is deterministic across task retries.
    """
    sort_key = F.struct(key_hash(hot.keys).alias("_key"), *order)
    df = df.withColumns({"_sought": sort_key, _SLICE: F.when(hot.is_hot, 0)})
    key_schema = df.schema["_sought"].dataType
    for bit in reversed(range(len(hot.cuts).bit_length())):
        midpoints = [
            dict(zip(key_schema.names, boundary))
            for boundary in hot.cuts[2**bit - 1 :: 2 ** (bit + 1)]
        ]
        midpoint = F.get(
            F.from_json(F.lit(json.dumps(midpoints)), ArrayType(key_schema)), _SLICE
        )
        df = df.withColumn(
            _SLICE,
            2 * F.col(_SLICE) + F.when(midpoint <= F.col("_sought"), 1).otherwise(0),
        )
    return df.drop("_sought")
