"""Assign row numbers within each group by ascending id, using bitmap rank queries instead of a sort.

Each group's ids form a sparse bitmap over all 64-bit integers, with empty words omitted. Each task sets the bits
for its ids, and the words are merged with bitwise OR. A rank directory of popcounts, with as many levels as the id
range requires, stores the number of rows before each word. A row's position is that offset plus the popcount of the
lower bits in its word. A word covers 64 ids and a directory block covers 256 entries, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.operators.skew import skew_join
from wardtally.operators.timeline import Timeline
from wardtally.sources.scratch import Materializer

_WORD_BITS, _BLOCK_BITS = 6, 8


def with_positions(
    df: DataFrame, group_col: str, tiebreak_cols: Sequence[str], store: Materializer
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the group's row count as `width`.

    `df` must be materialized, with no nulls in `group_col` or the long `id` column. A bitmap cannot distinguish
    duplicate ids, so words that contain them use a running count. Ties are broken by `tiebreak_cols`, which must
    be unique.
    """
    bit_offset = F.col("id").bitwiseAND((1 << _WORD_BITS) - 1).cast("int")
    bit_mask, upper_mask = (
        F.call_function("shiftleft", F.lit(bits).cast("long"), bit_offset)
        for bits in (1, -1)
    )
    blocked_df = df.withColumn("block", F.shiftright("id", _WORD_BITS))
    merged_df = blocked_df.groupBy(group_col, "block").agg(
        F.bit_or(bit_mask).alias("bits"), F.count("*").alias("rows")
    )
    words_df = store(
        merged_df.withColumn("repeats", F.col("rows") - F.bit_count("bits")).drop(
            "rows"
        ),
        "id-bitmaps",
    )
    block_span, max_duplicates = words_df.agg(
        F.max("block") - F.min("block"), F.max("repeats")
    ).first()

    directory_df = _build_rank_directory(
        words_df.withColumn("count", F.bit_count("bits") + F.col("repeats")),
        group_col,
        block_span or 0,
    )
    joined_df = skew_join(blocked_df, directory_df, [group_col, "block"])
    ranked_df = joined_df.withColumn(
        "nth", F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(upper_mask))) + 1
    )
    if max_duplicates:
        ties_df = store(joined_df.filter("repeats > 0"), "repeated-ids")
        ranked_ties_df = (
            Timeline.of(ties_df, [group_col, "block"], ["id", *tiebreak_cols])
            .running_total(nth=F.lit(1))
            .rows()
        )
        ranked_df = ranked_df.filter("repeats = 0").unionByName(ranked_ties_df)
    return ranked_df.select(
        *df.columns, (F.col("before") + F.col("nth") - 1).alias("position"), "width"
    )


def _build_rank_directory(
    entries_df: DataFrame, group_col: str, block_span: int
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `count` in `block` order per group, and `width`, the group total."""
    if block_span < 1 << _BLOCK_BITS:
        group_window = Window.partitionBy(group_col)
        prefix_sum = F.sum("count").over(group_window.orderBy("block")) - F.col("count")
        return entries_df.withColumns(
            {"before": prefix_sum, "width": F.sum("count").over(group_window)}
        )
    entries_df = entries_df.withColumn("parent", F.shiftright("block", _BLOCK_BITS))
    parents_df = entries_df.groupBy(group_col, F.col("parent").alias("block")).agg(
        F.sum("count").alias("count")
    )
    parent_directory_df = (
        _build_rank_directory(parents_df, group_col, block_span >> _BLOCK_BITS)
        .drop("count")
        .withColumnRenamed("block", "parent")
    )
    local_offset = F.sum("count").over(
        Window.partitionBy(group_col, "parent").orderBy("block")
    ) - F.col("count")
    return (
        entries_df.join(parent_directory_df, [group_col, "parent"])
        .withColumn("before", F.col("before") + local_offset)
        .drop("parent")
    )
