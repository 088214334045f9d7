"""Compute exact quantiles without sorting an entire group in one task.

Value counts are aggregated into narrow logarithmic buckets. Cumulative counts identify the bucket that
contains each target rank, and only the distinct values in that bucket are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets are 0.4% wide, so a group has fewer than 23,000 of them over the whole 64-bit range.
_BANDS_PER_LOG_UNIT = 256


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Find the value at rank ceil(percent * n / 100) among each group's n non-null values.

    Returns one row per group and percentile: the keys, `percent`, `size` (n), `rank` (1-based),
    `quantile`, `sum_to_rank` (the sum of the `rank` smallest values) and `sum_all`.
    """
    value = F.col("_value")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).alias("_value"))
        .agg(F.count("*").alias("_count"))
        .select(
            # Wrap the keys in a struct to make the join below null-safe.
            F.struct(*keys).alias("_group"),
            # Make the column non-nullable so the join adds no null filter and both sides reuse one shuffle.
            F.coalesce(bucket, F.lit(0)).alias("_band"),
            "_value",
            "_count",
            (value.cast("decimal(30,2)") * F.col("_count")).alias("_sum"),
        )
    )
    running_window = Window.partitionBy("_group", "percent").orderBy("_value")
    cumulative_count = F.col("_count_before") + F.sum("_count").over(running_window)
    excess_count = F.col("_reached") - F.col("rank")
    return (
        value_counts.join(
            _bands_at_ranks(value_counts, percentiles), ["_group", "_band"]
        )
        .withColumns(
            {
                "_reached": cumulative_count,
                "_total": F.col("_sum_before") + F.sum("_sum").over(running_window),
            }
        )
        .filter((excess_count >= 0) & (excess_count < F.col("_count")))
        .select(
            "_group.*",
            "percent",
            "size",
            "rank",
            value.alias("quantile"),
            (F.col("_total") - value * excess_count).alias("sum_to_rank"),
            "sum_all",
        )
    )


def _bands_at_ranks(value_counts: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return the bucket containing the target rank and the totals of all lower buckets, per group and percentile."""
    group_window = Window.partitionBy("_group")
    running_window = group_window.orderBy("_band")
    rank_in_bucket = F.col("rank") - F.col("_count_before")
    return (
        value_counts.groupBy("_group", "_band")
        .agg(F.sum("_count").alias("_count"), F.sum("_sum").alias("_sum"))
        .withColumns(
            {
                "_count_before": F.sum("_count").over(running_window) - F.col("_count"),
                "_sum_before": F.sum("_sum").over(running_window) - F.col("_sum"),
                "size": F.sum("_count").over(group_window),
                "sum_all": F.sum("_sum").over(group_window),
            }
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles)).cast("array<long>")))
        .withColumn("rank", F.expr("(percent * size + 99) div 100"))
        .filter(rank_in_bucket.between(1, F.col("_count")))
        .drop("_count", "_sum")
    )
