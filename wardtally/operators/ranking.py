"""Select the top k rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 1024


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep each group's first `k` rows sorted by `order_by`, with a 1-based row number in `rank_col`.

    For small k, Spark's window group limit keeps only k rows per group in each task before the shuffle. Above
    that optimization's threshold, groups are salted and only the top k of each salt bucket are ranked together.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALT_BUCKETS))
        )
    return rank_and_limit(df, *keys).withColumn(rank_col, F.col(rank_col).cast("long"))
