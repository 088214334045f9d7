"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a sketch for `hll_union_agg` and `hll_sketch_estimate`."""
    # Hash the values first because the sketch would otherwise skip empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )
