"""Find frequently co-occurring procedures as candidates for bundled pricing."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.sources.scratch import materialize, materialized

# FP-growth serialises its trees recursively, and a much longer basket than this overflows the stack.
_MAX_TREE_BASKET_SIZE = 250


def procedure_bundles(
    procedures: DataFrame, one_in: int = 1000, min_visits: int = 5
) -> DataFrame:
    """Return sets of two or more procedures with support of at least 1/`one_in` and at least `min_visits` visits."""
    valid_df = procedures.filter(all_not_null("encounter", "description")).select(
        "encounter", "description"
    )
    with materialized(valid_df.distinct(), "visit-procedures") as distinct_df:
        num_visits = distinct_df.agg(F.count_distinct("encounter")).first()[0]
        min_count = max(min_visits, math.ceil(num_visits / one_in), 1)

        # An infrequent procedure cannot be in a bundle. Pruning leaves at most one_in times the mean procedures
        # per visit, which bounds the size of every basket, including a holding account's.
        frequent_items = (
            distinct_df.groupBy("description")
            .count()
            .filter(F.col("count") >= min_count)
            .select("description")
        )
        baskets = (
            distinct_df.join(frequent_items, "description", "left_semi")
            .groupBy("encounter")
            .agg(F.collect_set("description").alias("items"))
        )
        baskets = materialize(baskets.filter(F.size("items") > 1), "baskets")
    return _find_frequent_itemsets(baskets, min_count).select(
        F.array_join(F.sort_array("items"), " | ").alias("bundle"),
        F.size("items").cast("long").alias("num_procedure"),
        F.col("freq").alias("num_encounter"),
        F.try_divide("freq", F.lit(num_visits)).alias("support"),
    )


def _find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Find itemsets in at least `min_count` baskets. Very long baskets, if few, are counted by join, not FP-growth."""
    is_long = F.size("items") > _MAX_TREE_BASKET_SIZE
    num_baskets, num_long = baskets.agg(F.count("*"), F.count_if(is_long)).first()
    if not 0 < num_long <= min_count // 2:
        return _run_fp_growth(baskets, num_baskets, min_count)

    candidates = materialize(
        _run_fp_growth(
            baskets.filter(~is_long), num_baskets - num_long, min_count - num_long
        ),
        "bundles",
    )
    long_basket_matches = (
        candidates.select("items", F.explode("items").alias("item"))
        .join(
            baskets.filter(is_long).select(
                "encounter", F.explode("items").alias("item")
            ),
            "item",
        )
        .groupBy("items", "encounter")
        .count()
        .filter(F.col("count") == F.size("items"))
        .select("items", F.lit(1).alias("freq"))
    )
    totals = (
        candidates.union(long_basket_matches)
        .groupBy("items")
        .agg(F.sum("freq").alias("freq"))
    )
    return totals.filter(F.col("freq") >= min_count)


def _run_fp_growth(baskets: DataFrame, num_baskets: int, min_count: int) -> DataFrame:
    if num_baskets < min_count:
        return baskets.select("items", F.lit(0).cast("long").alias("freq")).filter(
            F.lit(False)
        )
    fp_growth = FPGrowth(
        # Subtract 0.5 so that minSupport * num_baskets rounds up to exactly `min_count`.
        minSupport=(min_count - 0.5) / num_baskets,
        numPartitions=int(
            baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    return fp_growth.fit(baskets).freqItemsets.filter(F.size("items") > 1)
