"""Compare two sets of visits by their distributions of class, claim cost and length of stay.

Each feature (`signal`) is bucketed. Two sets are similar if visits from different sets share a bucket as often as
visits from the same set do. The ratio of these probabilities is Morisita's overlap index. It detects any difference in
distribution, is unbiased for sets as small as one visit, and is robust to outliers. Many small comparisons can be
pooled into one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.functions.times import elapsed
from wardtally.functions.visits import visit_class
from wardtally.operators.skew import lookup_join

# Buckets are about 28% wide for claim cost and 65% wide for length of stay.
_CLAIM_BANDS, _STAY_BANDS = 4, 2

# An overlap `_MARGIN` below 1 corresponds to a shift of almost half a standard deviation and counts as a difference.
# Sampling noise is allowed a further `_CHANCE` / sqrt(visits compared), so a difference needs at least three visits.
_MARGIN, _CHANCE = 0.05, 1.5


def build_visit_profiles(encounters: DataFrame, key: str) -> DataFrame:
    """Estimate distinct `visits` per `key`, `signal` and bucket (`band`). Every visit has a "class" bucket."""
    buckets = {
        "class": F.xxhash64(visit_class()),
        "claim": _log_bucket(F.col("total_claim_cost"), _CLAIM_BANDS),
        "stay": _log_bucket(elapsed("start", "stop", "minute"), _STAY_BANDS),
    }
    bucket_by_signal = F.map_from_arrays(
        F.lit(list(buckets)), F.array(*buckets.values())
    )
    bucketed = encounters.select(
        key, "id", F.explode(bucket_by_signal).alias("signal", "band")
    ).dropna(subset="band")
    # Duplicate visits add no evidence. An approximate distinct count excludes them without shuffling all visits.
    visit_count = F.approx_count_distinct("id") + F.count_if(F.isnull("id"))
    return bucketed.groupBy(key, "signal", "band").agg(
        visit_count.cast("double").alias("visits")
    )


def compare_profiles(
    profiles: DataFrame, baselines: DataFrame, join_key: str, keys: Sequence[str]
) -> DataFrame:
    """Compute the `weight` and the same-bucket probabilities `within` and `across` sets, per profile and signal.

    `profiles` should be materialized. A profile is identified by `join_key` and `keys`, and its baseline by
    `join_key`. If `is_included` is true, the profile is part of its baseline and is subtracted from it first.
    """
    visits = F.col("visits")
    baseline = F.col("baseline")
    baselines = baselines.withColumnRenamed("visits", "baseline")
    totals = baselines.groupBy(join_key, "signal").agg(
        F.sum(baseline).alias("m"), F.sum(baseline * baseline).alias("mm")
    )
    sums = (
        lookup_join(profiles, baselines, [join_key, "signal", "band"], "left")
        .groupBy(join_key, *keys, "is_included", "signal")
        .agg(
            F.sum(visits).alias("n"),
            F.sum(visits * visits).alias("nn"),
            F.sum(visits * F.zeroifnull(baseline)).alias("nm"),
        )
    )
    n = F.col("n")
    nn = F.col("nn")
    included = F.col("is_included").cast("int")
    m = F.col("m") - included * n
    mm = F.col("mm") - included * (2 * F.col("nm") - nn)
    nm = F.col("nm") - included * nn
    within_profile = F.try_divide(nn - n, n * (n - 1))
    within_baseline = F.try_divide(mm - m, m * (m - 1))
    metrics = {
        "weight": n * m / (n + m),
        "within": F.coalesce(
            (within_profile + within_baseline) / 2, within_profile, within_baseline
        ),
        "across": F.try_divide(nm, n * m),
    }
    comparisons = lookup_join(
        sums, totals, [join_key, "signal"], like=profiles
    ).withColumns(metrics)
    return comparisons.select(*keys, "is_included", "signal", *metrics).dropna(
        subset=list(metrics)
    )


def has_significant_difference() -> Column:
    """Return an aggregate expression that tests whether the pooled comparisons of one signal show a difference."""
    overlap = F.try_divide(
        F.sum(F.col("weight") * F.col("across")),
        F.sum(F.col("weight") * F.col("within")),
    )
    return F.coalesce(
        1 - overlap > _MARGIN + _CHANCE / F.sqrt(F.sum("weight")), F.lit(False)
    )


def _log_bucket(value: Column, buckets_per_log_unit: int) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * buckets_per_log_unit)
