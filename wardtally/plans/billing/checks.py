"""Rule-based checks of visits with a positive billed amount. Duplicate rows count once."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import elapsed, days_interval, year_of
from wardtally.functions.visits import is_admission
from wardtally.operators.quantiles import exact_quantiles
from wardtally.operators.ranking import top_k
from wardtally.operators.skew import lookup_join
from wardtally.operators.timeline import Timeline
from wardtally.sources.scratch import materialize


def claim_outliers(encounters: DataFrame, factor: float = 5) -> DataFrame:
    """Return visits billed at more than `factor` times the exact lower median for their description and year."""
    group_keys = ["description", "year"]
    claims = _filter_billed_visits(encounters, "description", "start").select(
        "id", "description", year_of("start").alias("year"), "total_claim_cost"
    )
    medians = exact_quantiles(
        claims.distinct(), group_keys, "total_claim_cost", [50]
    ).select(*group_keys, F.col("quantile").alias("median_cost"))
    threshold = F.col("median_cost") * F.lit(Decimal(str(factor)))
    return (
        lookup_join(claims, materialize(medians, "median-claims"), group_keys)
        .filter(F.col("total_claim_cost") > threshold)
        .select(*claims.columns, "median_cost")
        .distinct()
    )


def double_billing_suspects(encounters: DataFrame, days: int = 1) -> DataFrame:
    """Return visits that start within `days` of the previous visit with the same patient, description and amount."""
    match_keys = ["patient", "description", "total_claim_cost"]
    claims = _filter_billed_visits(
        encounters, "patient", "description", "start"
    ).select("id", "start", *match_keys)
    return (
        Timeline.of(claims, match_keys, ["start", "id"])
        .previous(earlier=F.struct("id", "start"))
        .rows()
        .filter(F.col("start") <= F.col("earlier.start") + days_interval(days))
        .select(
            "id",
            F.col("earlier.id").alias("earlier_id"),
            "patient",
            "total_claim_cost",
            elapsed("earlier.start", "start", "second").alias("seconds_apart"),
        )
    )


def overlapping_stays(encounters: DataFrame) -> DataFrame:
    """Return admissions that overlap an earlier admission of the same patient, indicating double billing.

    `earlier_id` is the earlier stay that ends last, and `overlap_hours` is the overlap in whole hours.
    """
    stays = _filter_billed_visits(encounters, "patient").filter(
        is_admission() & (F.col("stop") > F.col("start"))
    )
    output_cols = ["id", "patient", "start", "stop", "total_claim_cost"]
    return (
        Timeline.of(
            materialize(stays.select(*output_cols), "stays"),
            ["patient"],
            ["start", "id"],
        )
        .highest_before(earlier=F.struct("stop", "id"))
        .rows()
        .filter(F.col("start") < F.col("earlier.stop"))
        .select(
            *output_cols,
            F.col("earlier.id").alias("earlier_id"),
            elapsed("start", F.least("stop", "earlier.stop"), "hour").alias(
                "overlap_hours"
            ),
        )
    )


def claim_audit_sample(
    encounters: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a simple random sample of `sample_size` claims per payer id, with each claim's sampling `weight`.

    Sampling uses a hash of the seed and the visit id, so it does not depend on row order or partitioning.
    """
    claims = (
        _filter_billed_visits(encounters, "payer")
        .select("id", "payer", "total_claim_cost")
        .distinct()
    )
    num_claims = F.count("*")
    weights = claims.groupBy("payer").agg(
        (num_claims / F.least(num_claims, F.lit(sample_size))).alias("weight")
    )
    sampled_df = top_k(
        claims,
        ["payer"],
        [F.xxhash64(F.lit(seed), "id"), F.col("id")],
        sample_size,
        "draw_no",
    )
    return sampled_df.join(weights, "payer").select(
        "payer", "draw_no", "id", "total_claim_cost", "weight"
    )


def _filter_billed_visits(encounters: DataFrame, *required_cols: str) -> DataFrame:
    return encounters.filter(
        (F.col("total_claim_cost") > 0) & all_not_null(*required_cols)
    )
