"""Payer comparisons. Payers are grouped by name, so ids that share a name are merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_percent
from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import year_of
from wardtally.operators.dimensions import select_dimension
from wardtally.operators.raking import rake
from wardtally.operators.skew import lookup_join
from wardtally.operators.tally import (
    deduplicate_with_counts,
    tally,
    aggregate_dimension_join,
)

# A percentile's rank error is at most 1/1000 of the group's rows. More accurate sketches cost more to merge.
_PERCENTILE_ACCURACY = 1_000


def coverage_rate_by_payer(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Return the percentage of its billed amount that each payer paid, as a ratio of sums, not a mean of ratios."""
    rate = rounded_percent(F.col("sum_coverage"), F.col("sum_cost"))
    return (
        tally(aggregate_dimension_join(encounters, payers, "payer"), "name")
        .select("name", rate.alias("avg_coverage_rate"))
        .orderBy(F.desc("avg_coverage_rate"), "name")
    )


def covered_encounters_by_payer(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Count each payer's total and at least partly covered visits. A payer with a null name has zero covered."""
    num_covered = F.when(all_not_null("name"), F.col("num_covered")).otherwise(0)
    return (
        tally(aggregate_dimension_join(encounters, payers, "payer"), "name")
        .select(
            "name",
            F.col("num_encounter").alias("total_encounter"),
            num_covered.alias("covered_encounter"),
            rounded_percent(num_covered, F.col("num_encounter")).alias("percent"),
        )
        .orderBy(F.desc("percent"), "name")
    )


def approx_cost_percentiles(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the billed amount per payer in a single pass."""
    percentiles = (50, 90, 99)
    claims = encounters.filter(all_not_null("total_claim_cost", "payer"))
    estimates = F.percentile_approx(
        F.col("total_claim_cost").cast("double"),
        [p / 100 for p in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return (
        lookup_join(claims, select_dimension(payers, "payer", "name"), ["payer"])
        .groupBy("name")
        .agg(F.count("*").alias("num_encounter"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{p}_cost": F.col("estimates")[index]
                for index, p in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )


def payer_cost_on_common_population(
    encounters: DataFrame,
    patients: DataFrame,
    payers: DataFrame,
    num_iterations: int = 10,
) -> DataFrame:
    """Return each payer's mean claim, unadjusted and raked to the hospital's mix of class, gender and birth decade.

    A payer with older members looks expensive for that reason alone; `adjusted_cost` controls for case mix.
    Duplicate rows count once.
    """
    covariates = ["encounterclass", "gender", "decade"]
    claims = (
        encounters.filter(all_not_null("total_claim_cost", "patient", "payer"))
        .select("id", "patient", "payer", "encounterclass", "total_claim_cost")
        .distinct()
        .groupBy("patient", "payer", "encounterclass")
        .agg(F.count("*").alias("visits"), F.sum("total_claim_cost").alias("cost"))
    )
    totals = [F.sum("visits").alias("visits"), F.sum("cost").alias("cost")]
    # Visits with the same payer and covariates always share a weight, so weight strata rather than single visits.
    strata = (
        claims.join(deduplicate_with_counts(patients, "patient"), "patient")
        .withColumn("decade", F.floor(year_of("birthdate") / 10))
        .groupBy("payer", *covariates)
        .agg(*totals)
        .join(deduplicate_with_counts(payers, "payer"), "payer")
        .groupBy("name", *covariates)
        .agg(*totals)
    )
    mean_claim = F.col("cost").cast("double") / F.col("visits")
    return (
        rake(strata, "name", covariates, "visits", num_iterations)
        .groupBy("name")
        .agg(
            F.sum("visits").alias("num_encounter"),
            (F.sum("cost").cast("double") / F.sum("visits")).alias("avg_cost"),
            (F.sum(F.col("weight") * mean_claim) / F.sum("weight")).alias(
                "adjusted_cost"
            ),
        )
    )
