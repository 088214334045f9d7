"""Distribution of billed costs across patients. Visit rows are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_percent
from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import year_of
from wardtally.operators.quantiles import exact_quantiles
from wardtally.operators.ranking import top_k
from wardtally.operators.tally import total_amounts, tally


def cost_concentration(
    encounters: DataFrame, top_percents: Sequence[int] = (1, 5, 10, 20, 50, 100)
) -> DataFrame:
    """Return the share of positive billing from the top N% of patients by cost, for each N in `top_percents`."""
    billed_visits = encounters.filter(
        all_not_null("patient") & (F.col("total_claim_cost") > 0)
    )
    # Negate the totals so that the highest costs fall in the lowest quantiles.
    negated_totals = tally(billed_visits, "patient").select(
        (-F.col("sum_cost")).alias("negated")
    )
    return exact_quantiles(negated_totals, [], "negated", top_percents).select(
        F.col("percent").alias("top_percent"),
        F.col("rank").alias("num_patient"),
        (-F.col("sum_to_rank")).cast("double").alias("cost"),
        (-F.col("quantile")).cast("double").alias("lowest_total"),
        rounded_percent(F.col("sum_to_rank"), F.col("sum_all")).alias("cost_percent"),
    )


def top_out_of_pocket_patients(encounters: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` patients by out-of-pocket cost per year, as candidates for financial assistance."""
    visits = encounters.filter(all_not_null("patient", "start")).withColumn(
        "year", year_of("start")
    )
    out_of_pocket_totals = (
        tally(visits, "year", "patient")
        .select("year", "patient", "num_encounter", "sum_cost", "sum_coverage")
        .withColumn("owed", F.col("sum_cost") - F.col("sum_coverage"))
        .filter(F.col("owed") > 0)
    )
    payment = F.col("owed").cast("double").alias("patient_payment")
    ranked = top_k(
        out_of_pocket_totals, ["year"], [F.desc("owed"), F.asc("patient")], k, "place"
    )
    return ranked.select(
        "year", "place", "patient", "num_encounter", *total_amounts(), payment
    )
