"""Billing totals and means. Visit rows are not deduplicated unless otherwise noted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.times import year_of
from wardtally.operators.procedures import procedure_counts
from wardtally.operators.tally import mean_amounts, revenue_split, tally


def revenue_summary(encounters: DataFrame, *keys: str) -> DataFrame:
    """Aggregate visit count, billed, insurer-paid and patient-paid amounts, and coverage percentage by `keys`."""
    return tally(encounters, *keys).select(*keys, "num_encounter", *revenue_split())


def revenue_by_class(encounters: DataFrame) -> DataFrame:
    """Return the revenue summary per raw encounter class, sorted by descending visit count."""
    return revenue_summary(encounters, "encounterclass").orderBy(
        F.desc("num_encounter"), "encounterclass"
    )


def revenue_totals(encounters: DataFrame) -> DataFrame:
    """Return the total billed amount and its split between insurers and patients."""
    return revenue_summary(encounters).select("cost", "coverage", "patient_payment")


def revenue_by_description(encounters: DataFrame) -> DataFrame:
    """Return the revenue summary per description for visits billed above zero, sorted by descending cost."""
    billed_summary = (
        revenue_summary(encounters, "description", "billed")
        .filter("billed")
        .drop("billed")
    )
    return billed_summary.orderBy(F.desc("cost"), "description")


def average_visit_cost(encounters: DataFrame) -> DataFrame:
    """Return the mean billed amount per visit, including zero-cost visits and refunds."""
    return tally(encounters).select(*mean_amounts()).select("avg_cost")


def average_cost_by_description(encounters: DataFrame) -> DataFrame:
    """Return mean billed and insurer-paid amounts per description, sorted by descending mean cost."""
    means = tally(encounters, "description").select("description", *mean_amounts())
    return means.orderBy(F.desc("avg_cost"), "description")


def revenue_at_every_grain(encounters: DataFrame) -> DataFrame:
    """Return the revenue summary as a cube over year, encounter class and payer id, with all subtotals.

    `grain` is the grouping ID bitmask, which distinguishes subtotals from nulls in the source data. It has a
    bit set for each rolled-up dimension: 4 for year, 2 for class and 1 for payer.
    """
    dimensions = ["year", "encounterclass", "payer"]
    # Pre-aggregate visits to the finest grain, because the cube expands each input row into eight.
    return (
        tally(encounters.withColumn("year", year_of("start")), *dimensions)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("long").alias("grain"),
            *(
                F.sum(name).alias(name)
                for name in ("num_encounter", "sum_cost", "sum_coverage")
            ),
        )
        .select("grain", *dimensions, "num_encounter", *revenue_split())
    )


def revenue_by_procedure(encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """Return patient count and revenue per procedure, allocating visit amounts evenly across procedure rows.

    Visits are deduplicated, so the allocated costs sum to the total claims of visits that have a procedure.
    """
    visit_procedures = procedure_counts(procedures).withColumn(
        "parts", F.sum("times").over(Window.partitionBy("id"))
    )
    visits = encounters.select(
        "id", "patient", "total_claim_cost", "payer_coverage"
    ).dropDuplicates(["id"])
    allocation_weight = F.col("times") / F.col("parts")
    return (
        visit_procedures.join(visits, "id")
        .groupBy("description")
        .agg(
            F.sum("times").alias("num_procedure"),
            F.count_distinct("patient").alias("num_patient"),
            F.sum(F.col("total_claim_cost") * allocation_weight).alias("cost"),
            F.sum(F.col("payer_coverage") * allocation_weight).alias("coverage"),
        )
    )
