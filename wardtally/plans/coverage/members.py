"""Cost per member per month (PMPM), the metric insurers use to set their rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import month_index
from wardtally.operators.dimensions import select_dimension
from wardtally.operators.tally import tally
from wardtally.sources.scratch import materialize

_MEMBERSHIP_MONTHS = 12


def cost_per_member_month(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Return member months, visit counts, billing totals and cost per member month by year and payer.

    A visit makes a patient a member for that month and the next eleven, but not beyond their death or the end of
    the data. Each month is attributed to the payer of the latest visit as of month end. Duplicate rows count once.
    """
    visits = (
        encounters.filter(all_not_null("patient", "start"))
        .drop("encounterclass", "description")
        .distinct()
    )
    payer = F.max_by("payer", F.struct("start", "id")).alias("payer")
    # One row per patient and month bounds the window partitions below, even for the placeholder patient.
    monthly_df = materialize(
        tally(visits, "patient", month_index("start").alias("month"), also=[payer]),
        "patient-months",
    )
    latest_month = F.lit(monthly_df.agg(F.max("month")).first()[0])
    deaths = (
        select_dimension(patients, "patient", "deathdate")
        .filter(all_not_null("deathdate"))
        .dropDuplicates(["patient"])
    )

    month = F.col("month")
    next_visit_month = F.lead(month).over(Window.partitionBy("patient").orderBy(month))
    end_month = F.least(
        month + _MEMBERSHIP_MONTHS - 1,
        next_visit_month - 1,
        month_index("deathdate"),
        latest_month,
    )
    num_visits, cost, coverage = (
        F.zeroifnull(F.sum(F.when(F.col("covered") == month, F.col(name))))
        for name in ("num_encounter", "sum_cost", "sum_coverage")
    )
    return (
        monthly_df.join(deaths, "patient", "left")
        .withColumn("until", F.greatest(month, end_month))
        .withColumn("covered", F.explode(F.sequence(month, "until")))
        .groupBy(F.floor(F.col("covered") / 12).alias("year"), "payer")
        .agg(
            F.count("*").alias("member_months"),
            num_visits.alias("num_encounter"),
            cost.cast("double").alias("cost"),
            coverage.cast("double").alias("coverage"),
        )
        .withColumn("cost_per_month", F.col("cost") / F.col("member_months"))
    )
