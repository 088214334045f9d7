"""Time to readmission and post-admission mortality for registered patients."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_percent
from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import day_of, date_or_today
from wardtally.functions.visits import is_admission
from wardtally.operators.dimensions import visits_with_patient
from wardtally.operators.tally import deduplicate_with_counts
from wardtally.plans.readmissions.first_discharge import stays_with_first_discharge


def time_to_readmission_curve(
    encounters: DataFrame, patients: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the fraction not yet readmitted, by calendar days since first discharge.

    Patients are censored at `as_of` (default: today) or at death, whichever comes first.
    """
    first_readmissions = (
        stays_with_first_discharge(encounters)
        .groupBy("patient", "discharge_date")
        .agg(
            day_of(
                F.min(F.when(F.col("start") > F.col("discharge_date"), F.col("start")))
            ).alias("back")
        )
    )
    discharge_date = day_of("discharge_date")
    censor_date = F.least("deathdate", date_or_today(as_of))
    daily_counts = (
        first_readmissions.join(deduplicate_with_counts(patients, "patient"), "patient")
        .filter(discharge_date <= censor_date)
        .groupBy(
            F.datediff(F.least("back", censor_date), discharge_date)
            .cast("long")
            .alias("day")
        )
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(F.col("back") <= censor_date).alias("num_readmitted"),
        )
    )
    # Unpartitioned windows are safe here: there is one row per follow-up day, regardless of patient count.
    conditional_survival = 1 - F.col("num_readmitted") / F.col("at_risk")
    return (
        daily_counts.withColumn(
            "at_risk", F.sum("leaving").over(Window.orderBy(F.desc("day")))
        )
        .filter(F.col("num_readmitted") > 0)
        .withColumn(
            "not_readmitted",
            F.product(conditional_survival).over(Window.orderBy("day")),
        )
        .select("day", "at_risk", "num_readmitted", "not_readmitted")
    )


def mortality_after_admission(
    encounters: DataFrame, patients: DataFrame, days: int = 30
) -> DataFrame:
    """Return the count and rate of admissions followed by death within `days` of the start date, per description."""
    admissions = encounters.filter(
        is_admission() & all_not_null("start", "patient")
    ).select("id", "patient", "description", day_of("start").alias("day"))
    died_within_window = F.datediff("deathdate", "day").between(0, days)
    return (
        visits_with_patient(admissions, patients, "deathdate")
        .groupBy("description")
        .agg(
            F.count("*").alias("num_admission"),
            F.count_if(died_within_window).alias("num_died"),
        )
        .withColumn(
            "mortality_rate", rounded_percent(F.col("num_died"), F.col("num_admission"))
        )
    )
