"""Readmission measured from each patient's first discharge.

The first discharge is the earliest stop time among a patient's admissions; later discharges do not start a new
readmission window. The window is inclusive at both ends and does not exclude the first stay, so a zero-length
stay counts as its own readmission. Input rows are not deduplicated.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_percent
from wardtally.functions.nulls import all_not_null
from wardtally.functions.people import age_band, patient_age
from wardtally.functions.times import days_interval, year_of
from wardtally.functions.visits import is_admission
from wardtally.operators.skew import lookup_join
from wardtally.operators.tally import deduplicate_with_counts
from wardtally.sources.scratch import materialize

# Each patient's stays are salted into at most 2^14 buckets.
_SALT_BITS = 14


def admissions_per_year(encounters: DataFrame) -> DataFrame:
    """Count patients with exactly one admission and with multiple admissions per year; zero counts are null.

    All admissions with a null patient are treated as belonging to a single patient.
    """
    admission_count = F.col("count")
    return (
        encounters.filter(is_admission())
        .groupBy(year_of("start").alias("year"), "patient")
        .count()
        .groupBy("year")
        .agg(
            F.sum(F.when(admission_count == 1, 1)).alias("admitted_patient"),
            F.sum(F.when(admission_count > 1, 1)).alias("readmitted_patient"),
        )
        .orderBy("year")
    )


def readmissions_per_patient(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Return each admitted patient's first discharge, admission count and readmission count within `days`."""
    return (
        stays_with_first_discharge(encounters)
        .groupBy("patient", "discharge_date")
        .agg(
            F.sum("stays").alias("discharge_count"),
            F.sum(
                F.when(_in_readmission_window(days), F.col("stays")).otherwise(0)
            ).alias("num_readmission"),
        )
    )


def readmission_rate(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Return the hospital-wide readmission rate; see `rate_over_cases`."""
    return rate_over_cases(readmissions_per_patient(encounters, days))


def readmission_rate_by_age(
    encounters: DataFrame,
    patients: DataFrame,
    as_of: date | None = None,
    days: int = 30,
) -> DataFrame:
    """Return the readmission rate per age band; see `rate_over_patients`."""
    return rate_over_patients(
        readmissions_per_patient(encounters, days), patients, as_of
    )


def rate_over_cases(per_patient: DataFrame) -> DataFrame:
    """Return readmissions as a percentage of cases, where a case is a readmission or a patient with none."""
    readmission_count = F.col("num_readmission")
    totals = per_patient.agg(
        F.coalesce(F.sum(F.greatest(readmission_count, F.lit(1))), F.lit(0)).alias(
            "total_discharged"
        ),
        F.coalesce(F.sum(readmission_count), F.lit(0)).alias("total_readmitted"),
    )
    return with_rate(totals)


def rate_over_patients(
    per_patient: DataFrame, patients: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the percentage of admitted, registered patients readmitted at least once, per age band."""
    totals = (
        per_patient.join(deduplicate_with_counts(patients, "patient"), "patient")
        .groupBy(age_band(patient_age(as_of)).alias("age_group"))
        .agg(
            F.count("*").alias("total_discharged"),
            F.count_if(F.col("num_readmission") > 0).alias("total_readmitted"),
        )
    )
    return with_rate(totals).orderBy("age_group")


def readmission_pairs(encounters: DataFrame, days: int = 30) -> DataFrame:
    """Return the cases counted by `readmission_rate`, one row per readmission.

    A patient with no readmissions gets one row with null readmission columns.
    """
    per_patient = materialize(
        readmissions_per_patient(encounters, days), "first-discharges"
    )
    is_readmitted = F.col("num_readmission") > 0
    readmissions = (
        lookup_join(
            _filter_admissions(encounters),
            per_patient.filter(is_readmitted),
            ["patient"],
        )
        .filter(_in_readmission_window(days))
        .select(
            "patient",
            "discharge_date",
            F.col("id").alias("readmission_id"),
            F.col("start").alias("readmission_date"),
            "total_claim_cost",
        )
    )
    non_readmitted_patients = per_patient.filter(~is_readmitted).select(
        "patient", "discharge_date"
    )
    return readmissions.unionByName(non_readmitted_patients, allowMissingColumns=True)


def stays_with_first_discharge(encounters: DataFrame) -> DataFrame:
    """Count admission rows (`stays`) per patient, start and stop, and add the patient's first `discharge_date`.

    Stays are salted into buckets to mitigate skew. Only a patient's per-bucket minimum stop times are shuffled
    to a single task, and the overall minimum is joined back on patient and salt.
    """
    stay_counts = (
        _filter_admissions(encounters)
        .groupBy("patient", "start", "stop")
        .agg(F.count("*").alias("stays"))
        # Always true. Prevents the count from being pruned on either side of the join, so both share one scan.
        .filter(F.col("stays") > 0)
        .withColumn("salt", F.shiftright(F.xxhash64("start", "stop"), 64 - _SALT_BITS))
    )
    bucket_minimums = stay_counts.groupBy("patient", "salt").agg(
        F.min("stop").alias("earliest")
    )
    first_discharge = (
        F.min("earliest").over(Window.partitionBy("patient")).alias("discharge_date")
    )
    return stay_counts.join(
        bucket_minimums.select("patient", "salt", first_discharge), ["patient", "salt"]
    ).drop("salt")


def with_rate(totals: DataFrame) -> DataFrame:
    """Add `readmission_rate` to counts of discharges and readmissions."""
    rate = rounded_percent(F.col("total_readmitted"), F.col("total_discharged"))
    return totals.withColumn("readmission_rate", rate)


def _filter_admissions(encounters: DataFrame) -> DataFrame:
    return encounters.filter(is_admission() & all_not_null("patient"))


def _in_readmission_window(days: int) -> Column:
    return F.col("start").between(
        F.col("discharge_date"), F.col("discharge_date") + days_interval(days)
    )
