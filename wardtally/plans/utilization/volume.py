"""Patient volume, visit reason and retention metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_percent
from wardtally.functions.nulls import all_not_null
from wardtally.functions.sketches import distinct_sketch
from wardtally.functions.times import year_of
from wardtally.operators.tally import tally


def patients_per_year(encounters: DataFrame) -> DataFrame:
    """Count distinct patients by visit start year. Visits with a null start are grouped under a null year."""
    return (
        encounters.groupBy(year_of("start").alias("year"))
        .agg(F.count_distinct("patient").alias("num_patient"))
        .orderBy("year")
    )


def distinct_patients(encounters: DataFrame) -> DataFrame:
    """Count distinct patients with at least one visit, including those missing from the patients table."""
    return encounters.agg(F.count_distinct("patient").alias("num_patient"))


def visit_reasons(encounters: DataFrame) -> DataFrame:
    """Count visits by description. `num_patient` counts visits with a non-null patient, not distinct patients."""
    return (
        tally(encounters, "description")
        .select("description", F.col("with_patient").alias("num_patient"))
        .orderBy(F.desc("num_patient"), "description")
    )


def approx_patients_per_year(encounters: DataFrame) -> DataFrame:
    """Count visits and estimate distinct patients by year and class. Shuffles HLL sketches instead of patient IDs."""
    return encounters.groupBy(year_of("start").alias("year"), "encounterclass").agg(
        F.count("*").alias("num_encounter"),
        F.hll_sketch_estimate(distinct_sketch("patient")).alias("approx_patients"),
    )


def patient_retention(encounters: DataFrame) -> DataFrame:
    """Compute yearly patient retention, with cohorts defined by the year of the first visit."""
    # collect_set stays small: it holds one entry per calendar year, however many visits a patient has.
    patient_years = (
        encounters.filter(all_not_null("patient", "start"))
        .groupBy("patient")
        .agg(F.collect_set(year_of("start")).alias("years"))
    )
    return (
        patient_years.select(
            F.array_min("years").alias("cohort_year"), F.explode("years").alias("year")
        )
        .groupBy("cohort_year", "year")
        .agg(F.count("*").alias("num_patient"))
        .withColumn(
            "cohort_size", F.max("num_patient").over(Window.partitionBy("cohort_year"))
        )
        .withColumn(
            "retention_percent",
            rounded_percent(F.col("num_patient"), F.col("cohort_size")),
        )
    )
