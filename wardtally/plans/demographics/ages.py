"""Patient age profiles and age-based comparisons. Duplicate visit and patient rows are counted once."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_ratio
from wardtally.functions.nulls import all_not_null
from wardtally.functions.people import age_band, clean_name, patient_age
from wardtally.functions.times import year_of
from wardtally.operators.dimensions import select_dimension, visits_with_patient
from wardtally.operators.procedures import procedures_with_visits
from wardtally.operators.ranking import top_k
from wardtally.operators.skew import lookup_join
from wardtally.sources.scratch import materialize


def patient_profiles(patients: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each patient's age, age band and cleaned names (invalid characters replaced by spaces, or removed)."""
    age = patient_age(as_of)
    return (
        patients.select("id", "first", "last", "birthdate", "deathdate")
        .distinct()
        .select(
            "id",
            clean_name().alias("patient_name"),
            clean_name(fill="").alias("compact_name"),
            age.alias("age"),
            age_band(age).alias("age_group"),
        )
    )


def cost_by_age_at_visit(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Return patient counts, visit counts and mean amounts per year and age band.

    Age is computed for the year of the visit, so results do not depend on the current date.
    """
    visits = encounters.filter(all_not_null("start", "patient")).select(
        "id",
        "patient",
        year_of("start").alias("year"),
        "total_claim_cost",
        "payer_coverage",
    )
    mean_columns = {"avg_cost": "total_claim_cost", "avg_coverage": "payer_coverage"}

    def aggregate_by_patient_year(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "patient",
            "year",
            age_band(F.col("year") - year_of("birthdate")).alias("age_group"),
        ).agg(
            F.count("*").alias("visits"),
            *(F.sum(amount).alias(amount) for amount in mean_columns.values()),
            *(
                F.count(amount).alias(f"with_{amount}")
                for amount in mean_columns.values()
            ),
        )

    return (
        visits_with_patient(
            visits,
            patients.filter(all_not_null("birthdate")),
            "birthdate",
            then=aggregate_by_patient_year,
        )
        .groupBy("year", "age_group")
        .agg(
            F.count("*").alias("patient_count"),
            F.sum("visits").alias("num_encounter"),
            *(
                rounded_ratio(F.sum(amount), F.sum(f"with_{amount}")).alias(name)
                for name, amount in mean_columns.items()
            ),
        )
    )


def age_adjusted_cost_by_demographic(
    encounters: DataFrame, patients: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return the mean claim cost per race and gender, crude and standardised to the hospital's age distribution."""
    claims = encounters.filter(all_not_null("total_claim_cost", "patient")).select(
        "id", "patient", "total_claim_cost"
    )
    age_group = age_band(patient_age(as_of)).alias("age_group")
    strata = (
        visits_with_patient(claims, patients, "race", "gender", age_group)
        .groupBy("race", "gender", "age_group")
        .agg(F.count("*").alias("visits"), F.sum("total_claim_cost").alias("cost"))
        .withColumn("weight", F.sum("visits").over(Window.partitionBy("age_group")))
    )
    mean_claim = F.col("cost").cast("double") / F.col("visits")
    return strata.groupBy("race", "gender").agg(
        F.sum("visits").alias("num_encounter"),
        (F.sum("cost").cast("double") / F.sum("visits")).alias("avg_cost"),
        (F.sum(F.col("weight") * mean_claim) / F.sum("weight")).alias("adjusted_cost"),
    )


def top_procedures_by_age_group(
    encounters: DataFrame,
    patients: DataFrame,
    procedures: DataFrame,
    as_of: date | None = None,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` procedures in each age band, ranked by patient count."""
    visits = (
        encounters.filter(all_not_null("patient"))
        .select("id", "patient")
        .dropDuplicates(["id"])
    )
    visit_procedures = procedures_with_visits(
        procedures.filter(all_not_null("description")), visits
    )
    patient_procedures = materialize(
        visit_procedures.groupBy("patient", "description").count(),
        "procedures-per-patient",
    )
    age_bands = select_dimension(
        patients, "patient", age_band(patient_age(as_of)).alias("age_group")
    )
    counts = (
        lookup_join(patient_procedures, age_bands, ["patient"])
        .groupBy("age_group", "description")
        .agg(F.count("*").alias("patient_count"), F.sum("count").alias("num_procedure"))
    )
    sort_order = [
        F.desc("patient_count"),
        F.desc("num_procedure"),
        F.asc("description"),
    ]
    ranked = top_k(counts, ["age_group"], sort_order, k, "place")
    return ranked.select(
        "age_group", "place", "description", "patient_count", "num_procedure"
    )
