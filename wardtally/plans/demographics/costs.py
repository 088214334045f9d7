"""Mean cost by patient name, age, race and gender.

Means are per visit, not per patient, and include only registered patients with a visit. These reports do not
deduplicate their inputs: a duplicated visit or patient row is counted twice.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_ratio
from wardtally.functions.nulls import all_not_null
from wardtally.functions.people import AGE_GROUPS, age_band, clean_name, patient_age
from wardtally.operators.skew import skew_join
from wardtally.operators.tally import (
    deduplicate_with_counts,
    mean_amounts,
    tally,
    aggregate_dimension_join,
    scale_by_multiplicity,
)


def cost_by_patient(
    encounters: DataFrame, patients: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return age and mean amounts per cleaned name, sorted by descending mean cost.

    Patients with the same name are grouped together, weighted by visit count.
    """
    patient_totals = aggregate_dimension_join(
        encounters, patients, "patient"
    ).withColumns({"patient_name": clean_name(), "years": patient_age(as_of)})
    visit_weight = F.when(all_not_null("years"), F.col("num_encounter"))
    weighted_age = F.sum(F.col("years") * visit_weight) / F.sum(visit_weight)
    return (
        tally(patient_totals, "patient_name", also=[weighted_age.alias("age")])
        .select("patient_name", "age", *mean_amounts())
        .orderBy(F.desc("avg_cost"), "patient_name")
    )


def cost_by_age_group(
    encounters: DataFrame, patients: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return patient count, mean amounts and coverage ratio (0 to 1) per age band, sorted lexicographically."""
    patient_totals = aggregate_dimension_join(
        encounters, patients, "patient"
    ).withColumn("age_group", age_band(patient_age(as_of)))
    return _cost_profile(patient_totals, "age_group", _covered_fraction()).orderBy(
        "age_group"
    )


def age_group_drilldown(
    encounters: DataFrame,
    patients: DataFrame,
    as_of: date | None = None,
    age_group: str = "31-40",
) -> DataFrame:
    """Return `cost_by_age_group` metrics per visit description for one age band, sorted by descending mean cost."""
    check_age_group(age_group)
    cohort = deduplicate_with_counts(
        patients.filter(age_band(patient_age(as_of)) == age_group), "patient"
    )
    patient_description_totals = skew_join(
        encounters,
        cohort,
        ["patient"],
        then=lambda visits: tally(visits, "patient", "copies", "description"),
    )
    profile = _cost_profile(
        scale_by_multiplicity(patient_description_totals),
        "description",
        _covered_fraction(),
    )
    return profile.orderBy(F.desc("avg_cost"), "description")


def cost_by_race(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Return patient count and mean amounts per raw race value, sorted by descending mean cost."""
    return cost_by_attribute(encounters, patients, "race")


def cost_by_gender(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Return patient count and mean amounts per raw gender value, sorted by descending mean cost."""
    return cost_by_attribute(encounters, patients, "gender")


def cost_by_attribute(
    encounters: DataFrame, patients: DataFrame, attribute: str
) -> DataFrame:
    """Return patient count and mean amounts grouped by any `patients` column, sorted by descending mean cost."""
    patient_totals = aggregate_dimension_join(encounters, patients, "patient")
    return _cost_profile(patient_totals, attribute).orderBy(
        F.desc("avg_cost"), attribute
    )


def check_age_group(age_group: str) -> None:
    """Raise `ValueError` for an unknown age band, which would otherwise produce an empty report."""
    if age_group not in AGE_GROUPS:
        raise ValueError(
            f"Unknown age group {age_group!r}; choose one of {', '.join(AGE_GROUPS)}"
        )


def _cost_profile(
    patient_totals: DataFrame, key: str, *extra_columns: Column
) -> DataFrame:
    """Aggregate patient count and mean amounts by `key`.

    The input must have one row per patient and `key`, so that the row count equals the patient count.
    """
    totals = tally(patient_totals, key, also=[F.count("*").alias("patient_count")])
    return totals.select(key, "patient_count", *mean_amounts(), *extra_columns)


def _covered_fraction() -> Column:
    return rounded_ratio(F.col("sum_coverage"), F.col("sum_cost")).alias(
        "coverage_percent"
    )
