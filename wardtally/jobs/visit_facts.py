"""Publish an analysis-ready fact table with one row per visit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.people import age_band, patient_age
from wardtally.functions.times import year_of
from wardtally.functions.visits import is_admission, stay_hours
from wardtally.operators.dimensions import select_dimension, visits_with_patient
from wardtally.operators.skew import lookup_join
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_tables
from wardtally.sources.schemas import ENCOUNTERS, PATIENTS, PAYERS
from wardtally.sources.stored_table import VersionedTable

_SCHEMA = """id string, patient string, year bigint, is_admission boolean, stay_hours bigint,
    age_group string, payer_name string, total_claim_cost decimal(18,2), payer_coverage decimal(18,2)"""


def get_facts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the fact table, partitioned by year with a separate partition for null years."""
    return VersionedTable(spark, path, _SCHEMA, split_by="year")


def publish_visit_facts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the visit fact table from `source` and return the stored rows."""
    table = get_facts_table(spark, register_output(spark, output, "visit-facts"))
    table.replace(
        build_visit_facts(
            *read_tables(spark, source, ENCOUNTERS, PATIENTS, PAYERS), as_of
        )
    )
    return table.read()


def build_visit_facts(
    encounters: DataFrame,
    patients: DataFrame,
    payers: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return one row per visit with admission flag, length of stay in hours, age band and payer name (null if unknown)."""
    visits = encounters.select(
        "id",
        "patient",
        "payer",
        year_of("start").alias("year"),
        is_admission().alias("is_admission"),
        stay_hours().alias("stay_hours"),
        "total_claim_cost",
        "payer_coverage",
    )
    visits_with_age = visits_with_patient(
        visits, patients, age_band(patient_age(as_of)).alias("age_group"), how="left"
    )
    payer_dim = select_dimension(payers, "payer", F.col("name").alias("payer_name"))
    return lookup_join(visits_with_age, payer_dim, ["payer"], "left", like=visits).drop(
        "payer"
    )
