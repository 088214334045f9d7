"""Split visits into a deduplicated clean table and a quarantine table with failure reasons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.times import day_of
from wardtally.operators.dimensions import select_dimension
from wardtally.operators.skew import lookup_join
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_tables
from wardtally.sources.schemas import (
    PATIENTS,
    PAYERS,
    RECORDED_ENCOUNTERS_SCHEMA,
    VISIT_DDL,
)
from wardtally.sources.stored_table import VersionedTable


class ValidatedVisits:
    """Clean and quarantined visits. A single write populates both partitions, so each visit ID is in exactly one."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{VISIT_DDL}, recorded_at timestamp_ntz, copies bigint, reasons string, outcome string"
        self._visits = VersionedTable(
            spark, path, schema, split_by="outcome", gather=False
        )

    def replace(self, validation_results: DataFrame) -> None:
        """Overwrite the table with the result of `check_visits`."""
        outcome = F.when(F.col("reasons") == "", "clean").otherwise("quarantine")
        self._visits.replace(validation_results.withColumn("outcome", outcome))

    def clean(self) -> DataFrame:
        """Return the deduplicated visits that pass all validation rules."""
        return self._visits.read(["clean"]).drop("copies", "reasons", "outcome")

    def quarantine(self) -> DataFrame:
        """Return the invalid visits with their original columns, occurrence counts and failed rules."""
        return self._visits.read(["quarantine"]).drop("outcome")


def validate_encounters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the clean and quarantined visits, and return each quarantined ID with its `copies` and `reasons`."""
    validated_visits = ValidatedVisits(
        spark, register_output(spark, output, "validation")
    )
    validated_visits.replace(
        check_visits(
            *read_tables(spark, source, RECORDED_ENCOUNTERS_SCHEMA, PATIENTS, PAYERS)
        )
    )
    return validated_visits.quarantine().select("id", "copies", "reasons")


def check_visits(
    encounters: DataFrame, patients: DataFrame, payers: DataFrame
) -> DataFrame:
    """Deduplicate and validate visits, adding `copies` (occurrence count) and `reasons` (comma-separated failed rules)."""
    patient_dim = select_dimension(
        patients, "patient", "birthdate", "deathdate", F.lit(True).alias("registered")
    )
    payer_dim = select_dimension(payers, "payer", F.lit(True).alias("insured"))
    visits = lookup_join(encounters, payer_dim, ["payer"], "left")
    visits = lookup_join(
        visits,
        patient_dim,
        ["patient"],
        "left",
        then=_count_duplicates,
        like=encounters,
    )
    reasons = F.concat_ws(
        ",",
        *(
            F.when(is_violated, name)
            for name, is_violated in _build_validation_rules().items()
        ),
    )
    return visits.select(*encounters.columns, "copies", reasons.alias("reasons"))


def _count_duplicates(visits: DataFrame) -> DataFrame:
    return visits.groupBy(*visits.columns).agg(F.count("*").alias("copies"))


def _build_validation_rules() -> dict[str, Column]:
    """Return each rule's failure condition, in reporting order. A comparison with null does not count as a failure."""
    cost = F.col("total_claim_cost")
    coverage = F.col("payer_coverage")
    return {
        "no_start": F.col("start").isNull(),
        "stop_before_start": F.col("stop") < F.col("start"),
        "unknown_patient": F.col("registered").isNull(),
        "unknown_payer": F.col("insured").isNull(),
        "before_birth": day_of("start") < F.col("birthdate"),
        "after_death": day_of("start") > F.col("deathdate"),
        "no_amount": cost.isNull() | coverage.isNull(),
        "negative_amount": (cost < 0) | (coverage < 0),
        "over_covered": coverage > cost,
    }
