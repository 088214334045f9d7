"""Consolidate hospital visits, clinic extracts and the change feed into one corrected and validated visit table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.jobs.changes import get_latest_changes
from wardtally.jobs.extract import ExtractStore
from wardtally.jobs.validation import check_visits
from wardtally.sources.editions import SnapshotStore, write_partitions_as_tables
from wardtally.sources.files import join
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_table, read_tables
from wardtally.sources.schemas import (
    ENCOUNTER_CHANGES_SCHEMA,
    ENCOUNTERS,
    ENCOUNTER_EXTRACT_SCHEMA,
    PATIENT_LINKS_SCHEMA,
    PATIENTS,
    PAYERS,
    PROCEDURES,
    VISIT_COLUMNS,
)
from wardtally.sources.scratch import materialized

_VALUE_COLUMNS = [name for name in VISIT_COLUMNS if name != "id"]
_STORED_COLUMNS = [
    *VISIT_COLUMNS,
    "source",
    "changed",
    "loaded_cost",
    "reasons",
    "outcome",
]

# Output table for each outcome. Published visits serve as the encounters table for every report.
_TABLES_BY_OUTCOME = {
    "published": ENCOUNTERS.name,
    "quarantined": "quarantined_visits",
    "cancelled": "cancelled_visits",
}


class ConsolidatedVisits:
    """Store with one published, quarantined or cancelled row per visit id, plus the clinic extract `lines`."""

    def __init__(self, spark: SparkSession, path: str):
        self.lines = ExtractStore(spark, join(path, "lines"))
        self._editions = SnapshotStore(spark, path)

    def replace(self, source: str) -> None:
        """Rebuild the visits, publishing the snapshot only if its counts and amounts reconcile with the input."""
        spark = self._editions.spark
        staging_path = self._editions.draft()
        encounters, changes, *dimensions = read_tables(
            spark, source, ENCOUNTERS, ENCOUNTER_CHANGES_SCHEMA, PATIENTS, PAYERS
        )
        with materialized(
            _apply_changes(encounters, self.lines.visits(), changes), "corrected-visits"
        ) as corrected:
            outcome = F.when(F.col("deleted"), "cancelled").when(
                F.col("reasons") == "", "published"
            )
            validated = check_visits(corrected, *dimensions).withColumn(
                "outcome", outcome.otherwise("quarantined")
            )
            write_partitions_as_tables(
                validated.select(*_STORED_COLUMNS),
                "outcome",
                staging_path,
                _TABLES_BY_OUTCOME,
            )
            expected, actual = (
                set(_aggregate_reconciliation_totals(df, "source").collect())
                for df in (corrected, self._read(staging_path))
            )
        if actual != expected:
            raise RuntimeError(
                f"The stored visits add up to {actual}, not to {expected}"
            )
        external_tables = {
            table.name: str(source)
            for table in (PATIENTS, PAYERS, PROCEDURES, PATIENT_LINKS_SCHEMA)
        }
        self._editions.publish(staging_path, borrowed=external_tables)

    def published(self) -> DataFrame:
        """Return the valid visits with their `source`, usable as the encounters input to any analysis."""
        return self._editions.read(_TABLES_BY_OUTCOME["published"]).select(
            *VISIT_COLUMNS, "source"
        )

    def quarantine(self) -> DataFrame:
        """Return the visits that failed validation, with all visit columns and the failure `reasons`."""
        return self._editions.read(_TABLES_BY_OUTCOME["quarantined"]).select(
            *VISIT_COLUMNS, "source", "reasons"
        )

    def account(self) -> DataFrame:
        """Return stored visit counts and amounts, before and after corrections, per source and outcome."""
        return _aggregate_reconciliation_totals(
            self._read(self._editions.current()), "source", "outcome"
        )

    def _read(self, snapshot_path: str) -> DataFrame:
        outcome_tables = (
            self._editions.spark.read.parquet(
                join(snapshot_path, f"{table}.parquet")
            ).withColumn("outcome", F.lit(outcome))
            for outcome, table in _TABLES_BY_OUTCOME.items()
        )
        return reduce(DataFrame.union, outcome_tables)


def consolidate_visit_sources(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one validated table of hospital, clinic and change feed visits, and return reconciliation totals.

    For each visit id, the change feed takes precedence, followed by the hospital row, then the latest clinic line.
    Reports can then use `output` as their source. Patients, payers, procedures and links are still read from `source`.
    """
    store = ConsolidatedVisits(spark, register_output(spark, output, "consolidation"))
    store.lines.load(read_table(spark, source, ENCOUNTER_EXTRACT_SCHEMA))
    store.replace(source)
    return store.account()


def _apply_changes(
    encounters: DataFrame, clinic_visits: DataFrame, changes: DataFrame
) -> DataFrame:
    candidates = encounters.withColumn("source", F.lit("hospital")).unionByName(
        clinic_visits.withColumn("source", F.lit("clinic")), allowMissingColumns=True
    )
    precedence = F.struct(F.col("source") == "hospital", "line_id")
    deduplicated = candidates.groupBy("id").agg(
        F.max_by(F.struct("source", *_VALUE_COLUMNS), precedence).alias("loaded")
    )
    is_changed = F.col("change_id").isNotNull()
    return deduplicated.join(
        get_latest_changes(changes, *_VALUE_COLUMNS), "id", "full"
    ).select(
        "id",
        *(
            F.when(~is_changed, F.col("loaded")[name])
            .when(~F.col("deleted"), F.col(name))
            .alias(name)
            for name in _VALUE_COLUMNS
        ),
        F.coalesce("loaded.source", F.lit("feed")).alias("source"),
        is_changed.alias("changed"),
        "deleted",
        F.col("loaded.total_claim_cost").alias("loaded_cost"),
    )


def _aggregate_reconciliation_totals(visits: DataFrame, *group_keys: str) -> DataFrame:
    def sum_amount(name: str) -> Column:
        return F.zeroifnull(F.sum(name)).cast("double")

    return visits.groupBy(*group_keys).agg(
        F.count("*").alias("num_encounter"),
        F.count_if("changed").alias("num_changed"),
        sum_amount("loaded_cost").alias("loaded_cost"),
        sum_amount("total_claim_cost").alias("cost"),
        sum_amount("payer_coverage").alias("coverage"),
    )
