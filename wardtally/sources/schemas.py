"""Schemas for all input tables. Timestamps are timezone-naive UTC, and monetary amounts are exact decimals."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = LongType()
DAY = DateType()
MOMENT = TimestampNTZType()
MONEY = DecimalType(18, 2)


@dataclass(frozen=True)
class Table:
    """The name and required schema of an input table."""

    name: str
    schema: StructType


def _define_table(name: str, /, **columns: DataType) -> Table:
    return Table(
        name,
        StructType(
            [StructField(column, data_type) for column, data_type in columns.items()]
        ),
    )


VISIT_COLUMNS = {
    "id": TEXT,
    "start": MOMENT,
    "stop": MOMENT,
    "patient": TEXT,
    "payer": TEXT,
    "encounterclass": TEXT,
    "description": TEXT,
    "total_claim_cost": MONEY,
    "payer_coverage": MONEY,
}
VISIT_DDL = ", ".join(
    f"{name} {data_type.simpleString()}" for name, data_type in VISIT_COLUMNS.items()
)

ENCOUNTERS = _define_table("encounters", **VISIT_COLUMNS)
PATIENTS = _define_table(
    "patients",
    id=TEXT,
    birthdate=DAY,
    deathdate=DAY,
    first=TEXT,
    last=TEXT,
    race=TEXT,
    gender=TEXT,
)
PAYERS = _define_table("payers", id=TEXT, name=TEXT)
PROCEDURES = _define_table("visit_procedures", encounter=TEXT, description=TEXT)

# Only jobs that use the time a row was recorded require recorded_at.
RECORDED_ENCOUNTERS_SCHEMA = _define_table(
    "encounters", **VISIT_COLUMNS, recorded_at=MOMENT
)
RECORDED_PROCEDURES_SCHEMA = _define_table(
    "visit_procedures", encounter=TEXT, description=TEXT, recorded_at=MOMENT
)

ENCOUNTER_CHANGES_SCHEMA = _define_table(
    "encounter_changes", change_id=NUMBER, op=TEXT, changed_at=MOMENT, **VISIT_COLUMNS
)
ENCOUNTER_EXTRACT_SCHEMA = _define_table(
    "encounter_extract", line_id=NUMBER, file_name=TEXT, line=TEXT
)
PATIENT_LINKS_SCHEMA = _define_table("patient_links", patient=TEXT, same_as=TEXT)
