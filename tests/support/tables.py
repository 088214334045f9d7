"""Build small input tables as DataFrames or as Parquet files."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardtally.sources import schemas
from wardtally.sources.schemas import DAY, MOMENT, MONEY

TABLES = {
    table.name: table
    for table in (
        schemas.RECORDED_ENCOUNTERS_SCHEMA,
        schemas.PATIENTS,
        schemas.PAYERS,
        schemas.RECORDED_PROCEDURES_SCHEMA,
        schemas.ENCOUNTER_CHANGES_SCHEMA,
        schemas.ENCOUNTER_EXTRACT_SCHEMA,
        schemas.PATIENT_LINKS_SCHEMA,
    )
}

_STRING_PARSERS = {
    MOMENT: datetime.fromisoformat,
    DAY: date.fromisoformat,
    MONEY: Decimal,
}


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. Missing columns are null; timestamps, dates and decimals may be strings."""
    schema = TABLES[name].schema
    rows = [{"recorded_at": "2024-01-01"} | row for row in rows]

    def parse_value(row, field):
        raw_value = row.get(field.name)
        parser = _STRING_PARSERS.get(field.dataType)
        return parser(str(raw_value)) if parser and raw_value is not None else raw_value

    columns = {
        field.name: [parse_value(row, field) for row in rows] for field in schema
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), TABLES[name].schema)


def append_table_file(folder: Path, name: str, rows: list[dict]) -> Path:
    """Append a Parquet file to a table. Write to a hidden path and rename it so streams never read a partial file."""
    staging_path = folder / f"{name}.parquet" / "_incoming"
    staging_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(name, rows), staging_path)
    return staging_path.rename(staging_path.with_name(f"{uuid4().hex}.parquet"))


def write_source(folder: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write all source tables, empty unless rows are provided, and return the source directory path."""
    for name in TABLES:
        for file_index in range(files):
            append_table_file(folder, name, tables.get(name, [])[file_index::files])
    return str(folder)
