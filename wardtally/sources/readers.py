"""Read input tables with their declared schemas.

A source is a directory containing `NAME.parquet` or `NAME.csv` (a single file or a directory) for each table, the
output of a job that publishes such tables, or `catalog:DATABASE` for tables in the session catalog. Column names are
case-insensitive and extra columns are ignored. A missing column is an error: Spark would otherwise read it as nulls
and silently produce incorrect reports.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampType,
)

from wardtally.functions.times import EPOCH, timestamp_ntz_literal
from wardtally.sources.editions import SnapshotStore
from wardtally.sources.files import Folder, join
from wardtally.sources.schemas import MOMENT, MONEY, NUMBER, TEXT, Table

# Expect one record per line, with quotes escaped by doubling. Malformed rows or mismatched headers fail the job.
_STRICT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def read_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read a table, selecting only the columns in its declared schema."""
    raw_df, parquet_path = _read_raw_table(spark, source, table)
    if parquet_path is None:
        return conform_to_schema(raw_df, table)
    return (
        spark.read.schema(table.schema)
        .parquet(parquet_path)
        .selectExpr(*table.schema.names)
    )


def read_whole_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read a table like `read_table`, but keep undeclared columns and the source column order."""
    raw_df, _ = _read_raw_table(spark, source, table)
    stored_types = _stored_types(raw_df.schema, table)
    return raw_df.withColumns(
        {
            field.name: _cast(field.name, stored_types[field.name], field.dataType)
            for field in table.schema
        }
    )


def table_path(spark: SparkSession, source: str, table: Table) -> str:
    """Resolve the path of a table's file or directory."""
    if name := _catalog_name(source, table):
        return (
            spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
            .filter("col_name = 'Location'")
            .tail(1)[0]
            .data_type
        )
    folder = Folder(spark, source)
    candidates = [f"{table.name}.parquet", f"{table.name}.csv"]
    name = next(filter(folder.exists, candidates), None)
    if name is None and (snapshot := SnapshotStore(spark, source).notes()):
        return table_path(
            spark,
            snapshot.get("borrowed", {}).get(
                table.name, join(source, snapshot["folder"])
            ),
            table,
        )
    return join(source, name or candidates[0])


def read_tables(spark: SparkSession, source: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from one source, in the order given."""
    return [read_table(spark, source, table) for table in tables]


def stream_table(
    spark: SparkSession, source: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of incoming Parquet files. The table may initially be empty."""
    # By default, Spark skips files more than a week older than the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name := _catalog_name(source, table):
        return conform_to_schema(reader.table(name), table)
    try:
        check_schema(
            spark.read.parquet(join(source, f"{table.name}.parquet")).schema, table
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # A streaming source rejects a single-file path, but the glob {name} matches both files and directories.
    glob_pattern = join(source, f"{{{table.name}.parquet}}")
    return reader.schema(table.schema).parquet(glob_pattern).select(*table.schema.names)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns from any connector (CSV, JDBC, a catalog) to match the declared schema."""
    stored_types = _stored_types(df.schema, table)
    return df.select(
        *(
            _cast(field.name, stored_types[field.name], field.dataType)
            for field in table.schema
        )
    )


def check_schema(stored_schema: StructType, table: Table) -> None:
    """Raise `SchemaError` unless every declared column exists and can be read losslessly as its declared type."""
    stored_types = _stored_types(stored_schema, table)
    mismatches = [
        f"{field.name} is {stored_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in table.schema
        if not _is_compatible_type(stored_types[field.name], field.dataType)
    ]
    if mismatches:
        raise SchemaError(
            f"Table {table.name} has columns of the wrong type: {'; '.join(mismatches)}"
        )


def _read_raw_table(
    spark: SparkSession, source: str, table: Table
) -> tuple[DataFrame, str | None]:
    """Read all columns of a table. For plain Parquet, also validate the schema and return the path, otherwise None."""
    if name := _catalog_name(source, table):
        return spark.table(name), None
    path = table_path(spark, source, table)
    if path.endswith(".csv"):
        return spark.read.options(**_STRICT_CSV_OPTIONS).csv(path), None
    raw_df = spark.read.parquet(path)
    check_schema(raw_df.schema, table)
    return raw_df, path


def _catalog_name(source: str, table: Table) -> str | None:
    scheme, _, database = str(source).partition(":")
    return f"{database}.{table.name}" if scheme == "catalog" and database else None


def _stored_types(stored_schema: StructType, table: Table) -> dict[str, DataType]:
    stored_types = {field.name.lower(): field.dataType for field in stored_schema}
    missing = [name for name in table.schema.names if name not in stored_types]
    if missing:
        raise SchemaError(
            f"Table {table.name} is missing columns: {', '.join(missing)}"
        )
    return stored_types


def _is_compatible_type(stored_type: DataType, declared_type: DataType) -> bool:
    if declared_type == MONEY and isinstance(stored_type, DecimalType):
        return (
            stored_type.scale == MONEY.scale
            and stored_type.precision <= MONEY.precision
        )
    if declared_type == NUMBER:
        return isinstance(stored_type, IntegralType)
    return stored_type == declared_type or (
        declared_type == MOMENT and stored_type == TimestampType()
    )


def _cast(name: str, stored_type: DataType, declared_type: DataType) -> Column:
    value = F.col(name)
    if stored_type == TimestampType():
        value = _to_utc_ntz(value)
    elif (stored_type, declared_type) == (TEXT, MOMENT):
        has_offset = value.rlike(r":.*[+-]\d")
        value = F.when(has_offset, _to_utc_ntz(value.cast(TimestampType()))).otherwise(
            value.cast(MOMENT)
        )
    return value.cast(declared_type).alias(name)


def _to_utc_ntz(timestamp: Column) -> Column:
    """Convert to TIMESTAMP_NTZ in UTC, as the tables require. A plain cast would use the session time zone."""
    return timestamp_ntz_literal(EPOCH) + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(timestamp)
