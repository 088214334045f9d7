"""Apply a retention policy across all tables by archiving patients with no activity since a cutoff."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.fingerprints import fingerprint
from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import timestamp_ntz_literal
from wardtally.jobs.extract import parse_lines
from wardtally.operators.dimensions import select_dimension
from wardtally.operators.skew import lookup_join
from wardtally.period import RETAINED_FROM
from wardtally.plans.identity.links import linked_people
from wardtally.sources.editions import SnapshotStore, write_partitions_as_tables
from wardtally.sources.files import join
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_whole_table
from wardtally.sources.schemas import (
    ENCOUNTER_CHANGES_SCHEMA,
    ENCOUNTER_EXTRACT_SCHEMA,
    PATIENT_LINKS_SCHEMA,
    PATIENTS,
    PAYERS,
    RECORDED_ENCOUNTERS_SCHEMA,
    RECORDED_PROCEDURES_SCHEMA,
)
from wardtally.sources.scratch import Materializer, workspace

# Each table with the key columns that reference a patient, a visit or an extract line.
_REFERENCES = [
    (RECORDED_ENCOUNTERS_SCHEMA, {"patient": "patient", "id": "visit"}),
    (ENCOUNTER_CHANGES_SCHEMA, {"patient": "patient", "id": "visit"}),
    (ENCOUNTER_EXTRACT_SCHEMA, {"line_id": "line"}),
    (RECORDED_PROCEDURES_SCHEMA, {"encounter": "visit"}),
    (PATIENTS, {"id": "patient"}),
    (PATIENT_LINKS_SCHEMA, {"patient": "patient", "same_as": "patient"}),
    (PAYERS, {}),
]
_ARCHIVE, _FLAG = "archive", "row_is_archived"


def archive_inactive_patients(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: datetime = RETAINED_FROM,
) -> DataFrame:
    """Split every table into retained and archived rows, and return both row counts per table.

    A person is inactive if the latest visit, change or clinic extract line across their linked records predates
    `cutoff`; people with no timestamps are retained. A visit is inactive if every patient it has ever referenced is
    inactive. A row is archived if it references an inactive patient or visit. `output` can then be read as a source of
    the retained rows, and `get_archive_path` locates the archived ones. The input is not modified, and a rerun replaces
    both outputs.
    """
    snapshots = SnapshotStore(
        spark, register_output(spark, output, "retention", cutoff=cutoff.isoformat())
    )
    tables = {
        table.name: read_whole_table(spark, source, table) for table, _ in _REFERENCES
    }
    staging_path = snapshots.draft()
    with workspace() as materializer:
        inactive_keys = _find_inactive_keys(tables, cutoff, materializer)
        for table, references in _REFERENCES:
            flagged = _flag_inactive_rows(
                tables[table.name],
                {
                    column: inactive_keys[entity]
                    for column, entity in references.items()
                },
            )
            write_partitions_as_tables(
                flagged,
                _FLAG,
                staging_path,
                {"false": table.name, "true": join(_ARCHIVE, table.name)},
            )

    def read_staged_tables(*subdirs: str) -> dict[str, DataFrame]:
        paths = {
            name: join(staging_path, *subdirs, f"{name}.parquet") for name in tables
        }
        return {
            name: spark.read.schema(df.schema).parquet(paths[name])
            for name, df in tables.items()
        }

    retained = read_staged_tables()
    archived = read_staged_tables(_ARCHIVE)
    check_archive_split(tables, retained, archived)
    snapshots.publish(staging_path)
    return reduce(
        DataFrame.union,
        (_counts(name, retained[name], archived[name]) for name in tables),
    )


def get_archive_path(spark: SparkSession, output: str) -> str:
    """Return the directory of archived tables, which reports can read like any other source."""
    return join(SnapshotStore(spark, output).current(), _ARCHIVE)


def check_archive_split(
    original: dict[str, DataFrame],
    retained: dict[str, DataFrame],
    archived: dict[str, DataFrame],
) -> None:
    """Raise unless each table's retained and archived rows reconcile with the original, including duplicates."""
    signed_checksums = (
        df.agg(F.lit(name), sign * fingerprint(*_quote_column_names(df)))
        for tables, sign in ((original, 1), (retained, -1), (archived, -1))
        for name, df in tables.items()
    )
    mismatch_flags = (
        reduce(DataFrame.union, signed_checksums)
        .toDF("table", "left")
        .groupBy("table")
        .agg(F.sum("left") != 0)
    )
    if mismatched_tables := sorted(
        name for name, is_mismatched in mismatch_flags.collect() if is_mismatched
    ):
        raise RuntimeError(
            f"Rows were lost, changed or repeated in {', '.join(mismatched_tables)}"
        )


def _find_inactive_keys(
    tables: dict[str, DataFrame], cutoff: datetime, materializer: Materializer
) -> dict[str, DataFrame]:
    """Return the inactive patient, visit and line IDs as materialized single-column DataFrames."""
    columns = ["id", "patient", F.greatest("start", "stop").alias("seen")]
    lines = materializer(
        parse_lines(tables[ENCOUNTER_EXTRACT_SCHEMA.name])
        .filter("status = 'ok'")
        .select("line_id", *columns),
        "clinic-visits",
    )
    activity_dfs = [
        tables[table.name].select(*columns)
        for table in (RECORDED_ENCOUNTERS_SCHEMA, ENCOUNTER_CHANGES_SCHEMA)
    ]
    activity = reduce(DataFrame.union, activity_dfs, lines.drop("line_id")).filter(
        all_not_null("patient")
    )

    last_seen = (
        select_dimension(tables[PATIENTS.name], "patient")
        .distinct()
        .join(
            linked_people(tables[PATIENT_LINKS_SCHEMA.name], tables[PATIENTS.name]),
            "patient",
            "left",
        )
        .join(
            activity.groupBy("patient").agg(F.max("seen").alias("seen")),
            "patient",
            "left",
        )
    )
    last_seen = materializer(
        last_seen.select(
            "patient", F.coalesce("person_id", "patient").alias("person"), "seen"
        ),
        "last-seen",
    )
    inactive_people = (
        last_seen.groupBy("person")
        .agg(F.max("seen").alias("seen"))
        .filter(F.col("seen") < timestamp_ntz_literal(cutoff))
    )
    patients = materializer(
        lookup_join(last_seen, inactive_people, ["person"], "left_semi").select(
            "patient"
        ),
        "inactive-patients",
    )
    visits = (
        _flag_inactive_rows(activity.drop("seen"), {"patient": patients})
        .groupBy("id")
        .agg(F.bool_and(_FLAG).alias(_FLAG))
    )
    visits = materializer(visits.filter(_FLAG).select("id"), "inactive-visits")
    lines = (
        _flag_inactive_rows(lines, {"patient": patients, "id": visits})
        .filter(_FLAG)
        .select("line_id")
    )
    return {
        "patient": patients,
        "visit": visits,
        "line": materializer(lines, "inactive-lines"),
    }


def _flag_inactive_rows(
    df: DataFrame, inactive_keys: dict[str, DataFrame]
) -> DataFrame:
    """Flag rows where any column in `inactive_keys` matches one of the keys given for that column."""
    flagged = df.withColumn(_FLAG, F.lit(False))
    for column, keys in inactive_keys.items():
        match_column = f"{_FLAG}_by_{column}"
        joined = lookup_join(
            flagged,
            keys.toDF(column).withColumn(match_column, F.lit(True)),
            [column],
            "left",
            like=df,
        )
        flagged = joined.withColumn(
            _FLAG, F.col(_FLAG) | F.isnotnull(match_column)
        ).drop(match_column)
    return flagged.select(*_quote_column_names(df), _FLAG)


def _quote_column_names(df: DataFrame) -> list[str]:
    return [f"`{name}`" for name in df.columns]


def _counts(table_name: str, retained: DataFrame, archived: DataFrame) -> DataFrame:
    flags = retained.select(F.lit(False).alias(_FLAG)).union(
        archived.select(F.lit(True))
    )
    counts = F.count_if(~F.col(_FLAG)).alias("num_kept"), F.count_if(_FLAG).alias(
        "num_archived"
    )
    return flags.agg(F.lit(table_name).alias("table_name"), *counts)
