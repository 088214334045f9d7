"""Keep the full version history of each visit (SCD Type 2), so published figures can be restated at any point in time."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.times import epoch_micros, timestamp_ntz_literal, year_of
from wardtally.operators.timeline import Timeline
from wardtally.operators.versions import visit_versions
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_tables
from wardtally.sources.schemas import (
    ENCOUNTER_CHANGES_SCHEMA,
    RECORDED_ENCOUNTERS_SCHEMA,
    VISIT_COLUMNS,
    VISIT_DDL,
)
from wardtally.sources.stored_table import VersionedTable

_SCHEMA = f"""{VISIT_DDL}, last_change_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz,
    deleted boolean, year bigint"""


class VisitHistory:
    """Visit versions with their validity intervals, partitioned by the year of `valid_from`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _SCHEMA, split_by="year")

    def replace(self, encounters: DataFrame, changes: DataFrame) -> None:
        """Overwrite the full history. A version superseded immediately, or before it was recorded, is never valid."""
        newest_first = {
            "is_recorded": F.col("change_id").isNull().cast("int"),
            "age": -epoch_micros("dated"),
            "number": F.bitwise_not(F.zeroifnull("change_id")),
        }
        versions = visit_versions(encounters, changes).withColumns(newest_first)
        with_valid_to = (
            Timeline.of(versions, ["id"], list(newest_first))
            .previous(valid_to=F.col("dated"))
            .rows()
        )
        history = with_valid_to.withColumnsRenamed(
            {"change_id": "last_change_id", "dated": "valid_from"}
        )
        self.table.replace(history.withColumn("year", year_of("valid_from")))

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the visits as of a UTC timestamp, using only a filter that prunes the partitions of later years."""
        timestamp_lit = timestamp_ntz_literal(timestamp)
        is_valid = (F.col("valid_from") <= timestamp_lit) & (
            F.col("valid_to").isNull() | (F.col("valid_to") > timestamp_lit)
        )
        snapshot = self.table.read().filter(
            (F.col("year") <= timestamp.year) & is_valid & ~F.col("deleted")
        )
        return snapshot.select(
            *VISIT_COLUMNS, "last_change_id", "valid_from", "valid_to"
        )


def visit_history_as_of(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the full visit history and return a point-in-time snapshot at `as_of` (default: now)."""
    history = VisitHistory(spark, register_output(spark, output, "visit-history"))
    history.replace(
        *read_tables(
            spark, source, RECORDED_ENCOUNTERS_SCHEMA, ENCOUNTER_CHANGES_SCHEMA
        )
    )
    return history.as_of(as_of or datetime.now(timezone.utc).replace(tzinfo=None))
