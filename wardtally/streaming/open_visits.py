"""Maintain a table of open visits (started but not ended) from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.times import year_of
from wardtally.jobs.changes import get_latest_changes
from wardtally.sources.files import join
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_table, stream_table
from wardtally.sources.schemas import ENCOUNTER_CHANGES_SCHEMA, ENCOUNTERS
from wardtally.sources.stored_table import VersionedTable
from wardtally.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_OUTPUT_COLUMNS = ["patient", "start", "encounterclass"]


def get_open_visits_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table that `stream_open_visits` maintains in `output`. It can be read while the stream runs."""
    schema = """id string, patient string, start timestamp_ntz, encounterclass string, last_change_id bigint,
        year bigint"""
    return VersionedTable(spark, join(output, "open_visits"), schema, split_by="year")


def stream_open_visits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load the initial open visits from `encounters`, then apply inserts, updates and deletes from the change feed.

    The state store holds the latest change for every changed visit, including closed and cancelled ones, so an
    out-of-order change cannot reopen a visit.
    """
    output = register_output(spark, output, "open-visits-stream")
    table = get_open_visits_table(spark, output)
    is_open = F.col("start").isNotNull() & F.col("stop").isNull()
    year = year_of("start")
    if not table.exists():
        initial_df = (
            read_table(spark, source, ENCOUNTERS)
            .filter(is_open)
            .select("id", *_OUTPUT_COLUMNS)
            .distinct()
        )
        table.append(
            initial_df.withColumns({"last_change_id": F.lit(None), "year": year})
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, ["id"], keep=is_open & ~F.col("deleted"))

    latest_changes_df = get_latest_changes(
        stream_table(spark, source, ENCOUNTER_CHANGES_SCHEMA, pace.files_per_batch),
        *_OUTPUT_COLUMNS,
        "stop"
    )
    updates_df = latest_changes_df.withColumns(
        {"last_change_id": F.col("change_id"), "year": year}
    )
    run_stream(updates_df, upsert_batch, output, pace, "update", large_state=True)
    return table.read().drop("year")
