"""Apply the change data capture (CDC) feed of new, corrected and cancelled visits to a stored visit table.

Each stored row records the change that produced it, and cancelled visits are kept as tombstones. Late-arriving
changes therefore never overwrite newer ones, and batches can be replayed or applied out of order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.times import month_of
from wardtally.sources.files import join
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_table
from wardtally.sources.schemas import (
    ENCOUNTER_CHANGES_SCHEMA,
    ENCOUNTERS,
    VISIT_COLUMNS,
    VISIT_DDL,
)
from wardtally.sources.scratch import materialized
from wardtally.sources.stored_table import VersionedTable

_SCHEMA = f"{VISIT_DDL}, changed_at timestamp_ntz, change_id bigint, deleted boolean, month date"


class VisitStore:
    """Merge-on-read table with one row per visit id, partitioned by start month, plus a log of `pending` changes.

    A merge only appends each visit's latest change to the log, which is applied at read time. The log is compacted
    once it exceeds `compact_from` times the base table's row count, so each change costs a few row writes, amortized.
    """

    def __init__(self, spark: SparkSession, path: str, compact_from: float = 0.25):
        self.table = VersionedTable(spark, path, _SCHEMA, split_by="month")
        self.pending = VersionedTable(spark, join(path, "_pending"), _SCHEMA)
        self._compact_from = compact_from

    def seed(self, encounters: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists."""
        if self.table.exists():
            return
        cdc_defaults = {
            "changed_at": F.lit(None),
            "change_id": F.lit(None),
            "deleted": F.lit(False),
        }
        visits = encounters.select(*VISIT_COLUMNS).distinct()
        self.table.append(
            visits.withColumns({**cdc_defaults, "month": month_of("start")})
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply each visit's latest insert, update or delete if it is newer than the stored version."""
        if not self.table.exists():
            raise RuntimeError("Seed the visit table before merging changes into it")
        latest_changes = get_latest_changes(
            changes, *(name for name in VISIT_COLUMNS if name != "id")
        )
        new_changes = latest_changes.join(
            self.pending.read(), "change_id", "left_anti"
        ).withColumn("month", month_of("start"))
        base_row_count = (
            self.pending.notes().get("table_rows") or self.table.read().count()
        )
        self.pending.append(new_changes, table_rows=base_row_count)
        if self.pending.read().count() > self._compact_from * base_row_count:
            self.compact()

    def compact(self) -> None:
        """Upsert pending changes into the affected partitions. If interrupted, they stay pending and are safe to replay."""
        with materialized(self._overlay()[0], "changes") as updates:
            self.table.upsert(updates, ["id"])
        self.pending.replace(self.pending.read().limit(0), table_rows=None)

    def visits(self) -> DataFrame:
        """Return the current, non-deleted visits. `last_change_id` is null for visits that never changed."""
        updates, base = self._overlay()
        current_visits = (
            base.join(updates, "id", "left_anti")
            .unionByName(updates)
            .filter(~F.col("deleted"))
        )
        return current_visits.select(
            *VISIT_COLUMNS, F.col("change_id").alias("last_change_id")
        )

    def _overlay(self) -> tuple[DataFrame, DataFrame]:
        """Return the latest pending rows that supersede the base table, along with the base table.

        Reading the pending log before the base table makes this safe during a concurrent compaction.
        """
        pending = self.pending.read()
        base = self.table.read()
        version = F.struct("changed_at", "change_id")
        latest_pending = (
            pending.groupBy("id")
            .agg(F.max_by(F.struct(*pending.columns), version).alias("row"))
            .select("row.*")
        )
        applied_versions = (
            base.filter(F.col("change_id").isNotNull())
            .select("id", version)
            .toDF("applied_id", "applied")
        )
        is_stale = (F.col("id") == F.col("applied_id")) & (version <= F.col("applied"))
        return latest_pending.join(applied_versions, is_stale, "left_anti"), base


def merge_encounter_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Seed the visit table if needed, merge the change feed into it, and return the current visits."""
    store = VisitStore(spark, register_output(spark, output, "visit-table"))
    store.seed(read_table(spark, source, ENCOUNTERS))
    store.merge(read_table(spark, source, ENCOUNTER_CHANGES_SCHEMA))
    return store.visits()


def get_latest_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return each visit's latest change by `changed_at`, then `change_id`, with `columns` and a `deleted` flag.

    Supports streaming DataFrames.
    """
    change = F.struct(
        "changed_at", "change_id", (F.col("op") == "delete").alias("deleted"), *columns
    )
    return (
        changes.groupBy("id")
        .agg(F.max(change).alias("change"))
        .select("id", "change.*")
    )
