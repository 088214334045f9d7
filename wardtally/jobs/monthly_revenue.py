"""Incrementally update a stored monthly revenue summary without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.fingerprints import fingerprint
from wardtally.functions.times import timestamp_ntz_literal, month_of
from wardtally.operators.tally import total_amounts, tally
from wardtally.period import FIRST_LOAD_END
from wardtally.sources.deliveries import FILE_DDL, inspect_files
from wardtally.sources.files import join
from wardtally.sources.outputs import register_output
from wardtally.sources.schemas import RECORDED_ENCOUNTERS_SCHEMA
from wardtally.sources.scratch import materialized, workspace
from wardtally.sources.stored_table import VersionedTable

_GROUP_KEYS = ["month", "encounterclass"]
_MEASURES = ["num_encounter", "sum_cost", "sum_coverage"]
_TOTALS_SCHEMA = "month date, encounterclass string, num_encounter bigint, sum_cost decimal(38,2), sum_coverage decimal(38,2)"
_SCHEMA = f"{_TOTALS_SCHEMA}, last_load bigint, num_added bigint"
_FILE_TOTALS_SCHEMA = f"is_early boolean, {_TOTALS_SCHEMA}"


class MonthlyRevenue:
    """Exact totals by month and encounter class. Load names are committed atomically with their rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _SCHEMA, split_by="month")
        self._files = VersionedTable(
            spark,
            join(path, "_files"),
            f"{FILE_DDL}, totals array<struct<{_FILE_TOTALS_SCHEMA}>>",
        )

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return self.table.notes().get("loads", [])

    def add(self, encounters: DataFrame, load_name: str) -> None:
        """Merge a load's visits into the monthly totals, unless that load is already committed."""
        self._merge(
            tally(encounters.withColumn("month", month_of("start")), *_GROUP_KEYS),
            load_name,
        )

    def add_new_files(
        self, source: str, cutoff: datetime, files_per_scan: int, allow_removed: bool
    ) -> None:
        """Ingest all rows from unprocessed visit files, regardless of their timestamps.

        The files and their totals are first recorded in the manifest under a delivery number, which also identifies the
        load, so an interrupted run neither loses nor duplicates data. The first delivery is split into two loads: rows
        recorded before `cutoff`, and the rest.
        """

        def aggregate_by_file(df: DataFrame) -> DataFrame:
            is_early = F.coalesce(
                F.col("recorded_at") < timestamp_ntz_literal(cutoff), F.lit(False)
            )
            checksum = fingerprint(
                "id",
                "start",
                "encounterclass",
                "total_claim_cost",
                "payer_coverage",
                "recorded_at",
            )
            df = df.withColumns({"is_early": is_early, "month": month_of("start")})
            totals = tally(
                df, "path", "is_early", *_GROUP_KEYS, also=[checksum.alias("content")]
            )
            totals_array = F.collect_list(
                F.struct("is_early", *_GROUP_KEYS, *_MEASURES)
            ).alias("totals")
            return totals.groupBy("path").agg(
                F.sum("content").alias("content"), totals_array
            )

        self._load_last_delivery(cutoff)
        with workspace() as materializer:
            manifest = self._files.read()
            files = inspect_files(
                manifest,
                source,
                RECORDED_ENCOUNTERS_SCHEMA,
                aggregate_by_file,
                materializer,
                files_per_scan,
                allow_removed,
            )
            if files is not None:
                files = materializer(
                    files.withColumn(
                        "totals", F.when(F.col("is_new"), F.col("totals"))
                    ),
                    "files",
                )
                delivery = self._files.notes().get("delivery", 0) + (
                    not files.filter("is_new").isEmpty()
                )
                self._files.replace(files, delivery=delivery)
        self._load_last_delivery(cutoff)

    def _load_last_delivery(self, cutoff: datetime) -> None:
        if not (delivery := self._files.notes().get("delivery")):
            return
        totals = self._files.read().select(F.inline("totals"))
        if delivery == 1:
            self._merge(totals.filter("is_early"), f"recorded before {cutoff}")
            totals = totals.filter("NOT is_early")
        self._merge(totals, f"delivery {delivery}")

    def _merge(self, totals: DataFrame, load_name: str) -> None:
        committed_loads = self.loads()
        if load_name in committed_loads:
            return
        totals = totals.select(
            *_GROUP_KEYS, *_MEASURES, F.col("num_encounter").alias("num_added")
        )
        with materialized(totals, "revenue-load") as new_totals:
            affected_months = self.table.parts_of(new_totals)
            existing_totals = self.table.read(affected_months).select(
                *_GROUP_KEYS, *_MEASURES, F.lit(0).alias("num_added")
            )
            merged = (
                existing_totals.unionByName(new_totals)
                .groupBy(*_GROUP_KEYS)
                .agg(*(F.sum(name).alias(name) for name in [*_MEASURES, "num_added"]))
                .withColumn("last_load", F.lit(len(committed_loads) + 1))
            )
            self.table.replace(
                merged, affected_months, loads=[*committed_loads, load_name]
            )

    def summary(self) -> DataFrame:
        """Return the stored totals. `num_added` is the number of visits added by the latest load."""
        num_added = F.when(
            F.col("last_load") == len(self.loads()), F.col("num_added")
        ).otherwise(0)
        return self.table.read().select(
            *_GROUP_KEYS,
            "num_encounter",
            num_added.alias("num_added"),
            *total_amounts(),
        )


def refresh_monthly_revenue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: datetime = FIRST_LOAD_END,
    files_per_scan: int = 5_000,
    allow_removed: bool = False,
) -> DataFrame:
    """Load the visits recorded before `cutoff`, then all others, and return the stored summary.

    Later runs on the same output ingest only new files, including any late-arriving or duplicate rows. Files that were
    only moved, copied, renamed or compacted are not counted again. If an ingested file's rows were changed or deleted,
    the job fails before adding anything; with `allow_removed`, deleted files remain in the totals. Refresh immediately
    before compacting: a compaction that includes unprocessed rows or coincides with a deletion is treated as a
    deletion plus a new delivery.
    """
    revenue = MonthlyRevenue(
        spark,
        register_output(spark, output, "monthly-revenue", cutoff=cutoff.isoformat()),
    )
    revenue.add_new_files(source, cutoff, files_per_scan, allow_removed)
    return revenue.summary()
