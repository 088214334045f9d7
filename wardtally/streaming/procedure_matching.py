"""Match streaming procedures to visits, regardless of arrival order.

Spark's stream-stream outer join needs a watermark to emit unmatched rows, which would drop late data. Instead,
both streams feed one query, and visits and pending procedures are stored partitioned by recorded month.
Each batch reads history only for its own encounters in nearby months. The history is append-only: a procedure is
written once when it becomes pending and again when it is matched.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.times import month_of, days_interval
from wardtally.operators.skew import skew_join
from wardtally.sources.files import join
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import stream_table
from wardtally.sources.schemas import (
    RECORDED_ENCOUNTERS_SCHEMA,
    RECORDED_PROCEDURES_SCHEMA,
)
from wardtally.sources.scratch import materialized
from wardtally.sources.stored_table import VersionedTable
from wardtally.streaming.history import read_history_for_batch
from wardtally.streaming.months import expand_months
from wardtally.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_COUNT_COLUMNS = ["num_matched", "num_unmatched", "num_covered"]


class ProcedureMatcher:
    """Maintains the visit history, unmatched procedures and match counts in `output`."""

    def __init__(self, spark: SparkSession, output: str, days: int = 30):
        self._days = days
        common_ddl = "encounter string, recorded_at timestamp_ntz, month date"
        self._visits, self._waiting = (
            VersionedTable(
                spark,
                join(output, name),
                f"{common_ddl}, {extra_ddl}",
                split_by="month",
                sorted_by="encounter",
            )
            for name, extra_ddl in [
                ("visits", "covered boolean"),
                ("unmatched", "description string, matched boolean"),
            ]
        )
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self._counts = VersionedTable(
            spark, join(output, "counts"), f"description string, {counts_ddl}"
        )

    def counts(self) -> DataFrame:
        """Return the matched, unmatched and covered row counts per procedure."""
        return self._counts.read()

    def unmatched(self) -> DataFrame:
        """Return the procedure rows that do not yet have a visit recorded within the matching window."""
        return _get_pending_procedures(self._waiting.read()).select(
            "encounter", "description", "recorded_at"
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch from `union_visits_and_procedures`.

        Each table records the batch ID with its commit. Pending procedures are committed last, so a partially
        applied batch is retried from the same input and writes only to the remaining tables.
        """
        if _is_batch_committed(self._waiting, batch_id):
            return
        visits = batch_df.filter("is_visit").select(*self._visits.schema.names)
        procedures = batch_df.filter(~F.col("is_visit")).select(
            "encounter", "recorded_at", "month", "description"
        )
        months_near_procedures, months_near_visits = (
            expand_months(self._visits.parts_of(df), self._days, self._days)
            for df in (procedures, visits)
        )
        known_visits_df = visits.unionByName(
            read_history_for_batch(self._visits, months_near_procedures, procedures)
        )
        pending_df = _get_pending_procedures(
            read_history_for_batch(self._waiting, months_near_visits, visits)
        ).withColumn("waited", F.lit(True))
        candidates_df = pending_df.unionByName(
            procedures.withColumn("waited", F.lit(False))
        )

        with materialized(
            self._match(candidates_df, known_visits_df), "matches"
        ) as match_results_df:
            if not _is_batch_committed(self._counts, batch_id):
                self._counts.replace(
                    self._counts_after(match_results_df), batch=batch_id
                )
            if not _is_batch_committed(self._visits, batch_id):
                self._visits.append(visits, batch=batch_id)
            self._waiting.append(
                match_results_df.filter(F.col("matched") == F.col("waited")),
                batch=batch_id,
            )

    def _match(self, procedures: DataFrame, visits: DataFrame) -> DataFrame:
        visits = visits.select(
            "encounter", F.col("recorded_at").alias("visit_recorded_at"), "covered"
        )
        joined_df = skew_join(
            procedures, visits.dropDuplicates(["encounter"]), ["encounter"], "left"
        )
        is_within_window = F.abs(
            F.col("recorded_at") - F.col("visit_recorded_at")
        ) <= days_interval(self._days)
        return joined_df.withColumn(
            "matched", F.coalesce(is_within_window, F.lit(False))
        )

    def _counts_after(self, match_results_df: DataFrame) -> DataFrame:
        is_matched = F.col("matched")
        deltas_df = match_results_df.groupBy("description").agg(
            F.count_if(is_matched).alias("num_matched"),
            (F.count_if(~is_matched) - F.count_if("waited")).alias("num_unmatched"),
            F.count_if(is_matched & F.col("covered")).alias("num_covered"),
        )
        combined_df = self._counts.read().unionByName(deltas_df)
        return combined_df.groupBy("description").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )


def union_visits_and_procedures(
    encounters: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Union visits and procedures, with an `is_visit` flag to distinguish them."""
    is_covered = (F.col("payer_coverage") > 0).alias("covered")
    visits = encounters.select(
        F.col("id").alias("encounter"), "recorded_at", is_covered
    )
    return (
        visits.withColumn("is_visit", F.lit(True))
        .unionByName(
            procedures.withColumn("is_visit", F.lit(False)), allowMissingColumns=True
        )
        .withColumn("month", month_of("recorded_at"))
    )


def stream_procedure_matching(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    days: int = 30,
) -> DataFrame:
    """Count matched and unmatched rows per procedure. A row matches if its visit was recorded within `days` of it."""
    output = register_output(spark, output, "matching-stream", days=days)
    matcher = ProcedureMatcher(spark, output, days)
    encounters = stream_table(
        spark, source, RECORDED_ENCOUNTERS_SCHEMA, pace.files_per_batch
    )
    procedures = stream_table(
        spark, source, RECORDED_PROCEDURES_SCHEMA, pace.files_per_batch
    )
    run_stream(
        union_visits_and_procedures(encounters, procedures), matcher.add, output, pace
    )
    return matcher.counts()


def _get_pending_procedures(history_df: DataFrame) -> DataFrame:
    matched_keys_df = (
        history_df.filter("matched").select("encounter", "recorded_at").distinct()
    )
    return (
        history_df.filter(~F.col("matched"))
        .join(matched_keys_df, ["encounter", "recorded_at"], "left_anti")
        .drop("matched")
    )


def _is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    return batch_id <= table.notes().get("batch", -1)
