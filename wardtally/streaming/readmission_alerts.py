"""Emit one alert for each admission that starts soon after a previous discharge of the same patient.

A stream-stream join would pair all stays of the placeholder patient and hold them in one task's state. Instead,
admission and discharge events are stored partitioned by month. Each batch reads only the months and patients it
can affect and matches them with the as-of operator, so the two stays may arrive in either order, with any delay.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import month_of, days_interval
from wardtally.functions.visits import is_admission
from wardtally.operators.asof import with_nearest_event
from wardtally.sources.files import join
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import stream_table
from wardtally.sources.schemas import ENCOUNTERS
from wardtally.sources.stored_table import VersionedTable
from wardtally.streaming.history import read_history_for_batch
from wardtally.streaming.months import expand_months
from wardtally.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


class ReadmissionAlerts:
    """Maintains readmission alerts and the full history of admission and discharge events in `output`."""

    def __init__(self, spark: SparkSession, output: str, days: int = 30):
        self._days = days
        self._movements = VersionedTable(
            spark,
            join(output, "movements"),
            "id string, patient string, is_stop boolean, moment timestamp_ntz, month date",
            split_by="month",
            sorted_by="patient",
        )
        self._alerts = VersionedTable(
            spark,
            join(output, "alerts"),
            "id string, patient string, readmission_date timestamp_ntz, discharge_date timestamp_ntz, month date",
            split_by="month",
            sorted_by="patient",
        )

    def read(self) -> DataFrame:
        """Return one row per readmission, with the latest preceding discharge."""
        grouped_alerts = self._alerts.read().groupBy(
            "id", "patient", "readmission_date"
        )
        return grouped_alerts.agg(F.max("discharge_date").alias("discharge_date"))

    def add(self, events_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch from `build_admission_events`.

        Only new alerts and corrections are written. A correction always has a later discharge date, so it can be
        appended without replacing anything. Events are committed last, with the batch ID. A batch that failed
        before that commit is retried against the same history without duplicating alerts; a committed one is skipped.
        """
        if batch_id <= self._movements.notes().get("batch", -1):
            return
        affected_months = expand_months(
            self._movements.parts_of(events_df), days_after=self._days
        )
        if not affected_months:
            return
        history_df = read_history_for_batch(
            self._movements,
            expand_months(affected_months, days_before=self._days),
            events_df,
        )
        candidate_alerts_df = self._alerts_among(
            events_df.unionByName(history_df)
        ).filter(F.col("month").isin(*affected_months))
        existing_alerts_df = read_history_for_batch(
            self._alerts, affected_months, events_df
        )
        self._alerts.append(
            candidate_alerts_df.join(
                existing_alerts_df, ["id", "discharge_date"], "left_anti"
            )
        )
        self._movements.append(events_df.distinct(), batch=batch_id)

    def _alerts_among(self, events_df: DataFrame) -> DataFrame:
        is_discharge = F.col("is_stop")
        event_time = F.col("moment")
        return (
            with_nearest_event(
                events_df,
                "discharge_date",
                F.when(is_discharge, event_time),
                "<=",
                F.when(~is_discharge, event_time),
            )
            .filter(event_time <= F.col("discharge_date") + days_interval(self._days))
            .withColumnRenamed("moment", "readmission_date")
        )


def build_admission_events(encounters: DataFrame) -> DataFrame:
    """Explode admissions into start and stop events, each with its own month. Drop null patients and timestamps."""
    return (
        encounters.filter(is_admission() & all_not_null("patient"))
        .select(
            "id",
            "patient",
            F.posexplode(F.array("start", "stop")).alias("is_stop", "moment"),
        )
        .filter(all_not_null("moment"))
        .withColumns({"is_stop": F.col("is_stop") == 1, "month": month_of("moment")})
    )


def stream_readmission_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    days: int = 30,
) -> DataFrame:
    """Alert on each readmission within `days` of a previous discharge, as soon as both records have arrived."""
    output = register_output(spark, output, "alerts-stream", days=days)
    alerts = ReadmissionAlerts(spark, output, days)
    visits = stream_table(spark, source, ENCOUNTERS, pace.files_per_batch)
    run_stream(build_admission_events(visits), alerts.add, output, pace)
    return alerts.read()
