"""Streaming aggregations for revenue by encounter class, monthly payer mix and daily visits.

Spark's state store holds the running totals. Each batch emits their updated values, so writes are idempotent.
The stored reports can be read while the streams run.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import day_of, month_of, days_interval, year_of
from wardtally.functions.visits import is_admission
from wardtally.operators.dimensions import select_dimension
from wardtally.operators.tally import total_amounts, with_measures, revenue_split
from wardtally.sources.files import join
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_table, stream_table
from wardtally.sources.schemas import ENCOUNTERS, PAYERS, RECORDED_ENCOUNTERS_SCHEMA
from wardtally.sources.stored_table import VersionedTable
from wardtally.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def read_revenue_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the current report written to `output` by `stream_revenue_by_class`."""
    return _get_revenue_table(spark, output).read()


def stream_revenue_by_class(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the revenue report by encounter class. Input rows are not deduplicated."""
    output = register_output(spark, output, "revenue-stream")
    table = _get_revenue_table(spark, output)
    visits = stream_table(spark, source, ENCOUNTERS, pace.files_per_batch)
    report_df = _aggregate_totals(with_measures(visits), "encounterclass").select(
        "*", *revenue_split()
    )
    run_stream(report_df, lambda rows, _: table.replace(rows), output, pace, "complete")
    return read_revenue_report(spark, output)


def read_payer_mix_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the current report written to `output` by `stream_payer_mix`, combining payers with the same name."""
    totals_df = _aggregate_totals(
        _get_monthly_payer_table(spark, output).read(), "month", "name"
    )
    count_columns = F.col("num_encounter").alias("total_encounter"), F.col(
        "num_covered"
    ).alias("covered_encounter")
    return totals_df.select("month", "name", *count_columns, *total_amounts())


def stream_payer_mix(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain visit counts, covered visit counts and amounts by month and payer. Visits are not deduplicated.

    Visits are aggregated by payer ID first, so only the totals are joined to the payer names.
    """
    output = register_output(spark, output, "payer-mix-stream")
    table = _get_monthly_payer_table(spark, output)
    payer_names_df = select_dimension(
        read_table(spark, source, PAYERS), "payer", "name"
    ).distinct()

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            batch_df.join(payer_names_df, "payer").withColumn("year", year_of("month")),
            ["year", "month", "payer"],
        )

    visits = stream_table(spark, source, ENCOUNTERS, pace.files_per_batch).filter(
        all_not_null("start", "payer")
    )
    totals_df = _aggregate_totals(
        with_measures(visits.withColumn("month", month_of("start"))), "month", "payer"
    )
    run_stream(totals_df, upsert_batch, output, pace, "update")
    return read_payer_mix_report(spark, output)


def read_daily_visits_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the current report written to `output` by `stream_daily_visits`."""
    return _days(spark, output).read().drop("year")


def stream_daily_visits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    late_days: int = 7,
) -> DataFrame:
    """Maintain daily counts of visits, admissions and visits recorded more than `late_days` after they ended.

    Visits are deduplicated by ID no matter how late a duplicate arrives, so the state store retains every ID.
    """
    output = register_output(spark, output, "daily-visits-stream", late_days=late_days)
    table = _days(spark, output)
    is_late = F.col("recorded_at") > F.coalesce("stop", "start") + days_interval(
        late_days
    )
    report_df = (
        stream_table(spark, source, RECORDED_ENCOUNTERS_SCHEMA, pace.files_per_batch)
        .filter(all_not_null("start"))
        .select(
            "id",
            day_of("start").alias("day"),
            is_admission().alias("admitted"),
            is_late.alias("late"),
        )
        .transform(_deduplicate_within_arrow_batches)
        .dropDuplicates(["id"])
        .groupBy("day")
        .agg(
            F.count("*").alias("num_encounter"),
            F.count_if("admitted").alias("num_admission"),
            F.count_if("late").alias("num_late"),
        )
        .withColumn("year", year_of("day"))
    )
    run_stream(
        report_df,
        lambda rows, _: table.upsert(rows, ["year", "day"]),
        output,
        pace,
        "update",
        large_state=True,
    )
    return read_daily_visits_report(spark, output)


def _deduplicate_within_arrow_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, so a heavily duplicated row does not skew the shuffle.

    Unlike the batch version, streaming `dropDuplicates` does no map-side deduplication.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def _aggregate_totals(measures_df: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures by `keys`.

    The measures are listed explicitly because the streaming state schema must stay stable across releases.
    """
    measure_columns = ("num_encounter", "num_covered", "sum_cost", "sum_coverage")
    return measures_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measure_columns)
    )


def _get_revenue_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = """encounterclass string, num_encounter bigint, cost double, coverage double,
        patient_payment double, cover_percent double"""
    return VersionedTable(spark, join(output, "report"), schema)


def _get_monthly_payer_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = """month date, payer string, name string, num_encounter bigint, num_covered bigint,
        sum_cost decimal(28,2), sum_coverage decimal(28,2), year bigint"""
    return VersionedTable(spark, join(output, "report"), schema, split_by="year")


def _days(spark: SparkSession, output: str) -> VersionedTable:
    schema = "day date, num_encounter bigint, num_admission bigint, num_late bigint, year bigint"
    return VersionedTable(spark, join(output, "report"), schema, split_by="year")
