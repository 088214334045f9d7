"""Publish the 22 standard reports as one restartable job.

Each report is written under `_staging`, moved to its own directory and then given a `_FINISHED` marker. A resumed
run skips completed reports. Reports that need the same aggregates share one scan of the visits.
"""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial, reduce
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardtally.operators.tally import tally
from wardtally.plans.coverage import payers as by_payer
from wardtally.plans.coverage import shares
from wardtally.plans.demographics import costs
from wardtally.plans.readmissions import first_discharge
from wardtally.plans.revenue import summaries
from wardtally.plans.utilization import stays, volume
from wardtally.sources.files import Folder, join
from wardtally.sources.outputs import register_output, read_output_settings
from wardtally.sources.readers import read_tables
from wardtally.sources.schemas import ENCOUNTERS, PATIENTS, PAYERS, PROCEDURES
from wardtally.sources.scratch import materialize

log = logging.getLogger(__name__)

_COMPLETION_MARKER = "_FINISHED"


@dataclass(frozen=True)
class _ReportGroup:
    """Named reports derived from one base DataFrame, which is materialized once if `shared`."""

    basis: Callable[[], DataFrame]
    reports: dict[str, Callable[[DataFrame], DataFrame]]
    shared: bool = True


def publish_report_suite(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    days: int = 30,
    age_group: str = "31-40",
    threads: int = 6,
) -> DataFrame:
    """Write every standard report to `output`/NAME and return each report's name and stored `row_count`.

    Rerun with the same arguments to resume. An output directory is tied to one source and one set of
    parameters; use a new directory to publish newer data.
    """
    costs.check_age_group(age_group)
    tables = read_tables(spark, source, ENCOUNTERS, PATIENTS, PAYERS, PROCEDURES)
    as_of = as_of or _resolve_run_date(spark, output)
    parameters = {
        "source": join(source),
        "as_of": as_of.isoformat(),
        "days": days,
        "age_group": age_group,
    }
    folder = Folder(spark, register_output(spark, output, "report-suite", **parameters))
    groups = _build_report_groups(*tables, as_of, days, age_group)

    def prepare_pending_reports(
        group: _ReportGroup,
    ) -> list[tuple[str, Callable[[], DataFrame]]]:
        pending = [
            name
            for name in group.reports
            if not folder.exists(join(name, _COMPLETION_MARKER))
        ]
        if not pending:
            return []
        base_df = group.basis()
        if group.shared and len(pending) > 1:
            base_df = materialize(base_df, "report-basis")
        return [(name, partial(group.reports[name], base_df)) for name in pending]

    inherit_job_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(threads) as pool:
        prepared = pool.map(inherit_job_context(prepare_pending_reports), groups)
        futures = [
            pool.submit(inherit_job_context(_publish), folder, *report)
            for reports in prepared
            for report in reports
        ]
        for future in futures:
            future.result()
    return _count_report_rows(
        spark, folder, [name for group in groups for name in group.reports]
    )


def _build_report_groups(
    encounters: DataFrame,
    patients: DataFrame,
    payers: DataFrame,
    procedures: DataFrame,
    as_of: date,
    days: int,
    age_group: str,
) -> list[_ReportGroup]:
    age_kwargs = {"patients": patients, "as_of": as_of}
    return [
        _ReportGroup(
            lambda: encounters,
            {
                "patients_per_year": volume.patients_per_year,
                "admissions_per_year": first_discharge.admissions_per_year,
                "coverage_by_procedure": partial(
                    shares.coverage_by_procedure, procedures=procedures
                ),
                "age_group_drilldown": partial(
                    costs.age_group_drilldown, **age_kwargs, age_group=age_group
                ),
            },
            shared=False,
        ),
        _ReportGroup(
            partial(
                tally, encounters, "encounterclass", "description", "payer", "billed"
            ),
            {
                "revenue_by_class": summaries.revenue_by_class,
                "revenue_totals": summaries.revenue_totals,
                "revenue_by_description": summaries.revenue_by_description,
                "average_visit_cost": summaries.average_visit_cost,
                "average_cost_by_description": summaries.average_cost_by_description,
                "visit_reasons": volume.visit_reasons,
                "length_of_stay": stays.length_of_stay,
                "coverage_counts": shares.coverage_counts,
                "overall_coverage_percent": shares.overall_coverage_percent,
                "coverage_rate_by_payer": partial(
                    by_payer.coverage_rate_by_payer, payers=payers
                ),
                "covered_encounters_by_payer": partial(
                    by_payer.covered_encounters_by_payer, payers=payers
                ),
            },
        ),
        _ReportGroup(
            partial(tally, encounters, "patient"),
            {
                "distinct_patients": volume.distinct_patients,
                "cost_by_patient": partial(costs.cost_by_patient, **age_kwargs),
                "cost_by_age_group": partial(costs.cost_by_age_group, **age_kwargs),
                "cost_by_race": partial(costs.cost_by_race, patients=patients),
                "cost_by_gender": partial(costs.cost_by_gender, patients=patients),
            },
        ),
        _ReportGroup(
            partial(first_discharge.readmissions_per_patient, encounters, days),
            {
                "readmission_rate": first_discharge.rate_over_cases,
                "readmission_rate_by_age": partial(
                    first_discharge.rate_over_patients, **age_kwargs
                ),
            },
        ),
    ]


def _publish(folder: Folder, name: str, report: Callable[[], DataFrame]) -> None:
    attempt_id = f"{name}-{uuid4().hex}"
    report().write.parquet(join(folder.path, "_staging", attempt_id))
    # Object store renames are not atomic, so an interrupted run can leave a partial report. Keep it for inspection.
    if folder.exists(name):
        folder.move(name, join("_unfinished", attempt_id))
    folder.move(join("_staging", attempt_id), name)
    folder.create_text(join(name, _COMPLETION_MARKER), "")
    log.info("Published %s", join(folder.path, name))


def _resolve_run_date(spark: SparkSession, output: str | None) -> date:
    """Return today's UTC date, or the original date when resuming, so that all reports use the same patient ages."""
    settings = read_output_settings(spark, output) if output else {}
    return (
        date.fromisoformat(settings["as_of"])
        if "as_of" in settings
        else datetime.now(timezone.utc).date()
    )


def _count_report_rows(
    spark: SparkSession, folder: Folder, names: list[str]
) -> DataFrame:
    """Count the stored rows of all reports in one query, using an empty schema because no columns are needed."""
    report_dfs = [
        spark.read.schema(StructType())
        .parquet(join(folder.path, name))
        .select(F.lit(name).alias("report"), F.lit(1).alias("rows"))
        for name in names
    ]
    zero_counts = spark.range(1).select(
        F.explode(F.lit(names)).alias("report"), F.lit(0).alias("rows")
    )
    return (
        reduce(DataFrame.union, report_dfs, zero_counts)
        .groupBy("report")
        .agg(F.sum("rows").alias("row_count"))
    )
