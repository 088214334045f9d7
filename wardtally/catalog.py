"""Registry of reports, jobs and streams by name. Each takes a SparkSession and a source and returns a DataFrame."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from wardtally import reports
from wardtally.jobs.active_patients import approx_active_patients
from wardtally.jobs.audit import audit_table_columns
from wardtally.jobs.changes import merge_encounter_changes
from wardtally.jobs.consolidation import consolidate_visit_sources
from wardtally.jobs.drift import monitor_visit_drift
from wardtally.jobs.extract import load_encounter_extract
from wardtally.jobs.ledger import post_billing_ledger
from wardtally.jobs.monthly_revenue import refresh_monthly_revenue
from wardtally.jobs.patient_export import export_patient_records
from wardtally.jobs.report_suite import publish_report_suite
from wardtally.jobs.research_extract import publish_research_extract
from wardtally.jobs.retention import archive_inactive_patients
from wardtally.jobs.validation import validate_encounters
from wardtally.jobs.visit_facts import publish_visit_facts
from wardtally.jobs.visit_history import visit_history_as_of
from wardtally.streaming.open_visits import stream_open_visits
from wardtally.streaming.procedure_matching import stream_procedure_matching
from wardtally.streaming.readmission_alerts import stream_readmission_alerts
from wardtally.streaming.totals import (
    stream_daily_visits,
    stream_payer_mix,
    stream_revenue_by_class,
)

REPORTS = [
    value
    for value in vars(reports).values()
    if isfunction(value) and value.__module__ == reports.__name__
]
JOBS = [
    publish_report_suite,
    publish_visit_facts,
    load_encounter_extract,
    audit_table_columns,
    validate_encounters,
    merge_encounter_changes,
    consolidate_visit_sources,
    visit_history_as_of,
    publish_research_extract,
    refresh_monthly_revenue,
    approx_active_patients,
    archive_inactive_patients,
    export_patient_records,
    monitor_visit_drift,
    post_billing_ledger,
]
STREAMS = [
    stream_revenue_by_class,
    stream_payer_mix,
    stream_daily_visits,
    stream_readmission_alerts,
    stream_procedure_matching,
    stream_open_visits,
]

CATALOG: dict[str, Callable[..., DataFrame]] = {
    entry.__name__: entry for entry in REPORTS + JOBS + STREAMS
}
