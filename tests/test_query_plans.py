"""Check that physical query plans scale to large tables."""

import re

import pytest

from tests.support.checks import assert_same_rows, get_query_plan, collect_rows
from wardtally import reports
from wardtally.catalog import REPORTS
from wardtally.sources.readers import read_table
from wardtally.sources.schemas import ENCOUNTERS, PROCEDURES


def find_visit_scans(plan):
    """Return the columns and pushed filters of each scan of the encounters table."""
    scans = re.findall(
        r"encounters\.parquet\]\n(?:PushedFilters: (.*)\n)?ReadSchema: struct<(.*)>",
        plan,
    )
    return [
        (set(re.findall(r"(\w+):", columns)), filters) for filters, columns in scans
    ]


@pytest.mark.parametrize("report", REPORTS)
def test_no_cross_join_python_udf_or_forced_broadcast(
    spark, empty, as_if_large, report
):
    plan = get_query_plan(report(spark, empty))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|BroadcastExchange", plan
    )


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (reports.distinct_patients, {"patient"}),
        (reports.average_visit_cost, {"total_claim_cost"}),
        (reports.coverage_counts, {"payer_coverage"}),
        (reports.coverage_by_procedure, {"id", "payer_coverage"}),
        (reports.covered_encounters_by_payer, {"payer", "payer_coverage"}),
        (reports.length_of_stay, {"start", "stop", "description"}),
        (
            reports.revenue_by_class,
            {"encounterclass", "total_claim_cost", "payer_coverage"},
        ),
        (reports.cost_by_age_group, {"patient", "total_claim_cost", "payer_coverage"}),
    ],
)
def test_single_scan_with_column_pruning(spark, sample, report, columns):
    assert [
        scan[0] for scan in find_visit_scans(get_query_plan(report(spark, sample)))
    ] == [columns]


@pytest.mark.parametrize(
    "report",
    [
        reports.readmission_rate,
        reports.readmission_rate_by_age,
        reports.readmissions_per_patient,
        reports.time_to_readmission_curve,
        reports.length_of_stay_distribution,
        reports.cost_concentration,
        reports.claim_audit_sample,
    ],
)
def test_self_join_reuses_exchange(spark, sample, as_if_large, report):
    result = report(spark, sample)
    result.collect()
    final_plan = get_query_plan(result).partition("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan


@pytest.mark.parametrize(
    "report", [reports.revenue_by_description, reports.claim_outliers]
)
def test_billed_visit_filter_is_pushed_down(spark, sample, report):
    scans = find_visit_scans(get_query_plan(report(spark, sample)))
    assert scans and all(
        "GreaterThan(total_claim_cost,0.00)" in filters for _, filters in scans
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.top_out_of_pocket_patients,
        reports.top_procedures_by_age_group,
        reports.claim_audit_sample,
    ],
)
def test_rank_limit_is_applied_before_shuffle(spark, sample, report):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(report(spark, sample))
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.care_transitions,
        reports.payer_spells,
        reports.frequent_emergency_patients,
        reports.follow_up_after_discharge,
        reports.readmission_after_every_discharge,
    ],
)
def test_windows_partition_hot_patients_by_slice(spark, awkward, as_if_large, report):
    secondary_keys = re.findall(
        r"windowspecdefinition\(patient#\d+, (\w+)",
        get_query_plan(report(spark, awkward)),
    )
    assert set(secondary_keys) == {"_slice"}


@pytest.mark.parametrize(
    "report",
    [
        reports.care_transitions,
        reports.payer_spells,
        reports.follow_up_after_discharge,
        reports.revenue_by_procedure,
    ],
)
def test_no_extra_scans_after_hot_key_detection(spark, awkward, as_if_large, report):
    result = report(spark, awkward)
    result.collect()
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    scans = re.findall(r"FileScan parquet \[(\w+)", final_plan)
    assert (
        len([first_column for first_column in scans if first_column != "encounter"])
        == 1
        >= scans.count("encounter")
    )


def test_bucketed_catalog_tables_join_without_shuffle(spark, sample, as_if_large):
    spark.sql("CREATE DATABASE bucketed")
    for table, key in ((ENCOUNTERS, "id"), (PROCEDURES, "encounter")):
        read_table(spark, sample, table).write.bucketBy(8, key).saveAsTable(
            f"bucketed.{table.name}"
        )
    for report in (
        reports.coverage_by_procedure,
        reports.revenue_by_procedure,
        reports.claim_audit_sample,
    ):
        result = report(spark, "catalog:bucketed")
        assert not re.search(
            r"hashpartitioning\((id|encounter)#", get_query_plan(result)
        )
        assert_same_rows(collect_rows(result), collect_rows(report(spark, sample)))
