"""Reconciliation tests for reports that compute the same metric in different ways."""

from datetime import date
from itertools import accumulate

import pytest

from tests.support.checks import assert_same_rows, collect_rows, settings, query_duckdb
from tests.support.period import AS_OF_DATE
from wardtally import reports
from wardtally.plans.coverage.spells import payer_spells
from wardtally.plans.readmissions.every_discharge import (
    readmission_after_every_discharge,
)
from wardtally.plans.revenue.summaries import revenue_by_class
from wardtally.plans.utilization.stays import daily_inpatient_census
from wardtally.sources.readers import read_table
from wardtally.sources.schemas import ENCOUNTERS


@pytest.fixture
def total(spark, awkward):
    def sum_column(report, column):
        return sum(row[column] or 0 for row in report(spark, awkward).collect())

    return sum_column


def test_revenue_by_class_and_cube_match_revenue_totals(spark, awkward, total):
    total_cost = total(reports.revenue_totals, "cost")
    assert total(reports.revenue_by_class, "cost") == pytest.approx(total_cost)
    cost_by_grain_df = (
        reports.revenue_at_every_grain(spark, awkward).groupBy("grain").sum("cost")
    )
    assert dict(collect_rows(cost_by_grain_df)) == pytest.approx(
        dict.fromkeys(range(8), total_cost)
    )


def test_patient_counts_match_across_demographic_reports(total):
    demographic_reports = (
        reports.cost_by_age_group,
        reports.cost_by_race,
        reports.cost_by_gender,
    )
    assert len({total(report, "patient_count") for report in demographic_reports}) == 1


def test_readmission_pairs_match_readmission_rate(spark, awkward):
    rate = reports.readmission_rate(spark, awkward).first()
    pairs = reports.readmission_pairs(spark, awkward).collect()
    assert len(pairs) == rate.total_discharged
    assert (
        sum(pair.readmission_id is not None for pair in pairs) == rate.total_readmitted
    )


def test_census_equals_cumulative_admissions_minus_discharges(spark, awkward):
    days = sorted(reports.daily_inpatient_census(spark, awkward).collect())
    assert [day.census for day in days] == list(
        accumulate(day.admitted - day.discharged for day in days)
    )
    assert all(day.peak >= day.census for day in days)


@pytest.mark.parametrize(
    "analysis",
    [
        revenue_by_class,
        payer_spells,
        daily_inpatient_census,
        readmission_after_every_discharge,
    ],
)
def test_results_are_independent_of_partitioning_time_zone_and_ansi_mode(
    spark, awkward, as_if_large, analysis
):
    encounters_df = read_table(spark, awkward, ENCOUNTERS)
    expected = collect_rows(analysis(encounters_df))
    conf_overrides = {
        "session.timeZone": "Asia/Kathmandu",
        "ansi.enabled": "false",
        "shuffle.partitions": "3",
    }
    with settings(
        spark, {f"spark.sql.{key}": value for key, value in conf_overrides.items()}
    ):
        assert_same_rows(
            collect_rows(analysis(encounters_df.repartition(5, "description"))),
            expected,
        )


def test_revenue_changes_by_class_sum_to_total_change(spark, sample):
    revenue = dict(
        query_duckdb(
            sample,
            "SELECT year(start), sum(total_claim_cost)::DOUBLE FROM encounters GROUP BY ALL",
        )
    )
    breakdown_df = reports.revenue_change_breakdown(spark, sample, AS_OF_DATE).filter(
        "whole_year"
    )
    changes = dict(breakdown_df.groupBy("year").sum("change").collect())
    assert len(changes) >= 9
    assert changes == pytest.approx(
        {year: revenue.get(year, 0) - revenue.get(year - 1, 0) for year in changes}
    )


def test_estimated_revenue_has_lower_error_than_recorded_revenue(spark, data_dir):
    source = str(data_dir / "sf0.1")
    monthly_sql = "SELECT date_trunc('month', start)::DATE, sum(total_claim_cost)::DOUBLE FROM encounters GROUP BY ALL"
    final_revenue = dict(query_duckdb(source, monthly_sql))
    # A few large claims dominate any single month, so sum the errors over seven years.
    as_of_dates = (date(year, 6, 30) for year in range(2017, 2024))
    estimates = [
        row
        for as_of in as_of_dates
        for row in reports.unrecorded_revenue_estimate(spark, source, as_of).collect()
    ]
    recorded_error, estimate_error = (
        sum(abs(row[i] - final_revenue[row.month]) for row in estimates) for i in (1, 2)
    )
    assert estimate_error < 0.7 * recorded_error
