"""Test that sketch-based estimates and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support.checks import collect_rows, query_duckdb
from tests.support.tables import frame
from wardtally import reports
from wardtally.catalog import CATALOG
from wardtally.jobs.active_patients import approx_active_patients
from wardtally.plans.billing.checks import claim_audit_sample
from wardtally.plans.utilization.volume import approx_patients_per_year
from wardtally.sources.readers import read_table
from wardtally.sources.schemas import ENCOUNTERS


@pytest.fixture(params=["large", "awkward"])
def source(request, data_dir, awkward):
    return awkward if request.param == "awkward" else str(data_dir / "sf0.1")


def approx_estimate(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_approx_patients_per_year_and_class_within_tolerance(spark, source):
    exact_sql = "SELECT year(start), encounterclass, count(*), count(DISTINCT patient) FROM encounters GROUP BY ALL"
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(reports.approx_patients_per_year(spark, source))
    }
    assert actual == {
        row[:2]: (row[2], approx_estimate(row[3]))
        for row in query_duckdb(source, exact_sql)
    }


@pytest.mark.parametrize(("patient", "expected"), [(None, 0), ("", 1)])
def test_patient_count_includes_empty_id_and_excludes_null(spark, patient, expected):
    visits_df = frame(spark, "encounters", [{"id": "e", "patient": patient}])
    assert approx_patients_per_year(visits_df).first().approx_patients == expected


def test_approx_active_patients_within_tolerance(spark, source):
    exact_sql = """
        WITH seen AS (
            SELECT DISTINCT date_trunc('month', start)::DATE AS month, patient FROM encounters WHERE patient NOT NULL)
        SELECT now.month, count(*) FILTER (seen.month = now.month), count(DISTINCT patient)
        FROM (SELECT DISTINCT month FROM seen) now
        JOIN seen ON seen.month BETWEEN now.month - INTERVAL 11 MONTH AND now.month
        GROUP BY now.month"""
    actual = {
        row[0]: row[1:] for row in collect_rows(approx_active_patients(spark, source))
    }
    assert actual == {
        row[0]: approx_estimate(row[1:]) for row in query_duckdb(source, exact_sql)
    }


def test_approx_cost_percentiles_within_tolerance(spark, source):
    sorted_claims_sql = """
        SELECT name, list_sort(list(total_claim_cost::DOUBLE))
        FROM encounters JOIN (SELECT DISTINCT id AS payer, name FROM payers) USING (payer)
        WHERE total_claim_cost IS NOT NULL GROUP BY name"""
    claims_by_payer = dict(query_duckdb(source, sorted_claims_sql))
    actual = collect_rows(reports.approx_cost_percentiles(spark, source))
    assert {row[0]: row[1] for row in actual} == {
        payer: len(claims) for payer, claims in claims_by_payer.items()
    }
    for payer, claim_count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                bisect_left(claims_by_payer[payer], estimate)
                <= (quantile + 0.002) * claim_count + 1
            )
            assert (
                bisect_right(claims_by_payer[payer], estimate)
                >= (quantile - 0.002) * claim_count - 1
            )


def test_audit_sample_is_complete_weighted_and_unbiased(spark, source):
    eligible_claims = query_duckdb(
        source,
        """SELECT payer, id, total_claim_cost,
                  (rank() OVER by_cost - 1 + count(*) OVER by_cost) / 2 / count(*) OVER (PARTITION BY payer)
           FROM (SELECT DISTINCT * FROM encounters) WHERE payer IS NOT NULL AND total_claim_cost > 0
           WINDOW by_cost AS (PARTITION BY payer ORDER BY total_claim_cost)""",
    )
    percentile_ranks = {row[:3]: row[3] for row in eligible_claims}
    stratum_sizes = Counter(row[0] for row in eligible_claims)
    sampled_rows = reports.claim_audit_sample(spark, source).collect()
    assert sorted((row.payer, row.draw_no, row.weight) for row in sampled_rows) == [
        (payer, i + 1, size / min(size, 50))
        for payer, size in sorted(stratum_sizes.items())
        for i in range(min(size, 50))
    ]
    assert len({row.id for row in sampled_rows}) == len(sampled_rows)
    assert (
        0.4
        < sum(
            percentile_ranks[row.payer, row.id, row.total_claim_cost]
            for row in sampled_rows
        )
        / len(sampled_rows)
        < 0.6
    )


def test_audit_sample_is_deterministic_for_given_seed(spark, sample):
    encounters_df = read_table(spark, sample, ENCOUNTERS)
    baseline = set(collect_rows(claim_audit_sample(encounters_df)))
    assert (
        set(
            collect_rows(
                claim_audit_sample(
                    encounters_df.union(encounters_df).repartition(7, "start")
                )
            )
        )
        == baseline
    )
    assert set(collect_rows(claim_audit_sample(encounters_df, seed=1))) != baseline


@pytest.mark.parametrize(
    "name",
    [name for name in CATALOG if name.startswith("approx_")] + ["claim_audit_sample"],
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert CATALOG[name](spark, empty).count() == 0
