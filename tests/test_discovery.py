"""Test that pattern detection finds the patterns injected into synthetic data, with no false positives."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tests.support.checks import assert_same_rows, collect_rows, query_duckdb
from tests.support.grids import DIAGNOSES, CARE_SETTINGS, generate_visit_grid
from tests.support.tables import frame
from wardtally import reports
from wardtally.plans.billing.anomalies import unusual_billing_patterns
from wardtally.plans.billing.bundles import procedure_bundles
from wardtally.plans.identity.duplicates import duplicate_patient_candidates
from wardtally.plans.utilization.reasons import NO_REASON, visit_reason_groups


def test_ranks_injected_anomalies_and_reports_main_signal(spark):
    rng = random.Random(0)
    visits, procedures = [], []

    def add_visit(visit_id, reason, cost, minutes, procedure_names, coverage_ratio=0.8):
        cost = round(cost * rng.uniform(0.8, 1.2))
        start = datetime(2022, 5, 1)
        stay = {
            "start": start,
            "stop": start + timedelta(minutes=minutes * rng.uniform(0.7, 1.3)),
        }
        amounts = {
            "total_claim_cost": cost,
            "payer_coverage": round(cost * coverage_ratio),
        }
        visits.append({"id": visit_id, "description": reason} | stay | amounts)
        procedures.extend(
            {"encounter": visit_id, "description": name} for name in procedure_names
        )

    # Values that are typical for surgery are outliers for a check-up.
    for i in range(400):
        add_visit(
            f"check{i}",
            rng.choice(["Check-up", "CHECK-UP – west wing"]),
            100,
            30,
            ["Swab"],
        )
        add_visit(f"surgery{i}", "Surgery", 9000, 3000, ["Incision"])
    add_visit("claim", "Check-up", 9000, 30, ["Swab"])
    add_visit("stay", "Check-up", 100, 3000, ["Swab"])
    add_visit("coverage", "Check-up", 100, 30, ["Swab"], coverage_ratio=5)
    add_visit("procedure_count", "Check-up", 100, 30, ["Swab"] * 40)
    add_visit("procedure_mix", "Check-up", 100, 30, ["Incision"])
    add_visit("reworded", "Check up", 1_000_000, 30, ["Swab"])
    add_visit("refund", "Check-up", -100, 30, ["Swab"])
    visits += [visits[-1], {"id": "blank"}]

    input_dfs = frame(spark, "encounters", visits), frame(
        spark, "visit_procedures", procedures
    )
    actual = sorted(unusual_billing_patterns(*input_dfs).collect())
    assert [row.flagged for row in actual] == [True] * 6 + [False] * 802
    assert actual[0].id == "reworded" and all(
        row.main_signal == row.id for row in actual[1:6]
    )
    (refund,) = (row for row in actual if row.plain_findings)
    assert (
        refund.id == refund.plain_findings == "refund" and refund.claim_deviation < -20
    )


def test_visit_without_peers_falls_back_to_class_baseline(spark):
    visits = [
        {"id": f"e{i}", "description": "Check-up", "total_claim_cost": 90 + i}
        for i in range(40)
    ]
    visits.append(
        {"id": "alone", "description": "Never seen before", "total_claim_cost": 50_000}
    )
    result_df = unusual_billing_patterns(
        frame(spark, "encounters", visits), frame(spark, "visit_procedures", [])
    )
    assert collect_rows(result_df.filter("flagged").select("place", "id")) == [
        (1, "alone")
    ]


def test_every_visit_is_ranked(spark, awkward, as_if_large):
    actual = collect_rows(
        reports.unusual_billing_patterns(spark, awkward).select("place", "score", "id")
    )
    sorted_by_score = sorted(actual, key=lambda row: (-row[1], row[2]))
    assert [row[0] for row in sorted_by_score] == list(range(1, len(actual) + 1))
    assert_same_rows(
        [row[2:] for row in actual],
        query_duckdb(awkward, "SELECT DISTINCT id FROM encounters"),
    )


def test_groups_description_variants_and_separates_distinct_reasons(spark):
    variants_by_reason = {
        "Review of medicines": {
            "REVIEW  OF\xa0MEDICINES ",
            "Medicines, review",
            "Review of medicines – north wing",
            "Review of medicines; " + "phoned later " * 2000,
            "Review of medicnes",
        },
        "Cita de admisión": {"cita de admision", "CITA DE ADMISIÓN"},
        "Diabetes type 1": set(),
        "Hepatitis A shot": set(),
        "Gout": {"Gout - north wing; phoned later"},
        "Goat": {"Goat — north wing", "Goat; later phoned"},
        "Emergency - hospital admission": {
            "Emergency - hospital admission – north wing"
        },
        "Emergency - sprained ankle": set(),
        "Chest pain": {"; chest pain"},
        "Transfer from ward to ICU": set(),
        "Transfer from ICU to ward": set(),
    }
    rare_reasons = ["Diabetes type 2", "Hepatitis B shot", "Review"]
    texts = (
        [*variants_by_reason] * 30
        + [text for group in variants_by_reason.values() for text in group]
        + rare_reasons
        + [None, "", " ?"]
    )
    actual = defaultdict(set)
    for row in visit_reason_groups(
        frame(spark, "encounters", [{"description": text} for text in texts])
    ).collect():
        actual[row.reason].add(row.description)
    expected = {
        reason: group | {reason} for reason, group in variants_by_reason.items()
    } | {text: {text} for text in rare_reasons}
    assert actual == expected | {NO_REASON: {None, "", " ?"}}


@pytest.mark.parametrize(
    "shape",
    [
        {"settings": 3, "prices": [20_000, 300, 80], "visits": 40, "noise": 0},
        {
            "settings": 6,
            "prices": [100, 105, 1000, 10_000, 9500],
            "visits": 25,
            "noise": 0.4,
        },
        {"settings": 4, "prices": [None] * 3, "visits": 30, "noise": 0},
        {
            "settings": 5,
            "prices": [100, 1000, 10_000],
            "visits": 12,
            "noise": 0.3,
            "unspecified": 400,
        },
        {
            "settings": 3,
            "prices": [200, 400, 800, 1600],
            "visits": 150,
            "noise": 0.3,
            "remarked": 0.8,
        },
    ],
    ids=[
        "fixed prices",
        "similar prices",
        "no prices",
        "mostly no diagnosis",
        "mostly remarks",
    ],
)
def test_reason_groups_keep_diagnoses_and_strip_wards_and_notes(spark, shape):
    visits = generate_visit_grid(**shape)
    actual = dict(
        collect_rows(
            visit_reason_groups(frame(spark, "encounters", visits)).select(
                "description", "reason"
            )
        )
    )
    assert actual == {visit["description"]: visit["reason"] for visit in visits}


def test_reason_groups_keep_informative_locations_and_ignore_duplicates(spark):
    visits = [
        visit | {"stop": visit["start"] + timedelta(hours=1)}
        for visit in generate_visit_grid(4, [500], 60, 0.2)
    ]
    for i, visit in enumerate(visits[::10]):
        description = f"{visit['reason']} - isolation wing"
        long_stay = {"id": f"i{i}", "stop": visit["start"] + timedelta(days=9)}
        visits.append(
            visit | long_stay | {"description": description, "reason": description}
        )
    visits += [next(visit for visit in visits if ";" in visit["description"])] * 500
    actual = dict(
        collect_rows(
            visit_reason_groups(frame(spark, "encounters", visits)).select(
                "description", "reason"
            )
        )
    )
    assert actual == {visit["description"]: visit["reason"] for visit in visits}


def test_peer_groups_are_split_by_diagnosis(spark):
    visits = generate_visit_grid(3, [20_000, 300, 80], 200, 0.1)
    visits.append(
        visits[0]
        | {
            "id": "overbilled",
            "description": f"{CARE_SETTINGS[0]} - {DIAGNOSES[2]} - north wing",
        }
    )
    result_df = unusual_billing_patterns(
        frame(spark, "encounters", visits), frame(spark, "visit_procedures", [])
    )
    assert collect_rows(result_df.filter("flagged").select("id", "reason")) == [
        ("overbilled", f"{CARE_SETTINGS[0]} - {DIAGNOSES[2]}")
    ]


def test_reason_groups_cover_all_descriptions_and_revenue(spark, sample, as_if_large):
    groups = reports.visit_reason_groups(spark, sample).collect()
    source_counts = query_duckdb(
        sample, "SELECT description, count(*) FROM encounters GROUP BY ALL"
    )
    assert_same_rows(
        [(row.description, row.num_encounter) for row in groups], source_counts
    )
    revenue = reports.revenue_by_reason(spark, sample).collect()
    totals = {
        (row.reason, row.reason_descriptions, row.reason_encounters) for row in groups
    }
    assert {row[:3] for row in revenue} == totals and len(totals) < len(
        source_counts
    ) / 5
    assert sum(row.cost for row in revenue) == pytest.approx(
        reports.revenue_totals(spark, sample).first().cost
    )


@pytest.mark.parametrize(
    "name", ["unusual_billing_patterns", "visit_reason_groups", "revenue_by_reason"]
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert getattr(reports, name)(spark, empty).count() == 0


def test_bundle_counts_include_very_large_baskets(spark):
    names = [f"x{i:04d}" for i in range(2000)]
    baskets = {"holding": names} | {
        f"{name}-{i}": [name] for name in names for i in range(4)
    }
    baskets |= {f"trio{i}": names[:3] for i in range(4)} | {
        f"pair{i}": names[5:7] for i in range(3)
    }
    procedures = [
        {"encounter": visit_id, "description": name}
        for visit_id, items in baskets.items()
        for name in items
    ]
    bundles_df = procedure_bundles(
        frame(spark, "visit_procedures", procedures), one_in=100_000
    )
    expected = [
        (" | ".join(items), 5)
        for size in (2, 3)
        for items in combinations(names[:3], size)
    ]
    assert_same_rows(
        collect_rows(bundles_df.select("bundle", "num_encounter")), expected
    )


def test_finds_all_duplicate_candidates_for_frequent_and_long_names(spark, as_if_large):
    long_name = "ab" * 1500
    first_names = (
        ["Jon"] * 600
        + ["John"] * 300
        + ["Joan"] * 2
        + ["Jane", long_name, long_name + "c"]
    )
    base_row = {"last": "Doe", "birthdate": "1901-01-01"}
    patients_df = frame(
        spark,
        "patients",
        [
            base_row | {"id": f"p{i}", "first": name}
            for i, name in enumerate(first_names)
        ],
    )
    pairs_df = duplicate_patient_candidates(patients_df)
    exact_matches = (600 * 599 + 300 * 299) // 2 + 1
    fuzzy_matches = 600 * 300 + 900 * 2 + 1
    assert dict(collect_rows(pairs_df.groupBy("distance").count())) == {
        0: exact_matches,
        1: fuzzy_matches,
    }
    assert (
        pairs_df.select("patient_a", "patient_b").distinct().count()
        == exact_matches + fuzzy_matches
    )
