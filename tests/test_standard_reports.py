"""Check the 22 standard reports on a small synthetic dataset against hand-computed results, including row order."""

import csv
from datetime import date, datetime, timezone

import pytest

from tests.support.checks import collect_rows
from tests.support.period import AS_OF_DATE, run_catalog_entry
from tests.support.tables import write_source
from wardtally import reports
from wardtally.functions.people import AGE_GROUPS

PATIENTS_CSV = """id,birthdate,deathdate,first,last,race,gender
p1,1993-12-31,,Ann12,Lee3,white,F
p2,1950-06-15,2021-03-01,José7,O'Neil45,black,M
p3,1984-01-01,,Ann98,Lee7,asian,F
p4,,,,Kim1,asian,M
p5,2004-02-29,,Bo5,Ray6,white,M
p6,1933-01-01,,Cy8,Fox9,native,F"""

PAYERS_CSV = """id,name
y0,NO_INSURANCE
y1,Alder
y2,Alder
y3,Birch
y4,Unused"""

# e03 starts exactly 30 days after a first discharge; e05 misses that window by a second. e06 is only within 30 days of
# a later discharge. e07 has zero duration, e08 zero cost, e09 no stop time, e10 a rounding tie, e11 orphaned foreign keys.
ENCOUNTERS_CSV = """id,start,stop,patient,payer,encounterclass,description,total_claim_cost,payer_coverage
e01,2020-01-01 08:00:00,2020-01-03 10:00:00,p1,y1,inpatient,Hospital admission,1000.00,800.00
e02,2020-01-10 09:00:00,2020-01-11 09:00:00,p1,y1,emergency,Emergency ADMISSION,500.00,0.00
e03,2020-02-02 10:00:00,2020-02-03 10:00:00,p1,y2,inpatient,Hospital admission,700.00,350.00
e04,2020-03-01 12:00:00,2020-03-02 12:00:00,p2,y3,inpatient,Hospital admission,2000.00,1500.00
e05,2020-04-01 12:00:01,2020-04-02 12:00:00,p2,y3,inpatient,Hospital admission,900.00,900.00
e06,2020-04-10 12:00:00,2020-04-11 12:00:00,p2,y0,emergency,Emergency ADMISSION,300.00,0.00
e07,2021-05-05 09:00:00,2021-05-05 09:00:00,p3,y1,inpatient,Hospital admission,100.00,50.00
e08,2021-06-01 10:50:00,2021-06-01 11:10:00,p3,y0,wellness,Check-up,0.00,0.00
e09,2021-12-31 23:30:00,,p4,y3,inpatient,Hospital admission,400.00,
e10,2022-01-01 00:00:00,2022-01-01 01:59:00,p5,y1,ambulatory,Check-up,200.00,57.00
e11,2022-02-01 08:00:00,2022-02-01 11:00:00,p9,y9,ambulatory,,50.00,0.00"""

PROCEDURES_CSV = """encounter,description
e01,X-ray
e01,X-ray
e02,X-ray
e04,Dialysis
e06,Suture
e99,Orphan"""

EXPECTED = {
    "patients_per_year": [(2020, 2), (2021, 2), (2022, 2)],
    "distinct_patients": [(6,)],
    "revenue_by_class": [
        ("inpatient", 6, 5100, 3600, 1500, 70.59),
        ("ambulatory", 2, 250, 57, 193, 22.8),
        ("emergency", 2, 800, 0, 800, 0),
        ("wellness", 1, 0, 0, 0, None),
    ],
    "revenue_totals": [(6150, 3657, 2493)],
    "revenue_by_description": [
        ("Hospital admission", 6, 5100, 3600, 1500, 70.59),
        ("Emergency ADMISSION", 2, 800, 0, 800, 0),
        ("Check-up", 1, 200, 57, 143, 28.5),
        (None, 1, 50, 0, 50, 0),
    ],
    "visit_reasons": [
        ("Hospital admission", 6),
        ("Check-up", 2),
        ("Emergency ADMISSION", 2),
        (None, 1),
    ],
    "admissions_per_year": [(2020, None, 2), (2021, 2, None)],
    "readmission_rate": [(5, 3, 60)],
    "readmission_rate_by_age": [
        ("31-40", 2, 2, 100),
        ("71-80", 1, 0, 0),
        ("ABOVE 90", 1, 0, 0),
    ],
    "length_of_stay": [(17.3, 24.14, 0.5)],
    "average_visit_cost": [(559.09,)],
    "average_cost_by_description": [
        ("Hospital admission", 850, 720),
        ("Emergency ADMISSION", 400, 0),
        ("Check-up", 100, 28.5),
        (None, 50, 0),
    ],
    "coverage_counts": [(4, 6, 0.6)],
    "coverage_by_procedure": [
        ("X-ray", 1, 2, 0.67),
        ("Dialysis", None, 1, None),
        ("Suture", 1, None, None),
    ],
    "overall_coverage_percent": [(59,)],
    "coverage_rate_by_payer": [("Birch", 72.73), ("Alder", 50.28), ("NO_INSURANCE", 0)],
    "covered_encounters_by_payer": [
        ("Alder", 5, 4, 80),
        ("Birch", 3, 2, 66.67),
        ("NO_INSURANCE", 2, 0, 0),
    ],
    "cost_by_patient": [
        ("Jos   O Neil  ", 71, 1066.67, 800),
        ("Ann   Lee ", 34.6, 460, 240),
        (None, None, 400, None),
        ("Bo  Ray ", 20, 200, 57),
    ],
    "cost_by_age_group": [
        ("31-40", 2, 460, 240, 0.52),
        ("71-80", 1, 1066.67, 800, 0.75),
        ("ABOVE 90", 1, 400, None, None),
        ("BELOW 21", 1, 200, 57, 0.29),
    ],
    "age_group_drilldown": [
        ("Hospital admission", 2, 600, 400, 0.67),
        ("Emergency ADMISSION", 1, 500, 0, 0),
        ("Check-up", 1, 0, 0, None),
    ],
    "cost_by_race": [
        ("black", 1, 1066.67, 800),
        ("white", 2, 600, 301.75),
        ("asian", 2, 166.67, 25),
    ],
    "cost_by_gender": [("M", 3, 760, 614.25), ("F", 2, 460, 240)],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    def parse_csv(text):
        return [
            {name: value or None for name, value in row.items()}
            for row in csv.DictReader(text.splitlines())
        ]

    return write_source(
        tmp_path_factory.mktemp("by-hand"),
        encounters=parse_csv(ENCOUNTERS_CSV),
        patients=parse_csv(PATIENTS_CSV),
        payers=parse_csv(PAYERS_CSV),
        visit_procedures=parse_csv(PROCEDURES_CSV),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, source, name):
    assert collect_rows(run_catalog_entry(spark, name, source)) == EXPECTED[name]


@pytest.mark.parametrize(
    ("days", "expected"), [(0, (4, 1, 25)), (7, (4, 2, 50)), (60, (6, 5, 83.33))]
)
def test_readmission_window_is_configurable(spark, source, days, expected):
    assert collect_rows(reports.readmission_rate(spark, source, days)) == [expected]


def test_drilldown_supports_every_age_group(spark, source):
    row_counts = {
        group: reports.age_group_drilldown(spark, source, AS_OF_DATE, group).count()
        for group in AGE_GROUPS
    }
    assert {group: n for group, n in row_counts.items() if n} == {
        "BELOW 21": 1,
        "31-40": 3,
        "71-80": 2,
        "ABOVE 90": 1,
    }


def test_drilldown_rejects_unknown_age_group(spark, source):
    with pytest.raises(ValueError, match="30-39"):
        reports.age_group_drilldown(spark, source, age_group="30-39")


def test_age_advances_only_for_living_patients(spark, source):
    def get_ages(as_of):
        return dict(
            collect_rows(
                reports.patient_profiles(spark, source, as_of).select("id", "age")
            )
        )

    future_ages = get_ages(date(2040, 1, 1))
    current_ages = get_ages(None)
    assert (future_ages["p1"], future_ages["p2"]) == (47, 71)
    assert (current_ages["p1"], current_ages["p2"]) == (
        datetime.now(timezone.utc).year - 1993,
        71,
    )


def test_as_of_date_defaults_to_today(spark, tmp_path):
    source = write_source(tmp_path, patients=[{"id": "p", "birthdate": "2000-06-01"}])
    assert (
        reports.patient_profiles(spark, source).first().age
        == datetime.now(timezone.utc).year - 2000
    )
