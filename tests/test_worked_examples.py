"""Check analyses against hand-computed examples covering window boundaries, ties, null groups and duplicate rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.support.checks import assert_same_rows, collect_rows
from tests.support.period import run_catalog_entry
from tests.support.tables import write_source

SECOND = 1 / 86_400
JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))


def timestamp_at(day_offset):
    """Return the timestamp `day_offset` days after noon on 1 January 2021."""
    return (
        None
        if day_offset is None
        else datetime(2021, 1, 1, 12) + timedelta(seconds=round(day_offset * 86_400))
    )


def make_visit(
    name, patient, start, stop=None, cost=None, coverage=None, kind=None, **overrides
):
    fields = {
        "start": timestamp_at(start),
        "stop": timestamp_at(stop),
        "total_claim_cost": cost,
        "payer_coverage": coverage,
    }
    return {"id": name, "patient": patient, "encounterclass": kind} | fields | overrides


def make_admission(*args, **overrides):
    return make_visit(*args, **{"description": "Admission"} | overrides)


def make_patient(name, birth_year=None, **overrides):
    return {"id": name, "birthdate": birth_year and f"{birth_year}-12-31"} | overrides


def make_change(change_id, day_offset, op, fields):
    return fields | {
        "change_id": change_id,
        "changed_at": timestamp_at(day_offset),
        "op": op,
    }


def make_procedures(*pairs):
    return [
        {"encounter": encounter, "description": description}
        for encounter, description in pairs
    ]


def linked(*pairs):
    return [
        {"patient": patient_id, "same_as": linked_id} for patient_id, linked_id in pairs
    ]


# b starts exactly 30 days after a ends; c starts 30 days and one second after b ends. a is duplicated.
READMISSION_CHAIN = [
    *[make_admission("a", "p", -1, 0, 10, payer="x")] * 2,
    make_admission("b", "p", 30, 31, 20, payer="y"),
]
READMISSION_CHAIN += [
    make_admission("c", "p", 61 + SECOND, 62, payer="y", description="Readmission")
]
PAYERS = [{"id": "x", "name": "X"}, {"id": "x", "name": "X"}, {"id": "y", "name": None}]

# Analysis name -> (input tables, expected rows).
EXAMPLES = {
    "audit_table_columns": (
        {
            "encounters": READMISSION_CHAIN,
            "patients": [make_patient("P", first="")],
            "payers": PAYERS,
            "visit_procedures": make_procedures("as", "zs"),
        },
        [
            *(
                ("encounters", column, 4, 0, 3, None)
                for column in ("id", "start", "stop")
            ),
            *(
                ("encounters", column, 4, 4, 0, None)
                for column in ("encounterclass", "payer_coverage")
            ),
            ("encounters", "patient", 4, 0, 1, 4),
            ("encounters", "payer", 4, 0, 2, 0),
            ("encounters", "description", 4, 0, 2, None),
            ("encounters", "total_claim_cost", 4, 1, 2, None),
            *(("patients", column, 1, 0, 1, None) for column in ("id", "first")),
            *(
                ("patients", column, 1, 1, 0, None)
                for column in ("birthdate", "deathdate", "last", "race", "gender")
            ),
            ("payers", "id", 3, 0, 2, None),
            ("payers", "name", 3, 1, 1, None),
            ("visit_procedures", "encounter", 2, 0, 2, 1),
            ("visit_procedures", "description", 2, 0, 1, None),
        ],
    ),
    "readmissions_per_patient": (
        {
            "encounters": [
                *READMISSION_CHAIN,
                make_admission("d", "itself", 5, 5),
                make_admission("e", "open", 5),
                make_admission("f", None, 5, 6),
            ]
        },
        [
            ("p", timestamp_at(0), 4, 1),
            ("itself", timestamp_at(5), 1, 1),
            ("open", None, 1, 0),
        ],
    ),
    "readmission_rate_by_payer": (
        {
            "encounters": [
                *READMISSION_CHAIN,
                make_admission("d", "q", 0, 1, payer="unknown"),
            ],
            "payers": PAYERS,
        },
        [("X", 1, 1, 100.0, 0.5), (None, 2, 0, 0.0, 0.5)],
    ),
    "readmission_rate_by_procedure": (
        {
            "encounters": READMISSION_CHAIN,
            "visit_procedures": make_procedures(
                "as", "as", "bs", "cs", ("b", None), "zt"
            ),
        },
        [("s", 3, 1, 33.33), (None, 1, 0, 0.0)],
    ),
    "readmission_rate_by_person": (
        {
            "encounters": [
                *READMISSION_CHAIN,
                make_admission("d", "o", 92),
                make_admission("e", "unknown", 31, 32),
            ],
            "patients": [make_patient("o"), make_patient("p"), make_patient("q")],
            "patient_links": linked("pq", "oq", ("p", "unknown")),
        },
        [("o", 3, 3, 2, 1, 66.67), ("unknown", 1, 1, 0, 0, 0.0)],
    ),
    "time_to_readmission_curve": (
        {
            "encounters": [
                *READMISSION_CHAIN,
                make_admission("d", "q", 0, 0),
                make_admission("e", "q", 9.6),
                make_admission("f", "r", 0, 0),
                make_admission("g", "s", 0, 0),
            ],
            "patients": [
                make_patient("p"),
                make_patient("q"),
                make_patient("r", deathdate="2021-01-11"),
                make_patient("s"),
            ],
        },
        [(10, 4, 1, 0.75), (30, 2, 1, 0.375)],
    ),
    "follow_up_after_discharge": (
        {
            "encounters": [
                *READMISSION_CHAIN,
                make_visit("at discharge", "p", 0, kind="wellness"),
                make_visit("just late", "p", 7 + SECOND, kind=" Outpatient "),
                make_visit("not routine", "p", 32, kind="emergency"),
                make_visit("just in time", "p", 61, kind="ambulatory"),
            ]
        },
        [(JANUARY, 1, 0, 1, 1), (FEBRUARY, 1, 0, 0, 1), (MARCH, 1, 0, 0, 0)],
    ),
    "mortality_after_admission": (
        {
            "encounters": [*READMISSION_CHAIN, make_admission("d", "p", 29)],
            "patients": [make_patient("p", deathdate="2021-03-02")] * 2,
        },
        [("Admission", 3, 1, 33.33), ("Readmission", 1, 0, 0.0)],
    ),
    "frequent_emergency_patients": (
        {
            "encounters": [
                make_visit(f"{patient}{index}", patient, day, kind=" Emergency")
                for patient, days in {
                    "p": [0, 9, 365, 365, 900],
                    "q": [0, 9, 10, 365 + SECOND],
                }.items()
                for index, day in [*enumerate(days), (1, 9)]
            ]
        },
        [("p", 5, 4, timestamp_at(365))],
    ),
    "emergency_return_visits": (
        {
            "encounters": [
                make_visit(visit_id, "p", start, stop, kind="emergency")
                for visit_id, start, stop in [
                    ("a", 0, 1),
                    ("a", 0, 1),
                    ("b", 4, 5),
                    ("c", 8 + SECOND, 8 + SECOND),
                ]
            ]
        },
        [(JANUARY, 3, 1, 33.33)],
    ),
    "care_episodes": (
        {
            "encounters": [
                *READMISSION_CHAIN,
                make_admission("long", "q", 0, 90, 1),
                make_admission("inside", "q", 1, 2, 2),
                make_admission("after", "q", 120, 121),
            ]
        },
        [
            ("p", timestamp_at(-1), timestamp_at(31), 2, 30.0),
            ("p", timestamp_at(61 + SECOND), timestamp_at(62), 1, None),
            ("q", timestamp_at(0), timestamp_at(121), 3, 3.0),
        ],
    ),
    "length_of_stay_distribution": (
        {
            "encounters": [
                make_admission(f"{n}", "p", 0, n - SECOND) for n in [1, *range(1, 10)]
            ]
            + [make_visit("v", "p", 1, 0.9)]
        },
        [(2021, True, 10, 95, 191, 215, 215), (2021, None, 1, -2, -2, -2, -2)],
    ),
    "care_transitions": (
        {
            "encounters": [
                make_visit("b", "p", 0),
                *(
                    make_visit(visit_id, "p", day, kind="x")
                    for visit_id, day in zip("acdde", [0, 1.5, 2, 2, 4])
                ),
            ]
        },
        [
            ("x", None, 1, 1 / 3, 0.0),
            (None, "x", 1, 1.0, 1.5),
            ("x", "x", 2, 2 / 3, 1.25),
        ],
    ),
    "patient_retention": (
        {
            "encounters": [
                make_visit("a", "p", 0),
                make_visit("b", "q", 364),
                make_visit("c", "r", 1),
                *[make_visit("d", "p", 730)] * 2,
            ]
        },
        [(2021, 2021, 3, 3, 100.0), (2021, 2023, 1, 3, 33.33)],
    ),
    "monthly_revenue_trend": (
        {
            "encounters": [
                *[make_visit("a", "p", 0, cost=15)] * 2,
                make_visit("b", "p", 31, cost=5),
                make_visit("c", "p", 365, cost=40),
            ]
        },
        [
            (None, JANUARY, 30.0, 30.0, 30.0, None),
            (None, FEBRUARY, 5.0, 35.0, 35.0, None),
            (None, date(2022, 1, 1), 40.0, 40.0, 45.0, 33.33),
        ],
    ),
    "revenue_change_breakdown": (
        {
            "encounters": [
                make_visit("a", "p", 800, cost=500, kind="closes"),
                make_visit("b", "p", 1100, cost=900, kind="opens"),
                make_visit("spring", "p", 800, cost=10, description="cheap"),
                make_visit("autumn", "p", 1000, cost=70, description="cheap"),
                make_visit("c", "p", 1100, cost=12, description="cheap"),
                make_visit("d", "p", 1100, cost=50, description="dear"),
            ]
        },
        [
            ("closes", 2023, True, 500.0, 500.0, 500.0, 0.0, 0.0),
            ("closes", 2024, False, 0.0, -500.0, -500.0, 0.0, 0.0),
            ("opens", 2024, False, 900.0, 900.0, 900.0, 0.0, 0.0),
            (None, 2023, True, 80.0, 80.0, 80.0, 0.0, 0.0),
            (None, 2024, False, 62.0, 52.0, 10.0, 2.0, 40.0),
        ],
    ),
    "unrecorded_revenue_estimate": (
        {
            "encounters": [
                make_visit("a", "p", 0, cost=100, recorded_at="2021-01-02"),
                make_visit(
                    "twenty months late", "p", 0, cost=25, recorded_at="2022-09-02"
                ),
                make_visit("b", "p", 1250, cost=80, recorded_at="2024-06-30"),
                make_visit(
                    "not yet known", "p", 1250, cost=7, recorded_at="2024-07-01"
                ),
            ]
        },
        [(JANUARY, 125.0, 125.0), (date(2024, 6, 1), 80.0, 100.0)],
    ),
    "cost_concentration": (
        {
            "encounters": [
                make_visit(patient, patient, 0, cost=cost)
                for patient, cost in zip("ppqrs", [20, 20, 40, 10, -5])
            ]
        },
        [
            *((top_percent, 1, 40.0, 40.0, 44.44) for top_percent in (1, 5, 10, 20)),
            (50, 2, 80.0, 40.0, 88.89),
            (100, 3, 90.0, 10.0, 100.0),
        ],
    ),
    "top_out_of_pocket_patients": (
        {
            "encounters": [
                make_visit(patient, patient, 0, 0, *amounts)
                for patient, *amounts in zip(
                    "qqprs", [5, 5, 9, 3, 9], [1, 1, 1, 3, None]
                )
            ]
        },
        [(2021, 1, "p", 1, 9.0, 1.0, 8.0), (2021, 2, "q", 2, 10.0, 2.0, 8.0)],
    ),
    "claim_outliers": (
        {
            "encounters": [
                make_visit(visit_id, "p", 0, cost=cost, description="d")
                for visit_id, cost in zip("abcddd", [1, 10, 50, 51, 51, 51])
            ]
        },
        [("d", "d", 2021, 51, 10)],
    ),
    "double_billing_suspects": (
        {
            "encounters": [
                make_admission(visit_id, "p", day, cost=9)
                for visit_id, day in zip("baacd", [0, 0, 0, 1, 2 + SECOND])
            ]
        },
        [("b", "a", "p", 9, 0), ("c", "b", "p", 9, 86_400)],
    ),
    "overlapping_stays": (
        {
            "encounters": [
                make_admission(visit_id, "p", *days, 9)
                for visit_id, *days in zip(
                    "aabcd", [0, 0, 1, 9, 11], [10, 10, 2, 11, 12]
                )
            ]
        },
        [
            ("b", "p", timestamp_at(1), timestamp_at(2), 9, "a", 24),
            ("c", "p", timestamp_at(9), timestamp_at(11), 9, "a", 24),
        ],
    ),
    "revenue_by_procedure": (
        {
            "encounters": READMISSION_CHAIN,
            "visit_procedures": make_procedures(
                "as", "as", "as", ("a", None), "bs", "ct", "zs"
            ),
        },
        [("s", 4, 1, 27.5, None), (None, 1, 1, 2.5, None), ("t", 1, 1, None, None)],
    ),
    "top_procedures_by_age_group": (
        {
            "encounters": [
                make_visit(visit_id, patient, 0)
                for visit_id, patient in zip("aabc", "ppqr")
            ],
            "patients": [
                make_patient("p", 2003),
                make_patient("q", 1994),
                make_patient("r"),
            ],
            "visit_procedures": make_procedures(
                "au", "bu", "at", "at", "at", "as", "br", ("a", None), "cs"
            ),
        },
        [
            ("21-30", *row)
            for row in [(1, "u", 2, 2), (2, "t", 1, 3), (3, "r", 1, 1), (4, "s", 1, 1)]
        ]
        + [("ABOVE 90", 1, "s", 1, 1)],
    ),
    "cost_by_age_at_visit": (
        {
            "encounters": [
                *READMISSION_CHAIN,
                make_visit("d", "p", 0, None, "0.01", 3),
            ],
            "patients": [make_patient("p", 2000)] * 2,
        },
        [(2020, "BELOW 21", 1, 1, 10.0, None), (2021, "21-30", 1, 3, 10.01, 3.0)],
    ),
    "age_adjusted_cost_by_demographic": (
        {
            "encounters": [
                make_visit(visit_id, patient, 0, cost=cost)
                for visit_id, patient, cost in zip("aabcd", "ppqrr", [10, 10, 50, 1, 3])
            ],
            "patients": [
                make_patient("p", 2010),
                make_patient("q", 1950),
                make_patient("r", 1950, gender="F"),
            ],
        },
        [(None, None, 2, 30.0, 40.0), (None, "F", 2, 2.0, 2.0)],
    ),
    "payer_cost_on_common_population": (
        {
            "encounters": [
                make_visit(
                    visit_id, "p", 0, cost=cost, kind=encounter_class, payer=payer
                )
                for visit_id, payer, encounter_class, cost in zip(
                    "aabcdef", "xxxxxyy", "kkkklkl", [10, 10, 10, 10, 40, 4, 10]
                )
            ],
            "patients": [make_patient("p")],
            "payers": PAYERS,
        },
        [("X", 4, 17.5, 20.0), (None, 2, 7.0, 6.0)],
    ),
    "resolve_patient_identities": (
        {
            "encounters": [*READMISSION_CHAIN, make_visit("d", "r", 0)],
            "patients": [make_patient(patient) for patient in "ppqrst"],
            "patient_links": linked("qp", "qr", "rp", "ss", "sz", "zt", ("t", None)),
        },
        [
            *((patient, "p", 3, 4) for patient in "pqr"),
            ("s", "s", 1, 0),
            ("t", "t", 1, 0),
        ],
    ),
    "cost_per_member_month": (
        {
            "encounters": [
                *READMISSION_CHAIN,
                make_visit("tie", "p", 30, cost=4, payer="x"),
                make_visit("d", "q", 0),
                make_visit("e", "r", 400),
            ],
            "patients": [make_patient("p", deathdate="2021-05-01")],
        },
        [
            (2020, "x", 1, 1, 10.0, 0.0, 10.0),
            (2021, "x", 2, 2, 24.0, 0.0, 12.0),
            (2021, "y", 3, 1, 0.0, 0.0, 0.0),
            (2021, None, 12, 1, 0.0, 0.0, 0.0),
            (2022, None, 1, 1, 0.0, 0.0, 0.0),
        ],
    ),
    "uncovered_claim_recovery": (
        {
            "encounters": [
                make_visit(
                    visit_id, "p", 0, 0, 10, 0, payer="x", recorded_at=timestamp_at(5)
                )
                for visit_id in "aabc"
            ],
            "encounter_changes": [
                make_change(
                    1, 9, "update", make_visit("a", "p", 0, 0, 10, 7, payer="y")
                ),
                make_change(2, 3.5, "update", make_visit("a", "p", 0, 0, 10, 2)),
                make_change(3, 6, "update", make_visit("b", "p", 0, 0, 10, 9)),
                make_change(4, 6, "delete", {"id": "b"}),
            ],
        },
        [("x", 3, 30.0, 1, 1, 7.0, -1.5)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected examples, run concurrently because such small inputs leave most cores idle."""

    def run_example(name, source_dir):
        return collect_rows(
            run_catalog_entry(
                spark.newSession(), name, write_source(source_dir, **EXAMPLES[name][0])
            )
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_result_matches_worked_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
