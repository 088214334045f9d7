"""Generate a small hospital dataset full of edge cases. All names, notes and malformed lines are synthetic.

Timestamps are sampled from a coarse grid, so ties and exact window boundaries are common. The data is skewed: one
patient, one duplicated visit, one holding account and one birthdate each make up a large share of their table.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

DESCRIPTIONS = [
    "Ward admission",
    "Ward admission",
    "Ward admission ",
    "READMISSION – north wing",
    "note\nno admission needed",
    "ADMİSSİON",
    "admiſſion",
    "Check-up",
    "Check-up",
    "check-up; phoned 🙂",
    "",
    None,
]
CLASSES = [
    "emergency",
    " Emergency ",
    "emergency\t",
    "wellness",
    "OUTPATIENT",
    "OUTPATİENT",
    "inpatient",
    "",
    None,
]
AMOUNTS = ["0", "0", "57", "200", "200", "0.01", "-40.5", "1234.56", "99999.99", None]
NAMES = [
    "Ann1",
    "ann",
    "Anne",
    "Aann",
    "Nna",
    "Enn",
    "A",
    "B",
    "Zoë",
    "O'Ne\x0bil",
    "𝒜nn",
    "123",
    "",
    None,
]
PROCEDURES = ["Scan", "scan", "Stitch", "Swab", "Élan", "😀", "￮", "", None]
TIME_OFFSETS = [timedelta(0)] * 5 + [
    timedelta(microseconds=1),
    timedelta(seconds=1),
    timedelta(hours=2, minutes=30),
    timedelta(hours=23, minutes=59, seconds=59),
]

# Daylight saving time starts on this day in the test session's time zone (New York): 02:00 skips to 03:00.
_DST_TRANSITION = datetime(2021, 3, 14)


def generate_edge_case_tables(seed: int, n_visits: int = 900) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    patients = [_random_patient(rng, f"p{i}") for i in range(70)]
    payer_names = ["Alder", "Alder", "alder", None, "Self pay", "Unused"]
    payers = [{"id": f"y{i}", "name": name} for i, name in enumerate(payer_names)]
    encounters = [
        _random_visit(rng, f"e{i}") | {"recorded_at": _random_timestamp(rng)}
        for i in range(n_visits)
    ]
    hot_visit_fields = {
        "description": "Ward admission",
        "patient": "p1",
        "start": _DST_TRANSITION,
        "stop": _DST_TRANSITION,
    }
    encounters[1] |= hot_visit_fields

    def random_visit_id() -> str:
        return rng.choice(
            [
                "e0",
                f"e{rng.randrange(n_visits // 8)}",
                f"e{rng.randrange(n_visits + 50)}",
            ]
        )

    procedures = [
        {
            "encounter": _maybe_null(rng, random_visit_id()),
            "description": rng.choice(PROCEDURES),
            "recorded_at": _random_timestamp(rng),
        }
        for _ in range(n_visits)
    ]
    changes = [_random_change(rng, i, random_visit_id()) for i in range(n_visits // 2)]
    chain = [{"patient": f"p{i}", "same_as": f"p{i + 1}"} for i in range(30, 55)]
    links = chain + [
        {"patient": _random_patient_id(rng), "same_as": _random_patient_id(rng)}
        for _ in range(25)
    ]
    lines = [
        {"line_id": i, "file_name": f"f{i % 3}.csv", "line": _random_csv_line(rng)}
        for i in range(600)
    ]
    return {
        "encounters": _with_duplicates(
            rng, encounters + [encounters[1]] * (n_visits // 4)
        ),
        "patients": _with_duplicates(rng, patients),
        "payers": payers + payers[:1],
        "visit_procedures": _with_duplicates(rng, procedures),
        "encounter_changes": _with_duplicates(rng, changes),
        "encounter_extract": lines,
        "patient_links": _with_duplicates(rng, links),
    }


def _maybe_null(rng, value):
    return None if rng.random() < 0.08 else value


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(all_rows, len(all_rows))


def _random_timestamp(rng):
    days = rng.choice([0, 0, 0, 365, 730, 1095, -73]) + rng.choice(
        [0, 1, 2, 7, 14, 30, 31, 60, 61, 120, 292]
    )
    return _DST_TRANSITION + timedelta(days=days) + rng.choice(TIME_OFFSETS)


def _random_patient_id(rng):
    return _maybe_null(
        rng,
        rng.choice(
            ["p0", f"p{rng.randrange(60)}", rng.choice("pppP") + str(rng.randrange(80))]
        ),
    )


def _random_patient(rng, patient_id):
    birthdate = rng.choice(
        [
            date(1901, 1, 1),
            date(2024 - rng.randrange(-1, 11) * 10 - rng.randrange(2), 12, 31),
        ]
    )
    return {
        "id": patient_id,
        "birthdate": _maybe_null(rng, birthdate),
        "deathdate": rng.choice([None, None, _random_timestamp(rng).date()]),
        "first": rng.choice(NAMES),
        "last": rng.choice(["Lee", "Lee7", "Le", "Lea", rng.choice(NAMES)]),
        "race": rng.choice(["white", "White", "black", None]),
        "gender": rng.choice(["F", "M", None]),
    }


def _random_visit(rng, visit_id):
    start = _random_timestamp(rng)
    duration = timedelta(
        days=rng.choice([0, 0, 0, 1, 1, 7, -1, -30, 100])
    ) + rng.choice(TIME_OFFSETS)
    cost, coverage = (
        amount and Decimal(amount) for amount in rng.choices(AMOUNTS, k=2)
    )
    return {
        "id": visit_id,
        "start": _maybe_null(rng, start),
        "stop": _maybe_null(rng, start + duration),
        "patient": _random_patient_id(rng),
        "payer": _maybe_null(
            rng, rng.choice(["y0", "y0", "y0", "y1", "y2", "y3", "y4", "Y0"])
        ),
        "encounterclass": rng.choice(CLASSES),
        "description": rng.choice(DESCRIPTIONS),
        "total_claim_cost": cost,
        "payer_coverage": coverage,
    }


def _random_change(rng, change_id, visit_id):
    op = rng.choice(["insert", "update", "update", "delete", "DELETE"])
    values = (
        {"id": visit_id}
        if op == "delete"
        else _random_visit(rng, visit_id) | rng.choice([{}, {"stop": None}])
    )
    return values | {
        "change_id": change_id,
        "op": op,
        "changed_at": _DST_TRANSITION + timedelta(rng.randrange(3)),
    }


def _random_csv_line(rng):
    texts = [
        "a",
        "a",
        " a ",
        "",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "é😀",
        "a\nb",
        '"a\n"',
        "\\",
    ]
    times = [
        "2020-01-31T23:59:00Z",
        '"2021-03-14T02:30:00Z"',
        "2020-02-29T00:00:00Z",
        "0001-01-01T00:00:00Z",
        "",
    ]
    amounts = ["1", "-0", "-12.5", "007.25", '"3.10"', "9999999999999999.99", ""]
    invalid_texts = ['"open', 'a"b', '"a"b', '"a" ', "a,b", '"""']
    invalid_times = [
        "2021-02-29T00:00:00Z",
        "2020-01-31T24:00:00Z",
        "2020-01-31T23:59:60Z",
        "2020-13-01T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "2020-01-31 23:59:00",
        "2020-01-31T23:59:00z",
        "2020-01-31T23:59:00Z\n",
        "٢٠٢٠-01-31T23:59:00Z",
    ]
    invalid_amounts = [
        "1.",
        ".5",
        "1.234",
        "+1",
        "1e3",
        " 1",
        "1\n",
        "12345678901234567",
        "١",
        "NaN",
    ]
    field_choices = [
        (texts, invalid_texts),
        *[(times, invalid_times)] * 2,
        *[(texts, invalid_texts)] * 4,
        *[(amounts, invalid_amounts)] * 2,
    ]
    line = ",".join(
        rng.choice(invalid if rng.random() < 0.08 else valid)
        for valid, invalid in field_choices
    )
    return rng.choice(
        [line] * 20
        + [None, "", line[:40], "ID,Start,stop", "İd,start,", " id,start," + line]
    )
