"""Synthetic visits for each combination of care setting and diagnosis, some with a ward or note suffix."""

import math
import random
from datetime import datetime

CARE_SETTINGS = [
    "Emergency",
    "Urgent care",
    "Clinic visit",
    "Home call",
    "Day case",
    "Consultation",
]
DIAGNOSES = [
    "heart attack",
    "sprained ankle",
    "sore throat",
    "broken hip",
    "kidney stones",
]

_WARDS = ["north wing", "garden side"]
_NOTE_WORDS = "phoned later relative signed form desk copy sent".split()


def generate_visit_grid(
    settings: int,
    prices: list,
    visits: int,
    noise: float,
    unspecified: int = 0,
    remarked: float = 0.25,
):
    """Generate visits labeled with a ground-truth `reason`, including `unspecified` visits per setting with no diagnosis."""
    rng, rows = random.Random(0), []
    for setting in CARE_SETTINGS[:settings]:
        cases = [
            (f"{setting} - {diagnosis}", price)
            for diagnosis, price in zip(DIAGNOSES, prices)
            for _ in range(visits)
        ]
        for reason, price in cases + [
            (setting, rng.choice(prices)) for _ in range(unspecified)
        ]:
            ward = f" - {rng.choice(_WARDS)}"
            note = f"; {' '.join(rng.sample(_NOTE_WORDS, 3))}"
            suffix = (
                rng.choice([ward, ward, note, ward + note])
                if rng.random() < remarked
                else ""
            )
            cost = price and round(price * math.exp(rng.gauss(0, noise)), 2)
            base_row = {
                "id": f"e{len(rows)}",
                "start": datetime(rng.randint(2019, 2023), 5, 1),
                "total_claim_cost": cost,
            }
            rows.append(base_row | {"description": reason + suffix, "reason": reason})
    return rows
