"""Tests for the shared column expressions."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.checks import collect_rows
from tests.support.tables import frame
from wardtally.functions import amounts, people, visits, wording

CENTS = st.integers(-400, 400) | st.integers(-(10**24), 10**24)


def evaluate_expression(spark, expression, values):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table({"value": values}))
        .select(expression)
        .collect()
    ]


def round_half_up(value):
    return int(abs(value) + Fraction(1, 2)) * (1 if value >= 0 else -1)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(CENTS, CENTS), min_size=40, max_size=200))
@example(
    [
        (57, 200),
        (-57, 200),
        (57, -200),
        (1, 0),
        (0, 5),
        (285 * 10**20 - 1, 10**23),
        (10**24, 1),
    ]
)
def test_ratios_are_rounded_exactly(spark, pairs):
    decimal_type = pa.decimal128(28, 2)
    columns = [
        pa.array([Decimal(cents).scaleb(-2) for cents in values], decimal_type)
        for values in zip(*pairs)
    ]
    ratio_funcs = (
        amounts.rounded_ratio,
        amounts.rounded_percent,
        amounts.whole_percent,
    )
    df = spark.createDataFrame(pa.table(columns, names=["part", "whole"]))
    actual = collect_rows(
        df.select(*(func(F.col("part"), F.col("whole")) for func in ratio_funcs))
    )
    for (numerator, denominator), row in zip(pairs, actual):
        if denominator == 0:
            assert row == (None, None, None)
        else:
            percent = Fraction(100 * numerator, denominator)
            assert row == (
                round_half_up(percent) / 100,
                round_half_up(100 * percent) / 100,
                float(round_half_up(percent)),
            )


def test_is_admission_matches_substring_ignoring_ascii_case(spark):
    texts = [
        "aDMISSIOn",
        "x" * 50_000 + "\nreadmissions",
        "admisión",
        "ADMİSSION",
        "admiſsion",
        "",
        None,
    ]
    assert evaluate_expression(spark, visits.is_admission("value"), texts) == [
        True,
        True,
        False,
        False,
        False,
        False,
        None,
    ]


@pytest.mark.parametrize(
    ("start", "stop", "hours"),
    [
        ("2021-06-01 10:50", "2021-06-01 11:10", 0),
        ("2021-06-01 10:00:00.000001", "2021-06-01 12:00", 1),
        ("2021-06-01 12:00", "2021-06-01 10:01", -1),
        ("2021-03-14 02:30", "2021-03-14 05:30", 3),
        ("2021-11-07 00:30", "2021-11-07 03:30", 3),
        ("2021-06-01 10:00", None, None),
    ],
)
def test_stay_hours_truncates_elapsed_time(spark, start, stop, hours):
    visit_df = frame(spark, "encounters", [{"start": start, "stop": stop}])
    assert visit_df.select(visits.stay_hours()).first()[0] == hours


def test_age_band_boundaries(spark):
    expected = {-3: "BELOW 21", 20: "BELOW 21", 91: "ABOVE 90", None: "ABOVE 90"}
    expected |= {
        age: f"{min_age}-{min_age + 9}"
        for min_age in range(21, 90, 10)
        for age in (min_age, min_age + 9)
    }
    assert evaluate_expression(
        spark, people.age_band(F.col("value")), list(expected)
    ) == list(expected.values())


def test_age_counts_calendar_years_until_death(spark):
    base_row = {"birthdate": "2000-12-31"}
    patients_df = frame(
        spark,
        "patients",
        [
            base_row,
            base_row | {"deathdate": "2005-01-01"},
            {"birthdate": "2030-01-01"},
            {},
        ],
    )
    assert collect_rows(patients_df.select(people.patient_age(date(2021, 1, 1)))) == [
        (21,),
        (5,),
        (-9,),
        (None,),
    ]


def test_name_cleaning_replaces_each_invalid_code_point_once(spark):
    patient_df = frame(spark, "patients", [{"first": "A𝒜é\x0b\tb", "last": " O'N7"}])
    names_df = patient_df.select(
        people.clean_name(), people.clean_name(""), people.normalize_name("first")
    )
    assert collect_rows(names_df) == [("A   \tb  O N ", "A\tb  ON", "ab")]


def test_visit_class_only_trims_spaces_and_lowercases_ascii(spark):
    assert evaluate_expression(
        spark, visits.visit_class("value"), ["  ER ", "ÉR\t", "", None]
    ) == ["er", "Ér\t", "", None]


def test_word_key_uses_full_text_and_preserves_significant_word_order(spark):
    texts = [
        "WALK-IN,\xa0 fever",
        f"fever{' ' * 99_999}walk-in",
        "Fever –\tnorth wing; phoned",
        "From ward to ICU",
    ]
    expected = [
        "fever in walk",
        "fever in walk",
        "fever north phoned wing",
        "from ward to icu",
    ]
    assert (
        evaluate_expression(
            spark, wording.word_key(wording.extract_keywords("value")), texts
        )
        == expected
    )
