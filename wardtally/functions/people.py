"""Column expressions for patient ages, age bands and name cleaning."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardtally.functions.times import date_or_today, year_of

# Age band labels in ascending order.
AGE_GROUPS = (
    "BELOW 21",
    "21-30",
    "31-40",
    "41-50",
    "51-60",
    "61-70",
    "71-80",
    "81-90",
    "ABOVE 90",
)

# Matches anything except ASCII letters and whitespace. Avoids Java's \s, which also matches the vertical tab.
_INVALID_NAME_CHAR_PATTERN = r"[^a-zA-Z \t\n\f\r]"


def patient_age(as_of: date | None = None) -> Column:
    """Return the age in calendar years at death, or at `as_of` (default: today) for living patients.

    Month and day are ignored: a patient born on 2000-12-31 is 21 on 2021-01-01.
    """
    return year_of(F.coalesce("deathdate", date_or_today(as_of))) - year_of("birthdate")


def age_band(age: Column) -> Column:
    """Map an age to its `AGE_GROUPS` label. Negative ages map to the first band and null ages to the last."""
    decades_past_twenty = F.ceil(age / 10) - 2
    band_index = F.greatest(
        F.least(decades_past_twenty, F.lit(len(AGE_GROUPS) - 1)), F.lit(0)
    )
    return F.lit(list(AGE_GROUPS))[band_index]


def age_decade(timestamp_col: str) -> Column:
    """Return the age in whole decades in the timestamp's year, or null if the age is unknown or outside 0-110."""
    age = year_of(timestamp_col) - year_of("birthdate")
    return F.when(age.between(0, 110), F.floor(age / 10))


def clean_name(fill: str = " ") -> Column:
    """Return the full name with each invalid character replaced by `fill`, or null if either part is null."""
    first_name, last_name = (
        F.regexp_replace(name, _INVALID_NAME_CHAR_PATTERN, fill)
        for name in ("first", "last")
    )
    return F.concat(first_name, F.lit(" "), last_name)


def normalize_name(name: Column | str) -> Column:
    """Strip everything except ASCII letters from a name and lowercase it."""
    return F.lower(F.regexp_replace(name, "[^a-zA-Z]+", ""))
