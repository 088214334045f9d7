"""Column expressions for visit classification and length of stay."""

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardtally.functions.times import elapsed


def is_admission(description: Column | str = "description") -> Column:
    """Return whether the description contains "admission" (ASCII case-insensitive), or null if it is null.

    Admissions are identified by description only. The encounter class is ignored.
    """
    # A two-letter substring check rejects most descriptions much faster than the regex.
    is_candidate = reduce(
        or_,
        (F.contains(description, F.lit(bigram)) for bigram in ("dm", "DM", "dM", "Dm")),
    )
    return is_candidate & F.rlike(description, F.lit("(?i)admission"))


def stay_hours(start: Column | str = "start", stop: Column | str = "stop") -> Column:
    """Return the length of stay in whole hours (10:50 to 11:10 is 0). Can be negative if `stop` precedes `start`."""
    return elapsed(start, stop, "hour")


def visit_class(encounterclass: Column | str = "encounterclass") -> Column:
    """Normalize the encounter class by trimming spaces and lowercasing ASCII letters."""
    trimmed = F.trim(encounterclass)
    # `lower` is faster than `translate`, but would also change non-ASCII letters.
    is_ascii = F.length(trimmed) == F.octet_length(trimmed)
    return F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    )
