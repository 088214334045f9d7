"""Fixed as-of dates for the tests and SQL statements, since the library defaults to the current date."""

from datetime import date, datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from wardtally.catalog import CATALOG

AS_OF_DATE = date(2024, 6, 30)
RESTATED_AT = datetime(2024, 1, 1)


def run_catalog_entry(spark: SparkSession, name: str, source: str) -> DataFrame:
    """Run a catalog entry, passing a fixed `as_of` date if it accepts one."""
    as_of = RESTATED_AT if name == "visit_history_as_of" else AS_OF_DATE
    kwargs = {"as_of": as_of} if "as_of" in signature(CATALOG[name]).parameters else {}
    return CATALOG[name](spark, source, **kwargs)
