"""Null checks across multiple columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))
