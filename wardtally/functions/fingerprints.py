"""Checksums for comparing datasets without joining them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: Column | str) -> Column:
    """Return an order-independent, duplicate-sensitive aggregate checksum of the rows, or 0 for empty input."""
    # xxhash64 skips nulls, so include null flags to distinguish rows such as (x, null) and (null, x).
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.zeroifnull(F.sum(row_hash.cast("decimal(28,0)")))
