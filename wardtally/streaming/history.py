"""Read only the stored history relevant to a micro-batch."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.operators.skew import lookup_join
from wardtally.sources.stored_table import VersionedTable

_MAX_PUSHDOWN_KEYS = 1000


def read_history_for_batch(
    table: VersionedTable, months: Iterable[date], batch_df: DataFrame
) -> DataFrame:
    """Read rows from the given month partitions whose sort key appears in the materialized `batch_df`.

    For a small batch, the keys are pushed down as a filter that uses the Parquet page index. A large batch
    would touch most pages anyway, so it uses a semi join instead.
    """
    key = table.sorted_by
    history_df = table.read(months)
    if not table.exists():
        return history_df
    keys_df = batch_df.select(key).dropna()
    key_rows = keys_df.distinct().limit(_MAX_PUSHDOWN_KEYS + 1).collect()
    if len(key_rows) <= _MAX_PUSHDOWN_KEYS:
        return history_df.filter(F.col(key).isin([row[0] for row in key_rows]))
    return lookup_join(history_df, keys_df, [key], "left_semi")
