"""Visit version history: the original record and one version per entry in the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.sources.schemas import VISIT_COLUMNS


def visit_versions(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all versions with `change_id`, `dated` and `deleted`. Deletes have null values; duplicates are kept."""
    is_deleted = F.col("op") == "delete"
    cols = (
        F.when(~is_deleted, F.col(name)).alias(name)
        for name in VISIT_COLUMNS
        if name != "id"
    )
    cdc_df = changes.select(
        "id",
        *cols,
        "change_id",
        F.col("changed_at").alias("dated"),
        is_deleted.alias("deleted")
    )
    original_df = encounters.select(
        *VISIT_COLUMNS,
        F.col("recorded_at").alias("dated"),
        F.lit(False).alias("deleted")
    )
    return cdc_df.unionByName(original_df, allowMissingColumns=True)


def version_order() -> Column:
    """Return a sort key that puts the original record first regardless of date, then changes by date and id."""
    return F.struct(
        F.col("change_id").isNotNull().alias("is_change"), "dated", "change_id"
    )
