"""Join procedures and visits, the two largest tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.operators.skew import Transform, skew_join


def procedure_counts(procedures: DataFrame) -> DataFrame:
    """Count procedures per visit `id` and `description`, as the column `times`.

    Map-side aggregation reduces a holding account to its distinct descriptions, so it does not skew the shuffle.
    """
    valid_df = procedures.filter(F.col("encounter").isNotNull())
    return valid_df.groupBy(F.col("encounter").alias("id"), "description").agg(
        F.count("*").alias("times")
    )


def procedures_with_visits(
    procedures: DataFrame, visits: DataFrame, then: Transform = lambda df: df
) -> DataFrame:
    """Join each procedure's `encounter` and `description` to the columns of its visit.

    `visits` must have one row per `id`. Unmatched procedures are dropped. Rows with a hot key, such as a holding
    account, are not shuffled. `then` is a per-visit transform, as in `skew_join`.
    """
    visits_by_encounter = visits.withColumnRenamed("id", "encounter")
    return skew_join(
        procedures.select("encounter", "description"),
        visits_by_encounter,
        ["encounter"],
        then=then,
    )
