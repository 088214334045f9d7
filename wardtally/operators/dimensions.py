"""Join patient and payer attributes to visits. Duplicate dimension rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.operators.skew import (
    Spread,
    Transform,
    lookup_join,
    deduplicate_hot_keys,
    without_repeats,
)


def select_dimension(
    dimension: DataFrame, join_key: str, *attributes: Column | str
) -> DataFrame:
    """Select patient or payer attributes, renaming `id` to the join key used by visits."""
    return dimension.select(F.col("id").alias(join_key), *attributes)


def visits_with_patient(
    visits: DataFrame,
    patients: DataFrame,
    *attributes: Column | str,
    how: str = "inner",
    then: Transform = lambda df: df,
) -> DataFrame:
    """Join patient attributes to each distinct row of `visits`, which must have `id` and `patient`.

    Each task deduplicates its visits in memory, so the task count scales with the table size. `then` is an
    additional per-patient transform, as in `skew_join`.
    """
    patient_dim = select_dimension(patients, "patient", *attributes)
    spread = Spread.of(visits, apart=["id"])
    if spread.tasks:
        visits = deduplicate_hot_keys(visits, ["id"])
    return lookup_join(
        visits,
        patient_dim,
        ["patient"],
        how,
        then=lambda df: then(without_repeats(df)),
        spread=spread,
    )
