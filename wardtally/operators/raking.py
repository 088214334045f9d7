"""Iterative proportional fitting (raking) of a contingency table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.sources.scratch import materialize


def rake(
    cells: DataFrame,
    group_col: str,
    covariates: Sequence[str],
    count_col: str,
    num_iterations: int,
) -> DataFrame:
    """Add a `weight` that adjusts each group's marginal distribution of each covariate toward the overall one.

    `cells` has one row per group and covariate combination, with its case count in `count_col`, so it does not
    grow with the number of cases. Each iteration fits the covariates in turn. Weights are only meaningful
    relative to others in the same group.
    """
    targets = {
        f"_target_{covariate}": F.sum(count_col).over(Window.partitionBy(covariate))
        for covariate in covariates
    }
    initial = materialize(
        cells.withColumns({**targets, "weight": F.col(count_col).cast("double")}),
        "cells",
    )
    # Every window below includes the group column in its partition keys, so this is the last shuffle.
    fitted = initial.repartition(group_col)
    weight_updates = [
        F.col("weight")
        * F.col(target)
        / F.sum("weight").over(Window.partitionBy(group_col, covariate))
        for covariate, target in zip(covariates, targets)
    ]
    for update in weight_updates * num_iterations:
        fitted = fitted.withColumn("weight", update)
    return fitted.drop(*targets)
