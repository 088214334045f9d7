"""Additive visit aggregates at any grain.

Every measure is a sum, so an aggregate can be rolled up to fewer keys. A report built on `tally` therefore
accepts either raw visits or a finer-grained aggregate, which lets many reports share one scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_percent, rounded_ratio
from wardtally.functions.visits import stay_hours

# Source column for each sum measure. A sum ignores nulls and is null if there are no values.
_SUMS = {
    "sum_cost": "total_claim_cost",
    "sum_coverage": "payer_coverage",
    "sum_hours": "hours",
}

# Predicate for each count measure. A count is never null.
_COUNTS = {
    "num_encounter": "true",
    "with_patient": "patient IS NOT NULL",
    "with_cost": "total_claim_cost IS NOT NULL",
    "with_coverage": "payer_coverage IS NOT NULL",
    "with_hours": "hours IS NOT NULL",
    "num_covered": "payer_coverage > 0",
    "num_uncovered": "payer_coverage = 0",
}
_MEASURES = [*_SUMS, *_COUNTS]


def with_measures(visits: DataFrame) -> DataFrame:
    """Add the measure columns and a `billed` grouping key. Pre-aggregated input is returned unchanged."""
    if set(_MEASURES) <= set(visits.columns):
        return visits
    return visits.withColumn("hours", stay_hours()).selectExpr(
        "*",
        "total_claim_cost > 0 AS billed",
        *(f"{source_col} AS {name}" for name, source_col in _SUMS.items()),
        *(f"if({condition}, 1, 0) AS {name}" for name, condition in _COUNTS.items()),
    )


def tally(
    visits: DataFrame, *keys: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Group by `keys` and compute all measures, plus any extra aggregates in `also`.

    Spark prunes the measures that a report does not use, along with their source columns.
    """
    sums = [F.expr(f"sum({name}) AS {name}") for name in _SUMS]
    counts = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNTS]
    return with_measures(visits).groupBy(*keys).agg(*sums, *counts, *also)


def aggregate_dimension_join(
    visits: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Aggregate the inner join of visits to patients or payers, returning one row per id with its attributes.

    Both sides are pre-aggregated to one row per id, so the join has no hot key. A duplicated dimension row
    doubles its measures, just as it would double its rows in a regular join.
    """
    return scale_by_multiplicity(
        tally(visits, key).join(deduplicate_with_counts(dimension, key), key)
    )


def deduplicate_with_counts(dimension: DataFrame, key: str) -> DataFrame:
    """Deduplicate by id, renaming it to `key` and keeping the attributes and the row count as `copies`."""
    attributes = [
        F.first(name).alias(name) for name in dimension.columns if name != "id"
    ]
    return dimension.groupBy(F.col("id").alias(key)).agg(
        F.count("*").alias("copies"), *attributes
    )


def scale_by_multiplicity(totals: DataFrame) -> DataFrame:
    """Multiply each row's measures by its `copies`."""
    return totals.withColumns(
        {name: F.expr(f"{name} * copies") for name in _MEASURES}
    ).drop("copies")


def total_amounts() -> list[Column]:
    """Return the billed and insurer-paid totals of a `tally` result."""
    return [
        F.col("sum_cost").cast("double").alias("cost"),
        F.col("sum_coverage").cast("double").alias("coverage"),
    ]


def revenue_split() -> list[Column]:
    """Return `total_amounts`, the patient payment (a difference of sums) and the insurer-paid percentage."""
    cost = F.col("sum_cost")
    coverage = F.col("sum_coverage")
    return [
        *total_amounts(),
        (cost - coverage).cast("double").alias("patient_payment"),
        rounded_percent(coverage, cost).alias("cover_percent"),
    ]


def mean_amounts() -> list[Column]:
    """Return the mean billed and insurer-paid amounts per visit of a `tally` result, each ignoring nulls."""
    return [
        rounded_ratio(F.col("sum_cost"), F.col("with_cost")).alias("avg_cost"),
        rounded_ratio(F.col("sum_coverage"), F.col("with_coverage")).alias(
            "avg_coverage"
        ),
    ]
