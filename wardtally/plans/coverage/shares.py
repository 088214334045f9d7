"""Hospital-wide insurance coverage rates.

A visit is covered if the insurer paid more than zero and uncovered if it paid exactly zero. Null and
negative payments are neither. Rows are not deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_ratio, whole_percent
from wardtally.operators.procedures import procedure_counts
from wardtally.operators.tally import tally


def coverage_counts(encounters: DataFrame) -> DataFrame:
    """Count uncovered and covered visits. `cover_percent` is a fraction from 0 to 1."""
    counts = tally(encounters).select(
        F.col("num_uncovered").alias("non_coverage"),
        F.col("num_covered").alias("coverage"),
    )
    return _with_covered_fraction(counts)


def coverage_by_procedure(encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """Count each procedure's occurrences in uncovered and covered visits, sorted by descending coverage rate.

    Zero counts become null, so a procedure that is always or never covered has a null `cover_percent`.
    """
    visits = tally(encounters, "id").select("id", "num_uncovered", "num_covered")
    counts = (
        procedure_counts(procedures)
        .join(visits, "id")
        .groupBy("description")
        .agg(
            F.nullifzero(F.sum(F.col("times") * F.col("num_uncovered"))).alias(
                "non_coverage"
            ),
            F.nullifzero(F.sum(F.col("times") * F.col("num_covered"))).alias(
                "coverage"
            ),
        )
    )
    return _with_covered_fraction(counts).orderBy(
        F.desc("cover_percent"), "description"
    )


def overall_coverage_percent(encounters: DataFrame) -> DataFrame:
    """Return the insurer-paid share of the total billed amount as a whole-number percentage."""
    coverage_percent = whole_percent(F.col("sum_coverage"), F.col("sum_cost"))
    return tally(encounters).select(coverage_percent.alias("cost_cover_percent"))


def _with_covered_fraction(counts: DataFrame) -> DataFrame:
    num_covered = F.col("coverage")
    return counts.withColumn(
        "cover_percent", rounded_ratio(num_covered, num_covered + F.col("non_coverage"))
    )
