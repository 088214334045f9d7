"""Outcomes of claims that a payer initially denied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import MICROS_PER_DAY, elapsed
from wardtally.operators.skew import lookup_join
from wardtally.operators.versions import version_order, visit_versions
from wardtally.sources.scratch import materialize


def uncovered_claim_recovery(encounters: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarize denied claims per payer: cancellations, recoveries, amounts and time to payment.

    A visit's denial is its first version with a positive claim and zero coverage; its latest version is the outcome.
    `avg_days` is measured from the denial to the next version with coverage. Duplicate rows count once.
    """
    versions = visit_versions(encounters, changes).withColumn(
        "version", version_order()
    )
    claim = F.col("total_claim_cost")
    coverage = F.col("payer_coverage")
    visits = versions.groupBy("id").agg(
        F.min(
            F.when((claim > 0) & (coverage == 0), F.struct("version", "payer", claim))
        ).alias("denial"),
        F.max(F.struct("version", "deleted", coverage)).alias("last"),
    )
    denials = materialize(visits.filter(all_not_null("denial")), "denials")
    is_recovered = F.col("last.payer_coverage") > 0
    payments = (
        lookup_join(
            versions.filter(coverage > 0).select("id", "version"),
            denials.filter(is_recovered),
            ["id"],
        )
        .filter(F.col("version") > F.col("denial.version"))
        .groupBy("id")
        .agg(F.min("version.dated").alias("paid"))
    )
    return (
        denials.join(payments, "id", "left")
        .groupBy("denial.payer")
        .agg(
            F.count("*").alias("num_denied"),
            F.sum("denial.total_claim_cost").cast("double").alias("denied_cost"),
            F.count_if("last.deleted").alias("num_cancelled"),
            F.count_if(is_recovered).alias("num_recovered"),
            F.sum(F.greatest("last.payer_coverage", F.lit(0)))
            .cast("double")
            .alias("recovered_coverage"),
            F.avg(
                elapsed("denial.version.dated", "paid", "microsecond") / MICROS_PER_DAY
            ).alias("avg_days"),
        )
    )
