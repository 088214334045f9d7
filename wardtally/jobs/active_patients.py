"""Estimate distinct patient counts for any range of months from stored HyperLogLog sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.functions.sketches import distinct_sketch
from wardtally.functions.times import month_of
from wardtally.sources.outputs import register_output
from wardtally.sources.readers import read_table
from wardtally.sources.schemas import ENCOUNTERS
from wardtally.sources.stored_table import VersionedTable


class ActivePatients:
    """Store of monthly HyperLogLog sketches, each at most 16 KB. Queries read only the sketches."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, "month date, sketch binary")

    def add(self, encounters: DataFrame) -> None:
        """Merge visits into the monthly sketches. Adding a visit again does not double-count its patient."""
        new_sketches = (
            encounters.filter(all_not_null("patient", "start"))
            .groupBy(month_of("start").alias("month"))
            .agg(distinct_sketch("patient").alias("sketch"))
        )
        all_sketches = self.table.read().unionByName(new_sketches)
        self.table.replace(
            all_sketches.groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch"))
        )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return one row estimating distinct `patients` from the month of `start_date` through that of `end_date`."""
        sketches = self.table.read().filter(
            F.col("month").between(start_date.replace(day=1), end_date)
        )
        return sketches.agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients")
        )

    def by_month(self) -> DataFrame:
        """Return monthly and trailing twelve-month estimates of distinct patients."""
        monthly_estimate = F.when(F.col("ahead") == 0, F.hll_sketch_estimate("sketch"))
        return (
            self.table.read()
            .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(11))))
            .groupBy(F.add_months("month", "ahead").alias("month"))
            .agg(
                F.max(monthly_estimate).alias("month_patients"),
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("year_patients"),
            )
            .filter(all_not_null("month_patients"))
        )


def approx_active_patients(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store monthly patient sketches and return the monthly and trailing twelve-month estimates."""
    store = ActivePatients(spark, register_output(spark, output, "active-patients"))
    store.add(read_table(spark, source, ENCOUNTERS))
    return store.by_month()
