"""Person-level readmissions across linked patient records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_percent
from wardtally.functions.nulls import all_not_null
from wardtally.functions.visits import is_admission
from wardtally.operators.skew import lookup_join
from wardtally.plans.identity.links import linked_people
from wardtally.plans.readmissions.every_discharge import with_readmission
from wardtally.sources.scratch import materialize


def readmission_rate_by_person(
    encounters: DataFrame, patients: DataFrame, links: DataFrame, days: int = 30
) -> DataFrame:
    """Each person's discharges and readmissions over all their linked records.

    `num_missed` are the readmissions that show only under another of their records. Repeated rows count once.
    """
    stays = encounters.filter(is_admission() & all_not_null("patient")).select(
        "id", "patient", "start", "stop"
    )
    stays = materialize(
        lookup_join(stays, linked_people(links, patients), ["patient"], "left"),
        "admissions-of-people",
    )
    person_outcomes = with_readmission(
        stays.withColumn("patient", F.coalesce("person_id", "patient")), days
    )
    record_outcomes = with_readmission(stays.filter(all_not_null("person_id")), days)
    return (
        person_outcomes.join(
            record_outcomes.select("id", F.col("readmitted").alias("seen")),
            "id",
            "left",
        )
        .groupBy(
            F.col("patient").alias("person_id"),
            F.coalesce("num_record", F.lit(1)).alias("num_record"),
        )
        .agg(
            F.count("*").alias("total_discharged"),
            F.count_if("readmitted").alias("total_readmitted"),
            F.count_if(F.col("readmitted") & ~F.col("seen")).alias("num_missed"),
        )
        .withColumn(
            "readmission_rate",
            rounded_percent(F.col("total_readmitted"), F.col("total_discharged")),
        )
    )
