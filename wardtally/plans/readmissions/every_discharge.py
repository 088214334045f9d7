"""Readmission and follow-up measured from every discharge.

A discharge is an admission with a non-null patient and stop time. A stay is never matched to itself, and
duplicate rows are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.times import elapsed, month_of, days_interval
from wardtally.functions.visits import is_admission, visit_class
from wardtally.operators.asof import with_nearest_event
from wardtally.operators.dimensions import select_dimension
from wardtally.operators.procedures import procedures_with_visits
from wardtally.operators.skew import lookup_join, without_repeats
from wardtally.plans.readmissions.first_discharge import with_rate
from wardtally.sources.scratch import materialize

ROUTINE_CLASSES = ("ambulatory", "outpatient", "wellness")


def discharge_outcomes(encounters: DataFrame, days: int, *columns: str) -> DataFrame:
    """Return each discharge's id, patient, start, stop and `columns`, plus `next_admission` and `readmitted`."""
    admissions = encounters.filter(is_admission()).select(
        "id", "patient", "start", "stop", *columns
    )
    return with_readmission(materialize(admissions, "admissions"), days)


def with_readmission(admissions: DataFrame, days: int) -> DataFrame:
    """Return deduplicated discharges from materialized admissions, adding `next_admission` and `readmitted`."""
    discharges = with_nearest_event(
        admissions, "next_admission", F.col("start"), ">=", F.col("stop")
    )
    is_readmitted = F.col("next_admission") <= F.col("stop") + days_interval(days)
    return discharges.withColumn("readmitted", F.coalesce(is_readmitted, F.lit(False)))


def readmission_after_every_discharge(
    encounters: DataFrame, days: int = 30
) -> DataFrame:
    """Return the patient's next admission after each discharge and whether it occurred within `days`."""
    return discharge_outcomes(encounters, days).select(
        "id",
        "patient",
        F.col("stop").alias("discharge_date"),
        "next_admission",
        elapsed("stop", "next_admission", "hour").alias("hours_to_next"),
        "readmitted",
    )


def readmission_rate_by_payer(
    encounters: DataFrame, payers: DataFrame, days: int = 30
) -> DataFrame:
    """Return observed and expected readmissions per payer, adjusting for case mix by admission description."""
    discharges = lookup_join(
        discharge_outcomes(encounters, days, "payer", "description"),
        select_dimension(payers, "payer", "name"),
        ["payer"],
        like=encounters,
    )
    description_window = Window.partitionBy("description")
    totals = (
        discharges.groupBy("name", "description")
        .agg(
            F.count("*").alias("discharged"),
            F.count_if("readmitted").alias("readmitted"),
        )
        .withColumn(
            "usual_rate",
            F.sum("readmitted").over(description_window)
            / F.sum("discharged").over(description_window),
        )
        .groupBy("name")
        .agg(
            F.sum("discharged").alias("total_discharged"),
            F.sum("readmitted").alias("total_readmitted"),
            F.sum(F.col("discharged") * F.col("usual_rate")).alias(
                "expected_readmitted"
            ),
        )
    )
    return with_rate(totals).select(
        "name",
        "total_discharged",
        "total_readmitted",
        "readmission_rate",
        "expected_readmitted",
    )


def readmission_rate_by_procedure(
    encounters: DataFrame, procedures: DataFrame, days: int = 30
) -> DataFrame:
    """Return discharge count, readmission count and readmission rate per procedure performed during the stay."""
    discharges = materialize(
        discharge_outcomes(encounters, days).select("id", "readmitted"), "discharges"
    )
    return with_rate(
        procedures_with_visits(procedures, discharges, then=without_repeats)
        .groupBy("description")
        .agg(
            F.count("*").alias("total_discharged"),
            F.count_if("readmitted").alias("total_readmitted"),
        )
    )


def follow_up_after_discharge(
    encounters: DataFrame, within_days: Sequence[int] = (7, 14, 30)
) -> DataFrame:
    """Count discharges followed by a routine visit within each `within_days` period, by discharge month."""
    is_admitted = F.coalesce(is_admission(), F.lit(False))
    is_routine = ~is_admitted & visit_class().isin(*ROUTINE_CLASSES)
    visits = encounters.select(
        "id",
        "patient",
        F.when(is_admitted, F.col("stop")).alias("discharged"),
        F.when(is_routine, F.col("start")).alias("seen"),
    )
    discharge_time = F.col("discharged")
    return (
        with_nearest_event(
            visits, "follow_up", F.col("seen"), ">", discharge_time, disjoint=True
        )
        .groupBy(month_of(discharge_time).alias("month"))
        .agg(
            F.count("*").alias("total_discharged"),
            *(
                F.count_if(
                    F.col("follow_up") <= discharge_time + days_interval(days)
                ).alias(f"followed_{days}")
                for days in within_days
            ),
        )
    )
