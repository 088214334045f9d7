"""Patient care pathways. Duplicate rows are counted once in all reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_percent
from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import (
    MICROS_PER_DAY,
    elapsed,
    epoch_micros,
    month_of,
    days_interval,
)
from wardtally.functions.visits import is_admission, visit_class
from wardtally.operators.asof import with_nearest_event
from wardtally.operators.timeline import Timeline
from wardtally.sources.scratch import materialize


def care_transitions(encounters: DataFrame) -> DataFrame:
    """Return the count, share and mean interval in days of encounter class transitions between consecutive visits."""
    visits = encounters.filter(all_not_null("patient", "start")).select(
        "id", "patient", "start", "encounterclass"
    )
    transitions = (
        Timeline.of(visits, ["patient"], ["start", "id"])
        .previous(before=F.struct("start", "encounterclass"))
        .rows()
        .filter(all_not_null("before"))
    )
    transition_count = F.col("num_transition")
    return (
        transitions.groupBy(
            F.col("before.encounterclass").alias("from_class"),
            F.col("encounterclass").alias("to_class"),
        )
        .agg(
            F.count("*").alias("num_transition"),
            (
                F.avg(elapsed("before.start", "start", "microsecond")) / MICROS_PER_DAY
            ).alias("avg_days"),
        )
        .withColumn(
            "share",
            transition_count
            / F.sum(transition_count).over(Window.partitionBy("from_class")),
        )
        .select("from_class", "to_class", "num_transition", "share", "avg_days")
    )


def care_episodes(encounters: DataFrame, gap_days: int = 30) -> DataFrame:
    """Sessionize each patient's admissions into care episodes, with their time span and cost.

    An admission begins a new episode only if it starts more than `gap_days` after the latest preceding stop time.
    """
    if gap_days < 1:
        raise ValueError(f"gap_days must be at least 1, not {gap_days}")
    stays = (
        encounters.filter(
            is_admission() & all_not_null("patient") & (F.col("stop") >= F.col("start"))
        )
        .select("id", "patient", "start", "stop", "total_claim_cost")
        .distinct()
    )
    # Stays starting in the same gap_days-wide bucket always share an episode. Pre-aggregating them limits the
    # window to about 12 rows per patient and year at the default gap, even for the skewed placeholder patient.
    start_micros = epoch_micros("start")
    time_buckets = stays.groupBy(
        "patient", start_micros - F.pmod(start_micros, F.lit(gap_days * MICROS_PER_DAY))
    ).agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.count("*").alias("stays"),
        F.sum("total_claim_cost").alias("cost"),
    )
    patient_window = Window.partitionBy("patient").orderBy("start")
    latest_stop = F.max("stop").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_episode_flag = F.when(
        F.col("start") <= latest_stop + days_interval(gap_days), 0
    ).otherwise(1)
    return (
        time_buckets.withColumn("opens", new_episode_flag)
        .withColumn("episode", F.sum("opens").over(patient_window))
        .groupBy("patient", "episode")
        .agg(
            F.min("start").alias("episode_start"),
            F.max("stop").alias("episode_stop"),
            F.sum("stays").alias("num_admission"),
            F.sum("cost").cast("double").alias("cost"),
        )
        .drop("episode")
    )


def frequent_emergency_patients(
    encounters: DataFrame, min_visits: int = 4, days: int = 365
) -> DataFrame:
    """Return patients with at least `min_visits` emergency visits in any sliding window of `days` (inclusive)."""
    # Emit +1 at each visit's start and -1 `days` later, so the running total is the sliding-window visit count.
    events = F.posexplode(F.array("start", F.col("start") + days_interval(days))).alias(
        "leaves", "moment"
    )
    visits = _emergency_visits(encounters).filter(all_not_null("start"))
    return (
        Timeline.of(
            visits.select("id", "patient", events),
            ["patient"],
            ["moment", "leaves", "id"],
        )
        .running_total(load=1 - 2 * F.col("leaves"))
        .rows()
        .filter(F.col("leaves") == 0)
        .groupBy("patient")
        .agg(
            F.count("*").alias("num_emergency"),
            F.max("load").alias("peak_visits"),
            F.min(F.when(F.col("load") >= min_visits, F.col("moment"))).alias(
                "first_reached"
            ),
        )
        .filter(F.col("peak_visits") >= min_visits)
    )


def emergency_return_visits(encounters: DataFrame, days: int = 3) -> DataFrame:
    """Count completed emergency visits per month and those followed by another emergency visit within `days`."""
    has_return_visit = F.col("next_start") <= F.col("stop") + days_interval(days)
    return (
        with_nearest_event(
            _emergency_visits(encounters),
            "next_start",
            F.col("start"),
            ">=",
            F.col("stop"),
        )
        .groupBy(month_of("stop").alias("month"))
        .agg(
            F.count("*").alias("num_emergency"),
            F.count_if(has_return_visit).alias("num_returned"),
        )
        .withColumn(
            "return_rate",
            rounded_percent(F.col("num_returned"), F.col("num_emergency")),
        )
    )


def _emergency_visits(encounters: DataFrame) -> DataFrame:
    visits = encounters.filter(all_not_null("patient") & (visit_class() == "emergency"))
    return materialize(
        visits.select("id", "patient", "start", "stop"), "emergency-visits"
    )
