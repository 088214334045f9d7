"""As-of join: match a visit's timestamp to the nearest event among the patient's other visits.

A self-join would emit every pair of a patient's rows. Instead, the lookup timestamps and the events are
merged into one sorted timeline, and each lookup row takes the nearest preceding event in sort order.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import epoch_micros
from wardtally.operators.timeline import Timeline


def with_nearest_event(
    visits: DataFrame,
    output_col: str,
    event_time: Column,
    comparison: Literal["<", "<=", ">=", ">"],
    as_of_time: Column,
    disjoint: bool = False,
) -> DataFrame:
    """Add `output_col`, the nearest event of the patient's other visits where `event_time <comparison> as_of_time`.

    `visits` must have `id` and `patient`. Rows with a null `event_time` are never matched as events. Set
    `disjoint` if no visit has both timestamps, which saves a scan. Returns each distinct row with a non-null
    patient and `as_of_time`; `output_col` is null if no event matches.
    """
    is_event = F.col("_is_event")
    timestamp = F.when(is_event, event_time).otherwise(as_of_time)
    other_columns = [
        column for column in visits.columns if column not in ("id", "patient")
    ]
    timeline_rows = (
        visits.filter(all_not_null("patient"))
        .withColumn("_is_event", F.explode(F.lit([True, False])))
        .filter(timestamp.isNotNull())
        .select(
            (
                F.when(is_event, "").otherwise(F.col("id")) if disjoint else F.col("id")
            ).alias("id"),
            "patient",
            # The scan only sees preceding rows, so negate the timestamp to search for later events.
            (epoch_micros(timestamp) * (1 if "<" in comparison else -1)).alias(
                "_position"
            ),
            # On equal timestamps, sort the event first only if the comparison is inclusive.
            (~is_event if "=" in comparison else is_event).cast("int").alias("_turn"),
            F.when(is_event, timestamp).alias("_event"),
            F.when(~is_event, F.struct(*other_columns)).alias("_visit"),
        )
    )
    timeline = Timeline.of(
        timeline_rows, ["patient"], ["_position", "_turn", "id"]
    ).previous(_found=F.col("_event"))
    nearest = F.col("_found")
    if not disjoint:
        # Skip self-matches. A visit has at most one event, so the next nearest belongs to another visit.
        timeline = timeline.previous(
            _nearest=F.when(all_not_null("_event"), F.struct("id", "_found"))
        )
        nearest = F.when(
            F.col("_nearest.id") == F.col("id"), F.col("_nearest._found")
        ).otherwise(nearest)
    result = (
        timeline.rows()
        .filter(all_not_null("_visit"))
        .select("id", "patient", "_visit.*", nearest.alias(output_col))
    )
    return result.select(*visits.columns, output_col)
