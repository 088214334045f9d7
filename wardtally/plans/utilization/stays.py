"""Length-of-stay and bed occupancy metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_ratio
from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import day_of, year_of
from wardtally.functions.visits import is_admission, stay_hours
from wardtally.operators.quantiles import exact_quantiles
from wardtally.operators.tally import with_measures, tally
from wardtally.operators.timeline import Timeline


def length_of_stay(encounters: DataFrame) -> DataFrame:
    """Average the length of stay, measured in whole hours, over all visits, admissions and non-admissions.

    Visits with a null description cannot be classified and count only toward the overall average.
    """
    totals_by_admission = tally(
        with_measures(encounters).withColumn("admitted", is_admission()), "admitted"
    )
    metric_filters = {
        "avg_duration": F.lit(True),
        "avg_admitted_duration": F.col("admitted"),
        "avg_other_duration": ~F.col("admitted"),
    }
    return totals_by_admission.agg(
        *(
            rounded_ratio(
                F.sum(F.when(condition, F.col("sum_hours"))),
                F.sum(F.when(condition, F.col("with_hours"))),
            ).alias(name)
            for name, condition in metric_filters.items()
        )
    )


def length_of_stay_distribution(encounters: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum length of stay in whole hours, by year and admission flag."""
    percentile_columns = {
        50: "p50_hours",
        90: "p90_hours",
        99: "p99_hours",
        100: "max_hours",
    }
    stays = encounters.filter(all_not_null("start", "stop")).select(
        year_of("start").alias("year"),
        is_admission().alias("is_admission"),
        stay_hours().alias("hours"),
    )
    return (
        exact_quantiles(
            stays, ["year", "is_admission"], "hours", list(percentile_columns)
        )
        .groupBy("year", "is_admission", F.col("size").alias("num_encounter"))
        .agg(
            *(
                F.max(F.when(F.col("percent") == percentile, F.col("quantile"))).alias(
                    name
                )
                for percentile, name in percentile_columns.items()
            )
        )
    )


def daily_inpatient_census(encounters: DataFrame) -> DataFrame:
    """Compute daily admissions, discharges, midnight occupancy (`census`) and maximum occupancy (`peak`).

    A stay occupies a bed over the half-open interval [start, stop). Days with no events are included and
    duplicate rows are counted once.
    """
    # An unpartitioned window is safe here: there is at most one row per day, regardless of hospital size.
    day_window = Window.orderBy("day")
    net_change = F.col("admitted") - F.col("discharged")
    event_days = _daily_movements(encounters).withColumns(
        {
            "census": F.sum(net_change).over(day_window),
            "quiet_until": F.coalesce(
                F.date_sub(F.lead("day").over(day_window), 1), "day"
            ),
        }
    )
    is_event_day = F.col("offset") == 0
    return event_days.select(
        "*",
        F.posexplode(F.sequence("day", "quiet_until")).alias("offset", "calendar_day"),
    ).select(
        F.col("calendar_day").alias("day"),
        F.when(is_event_day, F.col("admitted")).otherwise(0).alias("admitted"),
        F.when(is_event_day, F.col("discharged")).otherwise(0).alias("discharged"),
        "census",
        (
            F.col("census")
            + F.when(is_event_day, F.col("highest_rise") - net_change).otherwise(0)
        ).alias("peak"),
    )


def _daily_movements(encounters: DataFrame) -> DataFrame:
    """Aggregate admission and discharge events by day, with the peak increase over the previous midnight census."""
    events = (
        encounters.filter(is_admission() & (F.col("stop") >= F.col("start")))
        .select("id", F.posexplode(F.array("stop", "start")).alias("arrives", "moment"))
        .withColumn("day", day_of("moment"))
    )
    is_arrival = F.col("arrives") == 1
    # Discharges sort first on tied timestamps, so the peak is at an admission, or at midnight after any discharges.
    midnight_change = -F.count_if(
        ~is_arrival & (F.col("moment") == F.col("day").cast("timestamp_ntz"))
    )
    return (
        Timeline.of(events, ["day"], ["moment", "arrives", "id"])
        .running_total(rise=2 * F.col("arrives") - 1)
        .rows()
        .groupBy("day")
        .agg(
            F.count_if(is_arrival).alias("admitted"),
            F.count_if(~is_arrival).alias("discharged"),
            F.greatest(F.max(F.when(is_arrival, F.col("rise"))), midnight_change).alias(
                "highest_rise"
            ),
        )
    )
