"""Billing trends over time. Visit rows are not deduplicated."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.amounts import rounded_percent
from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import (
    day_of,
    date_or_today,
    month_index,
    month_of,
    year_of,
)
from wardtally.operators.tally import tally


def monthly_revenue_trend(encounters: DataFrame) -> DataFrame:
    """Return monthly billing per class, with year-to-date and trailing 12-month totals and year-over-year growth.

    Window frames range over calendar months rather than rows, so months without billing do not shift them.
    """
    billed_visits = encounters.filter(
        all_not_null("start", "total_claim_cost")
    ).withColumn("month", month_of("start"))
    monthly_totals = tally(billed_visits, "encounterclass", "month").withColumn(
        "number", month_index("month")
    )
    class_window = Window.partitionBy("encounterclass").orderBy("number")
    ytd_window = Window.partitionBy("encounterclass", year_of("month")).orderBy(
        "number"
    )
    cost = F.col("sum_cost")

    def sum_cost_between(start_offset: int, end_offset: int) -> Column:
        return F.sum(cost).over(class_window.rangeBetween(start_offset, end_offset))

    return monthly_totals.withColumns(
        {"trailing": sum_cost_between(-11, 0), "earlier": sum_cost_between(-12, -12)}
    ).select(
        "encounterclass",
        "month",
        cost.cast("double").alias("cost"),
        F.sum(cost).over(ytd_window).cast("double").alias("cost_year_to_date"),
        F.col("trailing").cast("double").alias("cost_last_12_months"),
        rounded_percent(cost - F.col("earlier"), F.col("earlier")).alias(
            "growth_percent"
        ),
    )


def revenue_change_breakdown(
    encounters: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Decompose each class's year-over-year billing change into price, volume and mix effects, up to `as_of`.

    `volume_effect` is the change in visit count valued at the prior year's mean claim, or the entire change for a
    new or discontinued class. `price_effect` is the cost of the year's visits minus their cost at the prior year's
    mean for each description. `mix_effect` is the residual, caused by a shift toward higher- or lower-cost
    descriptions. The effects sum to `change`, and each year's changes sum to the hospital-wide change.
    A partial year (`whole_year` is false) is compared with the same period of the prior year.
    """
    as_of_date = date_or_today(as_of)
    billed_visits = encounters.filter(
        (day_of("start") <= as_of_date) & all_not_null("total_claim_cost")
    ).withColumns(
        {
            "year": year_of("start"),
            "comparable": F.add_months(day_of("start"), 12) <= as_of_date,
        }
    )
    totals = F.struct("sum_cost", "num_encounter")

    def build_period(year_offset: int, current: Column, prior: Column) -> Column:
        return F.struct(
            (F.col("year") + year_offset).alias("year"),
            current.alias("this"),
            prior.alias("past"),
        )

    periods = F.array(
        build_period(0, totals, F.lit(None)),
        F.when(F.col("comparable"), build_period(1, F.lit(None), totals)),
    )
    sum_columns = {
        "cost": "this.sum_cost",
        "visits": "this.num_encounter",
        "past_cost": "past.sum_cost",
        "past_visits": "past.num_encounter",
    }
    cost = F.col("cost")
    prior_cost = F.col("past_cost")
    cost_at_prior_prices = F.coalesce(
        F.col("visits") * F.try_divide(prior_cost.cast("double"), "past_visits"), cost
    )
    return (
        tally(billed_visits, "encounterclass", "description", "year", "comparable")
        .select("encounterclass", "description", F.inline(F.array_compact(periods)))
        .groupBy("encounterclass", "description", "year")
        .agg(
            *(
                F.zeroifnull(F.sum(source)).alias(name)
                for name, source in sum_columns.items()
            )
        )
        .withColumn("price_effect", cost - cost_at_prior_prices)
        .groupBy("encounterclass", "year")
        .agg(*(F.sum(name).alias(name) for name in [*sum_columns, "price_effect"]))
        .select(
            "encounterclass",
            "year",
            (F.col("year") < year_of(F.date_add(as_of_date, 1))).alias("whole_year"),
            cost.cast("double").alias("cost"),
            (cost - prior_cost).cast("double").alias("change"),
            (cost_at_prior_prices - prior_cost).alias("volume_effect"),
            "price_effect",
            (cost - cost_at_prior_prices - F.col("price_effect")).alias("mix_effect"),
        )
    )


def unrecorded_revenue_estimate(
    encounters: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each month's billing recorded by `as_of` and its projected total including late-arriving records.

    Uses the chain-ladder method: each month is projected from the growth of older months at the same development
    age, up to the longest observed delay. The growth denominator is floored at half the average monthly billing,
    so that a few misdated visits at sparse, high development ages do not inflate every month. Requires
    `recorded_at` and is most accurate at month end.
    """
    as_of_date = date_or_today(as_of)
    is_recorded = (
        (day_of("start") <= as_of_date)
        & (day_of("recorded_at") <= as_of_date)
        & all_not_null("total_claim_cost")
    )

    def months_until(timestamp: Column | str) -> Column:
        return month_index(timestamp) - month_index("month")

    def sum_cost_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("cost")).otherwise(0))

    # After this aggregation, the row count is bounded by the date range rather than the number of visits.
    delay = F.col("delay")
    development_age = F.col("age")
    development_triangle = (
        encounters.filter(is_recorded)
        .withColumn("month", month_of("start"))
        .groupBy("month", months_until("recorded_at").alias("delay"))
        .agg(F.sum("total_claim_cost").alias("cost"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), months_until(as_of_date))))
    )
    is_current_age = development_age == months_until(as_of_date)
    totals_by_age = development_triangle.groupBy("age").agg(
        F.max(F.when(is_current_age, F.col("month"))).alias("month"),
        F.sum(F.when(is_current_age, F.col("cost")))
        .cast("double")
        .alias("recorded_cost"),
        sum_cost_if(~is_current_age & (delay <= development_age))
        .cast("double")
        .alias("so_far"),
        sum_cost_if(delay == development_age + 1).cast("double").alias("added"),
    )
    oldest_first_window = Window.orderBy(F.desc("age"))
    unbounded_window = oldest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    development_factor = F.when(
        F.col("base") > 0, 1 + F.col("added") / F.col("base")
    ).otherwise(1.0)
    return (
        totals_by_age.withColumn(
            "base",
            F.greatest("so_far", F.avg("recorded_cost").over(unbounded_window) / 2),
        )
        .withColumn(
            "expected_cost",
            F.col("recorded_cost")
            * F.product(development_factor).over(oldest_first_window),
        )
        .filter(all_not_null("month"))
        .select("month", "recorded_cost", "expected_cost")
    )
