"""Forecast monthly visits per class for capacity planning.

Spark aggregates visits by class and month, so each series has at most one row per calendar month. A robust model of
level, trend and seasonality is then fitted per class (see `monthly_series`). Trend and seasonality are shrunk toward
the pooled estimate for established classes, so short or sparse series borrow strength from the others while a class
with distinct seasonality retains it.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.functions.times import day_of, timestamp_ntz_literal, month_index
from wardtally.functions.visits import visit_class
from wardtally.models.monthly_series import FLAT_SHAPE, fit_pattern
from wardtally.sources.scratch import materialize
from wardtally.sources.shipping import ship_package

# A class is established if its number of active months is at least this fraction of the maximum across classes.
_MIN_ACTIVE_SHARE = 0.8


def monthly_visit_forecast(
    encounters: DataFrame, first_month: date, months: int = 12
) -> DataFrame:
    """Forecast `months` months of visits per class from the history before `first_month`, alongside the actuals.

    Duplicate rows are counted once.
    """
    origin = day_of(timestamp_ntz_literal(first_month.replace(day=1)))
    counts = (
        encounters.where(all_not_null("start"))
        .groupBy(
            visit_class().alias("visit_class"),
            (month_index("start") - month_index(origin)).alias("ahead"),
        )
        .agg(F.count_distinct("id").alias("actual"))
    )
    counts = materialize(counts, "monthly-visits")
    pooled_shape = _fit_pooled_shape(counts.where(F.col("ahead") < 0))

    def forecast_class(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        visits = pdf.set_index("ahead")["actual"]
        month_offsets = np.arange(months)
        history = visits[visits.index < 0]
        if history.empty:
            return pd.DataFrame()
        forecast = fit_pattern(history, pooled_shape).expected(month_offsets)
        actual = visits.reindex(month_offsets, fill_value=0).to_numpy()
        return pd.DataFrame(
            {
                "visit_class": key[0],
                "ahead": month_offsets,
                "actual": actual,
                "forecast": forecast,
            }
        )

    ship_package(encounters.sparkSession)
    schema = "visit_class string, ahead int, actual long, forecast double"
    forecasts = counts.groupBy("visit_class").applyInPandas(forecast_class, schema)
    return forecasts.select(
        "visit_class",
        F.add_months(origin, "ahead").alias("month"),
        "actual",
        "forecast",
    )


def _fit_pooled_shape(history: DataFrame) -> np.ndarray:
    """Fit pooled trend and seasonality, excluding new, closed and seasonal-only classes that would bias the rest."""
    classes = history.groupBy("visit_class").agg(
        F.collect_list(F.struct("ahead", "actual")).alias("months")
    )
    max_months = classes.agg(F.max(F.size("months"))).first()[0]
    if max_months is None:
        return FLAT_SHAPE
    established = classes.where(
        F.size("months") >= _MIN_ACTIVE_SHARE * max_months
    ).select(F.inline("months"))
    return fit_pattern(
        pd.Series(dict(established.groupBy("ahead").sum("actual").collect()))
    ).shape
