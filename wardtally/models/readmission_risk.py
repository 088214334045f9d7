"""Predict a patient's readmission risk at discharge."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.functions.people import age_decade
from wardtally.functions.times import timestamp_ntz_literal, days_interval
from wardtally.functions.visits import is_admission, stay_hours, visit_class
from wardtally.models.descriptions import fit_and_score
from wardtally.operators.dimensions import select_dimension
from wardtally.operators.skew import lookup_join
from wardtally.operators.timeline import Timeline
from wardtally.plans.readmissions.every_discharge import discharge_outcomes

_HISTORY_DAYS = 365


def readmission_risk_model(
    encounters: DataFrame,
    patients: DataFrame,
    test_start_date: date,
    cutoff_date: date,
    window_days: int = 30,
) -> DataFrame:
    """Score discharges before `cutoff_date` with a logistic regression trained on those before `test_start_date`.

    Features cover the stay, the patient's age and gender, and their visits in the year before the discharge.
    To avoid leakage, they use no events from the discharge onward. Duplicate rows are counted once.
    """
    outcomes = discharge_outcomes(
        encounters, window_days, "encounterclass", "description"
    )
    discharges = lookup_join(
        outcomes.filter(F.col("stop") < timestamp_ntz_literal(cutoff_date)).join(
            recent_utilization(encounters), "id"
        ),
        select_dimension(patients, "patient", "birthdate", "gender"),
        ["patient"],
        "left",
        like=encounters,
    )
    categorical_features = {"class": visit_class(), "gender": F.upper(F.trim("gender"))}
    numeric_features = {
        "decades_past_fifty": F.coalesce(age_decade("stop") - 5, F.lit(0)),
        "log_hours": _quantized_log(stay_hours()),
        "log_visits": _quantized_log(F.col("recent_visits")),
        "log_admissions": _quantized_log(F.col("recent_admissions")),
    }
    split = F.when(
        F.col("stop") < timestamp_ntz_literal(test_start_date), "train"
    ).otherwise("test")
    columns = categorical_features | numeric_features | {"split": split}
    dataset = discharges.withColumns(columns).select(
        "id", "description", "readmitted", *columns
    )
    scored = fit_and_score(
        dataset,
        F.col("readmitted"),
        "binomial",
        list(categorical_features),
        list(numeric_features),
    )
    return scored.select("id", "split", "readmitted", F.col("prediction").alias("risk"))


def recent_utilization(encounters: DataFrame) -> DataFrame:
    """Count the patient's other visits and admissions that started in the year before each discharge `id`."""
    admitted = F.coalesce(is_admission(), F.lit(False))
    start = F.col("start")
    stop = F.when(admitted, F.col("stop"))
    lookback_start = stop - days_interval(_HISTORY_DAYS)
    # Subtract the running counts at the two window boundaries. Boundaries sort before visits with the same timestamp.
    events = encounters.filter(all_not_null("patient")).select(
        "id",
        "patient",
        admitted.alias("admitted"),
        F.when((lookback_start <= start) & (start < stop), 1)
        .otherwise(0)
        .alias("itself"),
        F.posexplode(F.array(lookback_start, stop, start)).alias("turn", "moment"),
    )
    is_visit = F.col("turn") == 2
    sign = 2 * F.col("turn") - 1
    return (
        Timeline.of(
            events.filter(all_not_null("moment")), ["patient"], ["moment", "turn", "id"]
        )
        .running_total(
            visits=is_visit.cast("int"),
            admissions=(is_visit & F.col("admitted")).cast("int"),
        )
        .rows()
        .filter(~is_visit)
        .groupBy("id")
        .agg(
            (F.sum(sign * F.col("visits")) - F.max("itself")).alias("recent_visits"),
            (F.sum(sign * F.col("admissions")) - F.max("itself")).alias(
                "recent_admissions"
            ),
        )
    )


def _quantized_log(count: Column) -> Column:
    """Round log1p down to a multiple of 0.25 to limit feature cardinality. Null or negative counts map to 0."""
    return F.floor(F.log1p(F.greatest(count, F.lit(0))) * 4) / 4
