"""Models that predict visit outcomes from the features available on arrival.

Each model is trained on visits that started before `test_from` ("train"). It scores those, later visits
("test") and visits with an unknown outcome ("score"). Duplicate rows are counted once.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardtally.functions.nulls import all_not_null
from wardtally.functions.people import age_decade
from wardtally.functions.times import timestamp_ntz_literal, year_of
from wardtally.functions.visits import is_admission, stay_hours, visit_class
from wardtally.models.descriptions import fit_and_score
from wardtally.models.linear import Family
from wardtally.operators.dimensions import visits_with_patient

_ARRIVAL_COLUMNS = ["id", "patient", "start", "encounterclass", "description", "payer"]

# Prevents exp() from overflowing a double. Only a date mistyped by centuries can reach this limit.
_MAX_LOG_PREDICTION = 700.0


def visit_cost_model(
    encounters: DataFrame, patients: DataFrame, test_from: date
) -> DataFrame:
    """Predict the claim cost of each billed visit. Effects are multiplicative, so the model is log-linear."""
    billed = encounters.filter(_is_billed()).select(
        *_ARRIVAL_COLUMNS, "total_claim_cost"
    )
    visits = visits_with_patient(billed, patients, "birthdate", "gender", how="left")
    scored = _fit_and_score(
        visits,
        "total_claim_cost",
        F.log,
        "gaussian",
        _demographic_features(),
        test_from,
    )
    return scored.select(
        "id",
        "split",
        "total_claim_cost",
        F.exp(_clipped_prediction()).alias("predicted_cost"),
    )


def length_of_stay_model(
    encounters: DataFrame, patients: DataFrame, test_from: date
) -> DataFrame:
    """Predict each admission's length of stay in hours, including those still open or with an invalid stop time."""
    hours = F.when(F.col("stop") >= F.col("start"), stay_hours()).alias("stay_hours")
    admissions = encounters.filter(is_admission() & all_not_null("start")).select(
        *_ARRIVAL_COLUMNS, hours
    )
    stays = visits_with_patient(admissions, patients, "birthdate", "gender", how="left")
    scored = _fit_and_score(
        stays, "stay_hours", F.log1p, "gaussian", _demographic_features(), test_from
    )
    predicted_hours = F.greatest(F.expm1(_clipped_prediction()), F.lit(0.0))
    return scored.select(
        "id", "split", "stay_hours", predicted_hours.alias("predicted_hours")
    )


def uncovered_visit_model(encounters: DataFrame, test_from: date) -> DataFrame:
    """Predict the probability that a billed visit has zero payer coverage."""
    coverage = F.col("payer_coverage")
    is_uncovered = F.when(coverage >= 0, coverage == 0).alias("uncovered")
    visits = (
        encounters.filter(_is_billed())
        .select(*_ARRIVAL_COLUMNS, is_uncovered)
        .drop("patient")
        .distinct()
    )
    interactions = {"payer_and_class": F.concat_ws("/", "payer", visit_class())}
    scored = _fit_and_score(
        visits, "uncovered", F.col, "binomial", interactions, test_from
    )
    return scored.select("id", "split", "uncovered", F.col("prediction").alias("risk"))


def _clipped_prediction() -> Column:
    return F.greatest(
        F.least("prediction", F.lit(_MAX_LOG_PREDICTION)), F.lit(-_MAX_LOG_PREDICTION)
    )


def _is_billed() -> Column:
    return all_not_null("start") & (F.col("total_claim_cost") > 0)


def _demographic_features() -> dict[str, Column]:
    return {"age": age_decade("start"), "gender": F.upper(F.trim("gender"))}


def _fit_and_score(
    visits: DataFrame,
    target_col: str,
    to_label: Callable[[str], Column],
    family: Family,
    extra_categoricals: dict[str, Column],
    test_from: date,
) -> DataFrame:
    """Assign each visit a `split` and a `prediction` from description, class, payer, year and `extra_categoricals`."""
    categoricals = {
        "class": visit_class(),
        "payer": F.col("payer"),
    } | extra_categoricals
    split = (
        F.when(F.isnull(target_col), "score")
        .when(F.col("start") < timestamp_ntz_literal(test_from), "train")
        .otherwise("test")
    )
    columns = categoricals | {
        "years": year_of("start") - test_from.year,
        "split": split,
    }
    features = visits.withColumns(columns).select(
        "id", "description", target_col, *columns
    )
    return fit_and_score(
        features, to_label(target_col), family, list(categoricals), ["years"]
    )
