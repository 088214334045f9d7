"""Evaluate models on held-out data and check for target leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support.checks import assert_same_rows, collect_rows, query_duckdb
from tests.support.grids import generate_visit_grid
from tests.support.tables import frame
from wardtally import reports
from wardtally.functions.times import timestamp_ntz_literal
from wardtally.models import arrival, forecast, linear, readmission_risk, segments
from wardtally.period import FORECAST_FROM, OUTCOMES_KNOWN_BEFORE, TEST_FROM
from wardtally.sources.readers import read_table, read_tables
from wardtally.sources.schemas import ENCOUNTERS, PATIENTS
from wardtally.statements import load_query

IS_ADMISSION_SQL = "regexp_matches(description, '(?i:admi)[Ss]{2}(?i:ion)')"
SPLIT_BY_START_SQL = "if(start < '2023-01-01', 'train', 'test')"

# Expected output of each model, excluding the prediction in the last column.
SCORED_ROWS_SQL = {
    "readmission_risk_model": f"""
        SELECT id, if(discharge_date < '2023-01-01', 'train', 'test'), readmitted
        FROM ({load_query("readmission_after_every_discharge")}) WHERE discharge_date < '2024-06-01'""",
    "visit_cost_model": f"""
        SELECT DISTINCT id, {SPLIT_BY_START_SQL}, total_claim_cost
        FROM encounters WHERE start IS NOT NULL AND total_claim_cost > 0""",
    "length_of_stay_model": f"""
        SELECT DISTINCT id, if(stop >= start, {SPLIT_BY_START_SQL}, 'score'),
               if(stop >= start, date_sub('hour', start, stop), NULL)
        FROM encounters WHERE start IS NOT NULL AND {IS_ADMISSION_SQL}""",
    "uncovered_visit_model": f"""
        SELECT DISTINCT id, if(payer_coverage >= 0, {SPLIT_BY_START_SQL}, 'score'),
               if(payer_coverage >= 0, payer_coverage = 0, NULL)
        FROM encounters WHERE start IS NOT NULL AND total_claim_cost > 0""",
    "patient_segments": f"""
        SELECT patient, count(*), count(*) FILTER ({IS_ADMISSION_SQL}), count(*) FILTER (payer_coverage = 0),
               sum(greatest(total_claim_cost, 0))::DOUBLE
        FROM (SELECT DISTINCT * FROM encounters) WHERE patient IS NOT NULL GROUP BY patient""",
    "monthly_visit_forecast": """
        WITH visits AS (
            SELECT DISTINCT id, date_trunc('month', start)::DATE AS month,
                   translate(trim(encounterclass, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS kind
            FROM encounters)
        SELECT known.kind, ahead::DATE,
               (SELECT count(*) FROM visits WHERE month = ahead AND kind IS NOT DISTINCT FROM known.kind)
        FROM (SELECT DISTINCT kind FROM visits WHERE month < '2023-07-01') known,
             generate_series(DATE '2023-07-01', DATE '2024-06-01', INTERVAL 1 MONTH) months(ahead)""",
}
RANGE_CHECKS = {
    "risk": lambda value: 0 <= value <= 1,
    "predicted_cost": lambda value: 0 < value < np.inf,
    "predicted_hours": lambda value: 0 <= value < np.inf,
    "forecast": lambda value: 0 <= value < np.inf,
    "segment": lambda value: value in range(5),
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def hospital(request, data_dir):
    return str(data_dir / request.param)


def area_under_curve(labels, scores):
    ranks, positives = scores.rank(), labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("name", SCORED_ROWS_SQL)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_every_eligible_row_gets_valid_prediction(
    spark, request, as_if_large, name, tables
):
    source = request.getfixturevalue(tables)
    result = getattr(reports, name)(spark, source)
    rows = collect_rows(result)
    assert_same_rows(
        [row[:-1] for row in rows], query_duckdb(source, SCORED_ROWS_SQL[name])
    )
    assert all(RANGE_CHECKS[result.columns[-1]](row[-1]) for row in rows)


@pytest.mark.parametrize(
    ("name", "outcome", "least_area"),
    [
        ("readmission_risk_model", "readmitted", 0.65),
        ("uncovered_visit_model", "uncovered", 0.72),
    ],
)
def test_risk_models_are_calibrated_and_meet_min_test_auc(
    spark, hospital, name, outcome, least_area
):
    scored = getattr(reports, name)(spark, hospital).toPandas()
    train, test = (
        scored[scored.split == split].astype({outcome: bool})
        for split in ("train", "test")
    )
    assert train.risk.mean() == pytest.approx(train[outcome].mean(), abs=0.005)
    assert area_under_curve(test[outcome], test.risk) >= least_area


@pytest.mark.parametrize(
    ("name", "scale", "share_of_error"),
    [("visit_cost_model", np.log, 0.5), ("length_of_stay_model", np.log1p, 0.8)],
)
def test_predictions_beat_median_baseline_on_test_set(
    spark, hospital, name, scale, share_of_error
):
    scored = (
        getattr(reports, name)(spark, hospital)
        .toDF("id", "split", "actual", "estimate")
        .toPandas()
    )
    actual = scale(scored.actual.astype(float))
    estimate = scale(scored.estimate)
    is_test = scored.split == "test"
    median = actual[scored.split == "train"].median()
    assert (estimate - actual)[is_test].abs().mean() <= share_of_error * (
        median - actual
    )[is_test].abs().mean()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, data_dir, scale):
    result = reports.patient_segments(spark, str(data_dir / scale)).toPandas()
    features = np.log1p(result[["cost", "num_encounter", "num_admission"]])
    features["uncovered"] = result.num_uncovered / result.num_encounter
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(result)), result.segment].sum()
        <= 0.4 * (features**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("costs", "kinds"), [([5], 1), ([5, 5, 5], 1), ([5, 5, 900], 2)]
)
def test_segments_handle_fewer_distinct_points_than_clusters(spark, costs, kinds):
    visits = [
        {"id": f"e{n}", "patient": f"p{n}", "total_claim_cost": cost}
        for n, cost in enumerate(costs)
    ]
    result = set(
        collect_rows(
            segments.patient_segments(frame(spark, "encounters", visits)).select(
                "cost", "segment"
            )
        )
    )
    assert sorted(result) == [(5, 0), (900, 1)][:kinds]


def test_forecast_beats_seasonal_naive_baseline(spark, hospital):
    last_year = query_duckdb(
        hospital,
        """SELECT lower(trim(encounterclass, ' ')), (date_trunc('month', start) + INTERVAL 1 YEAR)::DATE,
                  count(DISTINCT id) FROM encounters GROUP BY ALL""",
    )
    baseline = {
        (visit_class, month): visits for visit_class, month, visits in last_year
    }
    rows = reports.monthly_visit_forecast(spark, hospital).collect()
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error <= sum(
        abs(baseline.get((row.visit_class, row.month), 0) - row.actual) for row in rows
    )


def test_forecast_is_flat_for_short_history_with_misdated_visit(spark):
    starts = [f"2023-0{month}-05" for month in (4, 5, 6) for _ in range(20)] + [
        "2015-01-01"
    ]
    visits = frame(
        spark,
        "encounters",
        [{"id": f"e{n}", "start": start} for n, start in enumerate(starts)],
    )
    rows = forecast.monthly_visit_forecast(visits, FORECAST_FROM).collect()
    assert [row.forecast for row in rows] == pytest.approx([20] * 12)


def test_forecast_captures_trend_and_seasonality_despite_placeholder_date(spark):
    months = spark.range(72).selectExpr(
        "timestampadd(MONTH, id, TIMESTAMP_NTZ '2018-07-09') AS start",
        "int((1000 + 6 * id) * (1 + 0.2 * cos(id * pi() / 6))) + if(id = 40, 40000, 0) AS visits",
    )
    visits = months.selectExpr(
        "start", "'ward' AS encounterclass", "explode(sequence(1, visits)) AS id"
    )
    rows = forecast.monthly_visit_forecast(visits, FORECAST_FROM).collect()
    assert sum(abs(row.forecast - row.actual) for row in rows) < 0.04 * sum(
        row.actual for row in rows
    )


def test_forecast_handles_new_closed_and_seasonal_classes(spark, sample):
    months = spark.range(114).selectExpr(
        "timestampadd(MONTH, id, TIMESTAMP_NTZ '2015-01-09') AS start"
    )
    sizes = """map('new', if(start > '2022-11-01', 300, 0), 'closed', if(year(start) < 2020, 30, 0),
        'autumn', if(month(start) = 10, 400, 0))"""
    added = months.selectExpr(
        "start", f"explode({sizes}) AS (encounterclass, visits)"
    ).where("visits > 0")
    added = added.selectExpr(
        "start",
        "encounterclass",
        "explode(cast(sequence(1, visits) AS array<string>)) AS id",
    )
    visits = read_table(spark, sample, ENCOUNTERS).unionByName(
        added, allowMissingColumns=True
    )
    rows = forecast.monthly_visit_forecast(visits, FORECAST_FROM).collect()
    rows = [row for row in rows if row.visit_class in ("new", "closed", "autumn")]
    assert len(rows) == 36 and all(
        row.forecast == pytest.approx(row.actual, rel=0.25, abs=2) for row in rows
    )


def test_cost_model_handles_high_cardinality_descriptions(spark):
    visits = spark.range(18_000).selectExpr(
        "string(id) AS id",
        "timestampadd(YEAR, id div 3000, TIMESTAMP_NTZ '2018-05-01') AS start",
        "concat('Treatment ', id % 3000) AS description",
        "cast(exp(3 + id % 3000 * 0.618 % 6) AS decimal(18,2)) AS total_claim_cost",
    )
    visits = frame(spark, "encounters", []).unionByName(
        visits, allowMissingColumns=True
    )
    scored = arrival.visit_cost_model(
        visits, frame(spark, "patients", []), TEST_FROM
    ).where("split = 'test'")
    assert (
        scored.selectExpr("max(abs(ln(predicted_cost / total_claim_cost)))").first()[0]
        < 0.15
    )


def mae_relative_to_median(scored):
    pdf = scored.toPandas()
    actual = np.log(pdf.total_claim_cost.astype(float))
    is_test = pdf.split == "test"
    errors = (np.log(pdf.predicted_cost) - actual, actual[~is_test].median() - actual)
    return np.divide(*(error[is_test].abs().mean() for error in errors))


def test_cost_model_uses_diagnosis_suffix(spark):
    visits = frame(
        spark,
        "encounters",
        generate_visit_grid(4, [20_000, 300, 80, 1500], 50, noise=0.1, remarked=0.5),
    )
    assert (
        mae_relative_to_median(
            arrival.visit_cost_model(visits, frame(spark, "patients", []), TEST_FROM)
        )
        < 0.1
    )


@pytest.mark.parametrize(
    ("descriptions", "name"), [(480, "Treatment "), (3000, "Treatment - kind ")]
)
def test_costlier_new_descriptions_are_not_confounded_with_inflation(
    spark, descriptions, name
):
    visits = spark.range(6 * descriptions).selectExpr(
        "string(id) AS id",
        f"timestampadd(YEAR, id % 6 + id div {descriptions}, TIMESTAMP_NTZ '2016-05-01') AS start",
        f"concat('{name}', id div 6) AS description",
        f"cast(exp(3 + id div 6 * 6 / {descriptions}) AS decimal(18,2)) AS total_claim_cost",
    )
    visits = frame(spark, "encounters", []).unionByName(
        visits, allowMissingColumns=True
    )
    assert (
        mae_relative_to_median(
            arrival.visit_cost_model(visits, frame(spark, "patients", []), TEST_FROM)
        )
        < 0.1
    )


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
@pytest.mark.parametrize("dense_levels", [8, 512])
def test_fit_converges_to_joint_optimum_regardless_of_dense_levels(
    spark, family, dense_levels
):
    rng = np.random.default_rng(0)
    kinds = rng.integers(150, size=6000)
    tags = rng.random((6000, 30)) < 0.08
    years = kinds // 25 + rng.integers(3, size=6000)
    latent = kinds / 40 - 2 + tags @ rng.normal(size=30) + rng.logistic(size=6000)
    labels = latent if family == "gaussian" else 1.0 * (latent > 0)

    design = np.column_stack([np.ones(6000), years, np.eye(150)[kinds], tags])
    coefs = np.zeros(182)
    penalty = np.append(0, np.full(181, linear.PENALTY[family]))
    for _ in range(20):
        expected = (
            design @ coefs
            if family == "gaussian"
            else 1 / (1 + np.exp(-design @ coefs))
        )
        hessian = design.T * (
            1 if family == "gaussian" else expected * (1 - expected)
        ) @ design + np.diag(penalty)
        coefs += np.linalg.solve(
            hessian, design.T @ (labels - expected) - penalty * coefs
        )

    columns = {
        "row": range(6000),
        "kind": kinds,
        "tags": list(map(np.flatnonzero, tags)),
        "year": years,
        "y": labels,
    }
    df = spark.createDataFrame(pa.table(columns))
    model = linear.fit(
        df, F.col("y"), family, ["kind", "tags"], ["year"], dense_levels=dense_levels
    )
    assert [
        row.prediction for row in sorted(model.transform(df).collect())
    ] == pytest.approx(expected, abs=0.005)
    assert model.steps <= 20


def override_visits_from(encounters, cutoff, **overrides):
    """Override column values for visits that start on or after the cutoff date."""
    on_or_after_cutoff = F.col("start") >= timestamp_ntz_literal(cutoff)
    return encounters.withColumns(
        {
            name: F.when(on_or_after_cutoff, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def assert_same_estimates(first, second, *keys):
    left, right = (
        {row[:-1]: row[-1] for row in collect_rows(df.select(*keys, df.columns[-1]))}
        for df in (first, second)
    )
    assert left and left == pytest.approx(right, rel=1e-6)


def test_held_out_labels_do_not_leak_into_predictions(spark, sample):
    encounters, patients = read_tables(spark, sample, ENCOUNTERS, PATIENTS)
    modified = override_visits_from(
        encounters,
        TEST_FROM,
        stop=F.col("start"),
        total_claim_cost=F.col("total_claim_cost") * 3,
        payer_coverage=F.lit(0),
    )
    for model in (arrival.visit_cost_model, arrival.length_of_stay_model):
        assert_same_estimates(
            model(encounters, patients, TEST_FROM),
            model(modified, patients, TEST_FROM),
            "id",
        )
    assert_same_estimates(
        *(
            arrival.uncovered_visit_model(df, TEST_FROM)
            for df in (encounters, modified)
        ),
        "id",
    )


def test_future_visits_do_not_leak_into_forecast(spark, sample):
    encounters = read_table(spark, sample, ENCOUNTERS)
    history = encounters.where(F.col("start") < timestamp_ntz_literal(FORECAST_FROM))
    forecasts = (
        forecast.monthly_visit_forecast(df, FORECAST_FROM)
        for df in (encounters, history)
    )
    assert_same_estimates(*forecasts, "visit_class", "month")


def test_readmission_risk_ignores_deaths_and_future_visits(spark, sample):
    encounters, patients = read_tables(spark, sample, ENCOUNTERS, PATIENTS)
    cutoff = date(2023, 9, 1)
    history = encounters.where(
        F.col("start").isNull()
        | (F.least("start", "stop") < timestamp_ntz_literal(cutoff))
    )
    living_patients = patients.withColumn("deathdate", F.lit(None).cast("date"))
    partial = readmission_risk.readmission_risk_model(
        history, living_patients, TEST_FROM, cutoff
    )
    full = readmission_risk.readmission_risk_model(
        encounters, patients, TEST_FROM, OUTCOMES_KNOWN_BEFORE
    )
    assert_same_estimates(partial, full.join(partial, "id", "left_semi"), "id")


def test_recent_utilization_counts_other_visits_in_past_year(
    spark, awkward, as_if_large
):
    expected_sql = f"""
        WITH visits AS (SELECT DISTINCT *, {IS_ADMISSION_SQL} AS admitted FROM encounters WHERE patient IS NOT NULL)
        SELECT stay.id, count(other.id), count(*) FILTER (other.admitted)
        FROM visits stay
        LEFT JOIN visits other ON other.patient = stay.patient AND other.id <> stay.id
              AND other.start < stay.stop AND other.start >= stay.stop - INTERVAL 365 DAY
        WHERE stay.admitted AND stay.stop IS NOT NULL
        GROUP BY stay.id"""
    result = readmission_risk.recent_utilization(read_table(spark, awkward, ENCOUNTERS))
    assert_same_rows(collect_rows(result), query_duckdb(awkward, expected_sql))


@pytest.mark.parametrize("first_day", [datetime(2020, 1, 1), datetime(2023, 6, 1)])
def test_models_handle_constant_or_empty_training_data(spark, first_day):
    amounts = {"total_claim_cost": 80, "payer_coverage": 0}
    visits = frame(
        spark,
        "encounters",
        [
            amounts | {"id": f"e{n}", "start": first_day + timedelta(n)}
            for n in range(3)
        ],
    )
    trained = first_day.date() < TEST_FROM
    costs = arrival.visit_cost_model(
        visits, frame(spark, "patients", []), TEST_FROM
    ).collect()
    assert [row.predicted_cost for row in costs] == pytest.approx(
        [80 if trained else 1] * 3
    )
    assert [
        row.risk for row in arrival.uncovered_visit_model(visits, TEST_FROM).collect()
    ] == [trained] * 3


def test_saved_model_loads_and_scores_unseen_categories(spark, tmp_path):
    train_df = spark.range(2000).selectExpr(
        "string(id % 2) AS kind", "id % 5 AS size", "3 * (id % 2) + id % 5 AS y"
    )
    linear.fit(train_df, F.col("y"), "gaussian", ["kind"], ["size"]).save(
        str(tmp_path / "model")
    )
    test_df = spark.sql(
        "VALUES ('0', 1), ('1', 1), ('new', 1), (NULL, 0) AS fresh(kind, size)"
    )
    scored = (
        linear.LinearModel.load(spark, str(tmp_path / "model"))
        .transform(test_df)
        .collect()
    )
    assert [row.prediction for row in scored] == pytest.approx(
        [1, 4, 2.5, 1.5], abs=0.01
    )
