"""Check that partition count scales with input size so that rows per task stay bounded."""

import pytest
from pyspark.sql import functions as F

from tests.support.checks import (
    LARGE_DATA_CONF,
    SMALL_PARTITIONS_CONF,
    assert_matches_sql,
    settings,
)
from tests.support.period import AS_OF_DATE
from tests.support.tables import write_source
from wardtally import reports
from wardtally.jobs import drift
from wardtally.jobs.visit_facts import publish_visit_facts, build_visit_facts
from wardtally.operators.dimensions import visits_with_patient
from wardtally.sources.readers import read_tables
from wardtally.sources.schemas import (
    ENCOUNTERS,
    PATIENTS,
    PAYERS,
    RECORDED_ENCOUNTERS_SCHEMA,
)


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"])
def small_tasks(spark, request):
    with settings(
        spark,
        SMALL_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": "2"} | request.param,
    ):
        yield


def write_skewed_source(source_dir, num_visits):
    """Write a source where a placeholder patient has a third of the visits and one duplicated visit is half the rows."""
    rows = [
        {"id": f"v{n}", "patient": f"p{n // 10 if n % 3 else 0}"}
        for n in range(num_visits)
    ]
    patients = [{"id": f"p{n}"} for n in range(num_visits // 10)]
    return write_source(
        source_dir, encounters=rows + rows[-1:] * num_visits, patients=patients
    )


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("visits", [3_000, 12_000])
def test_visit_patient_join_has_bounded_partition_size(
    spark, tmp_path, small_tasks, visits
):
    tables = read_tables(
        spark, write_skewed_source(tmp_path, visits), ENCOUNTERS, PATIENTS
    )
    counts = count_rows_per_partition(visits_with_patient(*tables, "birthdate"))
    assert sum(counts) == visits and max(counts) < 700


def test_cost_by_age_matches_sql_with_many_partitions(spark, awkward, small_tasks):
    assert_matches_sql(
        reports.cost_by_age_at_visit(spark, awkward), "cost_by_age_at_visit", awkward
    )


def test_visit_facts_have_bounded_partition_size(spark, tmp_path, small_tasks):
    counts = count_rows_per_partition(
        build_visit_facts(
            *read_tables(
                spark,
                write_skewed_source(tmp_path, 12_000),
                ENCOUNTERS,
                PATIENTS,
                PAYERS,
            )
        )
    )
    assert sum(counts) == 12_000 and max(counts) < 700


def test_visit_facts_match_sql_with_many_partitions(spark, awkward, small_tasks):
    assert_matches_sql(
        publish_visit_facts(spark, awkward, as_of=AS_OF_DATE),
        "publish_visit_facts",
        awkward,
    )


def test_drift_monitor_deduplicates_with_bounded_partition_size(
    spark, tmp_path, small_tasks
):
    counts = count_rows_per_partition(
        drift._visits(
            *read_tables(
                spark, write_skewed_source(tmp_path, 12_000), RECORDED_ENCOUNTERS_SCHEMA
            )
        )
    )
    assert sum(counts) == 12_000 and max(counts) < 700
