"""Tests for source readers, scratch storage and versioned tables."""

from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.checks import assert_same_rows, connect_duckdb, collect_rows
from tests.support.failures import stopped_before_publishing
from tests.support.tables import create_arrow_table
from wardtally import reports
from wardtally.sources.readers import (
    SchemaError,
    conform_to_schema,
    read_table,
    stream_table,
)
from wardtally.sources.schemas import ENCOUNTERS, PAYERS, RECORDED_PROCEDURES_SCHEMA
from wardtally.sources.scratch import (
    WORK_DIR_ENV_VAR,
    CHECKPOINT_DIR_CONF,
    materialize,
    materialized,
    new_scratch_path,
    workspace,
)
from wardtally.sources.stored_table import VersionedTable

JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)


def test_read_table_is_case_insensitive_and_ignores_extra_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"NAME": ["Alder"], "City": ["Ulm"], "Id": ["y1"]}),
        tmp_path / "payers.parquet",
    )
    assert read_table(spark, str(tmp_path), PAYERS).first().asDict() == {
        "id": "y1",
        "name": "Alder",
    }


@pytest.mark.parametrize("read", [read_table, stream_table])
@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"id": ["y1"]}, "payers is missing columns: name"),
        ({"id": [1], "name": ["A"]}, "id is bigint, not string"),
    ],
)
def test_schema_mismatch_raises_error_naming_the_column(
    spark, tmp_path, read, columns, message
):
    pq.write_table(pa.table(columns), tmp_path / "payers.parquet")
    with pytest.raises(SchemaError, match=message):
        read(spark, str(tmp_path), PAYERS)


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    timestamp = datetime(2021, 11, 7, 6, 30, 0, 123456)
    path = tmp_path / "visit_procedures.parquet"
    data = {
        "encounter": ["e"],
        "description": ["d"],
        "recorded_at": [timestamp.replace(tzinfo=timezone.utc)],
    }
    pq.write_table(pa.table(data), path)
    assert (
        read_table(spark, str(tmp_path), RECORDED_PROCEDURES_SCHEMA).first().recorded_at
        == timestamp
    )
    assert (
        conform_to_schema(spark.read.parquet(str(path)), RECORDED_PROCEDURES_SCHEMA)
        .first()
        .recorded_at
        == timestamp
    )


def test_lower_precision_decimals_are_widened(spark, tmp_path):
    visits = create_arrow_table("encounters", [{"id": "e"}]).drop_columns(
        ["total_claim_cost", "recorded_at"]
    )
    narrow_costs = pa.array([Decimal("12.34")], pa.decimal128(6, 2))
    pq.write_table(
        visits.append_column("total_claim_cost", narrow_costs),
        tmp_path / "encounters.parquet",
    )
    assert collect_rows(reports.average_visit_cost(spark, str(tmp_path))) == [(12.34,)]


def test_catalog_source_with_double_amounts_matches_parquet_source(spark, sample):
    amounts = {
        name: F.col(name).cast("double")
        for name in ("TOTAL_CLAIM_COST", "PAYER_COVERAGE")
    }
    read_table(spark, sample, ENCOUNTERS).withColumns(
        amounts
    ).createOrReplaceGlobalTempView("encounters")
    catalog_report_df = reports.revenue_by_class(spark, "catalog:global_temp")
    assert collect_rows(catalog_report_df) == collect_rows(
        reports.revenue_by_class(spark, sample)
    )


def test_csv_source_matches_parquet_source(spark, sample, tmp_path):
    for name in ("encounters", "patients"):
        connect_duckdb(sample).table(name).write_csv(str(tmp_path / f"{name}.csv"))
    for report in (
        reports.length_of_stay,
        reports.readmission_rate_by_age,
        reports.cost_by_age_group,
    ):
        assert collect_rows(report(spark, str(tmp_path))) == collect_rows(
            report(spark, sample)
        )


def test_timestamp_strings_are_normalized_to_utc(spark):
    timestamps = [
        "2021-03-14 02:30:00",
        "2021-03-14T02:30:00Z",
        "2021-03-14 02:30:00 UTC",
        "2021-03-14T04:30:00+02:00",
    ]
    procedures_df = spark.createDataFrame(
        [("e", "d", ts) for ts in timestamps], RECORDED_PROCEDURES_SCHEMA.schema.names
    )
    assert {
        row.recorded_at
        for row in conform_to_schema(
            procedures_df, RECORDED_PROCEDURES_SCHEMA
        ).collect()
    } == {datetime(2021, 3, 14, 2, 30)}


def make_stub_session(master, **conf):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", **{CHECKPOINT_DIR_CONF: "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "step").startswith(
        "hdfs:///shared/wardtally-app/step-"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        new_scratch_path(make_stub_session("yarn"), "step")


def test_local_scratch_path_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    local_session = make_stub_session(
        "local[2]", **{"spark.sql.warehouse.dir": "file:/warehouse"}
    )
    monkeypatch.delenv(WORK_DIR_ENV_VAR, raising=False)
    assert new_scratch_path(local_session, "step").startswith("file:/warehouse/")
    monkeypatch.setenv(WORK_DIR_ENV_VAR, "/scratch")
    assert new_scratch_path(local_session, "step").startswith("/scratch/")


def test_materialized_removes_its_scratch_dir_on_exit(spark):
    with materialized(spark.range(3), "step") as df:
        scratch_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        assert df.count() == 3
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_workspace_removes_intermediate_data_and_keeps_result(spark):
    with workspace() as store:
        intermediate_df = store(spark.range(3), "step")
        scratch_dir = Path(urlparse(intermediate_df.inputFiles()[0]).path).parent
        result_df = materialize(intermediate_df.groupBy().count(), "result")
    assert not scratch_dir.exists() and result_df.first()[0] == 3


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), "id string, month date, n bigint", split_by="month"
    )
    assert not versioned_table.exists() and versioned_table.read().count() == 0
    versioned_table.append(
        rows(versioned_table, ("a", JANUARY, 1), ("b", FEBRUARY, 2), (None, None, 3)),
        load="first",
    )
    return versioned_table


def rows(table, *values):
    return table.spark.createDataFrame(list(values), table.schema)


def test_partitions_are_read_and_replaced_independently(table):
    assert collect_rows(table.read([None])) == [(None, None, 3)]
    table.replace(rows(table, ("c", JANUARY, 4)), [JANUARY, None], batch=7)
    assert_same_rows(
        collect_rows(table.read()), [("c", JANUARY, 4), ("b", FEBRUARY, 2)]
    )
    assert table.notes() == {"load": "first", "batch": 7}


def test_upsert_moves_and_deletes_rows_without_rewriting_other_partitions(table):
    (february_dir,) = (path for path in table.folders() if str(FEBRUARY) in path)
    table.upsert(
        rows(table, ("a", None, 5), (None, None, -1), ("d", None, 6)),
        ["id"],
        keep=F.col("n") > 0,
    )
    assert_same_rows(
        collect_rows(table.read()), [("a", None, 5), ("b", FEBRUARY, 2), ("d", None, 6)]
    )
    assert february_dir in table.folders()


def test_interrupted_write_leaves_table_unchanged(table):
    with stopped_before_publishing("_versions"):
        table.replace(rows(table, ("z", JANUARY, 9)), load="second")
    assert table.read().count() == 3 and table.notes() == {"load": "first"}


def test_repeated_appends_compact_partition_dirs(table, monkeypatch):
    monkeypatch.setattr("wardtally.sources.stored_table._MAX_FOLDERS_PER_PART", 3)
    for n in range(7):
        table.append(rows(table, ("x", JANUARY, n)))
        assert table.read([JANUARY]).count() == n + 2
        assert len(table.folders()) <= 3 + 2


def test_superseded_dirs_are_listed_but_not_deleted(table):
    (january_dir,) = (path for path in table.folders() if str(JANUARY) in path)
    assert table.superseded() == []
    table.replace(rows(table, ("c", JANUARY, 4)), [JANUARY])
    assert table.superseded() == [january_dir] and Path(january_dir).exists()


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    table.replace(rows(table))
    assert (snapshot_df.count(), table.read().count()) == (3, 0)
