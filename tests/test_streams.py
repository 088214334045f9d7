"""Check that streaming output is up to date after every micro-batch, regardless of order, batching or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from tests.support.checks import assert_matches_sql, collect_rows
from tests.support.tables import append_table_file, write_source
from wardtally.streaming.months import expand_months
from wardtally.streaming.open_visits import stream_open_visits
from wardtally.streaming.procedure_matching import (
    ProcedureMatcher,
    stream_procedure_matching,
)
from wardtally.streaming.readmission_alerts import stream_readmission_alerts
from wardtally.streaming.runner import TriggerConfig
from wardtally.streaming.totals import (
    read_revenue_report,
    stream_daily_visits,
    stream_revenue_by_class,
)

# Stream name -> (streaming input tables, output tables in publish order).
STREAMS = {
    "stream_revenue_by_class": (["encounters"], ["report"]),
    "stream_payer_mix": (["encounters"], ["report"]),
    "stream_daily_visits": (["encounters"], ["report"]),
    "stream_readmission_alerts": (["encounters"], ["alerts", "movements"]),
    "stream_procedure_matching": (
        ["encounters", "visit_procedures"],
        ["counts", "visits", "unmatched"],
    ),
    "stream_open_visits": (["encounter_changes"], ["open_visits"]),
}


@pytest.fixture
def inbox(tmp_path):
    write_source(tmp_path / "inbox")
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_late_arriving_stays_create_and_update_alert(spark, inbox, output):
    def ingest_stay(visit_id, start, stop):
        stay = {
            "id": visit_id,
            "patient": "p",
            "description": "admission",
            "start": start,
            "stop": stop,
        }
        append_table_file(inbox, "encounters", [stay])
        return collect_rows(
            stream_readmission_alerts(spark, str(inbox), output).select(
                "id", "discharge_date"
            )
        )

    assert ingest_stay("march", "2021-03-02", "2021-03-02") == []
    assert ingest_stay("january", None, "2021-01-31") == [
        ("march", datetime(2021, 1, 31))
    ]
    assert ingest_stay("long", "2015-01-01", "2021-02-20") == [
        ("march", datetime(2021, 2, 20))
    ]


def test_procedure_matches_late_arriving_visit_within_window(spark, inbox, output):
    def ingest_rows(table, *rows):
        append_table_file(inbox, table, list(rows))
        counts = collect_rows(stream_procedure_matching(spark, str(inbox), output))
        return counts, sorted(
            row.recorded_at
            for row in ProcedureMatcher(spark, output).unmatched().collect()
        )

    in_window = datetime(2021, 1, 31)
    before_window = datetime(2021, 1, 30, 23, 59, 59)
    scans = [
        {"encounter": "e", "description": "Scan", "recorded_at": ts}
        for ts in (in_window, before_window)
    ]
    visit = {"id": "e", "payer_coverage": 5, "recorded_at": "2021-03-02"}
    assert ingest_rows("visit_procedures", *scans) == (
        [("Scan", 0, 2, 0)],
        [before_window, in_window],
    )
    assert ingest_rows("encounters", visit) == ([("Scan", 1, 1, 1)], [before_window])
    assert ingest_rows("encounters", visit) == ([("Scan", 1, 1, 1)], [before_window])
    assert ingest_rows("visit_procedures", scans[0]) == (
        [("Scan", 2, 1, 2)],
        [before_window],
    )


@pytest.mark.parametrize(
    "stream", [stream_readmission_alerts, stream_procedure_matching]
)
def test_small_batch_does_not_rewrite_month_partition(
    spark, inbox, tmp_path, output, stream
):
    def ingest_and_count_stored_rows(indices):
        stay = {"description": "admission", "start": "2021-03-02", "stop": "2021-03-02"}
        append_table_file(
            inbox,
            "encounters",
            [stay | {"id": f"e{n}", "patient": f"p{n % 100}"} for n in indices],
        )
        append_table_file(
            inbox, "visit_procedures", [{"encounter": f"e{n + 300}"} for n in indices]
        )
        stream(spark, str(inbox), output)
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )

    initial_count = ingest_and_count_stored_rows(range(300))
    assert 0 < ingest_and_count_stored_rows([300]) - initial_count <= 4


def test_out_of_order_change_does_not_reopen_visit(spark, inbox, output):
    def ingest_change(change_id, op, changed_at):
        change = {
            "change_id": change_id,
            "op": op,
            "changed_at": changed_at,
            "id": "e",
            "start": "2021-01-01",
        }
        append_table_file(inbox, "encounter_changes", [change])
        return collect_rows(
            stream_open_visits(spark, str(inbox), output).select("last_change_id")
        )

    append_table_file(inbox, "encounters", [{"id": "e", "start": "2019-01-01"}])
    assert ingest_change(1, "delete", "2021-01-05") == []
    assert ingest_change(2, "update", "2021-01-04") == []
    assert ingest_change(3, "insert", "2021-01-05") == [(3,)]


def test_file_with_old_modification_time_is_ingested(spark, inbox, output):
    stream_revenue_by_class(spark, str(inbox), output)
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        append_table_file(inbox, "encounters", [{"id": "e"}]),
        (one_year_ago, one_year_ago),
    )
    assert stream_revenue_by_class(spark, str(inbox), output).first().num_encounter == 1


def test_resuming_output_with_different_stream_or_window_raises(spark, inbox, output):
    stream_readmission_alerts(spark, str(inbox), output)
    with pytest.raises(ValueError, match="use another folder"):
        stream_readmission_alerts(spark, str(inbox), output, days=7)
    with pytest.raises(ValueError, match="use another folder"):
        stream_daily_visits(spark, str(inbox), output)


def test_stream_reads_from_catalog_table(spark, awkward, output):
    spark.sql("CREATE DATABASE streamed")
    spark.read.parquet(f"{awkward}/encounters.parquet").write.saveAsTable(
        "streamed.encounters"
    )
    assert_matches_sql(
        stream_daily_visits(spark, "catalog:streamed", output),
        "stream_daily_visits",
        awkward,
    )


def test_stream_preserves_session_conf_and_leaves_no_active_queries(
    spark, inbox, output
):
    original_conf = spark.conf.getAll
    stream_daily_visits(spark, str(inbox), output)
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_long_running_stream_starts_on_empty_dir_and_ingests_new_files(
    spark, tmp_path, output
):
    (tmp_path / "encounters.parquet").mkdir()

    def wait_until(condition):
        deadline = time.monotonic() + 60
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_revenue_by_class,
            spark,
            str(tmp_path),
            output,
            TriggerConfig(every="1 second"),
        )
        try:
            wait_until(lambda: spark.streams.active)
            append_table_file(
                tmp_path, "encounters", [{"id": "e", "total_claim_cost": 7}]
            )
            wait_until(
                lambda: any(
                    progress.numInputRows
                    for progress in spark.streams.active[0].recentProgress
                )
            )
            assert read_revenue_report(spark, output).first().cost == 7
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result().count() == 1


def test_expand_months_handles_30_day_window_spanning_february():
    january, february, march = (date(2021, month, 1) for month in (1, 2, 3))
    assert expand_months([january], days_after=30) == {january, february, march}
    assert expand_months([march], days_before=30) == {january, february, march}
    assert expand_months([date.min], days_before=30) == {date.min}
