"""Test the retention, patient export, drift monitoring and ledger jobs on small, hand-verified datasets."""

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support.checks import (
    SMALL_PARTITIONS_CONF,
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_rows,
    settings,
    query_duckdb,
)
from tests.support.failures import stopped_before_publishing
from tests.support.tables import append_table_file, write_source
from wardtally import reports
from wardtally.jobs import ledger
from wardtally.jobs.drift import read_drift_alerts, monitor_visit_drift
from wardtally.jobs.ledger import BillingLedger, post_billing_ledger, postings
from wardtally.jobs.patient_export import PatientExport, export_patient_records
from wardtally.jobs.retention import (
    archive_inactive_patients,
    get_archive_path,
    check_archive_split,
)
from wardtally.operators.timeline import Timeline


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def make_change_feed(*changes):
    return [
        {"op": "update", "changed_at": "2024-01-01", "change_id": i} | change
        for i, change in enumerate(changes)
    ]


def test_archives_only_patients_inactive_across_all_linked_records(
    spark, tmp_path, output
):
    def make_visit(visit_id, patient, start):
        return {
            "id": visit_id,
            "patient": patient,
            "start": start,
            "total_claim_cost": 10,
        }

    old_start = "2019-06-30 23:59:59"
    visits = [make_visit("a", "gone", old_start)] * 2 + [
        make_visit("b", "gone", old_start),
        make_visit("c", "twin", old_start),
    ]
    source = write_source(
        tmp_path / "source",
        patients=[
            {"id": patient_id} for patient_id in ("gone", "twin", "seen", "undated")
        ],
        encounters=[
            *visits,
            make_visit("d", "undated", None),
            make_visit("e", "unregistered", old_start),
        ],
        encounter_changes=make_change_feed(
            {"id": "a", "op": "delete"}, make_visit("b", "seen", old_start)
        ),
        # Synthetic clinic extract lines; the second is malformed, so it does not count as patient activity.
        encounter_extract=[
            {
                "line_id": 1,
                "file_name": "f",
                "line": "x,2019-07-01T00:00:00Z,,seen,,,,,",
            },
            {
                "line_id": 2,
                "file_name": "f",
                "line": "y,2022-01-01T00:00:00Z,,gone,,,,oops,",
            },
            {"line_id": 3, "file_name": "f", "line": "z,,,gone,,,,,"},
        ],
        visit_procedures=[
            {"encounter": visit_id} for visit_id in ("a", "b", "z", None)
        ],
        patient_links=[
            {"patient": "twin", "same_as": "seen"},
            {"patient": "nobody", "same_as": "gone"},
        ],
    )
    (links_path,) = tmp_path.glob("source/patient_links.parquet/*")
    pq.write_table(
        pq.read_table(links_path).append_column("clerk.name", pa.array(["A", "B"])),
        links_path,
    )
    with stopped_before_publishing("_editions"):
        archive_inactive_patients(spark, source, output)
    with pytest.raises(FileNotFoundError):
        get_archive_path(spark, output)

    result = {
        name: tuple(counts)
        for name, *counts in archive_inactive_patients(spark, source, output).collect()
    }
    assert result == {
        "patients": (3, 1),
        "encounters": (3, 3),
        "encounter_changes": (1, 1),
        "encounter_extract": (2, 1),
        "visit_procedures": (2, 2),
        "patient_links": (1, 1),
        "payers": (0, 0),
    }
    archive = get_archive_path(spark, output)
    assert [
        reports.distinct_patients(spark, path).first()[0]
        for path in (source, output, archive)
    ] == [4, 3, 1]
    assert query_duckdb(archive, "FROM patient_links") == [("nobody", "gone", "B")]


def test_archive_split_check_detects_duplicated_or_missing_rows(spark):
    source_tables = {"sound": spark.range(4), "swapped": spark.range(4)}
    retained_tables = dict.fromkeys(source_tables, spark.range(2))
    with pytest.raises(RuntimeError, match="in swapped$"):
        check_archive_split(
            source_tables,
            retained_tables,
            retained_tables | {"sound": spark.range(2, 4)},
        )


def test_export_round_trips_and_is_replaced_atomically(spark, awkward, output):
    export_patient_records(spark, awkward, output, page_size=7)
    with stopped_before_publishing("_editions"):
        export_patient_records(spark, awkward, output, page_size=1000)
    export = PatientExport(spark, output)
    lines = [
        line
        for file in Path(export.folder()).glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    documents = sorted(
        (json.loads(line, parse_float=Decimal) for line in lines),
        key=lambda page: page["page"],
    )
    assert max(len(page["visits"]) for page in documents) == 7

    def parse_record(record):
        parsers = dict.fromkeys(("start", "stop", "recorded_at"), datetime) | {
            "birthdate": date,
            "deathdate": date,
        }
        return tuple(
            parsers[key].fromisoformat(val) if val and key in parsers else val
            for key, val in record.items()
        )

    patients = [
        parse_record(page["patient"]) for page in documents if page["page"] == 1
    ]
    assert_same_rows(patients, query_duckdb(awkward, "SELECT DISTINCT * FROM patients"))
    visits = [parse_record(visit) for page in documents for visit in page["visits"]]
    exported_visits = [visit[:-2] for visit in visits] + collect_rows(
        export.unmatched_visits()
    )
    assert_same_rows(
        exported_visits, query_duckdb(awkward, "SELECT DISTINCT * FROM encounters")
    )
    ordered_sql = "SELECT DISTINCT id, start FROM encounters WHERE patient = 'p0' ORDER BY start NULLS FIRST, id"
    assert [visit[:2] for visit in visits if visit[3] == "p0"] == query_duckdb(
        awkward, ordered_sql
    )
    procedures = [
        (visit[0], proc["description"])
        for visit in visits
        for proc in visit[-1]
        for _ in range(proc["times"])
    ]
    procedures += collect_rows(export.unmatched_procedures().drop("recorded_at"))
    assert_same_rows(
        procedures,
        query_duckdb(awkward, "SELECT encounter, description FROM visit_procedures"),
    )


def test_export_sorts_only_visit_keys_of_multi_page_records(
    spark, tmp_path, monkeypatch
):
    timeline_rows = []

    def timeline_spy(df, *args, original=Timeline.of):
        timeline_rows.extend(df.collect())
        return original(df, *args)

    monkeypatch.setattr(Timeline, "of", timeline_spy)
    patient_by_visit = {
        "a": "long",
        "b": "long",
        "c": "long",
        "d": "short",
        "e": "short",
        "idle": None,
    }
    source = write_source(
        tmp_path,
        patients=[{"id": patient_id} for patient_id in ("long", "short", "idle")],
        encounters=[
            {"id": visit_id, "patient": patient}
            for visit_id, patient in patient_by_visit.items()
        ],
        visit_procedures=[
            {"encounter": visit_id} for visit_id in ("c", "c", "idle", "short", None)
        ],
    )
    assert sorted(collect_rows(export_patient_records(spark, source, page_size=2))) == [
        ("idle", 1, None, None, 0, 0, 0, 0),
        ("long", 1, "a", "b", 2, 0, 0, 0),
        ("long", 2, "c", "c", 1, 0, 2, 0),
        ("short", 1, "d", "e", 2, 0, 0, 0),
    ]
    assert (
        sorted(row.id for row in timeline_rows) == ["a", "b", "c"]
        and "description" not in timeline_rows[0]
    )


def test_export_matches_sql_with_many_partitions(spark, awkward, as_if_large):
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert_matches_sql(
            export_patient_records(spark, awkward), "export_patient_records", awkward
        )


def test_export_avoids_repeated_scans_for_hot_patient(
    spark, tmp_path, as_if_large, monkeypatch
):
    plans = {}

    def parquet_spy(writer, path, original=DataFrameWriter.parquet, **options):
        plans[Path(path).name.partition("-")[0]] = get_query_plan(writer._df)
        original(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    source = write_source(
        tmp_path,
        patients=[{"id": "hot"}],
        encounters=[
            {"id": f"v{n}", "patient": "hot", "payer": f"i{n}"} for n in range(30)
        ],
        visit_procedures=[{"encounter": f"v{n}"} for n in range(35)],
    )
    summaries = export_patient_records(spark, source, page_size=10)
    assert sorted(collect_rows(summaries.select("page", "num_procedure"))) == [
        (1, 10),
        (2, 10),
        (3, 10),
    ]
    assert (
        plans["pages"].count("encounters.parquet")
        == plans["pages"].count("visit_procedures.parquet")
        == 1
    )
    assert plans["unmatched_procedures.parquet"].count("visit_procedures.parquet") == 1
    assert "Scan json" not in get_query_plan(summaries)


def test_export_handles_null_keys_and_duplicate_rows(spark, tmp_path, output):
    patient_by_visit = {
        "a": "known",
        "b": "known",
        "c": "unknown",
        "d": "unknown",
        "idle": None,
    }
    source = write_source(
        tmp_path / "source",
        patients=2
        * [{"id": "known"}, {"id": "idle"}, {"id": None}, {"id": None, "gender": "F"}],
        encounters=2
        * [
            {"id": visit_id, "patient": patient}
            for visit_id, patient in patient_by_visit.items()
        ],
        visit_procedures=2
        * [{"encounter": visit_id} for visit_id in ("b", "d", "idle", "known", None)],
    )
    expected = [
        (None, 1, None, None, 0, 0, 0, 0.0),
        (None, 1, None, None, 0, 0, 0, 0.0),
        ("idle", 1, None, None, 0, 0, 0, 0.0),
        ("known", 1, "a", "a", 1, 0, 0, 0.0),
        ("known", 2, "b", "b", 1, 0, 2, 0.0),
    ]
    assert_same_rows(
        collect_rows(export_patient_records(spark, source, output, page_size=1)),
        expected,
    )
    export = PatientExport(spark, output)
    assert (
        sorted(collect_rows(export.unmatched_visits().select("id", "patient")))
        == list(patient_by_visit.items())[2:]
    )
    expected_unmatched = [
        (visit_id, None, datetime(2024, 1, 1))
        for visit_id in ("d", "idle", "known", None)
    ]
    assert_same_rows(
        collect_rows(export.unmatched_procedures()), 2 * expected_unmatched
    )


def test_export_of_empty_tables_is_empty(spark, empty, as_if_large):
    assert export_patient_records(spark, empty).count() == 0


def test_drift_uses_twelve_month_baseline_and_alert_thresholds(spark, tmp_path, output):
    batches = {
        "2019-12-31": [("z", 1)],
        "2020-01-01": [("x", 1), ("x", 2), ("y", 3), ("y", 4)],
        "2021-01-31": [("x", 3), ("x", 4), ("x", None), ("w", None)],
    }
    visits = [
        {
            "id": f"{day}/{n}",
            "recorded_at": day,
            "payer": payer,
            "total_claim_cost": cost,
            "description": "same",
        }
        for day, rows in batches.items()
        for n, (payer, cost) in enumerate(rows)
    ]
    source = write_source(tmp_path / "source", encounters=visits + visits[-1:])
    for threshold, alerts in [
        (0.4, ["distance", "distance,null_share"]),
        (0.5, ["null_share"]),
    ]:
        result = monitor_visit_drift(spark, source, output, distance_limit=threshold)
        assert result.count() == 15
        assert (
            sorted(
                row.reasons
                for row in read_drift_alerts(spark, output).collect()
                if row.month.year == 2021
            )
            == alerts
        )
    assert {
        row.column_name: row[2:]
        for row in result.filter("year(month) = 2021").collect()
    } == {
        "payer": (4, 4, 0, 0, 0.5),
        "description": (4, 4, 0, 0, 0),
        "total_claim_cost": (4, 4, 0.5, 0, 0.5),
        "encounterclass": (4, 4, 1, 1, None),
        "payer_coverage": (4, 4, 1, 1, None),
    }


def make_monthly_visits(batches):
    """Build one visit per (cost, coverage) pair in cents, assigning the batches to consecutive months."""

    def cents_to_decimal(cents):
        return None if cents is None else Decimal(cents) / 100

    return [
        {
            "id": f"{month}/{n}",
            "recorded_at": date(2020 + month // 12, month % 12 + 1, 1),
            "total_claim_cost": cents_to_decimal(cost),
            "payer_coverage": cents_to_decimal(coverage),
        }
        for month, batch in enumerate(batches)
        for n, (cost, coverage) in enumerate(batch)
    ]


def test_drift_avoids_sorting_all_amounts_per_comparison(spark, tmp_path, monkeypatch):
    rng, row_counts = random.Random(1), []

    def timeline_spy(df, *args, original=Timeline.of):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(Timeline, "of", timeline_spy)
    visits = make_monthly_visits(
        [(round(rng.lognormvariate(12, 1)), None) for _ in range(1500)]
        for _ in range(14)
    )
    source = write_source(tmp_path, encounters=visits)
    assert_matches_sql(
        monitor_visit_drift(spark, source), "monitor_visit_drift", source
    )
    assert sum(row_counts) < 13 * len(visits) / 5


def test_drift_distance_is_exact_regardless_of_max_cdf_gap_location(
    spark, tmp_path, as_if_large
):
    rng = random.Random(2)
    samplers = [
        lambda: rng.randint(-300, 300),
        lambda: 10**9 + rng.randint(0, 50),
        lambda: rng.choice([None, 0, 5_000, 5_000, 5_001, rng.randint(4_900, 5_100)]),
        lambda: rng.choice([-1, 1]) * (10**18 - rng.randint(1, 9)),
        lambda: None,
    ]
    # Sample each distribution for two months, then skip a year so the second batch's baseline is only the first.
    batches = []
    for sampler in samplers:
        batches += [
            [(sampler(), 700 + n % 5) for n in range(size)] for size in (40, 25)
        ] + [[]] * 12
    batches += [
        [(rng.choice(samplers)(), rng.choice(samplers)()) for _ in range(30)]
        for _ in range(15)
    ]
    visits = make_monthly_visits(batches)
    source = write_source(
        tmp_path, files=3, encounters=visits + visits[::7] + visits[:1] * 300
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert_matches_sql(
            monitor_visit_drift(spark, source), "monitor_visit_drift", source
        )


def test_ledger_posts_each_period_once_and_only_if_reconciled(
    spark, tmp_path, output, monkeypatch
):
    def make_change(day, payer, cost):
        return {
            "id": "a",
            "changed_at": f"2020-{day}",
            "payer": payer,
            "total_claim_cost": cost,
        }

    def post_and_collect():
        return [
            (row.month.month, *row[1:3], row.cost)
            for row in post_billing_ledger(spark, source, output).collect()
        ]

    cancellation = {"id": "a", "op": "delete", "changed_at": "2020-05-01"}
    changes = [
        make_change("02-01", "y", 1),
        make_change("02-29", "x", 120),
        make_change("03-05", None, 90),
    ]
    changes += [
        make_change("04-05", None, 90),
        cancellation,
        make_change("07-01", "x", None),
    ]
    initial = make_change("01-01", "x", 100) | {
        "recorded_at": "2020-01-31 23:59:59.999999"
    }
    source = write_source(
        tmp_path / "source",
        encounters=[initial] * 2,
        encounter_changes=make_change_feed(*changes) * 2,
    )
    expected = [
        (1, "x", "new", 100.0),
        (2, "x", "corrected", 20.0),
        (3, "x", "moved_out", -120.0),
    ]
    expected += [
        (3, None, "moved_in", 90.0),
        (5, None, "cancelled", -90.0),
        (7, "x", "new", 0.0),
    ]
    with stopped_before_publishing("_versions"):
        post_and_collect()
    assert_same_rows(post_and_collect(), expected)
    folders_before = BillingLedger(spark, output).table.folders()

    append_table_file(
        tmp_path / "source",
        "encounter_changes",
        make_change_feed(make_change("08-01", "x", 5) | {"change_id": 99}),
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="miss the current visits"
    ):
        patch.setattr(
            ledger,
            "postings",
            lambda *tables: postings(*tables).filter("kind != 'cancelled'"),
        )
        post_and_collect()
    assert BillingLedger(spark, output).table.folders() == folders_before
    assert_same_rows(post_and_collect(), [*expected, (8, "x", "corrected", 5.0)])
    assert BillingLedger(spark, output).table.folders()[:-1] == folders_before
