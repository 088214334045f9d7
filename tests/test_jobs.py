"""Tests for batch job outputs, failure recovery and idempotency."""

import hmac
import os
import random
import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.awkward import generate_edge_case_tables
from tests.support.checks import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    query_duckdb,
)
from tests.support.failures import stopped_before_publishing
from tests.support.period import AS_OF_DATE
from tests.support.tables import (
    create_arrow_table,
    append_table_file,
    frame,
    write_source,
)
from wardtally import reports
from wardtally.jobs import consolidation
from wardtally.jobs.active_patients import ActivePatients
from wardtally.jobs.changes import VisitStore, merge_encounter_changes
from wardtally.jobs.consolidation import ConsolidatedVisits, consolidate_visit_sources
from wardtally.jobs.extract import ExtractStore, load_encounter_extract, parse_lines
from wardtally.jobs.monthly_revenue import MonthlyRevenue, refresh_monthly_revenue
from wardtally.jobs.report_suite import publish_report_suite
from wardtally.jobs.research_extract import check_k_anonymity, publish_research_extract
from wardtally.jobs.validation import ValidatedVisits, check_visits, validate_encounters
from wardtally.jobs.visit_facts import get_facts_table, publish_visit_facts
from wardtally.jobs.visit_history import VisitHistory, visit_history_as_of
from wardtally.sources.deliveries import ChangedFileError
from wardtally.sources.readers import read_table
from wardtally.sources.schemas import (
    ENCOUNTER_CHANGES_SCHEMA,
    ENCOUNTERS,
    ENCOUNTER_EXTRACT_SCHEMA,
    RECORDED_ENCOUNTERS_SCHEMA,
)
from wardtally.statements import load_query


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_partially_published_report_is_rebuilt(spark, awkward, tmp_path, output):
    with stopped_before_publishing("/visit_reasons/_FINISHED"):
        publish_report_suite(spark, awkward, output, AS_OF_DATE)
    for part_file in tmp_path.glob("output/visit_reasons/*.parquet"):
        part_file.write_bytes(b"made-up half of a file")
    publish_report_suite(spark, awkward, output, AS_OF_DATE)
    assert_matches_sql(
        spark.read.parquet(f"{output}/visit_reasons"), "visit_reasons", awkward
    )


def test_report_suite_lists_empty_reports(spark, empty, output):
    counts = dict(collect_rows(publish_report_suite(spark, empty, output, as_of=None)))
    assert sorted(counts.values()) == [0] * 15 + [1] * 7


def test_extract_lines_are_loaded_exactly_once(spark, awkward, output):
    lines_df = read_table(spark, awkward, ENCOUNTER_EXTRACT_SCHEMA)
    store = ExtractStore(spark, output)
    store.load(lines_df.filter("file_name = 'f1.csv'"))
    with stopped_before_publishing("_versions"):
        store.load(lines_df)
    for _ in range(2):
        assert_matches_sql(
            load_encounter_extract(spark, awkward, output),
            "load_encounter_extract",
            awkward,
        )

    parsed_sql = f"({load_query('load_encounter_extract')})"
    rejected_sql = f"""SELECT file_name, line_id, line, status FROM encounter_extract JOIN {parsed_sql} USING (line_id)
        WHERE status NOT IN ('ok', 'header')"""
    accepted_sql = f"SELECT * EXCLUDE (status) FROM {parsed_sql} WHERE status = 'ok'"
    assert_same_rows(
        collect_rows(store.quarantine()), query_duckdb(awkward, rejected_sql)
    )
    assert_same_rows(collect_rows(store.visits()), query_duckdb(awkward, accepted_sql))


def test_long_lines_are_parsed_without_truncation(spark):
    # Synthetic lines: a very long quoted note, with and without its closing quote.
    note = 'a, "b" ' * 100_000
    prefix = 'e1,,,,,,"' + note.replace('"', '""')
    lines_df = frame(
        spark,
        "encounter_extract",
        [{"line": prefix + '",1,'}, {"line": prefix + ",1,"}],
    )
    assert collect_rows(parse_lines(lines_df).select("status", "description")) == [
        ("ok", note),
        ("bad_shape", None),
    ]


def test_every_visit_is_either_clean_or_quarantined(spark, awkward, output):
    for _ in range(2):
        validate_encounters(spark, awkward, output)
    store = ValidatedVisits(spark, output)
    visits_df = read_table(spark, awkward, RECORDED_ENCOUNTERS_SCHEMA)
    clean_rows = collect_rows(store.clean())
    quarantined_rows = collect_rows(store.quarantine().select(*visits_df.columns))
    assert clean_rows and quarantined_rows
    assert_same_rows(clean_rows + quarantined_rows, collect_rows(visits_df.distinct()))


def test_visit_facts_are_partitioned_by_year_and_overwritten(
    spark, sample, awkward, output
):
    publish_visit_facts(spark, sample, output)
    facts_df = publish_visit_facts(spark, awkward, output, AS_OF_DATE)
    assert_matches_sql(facts_df, "publish_visit_facts", awkward)
    assert (
        len(get_facts_table(spark, output).folders())
        == facts_df.select("year").distinct().count()
    )


def test_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward, output
):
    changes = generate_edge_case_tables(seed=1)["encounter_changes"]
    random.Random(0).shuffle(changes)
    batches = [
        frame(spark, "encounter_changes", changes[offset::3]) for offset in range(3)
    ]
    store = VisitStore(spark, output)
    store.seed(read_table(spark, awkward, ENCOUNTERS))
    store.merge(batches[2])
    rows_before = collect_rows(store.visits())
    with stopped_before_publishing("_versions"):
        store.merge(batches[0])
    assert_same_rows(collect_rows(store.visits()), rows_before)
    for batch_df in batches:
        store.merge(batch_df)
    assert_matches_sql(store.visits(), "merge_encounter_changes", awkward)
    assert_matches_sql(
        merge_encounter_changes(spark, awkward, output),
        "merge_encounter_changes",
        awkward,
    )


def test_merge_across_all_partitions_writes_only_changed_rows(
    spark, sample, tmp_path, output
):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )

    encounters_df = read_table(spark, sample, ENCOUNTERS)
    store = VisitStore(spark, output)
    store.seed(encounters_df)
    count_before = count_rows_on_disk()
    targets_df = encounters_df.groupBy(F.trunc("start", "month")).agg(
        F.min("id").alias("id"), F.min("start").alias("start")
    )
    update = {"op": "update", "changed_at": "2024-01-01"}
    changes = [
        update | row.asDict() | {"change_id": change_id}
        for change_id, row in enumerate(targets_df.collect())
    ]
    for _ in range(2):
        store.merge(frame(spark, "encounter_changes", changes))
    assert (
        count_rows_on_disk() - count_before
        == len(changes)
        == store.visits().filter("last_change_id IS NOT NULL").count()
        > 100
    )


def test_interrupted_compaction_leaves_visits_unchanged(spark, awkward, output):
    store = VisitStore(spark, output, compact_from=100)
    store.seed(read_table(spark, awkward, ENCOUNTERS))
    store.merge(read_table(spark, awkward, ENCOUNTER_CHANGES_SCHEMA))
    with stopped_before_publishing("_pending"):
        store.compact()
    assert_matches_sql(store.visits(), "merge_encounter_changes", awkward)


def test_compaction_rewrites_only_affected_partitions(spark, output):
    store = VisitStore(spark, output)
    store.seed(
        frame(
            spark,
            "encounters",
            [{"id": f"e{month}", "start": f"2020-0{month}-05"} for month in (1, 2, 3)],
        )
    )
    partitions_before = set(store.table.folders())
    cross_month_update = {
        "change_id": 1,
        "op": "update",
        "changed_at": "2024-01-01",
        "id": "e1",
        "start": "2020-02-09",
    }
    store.merge(frame(spark, "encounter_changes", [cross_month_update]))
    assert [path[-10:] for path in partitions_before & set(store.table.folders())] == [
        "2020-03-01"
    ]
    assert store.visits().count() == 3


@pytest.mark.parametrize(
    "cutoff", [datetime(1990, 1, 1), datetime(2021, 3, 14, 2, 30), datetime(2090, 1, 1)]
)
def test_monthly_revenue_matches_sql_for_any_cutoff(spark, awkward, output, cutoff):
    with stopped_before_publishing("_versions/0000000002"):
        refresh_monthly_revenue(spark, awkward, output, cutoff)
    expected = query_duckdb(
        awkward,
        load_query("refresh_monthly_revenue").replace("2024-01-01", str(cutoff)),
    )
    for _ in range(2):
        assert_same_rows(
            collect_rows(refresh_monthly_revenue(spark, awkward, output, cutoff)),
            expected,
        )
    assert len(MonthlyRevenue(spark, output).loads()) == 2


def test_incremental_refresh_updates_only_partitions_with_new_rows(
    spark, tmp_path, output
):
    def visit(start, recorded_at):
        return {
            "id": start,
            "start": start,
            "recorded_at": recorded_at,
            "total_claim_cost": 10,
        }

    visits = [visit("2023-11-05", "2023-11-06"), visit("2024-01-05", "2024-01-06")]
    source = write_source(tmp_path / "source", encounters=visits)
    refresh_monthly_revenue(spark, source, output)
    partitions_before = set(MonthlyRevenue(spark, output).table.folders())
    append_table_file(
        tmp_path / "source", "encounters", [visit("2023-11-20", "2024-03-01")]
    )
    result_df = refresh_monthly_revenue(spark, source, output).select(
        "month", "num_encounter", "num_added", "cost"
    )
    assert_same_rows(
        collect_rows(result_df),
        [(date(2023, 11, 1), 2, 1, 20.0), (date(2024, 1, 1), 1, 0, 10.0)],
    )
    assert [
        path[-10:]
        for path in partitions_before
        & set(MonthlyRevenue(spark, output).table.folders())
    ] == ["2024-01-01"]


def test_refresh_counts_late_and_redelivered_rows_once_per_delivery(
    spark, tmp_path, output
):
    visit = {"id": "e", "start": "2023-11-05", "recorded_at": "2024-02-01"}
    source = write_source(tmp_path / "the source", encounters=[visit])
    refresh_monthly_revenue(spark, source, output)
    append_table_file(
        tmp_path / "the source",
        "encounters",
        [visit, visit | {"id": "late", "recorded_at": "2023-11-06"}],
    )
    with stopped_before_publishing("output/_versions"):
        refresh_monthly_revenue(spark, source, output)
    for _ in range(2):
        assert collect_rows(
            refresh_monthly_revenue(spark, source, output).select(
                "num_encounter", "num_added"
            )
        ) == [(3, 2)]


def test_refresh_skips_copied_source_and_rejects_modified_file(spark, tmp_path, output):
    def write_and_refresh(source_dir, *costs):
        (tmp_path / source_dir).mkdir(exist_ok=True)
        visits = [
            {"id": f"e{i}", "total_claim_cost": cost} for i, cost in enumerate(costs)
        ]
        pq.write_table(
            create_arrow_table("encounters", visits),
            tmp_path / source_dir / "encounters.parquet",
        )
        return collect_rows(
            refresh_monthly_revenue(spark, str(tmp_path / source_dir), output).select(
                "num_added", "cost"
            )
        )

    assert (
        write_and_refresh("here", 10, 20)
        == write_and_refresh("there", 10, 20)
        == [(2, 30.0)]
    )
    for costs in [(10, 20, 30), (10, 21)]:
        with pytest.raises(ChangedFileError, match="such as encounters"):
            write_and_refresh("there", *costs)
    assert MonthlyRevenue(spark, output).summary().first().cost == 30


def test_batched_scan_allows_renamed_files_and_rejects_missing_files(
    spark, tmp_path, output
):
    def refresh_and_count(**options):
        return (
            refresh_monthly_revenue(spark, source, output, files_per_scan=2, **options)
            .first()
            .num_encounter
        )

    source = write_source(
        tmp_path / "source", files=5, encounters=[{"id": f"e{i}"} for i in range(5)]
    )
    renamed_file, copied_file, deleted_file, *_ = tmp_path.glob(
        "source/encounters.parquet/*"
    )
    assert refresh_and_count() == 5
    renamed_file.rename(renamed_file.with_name("renamed.parquet"))
    shutil.copy(copied_file, copied_file.with_name("delivered-again.parquet"))
    assert refresh_and_count() == 6
    deleted_file.unlink()
    append_table_file(tmp_path / "source", "encounters", [{"id": "new"}])
    with pytest.raises(ChangedFileError, match=deleted_file.name):
        refresh_and_count()
    assert refresh_and_count(allow_removed=True) == 7


def test_refresh_skips_compacted_files_alongside_new_files_and_after_deletion(
    spark, tmp_path, output
):
    def write_files(*id_groups):
        files = [
            append_table_file(
                source, "encounters", [{"id": visit_id} for visit_id in visit_ids]
            )
            for visit_ids in id_groups
        ]
        for file in files:
            os.utime(file, (mtime := next(mtimes), mtime))
        return files

    def refresh_and_count(*files_to_delete, **options):
        for file in files_to_delete:
            file.unlink()
        return (
            refresh_monthly_revenue(spark, str(source), output, **options)
            .first()
            .num_encounter
        )

    source = tmp_path / "source"
    mtimes = iter(range(1_000, 2_000))
    oldest_file, *small_files = write_files("ab", "cd", "de", "f")
    assert refresh_and_count() == 7
    _, *compacted_files, _ = write_files("g", "fdc", "ed", "hi")
    assert refresh_and_count(*small_files) == 10
    assert refresh_and_count(oldest_file, allow_removed=True) == 10
    write_files("cddef")
    assert refresh_and_count(*compacted_files, allow_removed=True) == 10


@pytest.mark.parametrize("rewritten", ["abc", "abbcd"])
def test_refresh_rejects_compaction_that_drops_or_adds_rows(
    spark, tmp_path, output, rewritten
):
    source = tmp_path / "source"
    loaded_files = [
        append_table_file(
            source, "encounters", [{"id": visit_id} for visit_id in visit_ids]
        )
        for visit_ids in ("ab", "bc")
    ]
    refresh_monthly_revenue(spark, str(source), output)
    append_table_file(
        source, "encounters", [{"id": visit_id} for visit_id in rewritten]
    )
    for file in loaded_files:
        file.unlink()
    with pytest.raises(ChangedFileError):
        refresh_monthly_revenue(spark, str(source), output)
    assert MonthlyRevenue(spark, output).summary().first().num_encounter == 4


def test_each_version_is_valid_from_its_timestamp_until_next_change(spark, output):
    def make_timestamp(day):
        return datetime(2020, 1, day)

    def make_change(change_id, visit_id, day, op="update"):
        return {
            "change_id": change_id,
            "id": visit_id,
            "changed_at": make_timestamp(day),
            "op": op,
        }

    # Change 2 supersedes change 1 at the same timestamp, and the change to visit b predates its recorded_at.
    encounters = [
        {"id": "a", "recorded_at": make_timestamp(1)},
        {"id": "b", "recorded_at": make_timestamp(7)},
    ]
    changes = [
        make_change(2, "a", 3),
        make_change(1, "a", 3),
        make_change(3, "a", 5, "delete"),
        make_change(0, "a", 8),
        make_change(4, "b", 4),
    ]
    history = VisitHistory(spark, output)
    history.replace(
        frame(spark, "encounters", encounters * 2),
        frame(spark, "encounter_changes", changes * 2),
    )
    expected = {
        2: [("a", None, make_timestamp(1), make_timestamp(3))],
        3: [("a", 2, make_timestamp(3), make_timestamp(5))],
        5: [("b", 4, make_timestamp(4), None)],
        9: [("a", 0, make_timestamp(8), None), ("b", 4, make_timestamp(4), None)],
    }
    for day, rows in expected.items():
        result_df = history.as_of(make_timestamp(day)).select(
            "id", "last_change_id", "valid_from", "valid_to"
        )
        assert_same_rows(collect_rows(result_df), rows)


def test_latest_history_snapshot_matches_merged_visits(spark, awkward, output):
    assert (
        visit_history_as_of(spark, awkward, output, datetime(1000, 1, 1)).count() == 0
    )
    latest_df = (
        VisitHistory(spark, output)
        .as_of(datetime(9999, 12, 31))
        .drop("valid_from", "valid_to")
    )
    assert_matches_sql(latest_df, "merge_encounter_changes", awkward)


def test_consolidation_applies_source_precedence_and_is_idempotent(
    spark, tmp_path, output, monkeypatch
):
    def visit(visit_id, cost, **more):
        defaults = {
            "start": "2020-01-01",
            "patient": "p",
            "payer": "x",
            "payer_coverage": 1,
        }
        return defaults | {"id": visit_id, "total_claim_cost": cost} | more

    # Synthetic clinic extract lines; the last one is malformed.
    lines = [
        f"{visit_id},2020-01-01T00:00:00Z,,p,x,,,{cost},1"
        for visit_id, cost in zip("accd", [99, 98, 30, 40])
    ] + ["e,"]
    changes = [
        visit("b", 25, op="update"),
        {"id": "d", "op": "delete"},
        visit("f", 60, op="insert", payer="unknown"),
    ]
    source = write_source(
        tmp_path / "source",
        encounters=[visit("a", 10), visit("a", 10), visit("b", -20)],
        encounter_extract=[
            {"line_id": n, "file_name": "f", "line": line}
            for n, line in enumerate(lines)
        ],
        encounter_changes=[
            row | {"change_id": n, "changed_at": "2024-01-01"}
            for n, row in enumerate(changes)
        ],
        patients=[{"id": "p"}],
        payers=[{"id": "x"}],
    )
    expected = [
        ("hospital", "published", 2, 1, -10.0, 35.0, 2.0),
        ("clinic", "published", 1, 0, 30.0, 30.0, 1.0),
        ("clinic", "cancelled", 1, 1, 40.0, 0.0, 0.0),
        ("feed", "quarantined", 1, 1, 0.0, 60.0, 1.0),
    ]
    for _ in range(2):
        assert_same_rows(
            collect_rows(consolidate_visit_sources(spark, source, output)), expected
        )
    store = ConsolidatedVisits(spark, output)
    assert_same_rows(
        collect_rows(store.published().select("id")), [("a",), ("b",), ("c",)]
    )
    assert collect_rows(store.quarantine().select("id", "reasons")) == [
        ("f", "unknown_payer")
    ]
    assert collect_rows(store.lines.quarantine()) == [("f", 4, "e,", "bad_shape")]
    assert collect_rows(reports.cost_by_gender(spark, output)) == [
        (None, 1, 21.67, 1.0)
    ]

    monkeypatch.setattr(
        consolidation,
        "check_visits",
        lambda *tables: check_visits(*tables).filter("id != 'a'"),
    )
    with pytest.raises(RuntimeError, match="add up to"):
        consolidate_visit_sources(spark, source, output)
    assert reports.revenue_totals(spark, output).first().cost == 65


def test_research_extract_suppresses_rare_quasi_identifiers(spark, tmp_path, output):
    demographics = dict(
        zip("abcdefg", zip([*"FFFMM", None, "F"], [None, None, *"xxyyx"]))
    )
    patients = [
        {"id": patient_id, "gender": gender, "race": race}
        for patient_id, (gender, race) in demographics.items()
    ]
    visits = [
        {"id": f"e{i}", "patient": patient_id}
        for i, patient_id in enumerate("abccdefz")
    ]
    source = write_source(
        tmp_path / "source", encounters=visits * 2, patients=patients * 2
    )
    # Dummy secret, for testing only.
    result_df = publish_research_extract(spark, source, output, k=2, secret="made up")
    released_attributes = dict.fromkeys(
        "ab", ("ABOVE 90", "F", None, 0)
    ) | dict.fromkeys("de", ("ABOVE 90", "M", None, 1))
    pseudonyms = {
        patient_id: hmac.digest(b"made up", patient_id.encode(), "sha256").hex()
        for patient_id in demographics
    }
    expected = [
        (
            pseudonyms[patient_id],
            *released_attributes.get(patient_id, (None, None, None, 2)),
        )
        for patient_id in "abccdef"
    ]
    assert_same_rows([row[:5] for row in result_df.collect()], expected)
    with pytest.raises(RuntimeError, match="fewer than 3"):
        check_k_anonymity(result_df, 3)


def test_sketches_estimate_any_range_without_double_counting_overlapping_loads(
    spark, data_dir, output
):
    source = str(data_dir / "sf0.1")
    encounters_df = read_table(spark, source, ENCOUNTERS)
    active_patients = ActivePatients(spark, output)
    active_patients.add(encounters_df.filter(F.col("id") < "a"))
    active_patients.add(encounters_df.filter(F.col("id") > "5"))
    exact_count_sql = "SELECT count(DISTINCT patient) FROM encounters WHERE start >= '2017-03-01' AND start < '2019-09-01'"
    estimate = (
        active_patients.between(date(2017, 3, 15), date(2019, 8, 2)).first().patients
    )
    assert estimate == pytest.approx(
        query_duckdb(source, exact_count_sql)[0][0], rel=0.03
    )
    assert (
        active_patients.between(date(1990, 1, 1), date(1990, 2, 1)).first().patients
        == 0
    )
    assert (
        active_patients.table.read().agg(F.max(F.length("sketch"))).first()[0] < 17_000
    )
