"""Tests for the command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from tests.support.checks import assert_matches_sql, collect_rows
from wardtally import reports
from wardtally.catalog import CATALOG
from wardtally.cli import main
from wardtally.streaming.totals import read_revenue_report


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(CATALOG) <= set(capsys.readouterr().out.split())


def test_prints_report(spark, sample, capsys):
    main(["cost_by_age_group", sample, "--as-of", "2024-06-30"])
    assert "BELOW 21" in capsys.readouterr().out


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_saves_report_with_options(spark, sample, tmp_path, file_format):
    output_dir = str(tmp_path / "rate")
    main(
        [
            "readmission_rate",
            sample,
            "--days",
            "7",
            "--save",
            output_dir,
            "--format",
            file_format,
        ]
    )
    expected_df = reports.readmission_rate(spark, sample, days=7)
    assert collect_rows(
        spark.read.load(output_dir, file_format, expected_df.schema, header=True)
    ) == collect_rows(expected_df)


def test_save_fails_if_path_exists(spark, sample, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        main(["revenue_totals", sample, "--save", str(tmp_path)])


def test_stream_writes_to_output_path(spark, awkward, tmp_path):
    main(
        [
            "stream_revenue_by_class",
            awkward,
            "--output",
            str(tmp_path),
            "--files-per-batch",
            "2",
        ]
    )
    assert_matches_sql(
        read_revenue_report(spark, str(tmp_path)), "revenue_by_class", awkward
    )


def test_job_requires_output_option(sample, capsys):
    with pytest.raises(SystemExit):
        main(["publish_report_suite", sample])
    assert "--output" in capsys.readouterr().err
