"""Run any report, job or stream by name. Its keyword parameters become command-line options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from wardtally.catalog import CATALOG
from wardtally.streaming.runner import AVAILABLE_NOW, TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command on the active SparkSession, or on one created from the existing Spark configuration."""
    options = vars(_build_parser().parse_args(argv))
    command, save_path, file_format, num_rows = (
        options.pop(name) for name in ("command", "save", "format", "show")
    )
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("every")
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardtally").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(command).getOrCreate()
    )
    result_df = CATALOG[command](spark, **options)
    if save_path:
        result_df.write.format(file_format).option("header", True).save(save_path)
    else:
        result_df.show(num_rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in CATALOG.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source",
            help="folder that holds NAME.parquet for each table, or catalog:DATABASE",
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "orc", "csv", "json"], default="parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows to print if not saving",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is TriggerConfig:
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, such as every "5 minutes"',
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
    elif parameter.name == "output":
        parser.add_argument(
            "--output",
            required=True,
            help="where the job keeps its tables; reuse it to resume",
        )
    elif parameter.name == "secret":
        # Command-line arguments are visible to other users, so secrets are read from the environment.
        return
    elif parameter.annotation is bool:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"), action="store_true"
        )
    elif parameter.annotation == datetime | None:
        parser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            metavar="MOMENT",
            help="in UTC; default: now",
        )
    elif parameter.name == "as_of":
        parser.add_argument(
            "--as-of", type=date.fromisoformat, metavar="DAY", help="default: today"
        )
    else:
        param_type = parameter.annotation
        converter = (
            param_type.fromisoformat if issubclass(param_type, date) else param_type
        )
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )
