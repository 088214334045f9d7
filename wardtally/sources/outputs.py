"""Output directory management for batch and streaming jobs."""

import json

from pyspark.sql import SparkSession

from wardtally.sources.files import Folder
from wardtally.sources.scratch import new_scratch_path

_SETTINGS_FILE = "_settings.json"


def register_output(
    spark: SparkSession, output: str | None, job: str, **parameters: str | int
) -> str:
    """Register `output`, or a new scratch directory, for this job and its parameters, and return the path.

    Resuming with different settings raises `ValueError`, since it would mix incompatible results in one table.
    """
    output = output or new_scratch_path(spark, job)
    requested = {"job": job, **parameters}
    existing = read_output_settings(spark, output)
    if not existing:
        Folder(spark, output).create_text(_SETTINGS_FILE, json.dumps(requested))
    elif existing != requested:
        raise ValueError(
            f"{output} holds the results of {existing}; use another folder for {requested}"
        )
    return output


def read_output_settings(spark: SparkSession, output: str) -> dict[str, str | int]:
    """Return the settings registered for an output directory, or an empty dict if there are none."""
    folder = Folder(spark, output)
    return (
        json.loads(folder.read_text(_SETTINGS_FILE))
        if folder.exists(_SETTINGS_FILE)
        else {}
    )
