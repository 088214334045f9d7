"""Publish multiple tables atomically as a snapshot.

A job writes its tables to a staging directory, validates them, and then records that directory in a small numbered
commit file. Readers follow the latest commit. Nothing is overwritten or deleted, so the previous snapshot remains
current if a job fails.
"""

import json
from collections.abc import Mapping
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardtally.sources.files import Folder, join

_INDEX = "_editions"


class SnapshotStore:
    """Versioned snapshots stored under `path`. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def draft(self) -> str:
        """Return a new staging path that is not visible to readers until published."""
        return join(self._folder.path, f"edition-{uuid4().hex}")

    def publish(self, staging_path: str, **metadata: Any) -> None:
        """Commit a staging directory as the current snapshot."""
        version = len(self._folder.names(_INDEX)) + 1
        commit_json = json.dumps(
            {"folder": staging_path.rpartition("/")[2], **metadata}
        )
        self._folder.create_text(join(_INDEX, f"{version:010d}.json"), commit_json)

    def notes(self) -> dict[str, Any]:
        """Return the current snapshot's metadata, or an empty dict if nothing has been published."""
        commit_files = self._folder.names(_INDEX)
        return (
            json.loads(self._folder.read_text(join(_INDEX, commit_files[-1])))
            if commit_files
            else {}
        )

    def current(self) -> str:
        """Return the path of the current snapshot."""
        if not (metadata := self.notes()):
            raise FileNotFoundError(
                f"Nothing has been published in {self._folder.path}"
            )
        return join(self._folder.path, metadata["folder"])

    def read(self, table_name: str) -> DataFrame:
        """Read a Parquet table from the current snapshot."""
        return self.spark.read.parquet(join(self.current(), f"{table_name}.parquet"))


def write_partitions_as_tables(
    df: DataFrame,
    partition_column: str,
    staging_path: str,
    table_names: Mapping[str, str],
) -> None:
    """Write each partition to its mapped table in a single pass. Partition values with no rows get an empty table."""
    folder = Folder(df.sparkSession, staging_path)
    temp_dir = f"_parts-{uuid4().hex}"
    df.write.parquet(join(staging_path, temp_dir), partitionBy=partition_column)
    for value, table_name in table_names.items():
        if folder.exists(
            partition_dir := join(temp_dir, f"{partition_column}={value}")
        ):
            folder.move(partition_dir, f"{table_name}.parquet")
        else:
            df.drop(partition_column).limit(0).write.parquet(
                join(staging_path, f"{table_name}.parquet")
            )
