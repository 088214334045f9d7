"""A versioned Parquet table that supports atomic updates without a table format on the classpath.

Each commit writes new Parquet directories, then a small numbered manifest that lists the active ones.
Readers use the latest manifest, so they never see a partial commit, and a job that fails midway leaves
the table unchanged. Files are never overwritten or deleted. Concurrent writers are not supported.
"""

import json
import logging
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardtally.sources.files import Folder, join

log = logging.getLogger(__name__)

# An append compacts any partition with this many directories, so streams do not accumulate small files.
_MAX_FOLDERS_PER_PART = 32


class VersionedTable:
    """A table at `path`, optionally partitioned by a low-cardinality column (`split_by`), such as month or year.

    Rows are rebalanced by the partition column before writing, so a small partition is one file and a large one is
    spread over many tasks. With only a few partitions, the shuffle is not worth its cost; set `gather` to False.
    Files are sorted by `sorted_by`, so filters on that column can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        split_by: str | None = None,
        gather: bool = True,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.split_by = split_by
        self.sorted_by = sorted_by
        self._gather = gather
        self._folder = Folder(spark, path)
        # Committed directories are immutable, so repeated reads can reuse the file listing.
        self._read = lru_cache(maxsize=1)(self._scan)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current()["number"] > 0

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata recorded by writers, such as which loads have been applied."""
        return self._current()["notes"]

    def folders(self) -> list[str]:
        """Return the active Parquet directories, for use by external readers."""
        return [
            join(self._folder.path, folder) for folder in self._current()["folders"]
        ]

    def superseded(self) -> list[str]:
        """Return directories that were replaced or never committed. A retention job may delete these."""
        manifest = self._current()
        next_write_prefix = _write_dir_name(manifest["number"] + 1)
        write_dirs = [
            name
            for name in self._folder.names("")
            if _write_dir_name(0) < name < next_write_prefix
        ]
        written_folders = {
            folder for name in write_dirs for folder in self._folders_of(name)
        }
        return [
            join(self._folder.path, folder)
            for folder in sorted(written_folders - set(manifest["folders"]))
        ]

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partition values."""
        return self._read(*self._of_parts(self._current()["folders"], partitions))

    def replace(
        self, df: DataFrame, partitions: Iterable[Any] | None = None, **metadata: Any
    ) -> None:
        """Replace the whole table, or only the given partitions, and record `metadata` in the same commit."""
        manifest = self._current()
        self._publish(
            manifest, df, self._of_parts(manifest["folders"], partitions), metadata
        )

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append `df` and record `metadata` in the same commit."""
        manifest = self._current()
        folder_counts = Counter(map(_parse_partition_value, manifest["folders"]))
        folders_to_compact = [
            name
            for name in manifest["folders"]
            if folder_counts[_parse_partition_value(name)] >= _MAX_FOLDERS_PER_PART
        ]
        if folders_to_compact:
            df = self._read(*folders_to_compact).unionByName(
                df.select(*self.schema.names)
            )
        self._publish(manifest, df, folders_to_compact, metadata)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], keep: Column | None = None
    ) -> None:
        """Upsert `df` by `keys`, rewriting only the affected partitions.

        Rows that do not satisfy `keep` act as deletes. `df` is read several times, so it should be materialized.
        """
        upserts_df = (df if keep is None else df.filter(keep)).select(
            *self.schema.names
        )
        if not self.exists():
            self.append(upserts_df)
            return
        changed_keys_df = df.select(*(F.col(key).alias(f"_{key}") for key in keys))
        join_condition = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
        if self.split_by is None:
            partitions = None
        elif self.split_by in keys:
            partitions = self.parts_of(df)
        else:
            partitions = self.parts_of(
                self.read()
                .join(changed_keys_df, join_condition, "left_semi")
                .unionByName(upserts_df)
            )
        self.replace(
            self.read(partitions)
            .join(changed_keys_df, join_condition, "left_anti")
            .unionByName(upserts_df),
            partitions,
        )

    def parts_of(self, df: DataFrame) -> list[Any]:
        """Collect the distinct partition values in `df`. There is one per directory, so the result is small."""
        return [row[0] for row in df.select(self.split_by).distinct().collect()]

    def _scan(self, *folders: str) -> DataFrame:
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_columns).filter(F.lit(False))
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(
            *(join(self._folder.path, name) for name in folders)
        ).select(*self.schema.names)

    def _publish(
        self,
        manifest: dict[str, Any],
        df: DataFrame,
        replaced_folders: list[str],
        metadata: dict,
    ) -> None:
        version = manifest["number"] + 1
        write_dir = f"{_write_dir_name(version)}-{uuid4().hex[:8]}"
        self._write(df, join(self._folder.path, write_dir))
        new_manifest = {
            "number": version,
            "folders": sorted(set(manifest["folders"]) - set(replaced_folders))
            + self._folders_of(write_dir),
            "notes": manifest["notes"] | metadata,
        }
        self._folder.create_text(
            _version_file_path(version), json.dumps(new_manifest, indent=1)
        )
        log.info(
            "Published version %d of %s, replacing %d folders",
            version,
            self._folder.path,
            len(replaced_folders),
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        if self.split_by and self._gather:
            df = df.hint("rebalance", self.split_by)
        if self.sorted_by:
            df = df.sortWithinPartitions(*filter(None, [self.split_by, self.sorted_by]))
        df.write.parquet(path, partitionBy=self.split_by)

    def _folders_of(self, write_dir: str) -> list[str]:
        if self.split_by is None:
            return [write_dir]
        return [
            join(write_dir, name)
            for name in self._folder.names(write_dir)
            if name.startswith(self.split_by)
        ]

    def _of_parts(
        self, folders: list[str], partitions: Iterable[Any] | None
    ) -> list[str]:
        if partitions is None:
            return folders
        partition_values = {
            "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
            for value in partitions
        }
        return [
            folder
            for folder in folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _current(self) -> dict[str, Any]:
        """Return the latest manifest.

        Versions are contiguous, so an exponential search finds it without listing a stream's long commit history.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_version_file_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if latest_version == 0:
            return {"number": 0, "folders": [], "notes": {}}
        return json.loads(self._folder.read_text(_version_file_path(latest_version)))


def _version_file_path(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _write_dir_name(version: int) -> str:
    """Return a Hive-style partition name, so Spark can read directories from multiple writes in one scan."""
    return f"write={version:010d}"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]
