"""Detect files added to a table since a job last ingested it.

A file is identified by its relative path, size and modification time, which a listing provides without opening it.
Only files that differ in one of these are read. A content fingerprint then distinguishes new files from ones that were
only copied, touched or renamed. Row fingerprints are additive, so they also detect compacted or split files.
"""

from collections.abc import Callable
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardtally.operators.timeline import Timeline
from wardtally.sources.files import resolve_hadoop_path
from wardtally.sources.readers import read_table, table_path
from wardtally.sources.schemas import Table
from wardtally.sources.scratch import Materializer

FILE_DDL = "file string, bytes bigint, modified bigint, content decimal(38,0)"

_FILE_IDENTITY_COLUMNS = ["file", "bytes", "modified"]


class ChangedFileError(RuntimeError):
    """Raised when previously ingested rows have been modified in or removed from the source."""


def list_files(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """List a table's files with their full `path`, relative path (`file`), size (`bytes`) and `modified` time."""
    fs, root = resolve_hadoop_path(spark, path := table_path(spark, source, table))
    root_pattern = rf"^[^:]+:(//[^/]*)?(/[^/]+){{{fs.makeQualified(root).depth()}}}"
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.select(
        F.col("_metadata.file_path").alias("path"),
        F.regexp_replace("_metadata.file_path", root_pattern, table.name).alias("file"),
        F.col("length").alias("bytes"),
        F.unix_millis("modificationTime").alias("modified"),
    )


def inspect_files(
    manifest: DataFrame,
    source: str,
    table: Table,
    summarize: Callable[[DataFrame], DataFrame],
    materialize: Materializer,
    files_per_scan: int,
    allow_removed: bool,
) -> DataFrame | None:
    """Return the updated file manifest with an `is_new` flag per file, or None if `manifest` is up to date.

    `summarize` aggregates rows to one per `path`, with a `content` fingerprint and any other columns the job needs.
    Each scan filters on at most `files_per_scan` paths. Raises `ChangedFileError` if a tracked file's rows are missing,
    unless the file was deleted and `allow_removed` is set. In that case it stays in the manifest with a null size.
    """
    spark = manifest.sparkSession
    manifest = manifest.select(*_FILE_IDENTITY_COLUMNS, "content")
    listing = materialize(list_files(spark, source, table), "listed-files")
    unread = listing.join(manifest, _FILE_IDENTITY_COLUMNS, "left_anti")
    stale = manifest.join(listing, _FILE_IDENTITY_COLUMNS, "left_anti")
    if (
        unread.isEmpty()
        and (stale.dropna(subset="bytes") if allow_removed else stale).isEmpty()
    ):
        return None

    df = read_table(spark, source, table).withColumn(
        "path", F.col("_metadata.file_path")
    )
    paths = (row.path for row in unread.toLocalIterator())
    summaries = [summarize(df.limit(0))]
    while batch := list(islice(paths, files_per_scan)):
        summaries.append(
            materialize(
                summarize(df.filter(F.col("path").isin(batch))), "file-summaries"
            )
        )
    scanned = materialize(
        unread.join(reduce(DataFrame.union, summaries), "path", "left").fillna(
            {"content": 0}
        ),
        "read-files",
    )

    row_num = F.row_number().over(Window.partitionBy("content").orderBy("file"))
    scanned = scanned.withColumn("nth", row_num)
    stale = stale.withColumn("nth", row_num)
    join_keys = ["content", "nth"]
    missing = (
        stale.join(scanned, join_keys, "left_anti").filter("content != 0").drop("nth")
    )
    scanned = scanned.join(
        stale.select(*join_keys, F.lit(False).alias("is_new")), join_keys, "left"
    ).fillna({"is_new": True})
    scanned, missing = _exclude_compacted_files(
        scanned.drop("path", "nth"), missing, materialize
    )
    if examples := (
        missing.join(listing, "file", "left_semi") if allow_removed else missing
    ).head(5):
        names = ", ".join(row.file for row in examples)
        raise ChangedFileError(
            f"Files in {source} were changed or removed after they were loaded, such as {names}"
        )
    retained = manifest.join(listing, _FILE_IDENTITY_COLUMNS, "left_semi").unionByName(
        missing.drop("bytes"), allowMissingColumns=True
    )
    return scanned.unionByName(
        retained.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )


def _exclude_compacted_files(
    scanned: DataFrame, missing: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Detect a compaction so that its output files are not treated as new, nor its input files as missing.

    The outputs must contain exactly the rows of all newly missing files. Compaction writes them consecutively, with
    regular deliveries before and after, so they form a contiguous range by modification time. That range lies between
    two running totals of the fingerprints that differ by the sum of the missing files' fingerprints.
    """
    missing_fingerprint = (
        missing.dropna(subset="bytes").agg(F.sum("content")).first()[0]
    )
    if missing_fingerprint is None:
        return scanned, missing
    sort_columns = ["modified", "file"]
    sort_key = F.struct(*sort_columns)
    new_files = materialize(
        scanned.filter("is_new").select("is_new", *sort_columns, "content"), "new-files"
    )
    totals = materialize(
        Timeline.of(new_files, ["is_new"], sort_columns)
        .running_total(total=F.col("content"))
        .rows(),
        "file-totals",
    )
    starts = totals.select(
        sort_key.alias("first"),
        (F.col("total") - F.col("content") + missing_fingerprint).alias("total"),
    )
    ranges = starts.join(
        totals.select(sort_key.alias("last"), "total"), "total"
    ).filter("first <= last")
    if not (file_range := ranges.orderBy("first", "last").first()):
        return scanned, missing
    first, last = (
        F.struct(*(F.lit(bound[name]).alias(name) for name in sort_columns))
        for bound in (file_range.first, file_range.last)
    )
    return scanned.withColumn(
        "is_new", F.col("is_new") & ~sort_key.between(first, last)
    ), missing.filter("bytes IS NULL")
