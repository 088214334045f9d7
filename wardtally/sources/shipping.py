"""Distribute this package to executors for jobs that run its Python code in tasks."""

import zipfile
from io import BytesIO
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import SparkSession

from wardtally.sources.files import join, resolve_hadoop_path
from wardtally.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed. It is shipped once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    fs, zip_path = resolve_hadoop_path(
        spark,
        join(new_scratch_path(spark, "code"), f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip"),
    )
    stream = fs.create(zip_path, False)
    try:
        stream.write(bytearray(zip_buffer.getvalue()))
    finally:
        stream.close()
    fs.deleteOnExit(zip_path.getParent())
    sc.addPyFile(fs.makeQualified(zip_path).toString())
    _contexts_with_package.add(sc)
