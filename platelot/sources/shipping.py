"""Distribution of this package to Spark's Python workers."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from platelot.sources.folders import resolve_hadoop_path
from platelot.sources.scratch import create_scratch_folder

_shipped_contexts: WeakSet = WeakSet()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source once per SparkContext, so executors do not need it installed."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).resolve().parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        file_system, zip_path = resolve_hadoop_path(
            spark, f"{create_scratch_folder(spark, 'code')}/source.zip"
        )
        stream = file_system.create(zip_path)
        stream.write(zip_buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(file_system.makeQualified(zip_path).toString())
        _shipped_contexts.add(spark.sparkContext)
