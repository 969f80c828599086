"""Distribute this package to executors for operators that run Python inside tasks."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from beaconframe.runtime import new_scratch_path
from beaconframe.sources import folders

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package via the shared directory, once per application. A zipped package is assumed already shipped."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = f"{new_scratch_path(spark, 'package')}.zip"
        folders.write_new_file(spark, zip_path, buffer.getvalue())
        sc.addPyFile(folders.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)
