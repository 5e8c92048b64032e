"""Distribute this package to Python workers, where it may not be installed."""

import threading
import uuid
from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from punctual.session import create_scratch_folder
from punctual.sources.folders import write_file

_PACKAGE_DIR = Path(__file__).parent
_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package() -> None:
    """Zip the package and ship it to the active session's executors, once per SparkContext.

    Call this before defining a function that runs on executors. It is a no-op if the package was
    imported from an archive, since that was already submitted with the application.
    """
    spark = SparkSession.active()
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        with ZipFile(buffer := BytesIO(), "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{create_scratch_folder(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
