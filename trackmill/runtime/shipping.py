"""Distribute this package to the executors for steps that run in Python workers."""

import atexit
import tempfile
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

PACKAGE_DIR = Path(__file__).resolve().parent.parent


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers, whether or not it is installed on the worker nodes."""
    _add_package_archive(spark.sparkContext)


@cache
def _add_package_archive(context: SparkContext) -> None:
    # If the package is not a directory, it came from a `--py-files` archive that Spark has already distributed.
    if not PACKAGE_DIR.is_dir():
        return
    # Executors fetch the archive through Spark, so it does not need to be on shared storage.
    temp_dir = tempfile.TemporaryDirectory(prefix=f"{PACKAGE_DIR.name}-")
    atexit.register(temp_dir.cleanup)
    archive_path = Path(temp_dir.name).resolve() / f"{PACKAGE_DIR.name}-modules.zip"
    with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
        for module in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(PACKAGE_DIR.parent))
    context.addPyFile(str(archive_path))
