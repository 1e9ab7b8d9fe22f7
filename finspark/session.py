"""Session helpers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Grouped pandas functions that call helpers of this package need it on the
    workers. When the package is installed on the cluster this is harmless;
    otherwise a zip of it is added to the context once per application.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="finspark-pkg-")
    path = os.path.join(out_dir, "finspark.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("finspark", os.path.relpath(full, root)))
    sc.addPyFile(path)
    _SHIPPED.add(app)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """While this holds, the files of a query's shuffles are deleted as soon as the
    query has ended. For jobs of several steps that write each step's result and read
    it back: without it, the shuffles of all steps lie on the executors' disks at once."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
