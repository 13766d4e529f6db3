"""Make this package importable in the Python processes of the executors."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
ARCHIVE = "percurso-workers"


def ship_package(spark: SparkSession) -> None:
    """Send the package's sources to the executors, once per application.

    Spark copies them to each executor and adds them to its Python path, so jobs also run where
    the package isn't installed and no ``--py-files`` was given.
    """
    sc = spark.sparkContext
    if not any(f"{ARCHIVE}.zip" in path for path in sc.listFiles):
        base = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="percurso-code-")), ARCHIVE)
        sc.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(PACKAGE), os.path.basename(PACKAGE)))
