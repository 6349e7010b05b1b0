"""Sending this package's code to the executors of a Spark application."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_sent: set[str] = set()


def send_code(spark: SparkSession) -> None:
    """Add the package to the Python path of every executor, once per application.

    The Arrow functions of this subpackage import it there, so executors need
    numpy and pyarrow but no installed copy.
    """
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    package = Path(__file__).resolve().parents[1]
    folder = tempfile.mkdtemp(prefix=f"{package.name}-code-")
    shutil.copytree(package, f"{folder}/code/{package.name}", ignore=shutil.ignore_patterns("__pycache__"))
    context.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", f"{folder}/code"))
    _sent.add(context.applicationId)
