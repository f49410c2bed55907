"""Python functions that run beside the data on Spark's workers."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PACKAGE_FOLDER = str(Path(__file__).resolve().parents[2])


def find_package() -> None:
    """Let workers import this package from where the driver has it.

    Enough in local mode and where nodes share that folder; elsewhere ship the
    package with ``--py-files``.
    """
    environment = SparkSession.active().sparkContext.environment
    folders = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_FOLDER not in folders:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*folders, PACKAGE_FOLDER]))


def vectorised(function: Callable, returns: str) -> Callable:
    """A pandas UDF of ``function`` that works wherever the package lies."""
    find_package()
    return F.pandas_udf(function, returns)
