"""Shipping of Python task code to executors.

Functions that run inside Spark tasks (Arrow and pandas batch functions) are
defined in a few modules.  Registering those modules for pickling by value
sends the functions' code with each job, so executors need only PySpark,
numpy, pandas and pyarrow installed, not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
