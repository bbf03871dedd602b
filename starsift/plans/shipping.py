"""Serialize task code by value so that executors do not need this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module so its functions and classes are pickled with the tasks that use them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
