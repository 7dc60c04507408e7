"""Pickle Python helpers by value so executors can run them without the package installed."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def shipped(function: Callable) -> Callable:
    """Register the module of a function or class so its code is pickled by value with tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
