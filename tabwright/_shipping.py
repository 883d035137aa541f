"""Ship the library's executor-side Python code with each task.

Functions that run in Python workers (Arrow-batched parsers and UDFs) are
pickled by value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
