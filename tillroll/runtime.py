"""Makes the package's own Python code available to Spark's Python workers.

Functions handed to ``mapInArrow`` or ``applyInPandas`` are pickled on the driver.
Registering the package for pickling by value sends the code of those functions (and
of the package helpers they call) with each task, so executors need no separate
installation of the package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package_code() -> None:
    """Pickle this package's functions and classes by value from now on (idempotent)."""
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["tillroll"])
        _done = True
