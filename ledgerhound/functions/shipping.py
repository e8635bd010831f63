"""Serialization of the NumPy helper modules for use on executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module by value so that its code is serialized with the tasks that call it.

    Executors then need only NumPy and Arrow, not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
