"""Registry for looking up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stratafill.plans import (
    basics,
    coding,
    estimates,
    linkage,
    screen_time,
    sensor_gaps,
    sensor_quality,
    streams,
    transfers,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    linkage,
    estimates,
    coding,
    transfers,
    screen_time,
    sensor_quality,
    sensor_gaps,
    streams,
    basics,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
