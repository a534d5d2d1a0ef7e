"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from factweave.jobs import (
    analyses,
    call_logs,
    exchange,
    previews,
    quality,
    reads,
    searches,
    streams,
    writes,
)

_MODULES = (
    reads,
    writes,
    previews,
    quality,
    exchange,
    searches,
    call_logs,
    streams,
    analyses,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
