"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluicebox.plans.bronze import queries as bronze
from sluicebox.plans.corrections import queries as corrections
from sluicebox.plans.estimates import queries as estimates
from sluicebox.plans.gold import queries as gold
from sluicebox.plans.layout import queries as layout
from sluicebox.plans.live import queries as live
from sluicebox.plans.models import queries as models
from sluicebox.plans.monitoring import queries as monitoring
from sluicebox.plans.silver import queries as silver
from sluicebox.plans.wikis import queries as wikis

_MODULES = (
    bronze,
    silver,
    corrections,
    wikis,
    monitoring,
    gold,
    live,
    layout,
    estimates,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all ``(spark, data_dir, ...)`` functions in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
