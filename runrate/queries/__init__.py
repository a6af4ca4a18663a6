"""Entry points for all reports and jobs: ``query(spark, source)`` returns a DataFrame.

``source`` is a folder of input tables. Reports that need only the models also accept a build's
output folder, which is much cheaper to query. Queries that write data take an ``output`` folder,
and date-dependent queries take a date; see ``defaults`` for the values used when these are omitted.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

TOPICS = (
    "deliveries",
    "marts",
    "builds",
    "kpis",
    "revenue",
    "customers",
    "subscriptions",
    "checks",
    "profiles",
    "estimates",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries (the public functions of the modules in ``TOPICS``), keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
