"""Registry of named queries, built from the public functions of the ``queries`` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans.countries import queries as countries
from martsmith.plans.customers import queries as customers
from martsmith.plans.feeds import queries as feeds
from martsmith.plans.market import queries as market
from martsmith.plans.orders import queries as orders
from martsmith.plans.restaurant import queries as restaurant
from martsmith.plans.users import queries as users
from martsmith.streaming import queries as streams


def collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = collect_public_functions(
    orders, market, feeds, countries, restaurant, customers, users, streams
)
