"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans import (
    customers,
    deliveries,
    estimates,
    loads,
    marts,
    quality,
    reports,
    streams,
    transfers,
    upkeep,
)

MODULES = (
    loads,
    deliveries,
    marts,
    transfers,
    quality,
    reports,
    customers,
    estimates,
    streams,
    upkeep,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
