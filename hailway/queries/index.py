"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hailway.queries import (
    feed,
    loads,
    marts,
    models,
    quality,
    routes,
    streams,
    trips,
    weather,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            loads,
            marts,
            streams,
            feed,
            quality,
            trips,
            weather,
            routes,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
