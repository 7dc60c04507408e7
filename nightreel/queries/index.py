"""Registry of queries by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from nightreel.queries import (
    audits,
    catalogues,
    crawl,
    deliveries,
    finance,
    linkage,
    models,
    reception,
    streams,
    trends,
)

AREAS = (
    crawl,
    deliveries,
    catalogues,
    linkage,
    audits,
    finance,
    reception,
    trends,
    models,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in AREAS
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
}
