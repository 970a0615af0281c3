"""Catalog of batch queries, keyed by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vacantia import models, plans


def discover_batch_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find all ``<name>_query(spark, data_dir)`` functions in plans and models, sorted by name."""
    queries = {}
    for package in (plans, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            queries |= {
                name.removesuffix("_query"): member
                for name, member in members.items()
                if name.endswith("_query")
            }
    return dict(sorted(queries.items()))
