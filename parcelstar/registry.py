"""Registry of the queries that can be run on a data folder, keyed by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "plans.extract.queries",
    "plans.transform.queries",
    "plans.transform.steps",
    "plans.warehouse.queries",
    "plans.warehouse.steps",
    "plans.history.queries",
    "plans.market.queries",
    "plans.matching.queries",
    "plans.sketches.queries",
    "plans.models.queries",
    "streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Collect every public function that takes ``(spark, data_dir)`` and returns a DataFrame, keyed by name."""
    queries = {}
    for module_name in _MODULES:
        module = importlib.import_module(f"parcelstar.{module_name}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_module_function
                and not name.startswith("_")
                and _is_query(inspect.signature(member))
            ):
                queries[name] = member
    return queries


def _is_query(signature: inspect.Signature) -> bool:
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
