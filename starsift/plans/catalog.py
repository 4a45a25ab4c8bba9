"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import (
    activity,
    categories,
    estimates,
    graph,
    ingest,
    listings,
    models,
    reports,
    steps,
    streams,
    words,
)


@dataclass(frozen=True)
class Query:
    """A query function taking ``(spark, data_dir)``, with its description and optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def catalog() -> dict[str, Query]:
    """Return a :class:`Query` for each public function defined in the query modules, keyed by name."""
    return {
        name: Query(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in (
            reports,
            ingest,
            listings,
            activity,
            categories,
            words,
            streams,
            estimates,
            graph,
            models,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
