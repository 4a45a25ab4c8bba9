"""Shared helpers for the two top-k report jobs."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starsift.sources.files import FileSystemClient
from starsift.sources.records import LineCounts


@dataclass(frozen=True)
class Report:
    """The result of a report job: its entry rows, its JSON document, and the line counts of each input."""

    entries: DataFrame
    document: dict
    lines: Mapping[str, LineCounts]


def write_report(
    entries: DataFrame,
    to_document: Callable[[list[dict]], dict],
    path: str,
    lines: Mapping[str, LineCounts],
) -> Report:
    """Collect entries already limited by a top-k and write them as one JSON file, overwriting any existing file.

    ``to_document`` receives the entries sorted by ``position``.
    """
    spark = entries.sparkSession
    table = entries.toArrow().sort_by("position")
    document = to_document(table.to_pylist())
    FileSystemClient(spark).write_text(path, json.dumps(document))
    return Report(spark.createDataFrame(table, entries.schema), document, lines)
