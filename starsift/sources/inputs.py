"""Resolve input paths to files and detect their format."""

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.files import FileSystemClient, escape_glob
from starsift.sources.tables import column_names
from starsift.sources.versions import VERSION_FOLDER, VersionedOutput

_PARQUET_MAGIC = b"PAR1"
_TEXT_FILE_PATTERN = re.compile(r"\.(?:jsonl?|ndjson|txt)(?:\.\w+)?$")
_COMMA_OUTSIDE_BRACES = r",(?![^{]*\})"
_VERSIONED_PATH_PATTERN = re.compile(rf"(.*?)/{VERSION_FOLDER}/")


@dataclass(frozen=True)
class Input:
    """A resolved file, directory or glob pattern: the ``paths`` to pass to Spark and the ``files`` they contain."""

    spark: SparkSession
    paths: list[str]
    files: list[str]
    is_parquet: bool

    def read(self, schema: str) -> DataFrame:
        """Read all files recursively, using partition discovery only if the schema includes a partition column."""
        is_partitioned = any(
            f"/{name}=" in file
            for name in column_names(schema)
            for file in self.files[:1]
        )
        reader = self.spark.read.schema(schema).option(
            "recursiveFileLookup", not is_partitioned
        )
        return (
            reader.parquet(*self.paths) if self.is_parquet else reader.text(self.paths)
        )


def find_inputs(spark: SparkSession, paths: str) -> list[Input]:
    """Resolve a comma-separated list of files, directories and glob patterns to one input per entry.

    Versioned outputs at or below a matched path resolve to their current version. Raises an error if an entry
    matches nothing, or matches both text and Parquet files.
    """
    patterns = re.split(_COMMA_OUTSIDE_BRACES, paths)
    if (
        len(patterns) > 1
        and not all(
            pattern and FileSystemClient(spark).exists(pattern) for pattern in patterns
        )
        and FileSystemClient(spark).exists(paths)
    ):
        patterns = [paths]
    return [_find_input(spark, pattern) for pattern in patterns]


def _find_input(spark: SparkSession, pattern: str) -> Input:
    fs = FileSystemClient(spark)
    if not pattern or not fs.exists(pattern):
        raise FileNotFoundError(f"the input {pattern!r} does not exist")
    paths = [pattern]
    files = _list_files_recursively(spark, paths)
    versioned_roots = {
        match[1] for match in map(_VERSIONED_PATH_PATTERN.match, files) if match
    }
    if versioned_roots and not re.search(VERSION_FOLDER, pattern):
        paths = [
            VersionedOutput(spark, escape_glob(root)).current
            for root in sorted(versioned_roots)
        ]
        paths += [
            escape_glob(file)
            for file in files
            if not _VERSIONED_PATH_PATTERN.match(file)
        ]
        files = _list_files_recursively(spark, paths)

    text_candidates = [file for file in files if not file.endswith(".parquet")]
    has_text = any(map(_TEXT_FILE_PATTERN.search, text_candidates))
    if text_candidates and not has_text:
        has_text = not fs.starts_with(text_candidates[0], _PARQUET_MAGIC)
    if has_text and len(text_candidates) < len(files):
        raise ValueError(
            f"{pattern} holds both Parquet and text files; name them as separate inputs"
        )
    return Input(spark, paths, files, is_parquet=bool(files) and not has_text)


def _list_files_recursively(spark: SparkSession, paths: list[str]) -> list[str]:
    return sorted(
        map(unquote, spark.read.text(paths, recursiveFileLookup=True).inputFiles())
    )
