"""Versioned outputs with atomic publishing.

Overwriting a directory in place deletes the old table before the new one exists, and a mistyped path
deletes unrelated data. Jobs therefore write each run to a new directory and then publish it by
adding an empty commit marker file::

    output/v00000001-5f2c9a1e/...
    output/v00000002-b07d44c3/...
    output/_published/v00000001-5f2c9a1e
    output/_published/v00000002-b07d44c3

The highest-numbered marker identifies the current version. A directory without a marker is left over from
an aborted run and is never read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.files import FileSystemClient

VERSION_FOLDER = r"v\d{8}-[0-9a-f]{8}"
_MARKER_FOLDER = "_published"


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has published to the same output first."""


class VersionedOutput:
    """Snapshot of an output path's published versions, taken at construction. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.spark = spark
        self._files = FileSystemClient(spark)
        markers = self._files.matching(f"{self.path}/{_MARKER_FOLDER}/v*")
        self.folders = [f"{self.path}/{basename(marker)}" for marker in markers]

    @property
    def current(self) -> str:
        """The directory of the latest published version."""
        if not self.folders:
            raise FileNotFoundError(f"nothing has been published to {self.path}")
        return self.folders[-1]

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield the path for a new version, and commit it as the current version if the block succeeds."""
        latest_version = (
            int(basename(self.current)[1:].partition("-")[0]) if self.folders else 0
        )
        version_prefix = f"v{latest_version + 1:08d}"
        version_name = f"{version_prefix}-{uuid4().hex[:8]}"
        yield f"{self.path}/{version_name}"
        if self._files.exists(f"{self.path}/{_MARKER_FOLDER}/{version_prefix}-*"):
            raise ConcurrentWriteError(
                f"{self.path} changed while this run was writing; run it again"
            )
        self._files.write_text(f"{self.path}/{_MARKER_FOLDER}/{version_name}", "")
        self.folders.append(f"{self.path}/{version_name}")

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a Parquet table from the current version. The result is empty if nothing has been published."""
        return self.spark.read.schema(schema).parquet(
            *(f"{version_dir}/{table}" for version_dir in self.folders[-1:])
        )
