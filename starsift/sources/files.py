"""File utilities for any Spark-accessible storage, built on the Hadoop FileSystem API."""

import re
from collections.abc import Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystemClient:
    """Hadoop FileSystem wrapper for listing directories and writing non-table files such as markers and reports."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, pattern: str) -> bool:
        """Return whether a path or glob pattern has any matches."""
        return len(self._glob(pattern)) > 0

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return sorted(status.getPath().toString() for status in self._glob(pattern))

    def write_text(self, path: str, text: str) -> None:
        """Write text to a file, overwriting it if it exists."""
        with self._replacing(path) as stream:
            stream.write(text.encode())

    def starts_with(self, path: str, prefix: bytes) -> bool:
        """Return whether a file starts with the given bytes."""
        fs, file_path = self._locate(path)
        with closing(fs.open(file_path)) as stream:
            return stream.readNBytes(len(prefix)) == prefix

    def concatenate(self, path: str, scratch_dir: str, patterns: Sequence[str]) -> None:
        """Concatenate each pattern's matches in ``scratch_dir``, in numeric order, creating or overwriting ``path``.

        File systems with native concat support, such as HDFS, merge the part files without copying data and consume
        them in the process. Otherwise the parts are copied through a single stream, in constant memory.
        """
        parts = []
        for pattern in patterns:
            non_empty = (
                status.getPath()
                for status in self._glob(f"{scratch_dir}/{pattern}")
                if status.getLen() > 0
            )
            parts += sorted(
                non_empty,
                key=lambda part: [
                    int(number) for number in re.findall(r"\d+", part.getName())
                ],
            )
        (fs, source_dir), (target_fs, target) = self._locate(scratch_dir), self._locate(
            path
        )
        if fs.getUri() == target_fs.getUri() and fs.hasPathCapability(
            source_dir, _CONCAT_CAPABILITY
        ):
            self._join_in_place(fs, parts, source_dir, target)
            return
        with self._replacing(path) as stream:
            for part in parts:
                with closing(fs.open(part)) as source:
                    self._gateway.jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        source, stream, self._conf, False
                    )

    def move_into(self, path: str, target_dir: str) -> None:
        """Move a file or directory into ``target_dir``, creating that directory if needed."""
        fs, source = self._locate(path)
        target = self._hadoop.Path(target_dir, source.getName())
        if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
            raise OSError(f"could not move {path} into {target_dir}")

    def make_temporary_folder(self, parent_dir: str) -> str:
        """Create a uniquely named temporary directory that is deleted when the application exits."""
        path = f"{parent_dir.rstrip('/')}/starsift-{uuid4().hex}"
        fs, temp_dir = self._locate(path)
        if not fs.mkdirs(temp_dir):
            raise OSError(f"could not make {path}")
        fs.deleteOnExit(temp_dir)
        return path

    def remove(self, scratch_dir: str) -> None:
        """Recursively delete a scratch directory created by this application."""
        fs, path = self._locate(scratch_dir)
        fs.delete(path, True)

    def _join_in_place(self, fs, parts: list, staging_dir, target) -> None:
        """Merge part files with native concat, which requires moving them into the same directory first."""
        staged_parts = self._gateway.new_array(self._hadoop.Path, len(parts))
        for index, part in enumerate(parts):
            staged_parts[index] = self._hadoop.Path(staging_dir, f"joined-{index}")
            self._rename(part, staged_parts[index])
        merged_path = self._hadoop.Path(staging_dir, "joined")
        fs.create(merged_path, False).close()
        fs.concat(merged_path, staged_parts)
        fs.mkdirs(target.getParent())
        self._rename(merged_path, target)

    @contextmanager
    def _replacing(self, path: str):
        """Yield a stream to a temp file that is renamed to ``path`` on success, so readers never see partial writes."""
        fs, target = self._locate(path)
        if fs.isDirectory(target):
            raise IsADirectoryError(f"{path} is a folder, not a file")
        temp_path = self._hadoop.Path(target.getParent(), f".{uuid4().hex}.draft")
        try:
            with closing(fs.create(temp_path, False)) as stream:
                yield stream
            self._rename(temp_path, target)
        finally:
            fs.delete(temp_path, False)

    def _rename(self, source, target) -> None:
        overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        overwrite[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileContext.getFileContext(target.toUri(), self._conf).rename(
            source, target, overwrite
        )

    def _glob(self, pattern: str):
        fs, path = self._locate(pattern)
        return fs.globStatus(path) or ()

    def _locate(self, path: str):
        hadoop_path = self._hadoop.Path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        return fs, fs.makeQualified(hadoop_path)
