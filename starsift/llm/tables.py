"""Readers for the tables of a text corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class CorpusTables:
    """Reads corpus tables from a directory that stores each one as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents, with columns ``doc_id`` and ``quality`` (1 or 0)."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must not appear in training data, with columns ``item_id`` and ``text``."""
        return self._read("benchmark")

    @property
    def conversations(self) -> DataFrame:
        """Conversation turns, with columns ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors, with columns ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        """Web pages, with columns ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
