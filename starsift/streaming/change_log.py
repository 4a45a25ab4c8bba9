"""Log-structured tables for streaming outputs that are too large to rewrite in every micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.lookup import filter_by_keys
from starsift.sources.tables import write_table
from starsift.sources.versions import VersionedOutput

BATCHES_PER_FOLD = 24
# Number of hash buckets (slots) for keys. Also bounds the size of the IN filter that a lookup pushes down to the scan.
_N_SLOTS = 1 << 16


@dataclass(frozen=True)
class AppendLog:
    """An append-only table with tiered compaction.

    Every 24th batch compacts the last 24 into one directory, every 576th the last 576, and so on. Readers therefore
    open few directories, and write amplification stays low however long the stream runs.
    """

    name: str
    schema: str

    def append(
        self, rows: DataFrame, output: VersionedOutput, version_dir: str
    ) -> DataFrame:
        """Write a batch's rows to the pending version and return the stored rows."""
        rows = self._write(rows, f"{version_dir}/{self.name}")
        batch_number = len(output.folders) + 1
        if (span := _compaction_span(batch_number)) > 1:
            previous_df = self._scan(output, self.schema, after=batch_number - span)
            self._write(
                self._compact(previous_df.unionByName(rows)),
                f"{version_dir}/{self.name}_compacted",
            )
        return rows

    def read(self, output: VersionedOutput) -> DataFrame:
        """Read the table across all published versions."""
        return self._scan(output, self.schema)

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        return write_table(rows, path)

    def _compact(self, rows: DataFrame) -> DataFrame:
        # No repartition is needed: the scan already packs small files into normal-sized partitions.
        return rows

    def _scan(self, output: VersionedOutput, schema: str, after: int = 0) -> DataFrame:
        paths, batch_number = [], len(output.folders)
        while batch_number > after:
            paths.append(
                f"{output.folders[batch_number - 1]}/{self.name}{'_compacted' if _compaction_span(batch_number) > 1 else ''}"
            )
            batch_number -= _compaction_span(batch_number)
        return output.spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class ChangeLog(AppendLog):
    """A merge-on-read table where each batch writes only the changed keys. ``fold`` merges each key's rows into one.

    Files are sorted by key hash, so small lookups can use Parquet statistics for data skipping.
    """

    key: str
    fold: Callable[[DataFrame], DataFrame]

    def read(self, output: VersionedOutput) -> DataFrame:
        return self.fold(super().read(output))

    def look_up(self, keys_df: DataFrame, output: VersionedOutput) -> DataFrame:
        """Return the merged published rows for the keys in ``keys_df``, which is evaluated multiple times."""
        log_df = self._scan(output, f"{self.schema}, slot bigint")
        if not output.folders:
            return log_df.drop("slot")
        slots = [slot for (slot,) in keys_df.select(self._slot()).distinct().collect()]
        if len(slots) < _N_SLOTS / 2:
            log_df = log_df.filter(f"slot IN ({', '.join(map(str, slots)) or 'NULL'})")
        return self.fold(filter_by_keys(log_df.drop("slot"), keys_df, self.key))

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        return write_table(
            rows.withColumn("slot", self._slot()).sortWithinPartitions("slot"), path
        ).drop("slot")

    def _compact(self, rows: DataFrame) -> DataFrame:
        return self.fold(rows).repartitionByRange(self._slot())

    def _slot(self) -> Column:
        return F.pmod(F.xxhash64(self.key), _N_SLOTS)


def _compaction_span(batch_number: int) -> int:
    """Return the number of batches compacted at the given 1-based batch number, or 1 if no compaction is due."""
    return (
        1
        if batch_number % BATCHES_PER_FOLD
        else BATCHES_PER_FOLD * _compaction_span(batch_number // BATCHES_PER_FOLD)
    )
