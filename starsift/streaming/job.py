"""Base class for streaming jobs with exactly-once micro-batch semantics."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.sources.versions import VersionedOutput


class StreamJob(ABC):
    """Publishes one output version per micro-batch.

    All tables changed by a batch are written to the same version, so they are committed atomically. When
    Spark replays the last batch after a restart, it is skipped if its version is already published.
    """

    # Columns selected from the input stream.
    columns: Sequence[str]
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_path: str):
        self.output = VersionedOutput(spark, output_path)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. It stops once caught up, unless given a trigger interval such as "5 minutes"."""
        return (
            self.prepare(stream_df.select(*self.columns))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output.path}/_checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._apply_once)
            .start()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may use Spark's state store."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, version_dir: str) -> None:
        """Write the next version to ``version_dir``. ``self.output`` still points to the previous version."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results published so far."""

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        n_published = len(self.output.folders)
        if batch_id == n_published:
            with self.output.publish() as version_dir:
                self.apply(batch_df, version_dir)
        elif batch_id == n_published - 1:
            # Consume the replayed batch, because the state store only commits after its rows have been read.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.output.path} has {n_published} batches, but its checkpoint is at {batch_id}"
            )
