"""Emit a single alert when a business first exceeds a review-count threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.analytics.businesses import business_review_counts
from starsift.operators.ranking import top_k
from starsift.streaming.change_log import AppendLog, ChangeLog
from starsift.streaming.job import StreamJob


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("business_id").agg(F.sum("n_reviews").alias("n_reviews"))


class ThresholdAlerts(StreamJob):
    """Appends an alert in the micro-batch where a business's review count first exceeds a threshold.

    ``crossed_at`` is the ``received_at`` of the triggering review, assuming batches arrive in ``received_at`` order.
    Rows with a null ``business_id`` are treated as a single business.
    """

    columns = ("business_id", "received_at")
    _COUNTS = ChangeLog(
        "counts", "business_id string, n_reviews bigint", "business_id", _sum_counts
    )
    _ALERTS = AppendLog(
        "alerts", "business_id string, threshold int, crossed_at timestamp_ntz"
    )

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        thresholds: Sequence[int] = (10, 100, 1000),
    ):
        super().__init__(spark, output_path)
        self.thresholds = list(thresholds)

    def apply(self, batch_df: DataFrame, version_dir: str) -> None:
        batch_counts_df = self._COUNTS.append(
            business_review_counts(batch_df), self.output, version_dir
        )
        stored_counts_df = self._COUNTS.look_up(batch_counts_df, self.output).toDF(
            "stored_id", "n_stored"
        )
        # Once a business exceeds the highest threshold, its remaining rows in the batch cannot trigger an alert.
        earliest_df = top_k(
            batch_df, max(self.thresholds) + 1, ["received_at"], within=["business_id"]
        )
        n_prior = F.zeroifnull("n_stored") + F.col("position") - 1
        alerts_df = (
            earliest_df.join(
                stored_counts_df,
                F.col("business_id").eqNullSafe(F.col("stored_id")),
                "left",
            )
            .filter(n_prior.isin(self.thresholds))
            .select(
                "business_id",
                n_prior.cast("int").alias("threshold"),
                F.col("received_at").alias("crossed_at"),
            )
        )
        self._ALERTS.append(alerts_df, self.output, version_dir)

    def result(self) -> DataFrame:
        """Return all alerts published so far."""
        return self._ALERTS.read(self.output)
