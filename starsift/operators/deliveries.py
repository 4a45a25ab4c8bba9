"""Deduplicate redelivered and edited reviews, keeping the latest version of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.sources.tables import REVIEW_FIELDS

# Keep the delivery that sorts highest by these columns, with nulls lowest. Every field acts as a tiebreaker, so the
# result is deterministic regardless of input order.
DEDUP_ORDER_COLUMNS = ("received_at", "stars", "text", "date", "user_id", "business_id")


def delivery_struct() -> Column:
    """Return a delivery as a struct that sorts by :data:`DEDUP_ORDER_COLUMNS`."""
    return F.struct(*DEDUP_ORDER_COLUMNS)


def latest_deliveries(reviews: DataFrame) -> DataFrame:
    """Return the latest row for each ``review_id``, with its input row count as ``n_deliveries``.

    Uses an aggregate rather than a window so that each task shuffles only one row per review.
    """
    return (
        reviews.groupBy("review_id")
        .agg(
            F.max(delivery_struct()).alias("latest"), F.count("*").alias("n_deliveries")
        )
        .select("review_id", "latest.*", "n_deliveries")
        .select(*REVIEW_FIELDS, "received_at", "n_deliveries")
    )
