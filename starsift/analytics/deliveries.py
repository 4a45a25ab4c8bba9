"""Metrics for late-arriving and edited reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.dates import to_epoch_micros, written_at
from starsift.functions.ratings import finite_or_null
from starsift.operators.deliveries import delivery_struct

_MICROS_PER_HOUR = 3_600_000_000


def arrival_delays(
    reviews: DataFrame, limits_in_hours: Sequence[int] = (1, 6, 24, 168, 720, 8760)
) -> DataFrame:
    """Count rows with a valid date that exceed each lateness limit, to help choose a limit for the daily stream."""
    delays = reviews.select(
        (to_epoch_micros("received_at") - to_epoch_micros(written_at("date"))).alias(
            "delay"
        )
    )

    def build_late_stats(hours: int) -> Column:
        n_late = F.count_if(F.col("delay") > hours * _MICROS_PER_HOUR)
        share = F.try_divide(n_late, F.count("delay"))
        return F.struct(
            F.lit(hours).alias("limit_hours"),
            n_late.alias("n_late"),
            share.alias("late_share"),
        )

    return delays.agg(
        F.array(*map(build_late_stats, limits_in_hours)).alias("limits")
    ).select(F.inline("limits"))


def review_edits(reviews: DataFrame) -> DataFrame:
    """Count reviews whose current version differs from the first, grouped by first and current rating.

    ``n_rewritten`` counts those whose text changed, and ``n_moved`` those whose ``business_id`` changed.
    """

    def has_changed(field: str) -> Column:
        return ~F.col(f"first.{field}").eqNullSafe(F.col(f"current.{field}"))

    return (
        reviews.groupBy("review_id")
        .agg(
            F.min(delivery_struct()).alias("first"),
            F.max(delivery_struct()).alias("current"),
        )
        .filter(has_changed("stars") | has_changed("text") | has_changed("business_id"))
        .groupBy(
            *(
                finite_or_null(f"{version}.stars").alias(f"{version}_stars")
                for version in ("first", "current")
            )
        )
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(has_changed("text")).alias("n_rewritten"),
            F.count_if(has_changed("business_id")).alias("n_moved"),
        )
    )
