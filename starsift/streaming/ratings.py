"""Incrementally aggregate ratings by category and by day."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import written_at
from starsift.functions.ratings import finite_or_null
from starsift.operators.categories import (
    explode_categories,
    join_categories,
    star_totals,
)
from starsift.operators.lookup import filter_by_keys
from starsift.operators.ranking import ranking_order, with_position
from starsift.sources.tables import DELIVERY_FIELDS, DELIVERY_SCHEMA, write_table
from starsift.streaming.change_log import AppendLog
from starsift.streaming.job import StreamJob

CATEGORY_TOTALS_SCHEMA = "category string, n_ratings bigint, star_sum double"


class CategoryRatings(StreamJob):
    """Maintains a running rating sum and count per category, using a static business table.

    Each batch is pre-aggregated to one row per business before the join, which a stream-static join could
    not do. Categories are exploded only for the businesses in the batch.
    """

    columns = ("business_id", "stars")

    def __init__(self, spark: SparkSession, output_path: str, businesses: DataFrame):
        super().__init__(spark, output_path)
        self.businesses = businesses

    def apply(self, batch: DataFrame, batch_dir: str) -> None:
        business_totals = write_table(star_totals(batch), f"{batch_dir}/arrived")
        delta = join_categories(
            business_totals,
            explode_categories(
                filter_by_keys(self.businesses, business_totals, "business_id")
            ),
        )
        merge_totals(
            self.output.read("totals", CATEGORY_TOTALS_SCHEMA), delta, "category"
        ).write.parquet(f"{batch_dir}/totals")

    def result(self) -> DataFrame:
        """Return ``n_ratings``, ``mean_stars`` and ``position`` for each rated category."""
        return rank_category_totals(self.output.read("totals", CATEGORY_TOTALS_SCHEMA))


class DailyReviews(StreamJob):
    """Aggregates review counts and ratings by review date. Late and undated rows go to a quarantine table.

    Lateness is determined per row by comparing ``received_at`` with ``date``. A watermark would make it
    depend on the other rows in the batch, and would silently drop late rows.
    """

    columns = DELIVERY_FIELDS
    _SCHEMA = "review_day date, n_on_time bigint, n_late bigint, n_ratings bigint, star_sum double"
    _SET_ASIDE = AppendLog("set_aside", f"{DELIVERY_SCHEMA}, reason string")

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        late_after: timedelta = timedelta(days=7),
    ):
        super().__init__(spark, output_path)
        self.late_after = late_after

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_time = F.col("written_at")
        reason = F.when(event_time.isNull(), "undated").when(
            F.col("received_at") - event_time > self.late_after, "late"
        )
        return stream.withColumn("written_at", written_at("date")).withColumn(
            "reason", reason
        )

    def apply(self, batch: DataFrame, batch_dir: str) -> None:
        is_on_time = F.isnull("reason")
        stars = F.when(is_on_time, finite_or_null("stars"))
        delta = (
            batch.filter(F.isnotnull("written_at"))
            .groupBy(F.col("written_at").cast("date").alias("review_day"))
            .agg(
                F.count_if(is_on_time).alias("n_on_time"),
                F.count_if(~is_on_time).alias("n_late"),
                F.count(stars).alias("n_ratings"),
                F.sum(stars).alias("star_sum"),
            )
        )
        merge_totals(
            self.output.read("days", self._SCHEMA), delta, "review_day"
        ).write.parquet(f"{batch_dir}/days")
        self._SET_ASIDE.append(
            batch.filter(~is_on_time).drop("written_at"), self.output, batch_dir
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows, which are excluded from the means, with a ``reason`` of late or undated."""
        return self._SET_ASIDE.read(self.output)

    def result(self) -> DataFrame:
        """Return ``n_on_time``, ``n_late`` and the ``mean_stars`` of on-time rows for each day."""
        return self.output.read("days", self._SCHEMA).select(
            "review_day", "n_on_time", "n_late", mean_stars()
        )


def rank_category_totals(totals: DataFrame) -> DataFrame:
    """Rank categories by mean rating, returning ``n_ratings``, ``mean_stars`` and ``position`` for each."""
    ranked = with_position(
        totals.select("category", "n_ratings", mean_stars()),
        ranking_order("mean_stars", "category"),
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def merge_totals(totals: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Merge ``delta`` into the running totals, summing every non-key column by ``key``."""
    sums = (F.sum(column).alias(column) for column in totals.columns if column != key)
    return totals.union(delta.select(totals.columns)).groupBy(key).agg(*sums)


def mean_stars() -> Column:
    """Compute the mean rating from ``star_sum`` and ``n_ratings``, or null if there are no ratings."""
    return F.try_divide("star_sum", "n_ratings").alias("mean_stars")
