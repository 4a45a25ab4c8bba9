"""Incrementally update ratings as edits supersede earlier review versions, even when they arrive out of order.

Spark's state store holds each review's current version and its latest version as of its first batch. Only reviews
in the current batch are emitted, so new reviews, duplicates and first edits need no history lookup.
Subsequent edits look up the superseded version in a change log that contains only edited reviews.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.ratings import finite_or_null, is_finite
from starsift.jobs.listings import is_listing_active
from starsift.operators.categories import explode_categories, join_categories
from starsift.operators.deliveries import delivery_struct
from starsift.sources.tables import DELIVERY_FIELDS, write_table
from starsift.sources.versions import VersionedOutput
from starsift.streaming.change_log import ChangeLog
from starsift.streaming.job import StreamJob
from starsift.streaming.ratings import (
    CATEGORY_TOTALS_SCHEMA,
    merge_totals,
    mean_stars,
    rank_category_totals,
)

_RATING_TYPE = "struct<business_id: string, stars: double>"
_SUM_COLUMNS = ("n_reviews", "n_ratings", "star_sum")
_TOTALS_SCHEMA = (
    "business_id string, n_reviews bigint, n_ratings bigint, star_sum double"
)
_LISTING_TYPE = (
    "struct<received_at: timestamp_ntz, update_id: bigint, categories: string>"
)


def _latest_edits(edits: DataFrame) -> DataFrame:
    agg_exprs = F.max("n_deliveries").alias("n_deliveries"), F.max_by(
        "edited", "n_deliveries"
    ).alias("edited")
    return edits.groupBy("review_id").agg(*agg_exprs)


def _sum_totals(changes: DataFrame) -> DataFrame:
    """Sum the deltas for each business, dropping businesses whose totals are all zero."""
    totals_df = changes.groupBy("business_id").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    return totals_df.filter(" OR ".join(f"{name} != 0" for name in _SUM_COLUMNS))


def _sum_listed_totals(changes: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return changes.groupBy("business_id").agg(
        *sum_exprs, F.max("listing").alias("listing")
    )


_EDITS_LOG = ChangeLog(
    "edits",
    f"review_id string, n_deliveries bigint, edited {_RATING_TYPE}",
    "review_id",
    _latest_edits,
)


class CurrentBusinessRatings(StreamJob):
    """Maintains business ratings from each review's current version. Each batch writes only the changed businesses."""

    columns = DELIVERY_FIELDS
    output_mode = "update"
    _BUSINESSES = ChangeLog("businesses", _TOTALS_SCHEMA, "business_id", _sum_totals)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _new_versions(stream_df)

    def apply(self, batch_df: DataFrame, version_dir: str) -> None:
        deltas_df = _rating_deltas(
            write_table(batch_df, f"{version_dir}/arrived"), self.output, version_dir
        )
        self._BUSINESSES.append(
            _sum_totals(deltas_df.filter(F.isnotnull("business_id"))),
            self.output,
            version_dir,
        )

    def result(self) -> DataFrame:
        """Return ``n_reviews``, ``n_ratings`` and ``mean_stars`` for each business with a current review."""
        reviewed_df = self._BUSINESSES.read(self.output).filter(F.col("n_reviews") > 0)
        return reviewed_df.select("business_id", "n_reviews", "n_ratings", mean_stars())


class CurrentCategoryRatings(StreamJob):
    """Maintains category ratings from the current reviews and listings, reading the union of both streams.

    For each business affected by a batch, its old totals are retracted from its old categories and its new totals are
    added to its new ones. A listing change therefore reassigns all of a business's ratings without reading any reviews.
    """

    columns = (*DELIVERY_FIELDS, "update_id", "categories", "is_removed")
    output_mode = "update"
    _BUSINESSES = ChangeLog(
        "businesses",
        f"{_TOTALS_SCHEMA}, listing {_LISTING_TYPE}",
        "business_id",
        _sum_listed_totals,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_update = F.isnotnull("update_id")
        listing = F.struct(
            "received_at",
            "update_id",
            F.when(is_listing_active(), F.col("categories")).alias("categories"),
        )
        updates_df = stream_df.filter(is_update).select(
            "business_id", listing.alias("listing")
        )
        return _new_versions(stream_df.filter(~is_update)).unionByName(
            updates_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, version_dir: str) -> None:
        staged_df = write_table(batch_df, f"{version_dir}/arrived")
        rating_deltas_df = _rating_deltas(
            staged_df.filter(F.isnull("listing")), self.output, version_dir
        )
        listings_df = staged_df.filter(F.isnotnull("listing")).select(
            "business_id", "listing"
        )
        changes_df = _sum_listed_totals(
            rating_deltas_df.unionByName(listings_df, allowMissingColumns=True)
        )
        changes_df = self._BUSINESSES.append(changes_df, self.output, version_dir)
        before_df = write_table(
            self._BUSINESSES.look_up(changes_df, self.output), f"{version_dir}/replaced"
        )
        after_df = _sum_listed_totals(before_df.unionByName(changes_df))

        def compute_category_deltas(businesses_df: DataFrame, sign: int) -> DataFrame:
            categories_df = explode_categories(
                businesses_df.select("business_id", "listing.categories")
            )
            signed_df = businesses_df.select(
                "business_id",
                *((sign * F.col(name)).alias(name) for name in _SUM_COLUMNS),
            )
            return join_categories(signed_df, categories_df)

        category_deltas_df = compute_category_deltas(after_df, 1).union(
            compute_category_deltas(before_df, -1)
        )
        totals_df = merge_totals(
            self.output.read("totals", CATEGORY_TOTALS_SCHEMA),
            category_deltas_df,
            "category",
        )
        totals_df.filter(F.col("n_ratings") > 0).write.parquet(f"{version_dir}/totals")

    def result(self) -> DataFrame:
        """Return ``n_ratings``, ``mean_stars`` and ``position`` for each category that currently has a rating."""
        return rank_category_totals(self.output.read("totals", CATEGORY_TOTALS_SCHEMA))


def _new_versions(deliveries_df: DataFrame) -> DataFrame:
    """Return reviews whose current version arrived in this batch, with their ``new`` and ``first`` ratings.

    ``first`` is null unless the review was first seen in an earlier batch. Partial aggregation means each task
    shuffles one row per review, however many times it was delivered.
    """
    # In a streaming query, current_timestamp() is the batch start time, even when the batch is replayed.
    age = (-F.unix_micros(F.current_timestamp())).alias("age")
    reviews_df = (
        deliveries_df.select("review_id", delivery_struct().alias("version"), age)
        .groupBy("review_id")
        .agg(
            F.max(F.struct("version", "age")).alias("current"),
            F.max(F.struct("age", "version")).alias("first"),
            F.min("age").alias("now"),
            F.count("*").alias("n_deliveries"),
        )
    )
    new, first = (
        F.struct(f"{name}.version.business_id", f"{name}.version.stars")
        for name in ("current", "first")
    )
    return reviews_df.filter(F.col("current.age") == F.col("now")).select(
        "review_id",
        "n_deliveries",
        new.alias("new"),
        F.when(F.col("first.age") != F.col("now"), first).alias("first"),
    )


def _rating_deltas(
    versions_df: DataFrame, output: VersionedOutput, version_dir: str
) -> DataFrame:
    """Log edits and return signed deltas to business totals, given the materialized output of :func:`_new_versions`."""
    edits_df = versions_df.filter(F.isnotnull("first"))
    _EDITS_LOG.append(
        edits_df.select("review_id", "n_deliveries", F.col("new").alias("edited")),
        output,
        version_dir,
    )
    prior_edits_df = _EDITS_LOG.look_up(
        edits_df.filter(F.col("n_deliveries") > 2), output
    ).drop("n_deliveries")
    retractions_df = edits_df.join(prior_edits_df, "review_id", "left").select(
        F.lit(-1), F.coalesce("edited", "first")
    )
    sign, stars = F.col("sign"), F.col("new.stars")
    return (
        versions_df.select(F.lit(1).alias("sign"), "new")
        .union(retractions_df)
        .select(
            "new.business_id",
            sign.alias("n_reviews"),
            F.when(is_finite(stars), sign).otherwise(0).alias("n_ratings"),
            F.zeroifnull(sign * finite_or_null(stars)).alias("star_sum"),
        )
    )
