"""Track the history of business listings.

An update replaces a business's entire listing, effective from ``received_at``. Timestamp ties are resolved by the
highest ``update_id``. No step requires all rows of a business to be processed in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.categories import split_categories
from starsift.functions.dates import to_epoch_micros
from starsift.operators.lookup import broadcast_if_small
from starsift.operators.timeline import with_previous
from starsift.sources.scratch import keeps_only_result, materialize, release
from starsift.sources.tables import DELIVERY_FIELDS, DELIVERY_SCHEMA
from starsift.sources.versions import VersionedOutput

_LISTED_SCHEMA = f"{DELIVERY_SCHEMA}, status string, update_id bigint, name string, city string, categories string"
_STATES_SCHEMA = "business_id string, received_at timestamp_ntz, update_id bigint, held array<string>"
_HISTORY_SCHEMA = "business_id string, category string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def is_listing_active() -> Column:
    """Return whether the business is listed after an update."""
    return ~F.col("is_removed").eqNullSafe(True)


def with_listing_at_arrival(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """As-of join each review to the listing update in effect at its ``received_at``, null-safe on ``business_id``.

    ``status`` is ``unknown`` for a business without updates, ``not_yet_listed`` before its first update, and otherwise
    ``removed`` or ``listed``. ``name``, ``city`` and ``categories`` are null unless the business is listed.
    """
    fields = [
        F.when(is_listing_active(), F.col(name)).alias(name)
        for name in ("name", "city", "categories")
    ]
    status = (
        F.when(F.isnull("update_id"), "not_yet_listed")
        .when(is_listing_active(), "listed")
        .otherwise("removed")
    )
    # A sentinel row with a null timestamp starts the timeline of every business that has updates.
    with_sentinels = updates.unionByName(
        updates.select("business_id").distinct(), allowMissingColumns=True
    )
    listing = F.struct(status.alias("status"), "update_id", *fields).alias("listing")
    timeline = (
        reviews.select(DELIVERY_FIELDS)
        .unionByName(
            with_sentinels.select("business_id", "received_at", "update_id", listing),
            allowMissingColumns=True,
        )
        .withColumn("is_review", F.isnull("listing"))
    )
    return (
        with_previous(
            timeline,
            "listing",
            ["business_id"],
            ["received_at", "is_review", "update_id", "review_id"],
        )
        .filter("is_review")
        .select(*DELIVERY_FIELDS, "previous.*")
        .fillna({"status": "unknown"})
    )


def write_listed_reviews(
    reviews: DataFrame, updates: DataFrame, output_path: str
) -> None:
    """Publish the result of :func:`with_listing_at_arrival`, replacing any existing table."""
    with VersionedOutput(reviews.sparkSession, output_path).publish() as folder:
        with_listing_at_arrival(reviews, updates).write.parquet(f"{folder}/reviews")


def read_listed_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest output of :func:`write_listed_reviews`."""
    return VersionedOutput(spark, path).read("reviews", _LISTED_SCHEMA)


def merge_category_history(updates: DataFrame, history_path: str) -> None:
    """Merge updates, including late and duplicate ones, into the SCD Type 2 category history, creating it if needed.

    Each update's category snapshot is stored alongside the validity periods, because a late update can turn a
    previously redundant one into a real change. Periods are recomputed only for the businesses in ``updates``.
    Both tables are published together.
    """
    output = VersionedOutput(updates.sparkSession, history_path)
    categories = F.array_distinct(
        F.array_remove(
            split_categories(F.when(is_listing_active(), F.col("categories"))), ""
        )
    )
    incoming_states = updates.filter(F.isnotnull("business_id")).select(
        "business_id",
        "received_at",
        "update_id",
        F.coalesce(categories, F.array()).alias("held"),
    )
    business_ids = materialize(incoming_states.select("business_id").distinct())
    affected_ids = broadcast_if_small(business_ids, "business_id")
    stored = {
        "states": output.read("states", _STATES_SCHEMA),
        "history": output.read("history", _HISTORY_SCHEMA),
    }

    states = materialize(
        incoming_states.union(
            stored["states"].join(affected_ids, "business_id", "left_semi")
        )
        .groupBy("business_id", "received_at")
        .agg(F.max(F.struct("update_id", "held")).alias("last"))
        .select("business_id", "received_at", "last.*")
    )
    recomputed = {"states": states, "history": _build_validity_periods(states)}
    with output.publish() as folder:
        for name, table in stored.items():
            table.join(affected_ids, "business_id", "left_anti").union(
                recomputed[name]
            ).write.parquet(f"{folder}/{name}")
    release(business_ids, *recomputed.values())


def read_category_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Read the maximal validity periods per business and ``category``. ``valid_to`` is null for current rows."""
    return VersionedOutput(spark, history_path).read("history", _HISTORY_SCHEMA)


@keeps_only_result
def _build_validity_periods(states: DataFrame) -> DataFrame:
    """Diff consecutive states, opening a period when a category is added and closing it at the next removal."""
    previous_categories = F.coalesce("previous", F.array())
    differences = F.array(
        F.array_except("held", previous_categories),
        F.array_except(previous_categories, "held"),
    )
    changes = materialize(
        with_previous(states, "held", ["business_id"], ["received_at"])
        .select(
            "business_id",
            "received_at",
            F.posexplode(differences).alias("is_loss", "categories"),
        )
        .select(
            "business_id",
            F.explode("categories").alias("category"),
            "received_at",
            F.when(F.col("is_loss") == 1, F.col("received_at")).alias("lost_at"),
            (-to_epoch_micros("received_at")).alias("age"),
        )
    )
    additions = with_previous(
        changes, "lost_at", ["business_id", "category"], ["age"]
    ).filter(F.isnull("lost_at"))
    return additions.selectExpr(
        "business_id", "category", "received_at AS valid_from", "previous AS valid_to"
    )
