"""Merge new raw dumps into stored tables.

A merge reads the current version of a table and publishes a new version along with any quarantined lines.
An interrupted merge leaves the current version intact, and merging a dump is idempotent.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.categories import business_categories
from starsift.operators.deliveries import latest_deliveries
from starsift.sources.records import (
    is_malformed,
    is_parsed,
    parse_businesses,
    parse_reviews,
)
from starsift.sources.scratch import cached
from starsift.sources.tables import (
    DELIVERY_SCHEMA,
    LINE_FIELDS,
    LINE_SCHEMA,
    REVIEW_FIELDS,
    REVIEW_SCHEMA,
    write_table,
)
from starsift.sources.versions import VersionedOutput

_CATEGORY_SCHEMA = "business_id string, category string"


def store_current_reviews(reviews: DataFrame, table_path: str) -> DataFrame:
    """Publish the latest record for each review, replacing any existing table, and return the stored table."""
    output = VersionedOutput(reviews.sparkSession, table_path)
    with output.publish() as folder:
        latest_deliveries(reviews).write.parquet(f"{folder}/reviews")
    return output.read("reviews", f"{DELIVERY_SCHEMA}, n_deliveries bigint")


def merge_review_dump(lines: DataFrame, table_path: str) -> DataFrame:
    """Upsert numbered review lines into the stored reviews, keeping the last line for each ``review_id``.

    A record overwrites all stored fields, even with nulls, and no rows are deleted. Returns the merged table
    with each review's ``outcome``: inserted, updated, unchanged, or kept if it is absent from the dump.
    """
    output = VersionedOutput(lines.sparkSession, table_path)
    payload = F.struct(*(field for field in REVIEW_FIELDS if field != "review_id"))
    stored = output.read("reviews", REVIEW_SCHEMA).select(
        "review_id", payload.alias("old")
    )
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
    )

    with output.publish() as folder, _quarantine_invalid_records(
        parse_reviews(lines), "review_id", folder
    ) as records:
        incoming = records.groupBy("review_id").agg(
            F.max_by(payload, "line_id").alias("new")
        )
        merged = stored.join(incoming, "review_id", "full").withColumn(
            "merged", F.coalesce(new, old)
        )
        table = merged.select(
            "review_id", "merged.*", outcome.otherwise("updated").alias("outcome")
        )
        table.write.partitionBy("outcome").parquet(f"{folder}/reviews")
    return output.read("reviews", f"{REVIEW_SCHEMA}, outcome string")


def read_stored_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the stored reviews, one row per ``review_id``."""
    return (
        VersionedOutput(spark, table_path)
        .read("reviews", REVIEW_SCHEMA)
        .select(REVIEW_FIELDS)
    )


def store_business_categories(businesses: DataFrame, table_path: str) -> None:
    """Publish the distinct categories of every business, replacing any existing table."""
    with VersionedOutput(businesses.sparkSession, table_path).publish() as folder:
        business_categories(businesses).write.parquet(f"{folder}/categories")


def merge_business_dump(lines: DataFrame, table_path: str) -> DataFrame:
    """Replace the stored categories of each business in the numbered lines, leaving other businesses unchanged.

    Returns every business-category pair stored before or after the merge, with its ``outcome``: added, removed or kept.
    """
    output = VersionedOutput(lines.sparkSession, table_path)
    stored = output.read("categories", _CATEGORY_SCHEMA).withColumn(
        "before", F.lit(True)
    )
    outcome = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("in_dump") & F.col("after").isNull(), "removed")
        .otherwise("kept")
        .alias("outcome")
    )
    parsed = parse_businesses(lines, ["business_id", "categories"])

    with output.publish() as folder, _quarantine_invalid_records(
        parsed, "business_id", folder
    ) as records:
        incoming = business_categories(records).withColumn("after", F.lit(True))
        incoming_ids = (
            records.select("business_id").distinct().withColumn("in_dump", F.lit(True))
        )
        joined = stored.join(incoming_ids, "business_id", "left").join(
            incoming, ["business_id", "category"], "full"
        )
        outcomes = write_table(
            joined.select("business_id", "category", outcome), f"{folder}/outcomes"
        )
        outcomes.filter(F.col("outcome") != "removed").drop("outcome").write.parquet(
            f"{folder}/categories"
        )
    return outcomes


def read_stored_categories(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the stored (``business_id``, ``category``) pairs."""
    return VersionedOutput(spark, table_path).read("categories", _CATEGORY_SCHEMA)


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the lines quarantined by the latest merge into a table."""
    return VersionedOutput(spark, table_path).read("quarantine", LINE_SCHEMA)


@contextmanager
def _quarantine_invalid_records(
    records: DataFrame, key: str, folder: str
) -> Iterator[DataFrame]:
    """Quarantine malformed lines and null-key records, then yield the valid records, cached to avoid reparsing."""
    is_invalid = F.col(key).isNull()
    pruned = records.filter(is_parsed() | is_malformed()).withColumn(
        "line", F.when(is_invalid, F.col("line"))
    )
    with cached(pruned):
        pruned.filter(is_invalid).select(LINE_FIELDS).write.parquet(
            f"{folder}/quarantine"
        )
        yield pruned.filter(~is_invalid)
