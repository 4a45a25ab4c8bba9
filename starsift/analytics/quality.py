"""Data quality checks for report inputs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.analytics.businesses import business_review_counts
from starsift.functions.categories import count_categories
from starsift.functions.text import strip_white_space
from starsift.sources.records import is_parsed, parse_businesses, parse_reviews
from starsift.sources.scratch import materialize


def audit_review_lines(lines: DataFrame) -> DataFrame:
    """Count the numbered review lines in each file that are malformed or missing a required field."""
    checks = {
        "no_business_id": _is_business_id_missing(),
        "no_user_id": F.isnull("user_id"),
        "no_date": F.isnull("date"),
        "no_text": F.isnull("text"),
        "bad_stars": F.isnull("stars"),
    }
    return _audit_records(parse_reviews(lines), checks)


def audit_business_lines(lines: DataFrame) -> DataFrame:
    """Count the numbered business lines in each file that are malformed or missing a required field."""
    checks = {
        "no_business_id": _is_business_id_missing(),
        "no_categories": F.isnull("categories"),
    }
    return _audit_records(
        parse_businesses(lines, ["business_id", "categories"]), checks
    )


def join_coverage(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return the outcome of the category report's join for each ``business_id`` in either table.

    ``n_pairs`` is the number of ratings the id contributes to the report, and ``status`` explains a zero or
    inflated count. The join key is matched null-safely, as in the report.
    """
    one, zero = F.lit(1), F.lit(0)
    rows = reviews.select(
        "business_id",
        one.alias("n_reviews"),
        zero.alias("n_listings"),
        zero.alias("n_items"),
    ).union(businesses.select("business_id", zero, one, count_categories("categories")))
    status = (
        F.when(F.col("n_listings") == 0, "unlisted")
        .when(F.col("n_reviews") == 0, "unreviewed")
        .when(F.col("n_items") == 0, "uncategorized")
        .when(F.col("n_listings") > 1, "listed_repeatedly")
        .otherwise("ok")
    )
    return (
        rows.groupBy("business_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_reviews", "n_listings", "n_items")
            )
        )
        .withColumns(
            {"n_pairs": F.col("n_reviews") * F.col("n_items"), "status": status}
        )
    )


def business_id_repairs(
    reviews: DataFrame, businesses: DataFrame, min_length: int = 8
) -> DataFrame:
    """Map each unmatched ``business_id`` in the reviews to the ``listed_id`` it is a corrupted version of.

    Handles surrounding whitespace, case differences, and truncation to at least ``min_length`` characters. Ids that
    match no listed business, or more than one, are omitted.
    """
    listed_ids = businesses.select("business_id").dropna().distinct()
    normalized_id = F.lower(strip_white_space("business_id")).alias("plain_id")
    unmatched = (
        business_review_counts(reviews)
        .join(listed_ids, "business_id", "left_anti")
        .select("*", normalized_id)
    )
    unmatched = materialize(unmatched.filter(F.length("plain_id") >= min_length))

    # Truncating each listed id to the few observed lengths turns the prefix match into an equi-join.
    lengths = unmatched.agg(F.collect_set(F.length("plain_id"))).scalar()
    unique_prefixes = (
        listed_ids.select("*", normalized_id, F.explode(lengths).alias("length"))
        .filter(F.length("plain_id") >= F.col("length"))
        .groupBy(F.left("plain_id", "length").alias("plain_id"))
        .agg(F.min("business_id").alias("listed_id"), F.count("*").alias("n_fitting"))
        .filter(F.col("n_fitting") == 1)
    )
    return unmatched.join(unique_prefixes, "plain_id").select(
        "business_id", "listed_id", "n_reviews"
    )


def _is_business_id_missing() -> Column:
    return F.coalesce("business_id", F.lit("")) == ""


def _audit_records(records: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Count findings per file: the parse status of malformed lines, and each failed check (or "ok") of parsed ones."""
    failed_checks = F.array_compact(
        F.array(*(F.when(check, finding) for finding, check in checks.items()))
    )
    findings = F.when(is_parsed(), failed_checks).otherwise(F.array("status"))
    return (
        records.select(
            "file_name", "line_id", F.explode_outer(findings).alias("finding")
        )
        .groupBy("file_name", F.coalesce("finding", F.lit("ok")).alias("finding"))
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )
