"""Report the business categories with the highest mean rating."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.categories import split_categories, split_categories_trimmed
from starsift.functions.ratings import round_half_even, round_half_up
from starsift.jobs.report import Report, write_report
from starsift.operators.categories import explode_categories, category_means
from starsift.operators.ranking import ranking_order, top_k
from starsift.sources.lines import read_lines
from starsift.sources.records import (
    LineCounts,
    materialize_with_line_counts,
    parse_businesses,
    parse_reviews,
)
from starsift.sources.scratch import release
from starsift.sources.tables import ensure_min_parallelism


@dataclass(frozen=True)
class RatingRules:
    """Options for splitting category lists, rounding means, and ranking by the rounded or exact mean."""

    split: Callable[[str], Column] = split_categories
    rounding: Callable[[str], Column] = round_half_even
    rank_rounded: bool = False


STANDARD = RatingRules()
ROUNDED = RatingRules(
    split=split_categories_trimmed, rounding=round_half_up, rank_rounded=True
)


def write_category_report(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_path: str,
    top_n: int,
    *,
    rules: RatingRules = STANDARD,
    strict: bool = False,
) -> Report:
    """Compute category ratings from raw lines and write them as JSON to ``output_path``, replacing any existing report.

    Lines that are not a single JSON object are skipped and counted. With ``strict``, a malformed line raises
    :class:`~starsift.sources.records.MalformedInputError` and nothing is written.
    """
    businesses, business_line_counts = load_listings(spark, business_path, strict)
    totals, review_line_counts = materialize_with_line_counts(
        parse_reviews(
            ensure_min_parallelism(read_lines(spark, review_path)),
            ["business_id", "stars"],
        )
        .groupBy("status", "business_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.count("stars").alias("n_ratings"),
            F.sum("stars").alias("star_sum"),
        ),
        F.col("n_lines"),
        strict,
    )
    line_counts = {"reviews": review_line_counts, "businesses": business_line_counts}
    report = report_categories(
        totals.filter(F.col("n_ratings") > 0),
        businesses,
        output_path,
        top_n,
        line_counts,
        rules,
    )
    release(totals, businesses)
    return report


def load_listings(
    spark: SparkSession, business_path: str, strict: bool
) -> tuple[DataFrame, LineCounts]:
    """Parse business ids and categories into a scratch table, and return it with the input line counts."""
    businesses = parse_businesses(
        read_lines(spark, business_path), ["business_id", "categories"]
    )
    return materialize_with_line_counts(
        businesses.drop("file_name", "line"), F.lit(1), strict
    )


def report_categories(
    totals: DataFrame,
    businesses: DataFrame,
    output_path: str,
    top_n: int,
    line_counts: Mapping[str, LineCounts],
    rules: RatingRules = STANDARD,
) -> Report:
    """Write the category report from per-business star totals."""
    return write_report(
        top_rated_categories(totals, businesses, top_n, rules),
        _build_report_document,
        output_path,
        line_counts,
    )


def top_rated_categories(
    totals: DataFrame, businesses: DataFrame, top_n: int, rules: RatingRules = STANDARD
) -> DataFrame:
    """Return ``position``, ``category``, rounded ``avg_stars`` and exact ``mean_stars`` for the top categories."""
    means = category_means(totals, explode_categories(businesses, split=rules.split))
    rounded = means.withColumn("avg_stars", rules.rounding("mean_stars"))
    order = ranking_order(
        "avg_stars" if rules.rank_rounded else "mean_stars", "category"
    )
    return top_k(rounded, top_n, order).select(
        "position", "category", "avg_stars", "mean_stars"
    )


def _build_report_document(entries: list[dict]) -> dict:
    return {"result": [[entry["category"], entry["avg_stars"]] for entry in entries]}
