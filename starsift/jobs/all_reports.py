"""Write the summary, category and partition reports from a single load of the reviews."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starsift.jobs.category_report import load_listings, report_categories
from starsift.jobs.partition_report import LayoutProfile, partition_reviews
from starsift.jobs.report import Report
from starsift.jobs.review_summary import report_summary, count_summary_keys
from starsift.operators.categories import star_totals
from starsift.sources.lines import read_lines, read_stopwords
from starsift.sources.records import is_parsed, parse_reviews
from starsift.sources.scratch import materialize, release
from starsift.sources.tables import ensure_min_parallelism

_FIELDS = ["user_id", "business_id", "stars", "date", "text"]


@dataclass(frozen=True)
class AllReports:
    """The three written reports. ``categories.lines`` has the line counts of both inputs."""

    summary: Report
    categories: Report
    partitions: LayoutProfile


def publish_all_reports(
    spark: SparkSession,
    review_paths: str,
    business_paths: str,
    stopword_path: str,
    output_folder: str,
    *,
    year: int | str,
    top_users: int = 10,
    top_words: int = 10,
    top_categories: int = 1000,
    n_partitions: int = 30,
    threshold: int = 1000,
    strict: bool = False,
) -> AllReports:
    """Write ``summary.json``, ``categories.json`` and ``partitions.json``, each replacing an earlier report.

    The inputs are comma-separated lists of paths and glob patterns, and one that matches nothing fails the job.
    Parsing costs most, so each line is parsed once, straight into the customized layout. All three reports read
    that scratch table, which is released afterwards.

    Lines that are not one JSON object are skipped and counted. With ``strict``, a malformed one in either input raises
    :class:`~starsift.sources.records.MalformedInputError` and nothing is written.
    """
    if min(top_users, top_words, top_categories) < 0:
        raise ValueError("the lengths of the top lists must not be negative")
    review_lines = read_lines(spark, review_paths)
    stopwords = read_stopwords(spark, stopword_path)
    businesses, business_line_counts = load_listings(spark, business_paths, strict)
    partitioned = partition_reviews(
        parse_reviews(ensure_min_parallelism(review_lines), _FIELDS).select(
            "status", *_FIELDS
        ),
        n_partitions,
    )
    try:
        layout_profile = LayoutProfile.measure(partitioned, n_partitions, strict)
        reviews = partitioned.filter(is_parsed())
        key_counts = materialize(count_summary_keys(reviews))
        totals = materialize(star_totals(reviews))
    finally:
        release(partitioned)

    folder = output_folder.rstrip("/")
    line_counts = {"reviews": layout_profile.lines}
    summary = report_summary(
        key_counts,
        stopwords,
        f"{folder}/summary.json",
        year,
        top_users,
        top_words,
        line_counts,
    )
    line_counts = line_counts | {"businesses": business_line_counts}
    categories = report_categories(
        totals, businesses, f"{folder}/categories.json", top_categories, line_counts
    )
    layout_profile.write(f"{folder}/partitions.json", threshold)
    release(key_counts, totals, businesses)
    return AllReports(summary, categories, layout_profile)
