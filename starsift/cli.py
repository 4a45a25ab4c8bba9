"""Run the jobs from a shell or a scheduler: ``python -m starsift COMMAND ...``.

Each function in :data:`COMMANDS` is one command. Its parameters are the command's arguments, and its
keyword-only parameters are the options. Its return value is printed as one line of JSON.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from starsift.jobs import (
    backfill,
    balanced_layout,
    export,
    listings,
    load,
    merge,
    refresh,
)
from starsift.jobs import category_report as categories
from starsift.jobs import review_summary as summary
from starsift.jobs.all_reports import publish_all_reports
from starsift.jobs.partition_report import write_partition_report
from starsift.plans.catalog import catalog
from starsift.session import build_session
from starsift.sources.lines import read_lines, read_numbered_lines
from starsift.sources.tables import DELIVERY_SCHEMA, UPDATE_SCHEMA, Tables
from starsift.sources.versions import VersionedOutput
from starsift.streaming.alerts import ThresholdAlerts
from starsift.streaming.current import CurrentBusinessRatings, CurrentCategoryRatings
from starsift.streaming.landing import stream_table, stream_text_lines, union_streams
from starsift.streaming.load import ReviewLoader
from starsift.streaming.ratings import CategoryRatings, DailyReviews
from starsift.streaming.sessions import ReviewerSessions
from starsift.streaming.summary import ReviewSummary

# Default maxBytesPerTrigger, which limits the micro-batch size when a stream processes a backlog.
BATCH_BYTES = 64 << 30


def review_summary(
    spark: SparkSession,
    reviews: str,
    output: str,
    stopwords: str,
    year: str,
    top_m: int,
    top_n: int,
    *,
    literal: bool = False,
    strict: bool = False,
) -> dict:
    """Write review counts, the most active users and the most frequent words of a dump to a JSON file."""
    rules = summary.LITERAL if literal else summary.STANDARD
    report = summary.write_review_summary(
        spark,
        reviews,
        output,
        stopwords,
        year,
        top_m,
        top_n,
        rules=rules,
        strict=strict,
    )
    return {name: asdict(line_counts) for name, line_counts in report.lines.items()}


def category_report(
    spark: SparkSession,
    reviews: str,
    businesses: str,
    output: str,
    top_n: int,
    *,
    rounded: bool = False,
    strict: bool = False,
) -> dict:
    """Write the best-rated categories of a dump to a JSON file."""
    rules = categories.ROUNDED if rounded else categories.STANDARD
    report = categories.write_category_report(
        spark, reviews, businesses, output, top_n, rules=rules, strict=strict
    )
    return {name: asdict(line_counts) for name, line_counts in report.lines.items()}


def partition_report(
    spark: SparkSession,
    reviews: str,
    output: str,
    layout: str,
    n_partitions: int,
    threshold: int,
    *,
    layout_path: str = "",
    strict: bool = False,
) -> dict:
    """Write the partition sizes of the default or customized layout and the most-reviewed businesses to a JSON file."""
    profile = write_partition_report(
        spark,
        reviews,
        output,
        layout,
        n_partitions,
        threshold,
        strict=strict,
        layout_path=layout_path,
    )
    return {"reviews": asdict(profile.lines)}


def all_reports(
    spark: SparkSession,
    reviews: str,
    businesses: str,
    stopwords: str,
    output: str,
    year: str,
    *,
    strict: bool = False,
) -> dict:
    """Write all three reports to a directory, parsing the reviews only once."""
    reports = publish_all_reports(
        spark, reviews, businesses, stopwords, output, year=year, strict=strict
    )
    return {
        name: asdict(line_counts)
        for name, line_counts in reports.categories.lines.items()
    }


def load_reviews(
    spark: SparkSession, dump: str, output: str, *, strict: bool = False
) -> dict:
    """Load a review dump into a typed table partitioned by year, quarantining malformed lines."""
    return _count_loaded_rows(
        load.load_reviews(read_numbered_lines(spark, dump), output, strict=strict)
    )


def load_businesses(
    spark: SparkSession, dump: str, output: str, *, strict: bool = False
) -> dict:
    """Load a business dump into a typed table, quarantining malformed lines."""
    return _count_loaded_rows(
        load.load_businesses(read_numbered_lines(spark, dump), output, strict=strict)
    )


def merge_reviews(spark: SparkSession, tables: str, dump: str, output: str) -> dict:
    """Upsert a review dump into the current reviews, bootstrapping from the tables on the first run."""
    if not VersionedOutput(spark, output).folders:
        merge.store_current_reviews(Tables(spark, tables).reviews, output)
    return dict(
        merge.merge_review_dump(read_numbered_lines(spark, dump), output)
        .groupBy("outcome")
        .count()
        .collect()
    )


def merge_businesses(spark: SparkSession, tables: str, dump: str, output: str) -> dict:
    """Merge a business dump into the business categories, bootstrapping from the tables on the first run."""
    if not VersionedOutput(spark, output).folders:
        merge.store_business_categories(Tables(spark, tables).businesses, output)
    outcomes = merge.merge_business_dump(read_numbered_lines(spark, dump), output)
    return dict(outcomes.groupBy("outcome").count().collect())


def refresh_ratings(spark: SparkSession, tables: str, dump: str, output: str) -> dict:
    """Update category ratings from a dump's unprocessed files, bootstrapping from the tables on the first run."""
    source_tables = Tables(spark, tables)
    if not VersionedOutput(spark, output).folders:
        refresh.store_category_ratings(
            source_tables.reviews, source_tables.businesses, output
        )
    refresh.add_review_files(read_lines(spark, dump), source_tables.businesses, output)
    return _get_published_version(spark, output)


def backfill_summaries(
    spark: SparkSession, tables: str, output: str, *, redo: str = ""
) -> dict:
    """Backfill missing yearly summaries and recompute the comma-separated years given in --redo."""
    source_tables = Tables(spark, tables)
    years = backfill.backfill_yearly_summaries(
        source_tables.spread_reviews,
        source_tables.stopwords,
        output,
        redo=redo.split(","),
    )
    return {"years": years}


def export_year(spark: SparkSession, tables: str, year: str, output: str) -> dict:
    """Write one year's reviews as JSON Lines files that the reports can read."""
    export.export_year(Tables(spark, tables).reviews_of_year(year), year, output)
    return _get_published_version(spark, output)


def balance(spark: SparkSession, tables: str, n_partitions: int, output: str) -> dict:
    """Write the reviews to balanced partitions, keeping each non-skewed business in a single partition."""
    balanced_layout.write_balanced_layout(
        Tables(spark, tables).reviews, output, n_partitions
    )
    return _get_published_version(spark, output)


def attach_listings(spark: SparkSession, tables: str, output: str) -> dict:
    """Write every review joined to its business listing as of the review's arrival time."""
    source_tables = Tables(spark, tables)
    listings.write_listed_reviews(
        source_tables.reviews, source_tables.business_updates, output
    )
    return _get_published_version(spark, output)


def merge_history(spark: SparkSession, updates: str, output: str) -> dict:
    """Merge a Parquet table of listing updates into each business's category history."""
    listings.merge_category_history(
        spark.read.schema(UPDATE_SCHEMA).parquet(updates), output
    )
    return _get_published_version(spark, output)


def stream_load(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    every: str = "",
    batch_bytes: int = BATCH_BYTES,
) -> dict:
    """Ingest JSON Lines files from a landing directory until caught up, or indefinitely at a trigger interval."""
    job = ReviewLoader(spark, output)
    job.start(
        stream_text_lines(spark, landing, maxBytesPerTrigger=str(batch_bytes)), every
    ).awaitTermination()
    return {"batches": len(job.output.folders)}


def stream_categories(
    spark: SparkSession,
    reviews: str,
    updates: str,
    output: str,
    *,
    every: str = "",
    batch_bytes: int = BATCH_BYTES,
) -> dict:
    """Update category ratings by streaming reviews and listing updates from two Parquet landing directories."""
    job = CurrentCategoryRatings(spark, output)
    sources = [(reviews, DELIVERY_SCHEMA), (updates, UPDATE_SCHEMA)]
    streams = (
        stream_table(spark, *source, maxBytesPerTrigger=str(batch_bytes))
        for source in sources
    )
    job.start(union_streams(*streams), every).awaitTermination()
    return {"batches": len(job.output.folders)}


def stream(
    spark: SparkSession,
    job: str,
    tables: str,
    landing: str,
    output: str,
    *,
    every: str = "",
    year: str = "2018",
    batch_bytes: int = BATCH_BYTES,
) -> dict:
    """Run a streaming job on Parquet review files: summary, categories, businesses, days, alerts or sessions."""
    source_tables = Tables(spark, tables)
    job_factories = {
        "summary": lambda: ReviewSummary(
            spark, output, source_tables.stopwords, year, top_m=10, top_n=10
        ),
        "categories": lambda: CategoryRatings(spark, output, source_tables.businesses),
        "businesses": lambda: CurrentBusinessRatings(spark, output),
        "days": lambda: DailyReviews(spark, output),
        "alerts": lambda: ThresholdAlerts(spark, output),
        "sessions": lambda: ReviewerSessions(spark, output),
    }
    streaming_job = _parse_choice(job_factories, job)()
    reviews = stream_table(
        spark, landing, DELIVERY_SCHEMA, maxBytesPerTrigger=str(batch_bytes)
    )
    streaming_job.start(reviews, every).awaitTermination()
    return {"batches": len(streaming_job.output.folders)}


def query(spark: SparkSession, name: str, tables: str, output: str) -> dict:
    """Run a predefined query on a directory of tables and publish its result as Parquet."""
    result = _parse_choice(catalog(), name).run(spark, tables)
    with VersionedOutput(spark, output).publish() as version_dir:
        result.write.parquet(version_dir)
    return _get_published_version(spark, output)


COMMANDS = [
    review_summary,
    category_report,
    partition_report,
    all_reports,
    load_reviews,
    load_businesses,
    merge_reviews,
    merge_businesses,
    refresh_ratings,
    backfill_summaries,
    export_year,
    balance,
    attach_listings,
    merge_history,
    stream_load,
    stream_categories,
    stream,
    query,
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 for invalid arguments or paths, or malformed input in strict mode."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command is None:
        print(
            "\n".join(f"{name:34}{entry.purpose}" for name, entry in catalog().items())
        )
        return 0
    try:
        print(json.dumps(command(build_session(), **arguments)))
    except (ValueError, OSError, AnalysisException) as error:
        print(f"starsift: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Analytics for reviews of businesses, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = inspect.getdoc(command)
        _add_arguments(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    subparsers.add_parser("list", help="Name the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, type=parameter.annotation)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option, type=parameter.annotation, default=parameter.default
            )


def _parse_choice[T](choices: dict[str, T], name: str) -> T:
    if name not in choices:
        raise ValueError(f"{name!r} is not one of: {', '.join(choices)}")
    return choices[name]


def _count_loaded_rows(result: load.Load) -> dict:
    return {"loaded": result.table.count(), "quarantined": result.quarantine.count()}


def _get_published_version(spark: SparkSession, output: str) -> dict:
    return {"published": VersionedOutput(spark, output).current}
