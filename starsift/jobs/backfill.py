"""Write a review summary for every year of the history, as ``review_year=<year>/report.json``."""

import json
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import review_year
from starsift.jobs.review_summary import (
    USER,
    to_report_entries,
    count_reviews,
    is_kind,
    count_summary_keys,
    top_users,
    top_words,
)
from starsift.sources.files import FileSystemClient
from starsift.sources.scratch import materialize

_YEAR_GROUP_COLUMNS = ["review_year"]
_LIST_SECTIONS = ("top_reviewers", "top_words")
_REPORT_SCHEMA = (
    "review_year string, reviews bigint, reviewers bigint, "
    "top_reviewers array<array<string>>, top_words array<array<string>>"
)


def backfill_yearly_summaries(
    reviews: DataFrame,
    stopwords: DataFrame,
    output_path: str,
    *,
    top_m: int = 10,
    top_n: int = 10,
    redo: Iterable[int | str] = (),
) -> list[str]:
    """Write the reports that are missing, corrupt or listed in ``redo``, and return their years.

    Completed years are skipped, so rerunning the job resumes it. All pending years are processed in a single
    pass over the reviews. Reviews without a four-digit year are excluded.
    """
    spark = reviews.sparkSession
    completed_years = {
        row.review_year
        for row in _read_complete_reports(spark, output_path)
        .select(_YEAR_GROUP_COLUMNS)
        .collect()
    }
    completed_years -= {str(year) for year in redo}
    key_counts = materialize(
        count_summary_keys(
            _pending_reviews(reviews, completed_years), _YEAR_GROUP_COLUMNS
        )
    )

    totals = key_counts.groupBy(_YEAR_GROUP_COLUMNS).agg(
        count_reviews().alias("reviews"), F.count_if(is_kind(USER)).alias("reviewers")
    )
    rankings = {
        "top_reviewers": top_users(key_counts, top_m, _YEAR_GROUP_COLUMNS),
        "top_words": top_words(key_counts, stopwords, top_n, _YEAR_GROUP_COLUMNS),
    }
    # Safe to collect: at most 10,000 years, each with 2 + top_m + top_n entries.
    documents = _build_report_documents(
        to_report_entries(totals, rankings, _YEAR_GROUP_COLUMNS).collect()
    )
    fs = FileSystemClient(spark)
    for year, document in documents.items():
        fs.write_text(
            _report_path(output_path, year),
            json.dumps({"review_year": year, **document}),
        )
    return sorted(documents)


def read_yearly_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored reports as rows of ``review_year``, ``section``, ``position``, ``name`` and ``n``."""

    def build_entries(section: str, pairs: Column) -> Column:
        return F.transform(
            pairs,
            lambda pair, index: F.struct(
                F.lit(section).alias("section"),
                (index + 1).alias("position"),
                pair[0].alias("name"),
                pair[1].cast("long").alias("n"),
            ),
        )

    counts = {
        name: F.array(F.array(F.lit(None), F.col(name).cast("string")))
        for name in ("reviews", "reviewers")
    }
    sections = {**counts, **{name: F.col(name) for name in _LIST_SECTIONS}}
    all_entries = F.concat(
        *(build_entries(section, pairs) for section, pairs in sections.items())
    )
    return _read_complete_reports(spark, path).select(
        "review_year", F.inline(all_entries)
    )


def _pending_reviews(reviews: DataFrame, completed_years: set[str]) -> DataFrame:
    """Add ``review_year`` and keep the reviews whose year is not in ``completed_years``."""
    with_year = reviews.withColumn("review_year", review_year("date")).dropna(
        subset=_YEAR_GROUP_COLUMNS
    )
    if not completed_years:
        return with_year
    pending_years = sorted(
        {
            row.review_year
            for row in with_year.select(_YEAR_GROUP_COLUMNS).distinct().collect()
        }
        - completed_years
    )
    if not pending_years:
        return with_year.limit(0)
    # A date range predicate lets Parquet skip row groups, so a resumed run does not rescan all review text.
    date = F.col("date").cast("string")
    upper_bound = pending_years[-1][:3] + chr(ord(pending_years[-1][3]) + 1)
    return with_year.filter(
        (date >= pending_years[0])
        & (date < upper_bound)
        & F.col("review_year").isin(pending_years)
    )


def _report_path(path: str, year: str) -> str:
    return f"{path.rstrip('/')}/review_year={year}/report.json"


def _read_complete_reports(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(_REPORT_SCHEMA).options(
        mode="DROPMALFORMED", ignoreCorruptFiles=True
    )
    return reader.json(
        FileSystemClient(spark).matching(_report_path(path, "*"))
    ).dropna()


def _build_report_documents(entries: list) -> dict[str, dict]:
    documents = defaultdict(
        lambda: {"reviews": 0, "reviewers": 0, "top_reviewers": [], "top_words": []}
    )
    for entry in sorted(entries, key=lambda entry: entry.position):
        document = documents[entry.review_year]
        if entry.section in _LIST_SECTIONS:
            document[entry.section].append([entry.name, entry.n])
        else:
            document[entry.section] = entry.n
    return documents
