"""Review summary: review and user counts, top reviewers and top words.

The report has five sections: ``A`` total reviews, ``B`` reviews in a given year, ``C`` distinct users, ``D`` the
most active users and ``E`` the most frequent words. Null user IDs count as a single user.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import year_prefix
from starsift.functions.text import split_words, split_words_literal
from starsift.jobs.report import Report, write_report
from starsift.operators.ranking import ranking_order, top_k
from starsift.operators.words import remove_stopwords
from starsift.sources.lines import read_lines, read_stopwords
from starsift.sources.records import (
    LineCounts,
    is_parsed,
    materialize_with_line_counts,
    parse_reviews,
)
from starsift.sources.scratch import release
from starsift.sources.tables import ensure_min_parallelism

# Key types for the "kind" column. The values are positions in the array that explode_summary_keys explodes.
YEAR, USER, WORD = 0, 1, 2


@dataclass(frozen=True)
class WordRules:
    """Tokenization settings: how to split text, and whether to strip whitespace from stopword lines."""

    split: Callable[[str], Column] = split_words
    strip_stopwords: bool = True


STANDARD = WordRules()
LITERAL = WordRules(split=split_words_literal, strip_stopwords=False)


def write_review_summary(
    spark: SparkSession,
    review_path: str,
    output_path: str,
    stopword_path: str,
    year: int | str,
    top_m: int,
    top_n: int,
    *,
    rules: WordRules = STANDARD,
    strict: bool = False,
) -> Report:
    """Summarize raw review lines and write JSON to ``output_path``, overwriting any existing report.

    Lines that are not a single JSON object are skipped and counted. With ``strict``, a malformed line raises
    :class:`~starsift.sources.records.MalformedInputError` and nothing is written.
    """
    reviews = parse_reviews(
        ensure_min_parallelism(read_lines(spark, review_path)),
        ["user_id", "date", "text"],
    )
    # Every line, including skipped lines, contributes to exactly one year count.
    counts_df, line_counts = materialize_with_line_counts(
        count_summary_keys(reviews, ["status"], rules),
        F.when(is_kind(YEAR), F.col("n")),
        strict,
    )
    stopwords = read_stopwords(spark, stopword_path)
    parsed_counts_df = counts_df.filter(is_parsed())
    report = report_summary(
        parsed_counts_df,
        stopwords,
        output_path,
        year,
        top_m,
        top_n,
        {"reviews": line_counts},
        rules,
    )
    release(counts_df)
    return report


def report_summary(
    counts_df: DataFrame,
    stopwords: DataFrame,
    output_path: str,
    year: int | str,
    top_m: int,
    top_n: int,
    line_counts: Mapping[str, LineCounts],
    rules: WordRules = STANDARD,
) -> Report:
    """Write the summary report from the materialized output of :func:`count_summary_keys`."""
    totals = counts_df.agg(
        count_reviews().alias("A"),
        count_reviews(year).alias("B"),
        F.count_if(is_kind(USER)).alias("C"),
    )
    rankings = {
        "D": top_users(counts_df, top_m),
        "E": top_words(counts_df, stopwords, top_n, rules=rules),
    }
    return write_report(
        to_report_entries(totals, rankings), summary_document, output_path, line_counts
    )


def count_summary_keys(
    reviews: DataFrame, group_cols: Sequence[str] = (), rules: WordRules = STANDARD
) -> DataFrame:
    """Count year prefixes, users and words in one pass and one shuffle, returning ``kind``, ``name`` and ``n``."""
    return (
        explode_summary_keys(reviews, group_cols, rules)
        .groupBy(*group_cols, "kind", "name")
        .agg(F.count("*").alias("n"))
    )


def explode_summary_keys(
    reviews: DataFrame, keep_cols: Sequence[str] = (), rules: WordRules = STANDARD
) -> DataFrame:
    """Explode each review into (``kind``, ``name``) rows for its year prefix, its user and each of its words."""
    keys = F.concat(F.array(year_prefix("date"), "user_id"), rules.split("text"))
    exploded_df = reviews.select(*keep_cols, F.posexplode(keys).alias("place", "name"))
    return exploded_df.select(
        *keep_cols, F.least("place", F.lit(WORD)).alias("kind"), "name"
    )


def is_kind(kind: int) -> Column:
    """Return a predicate matching one key type: year, user or word."""
    return F.col("kind") == kind


def count_reviews(year: int | str | None = None) -> Column:
    """Aggregate the year counts into a review count, optionally restricted to one year."""
    condition = (
        is_kind(YEAR) if year is None else is_kind(YEAR) & (F.col("name") == str(year))
    )
    return F.zeroifnull(F.sum(F.when(condition, F.col("n"))))


def top_users(
    counts_df: DataFrame, limit: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the counts for the ``limit`` users with the most reviews."""
    return top_k(
        counts_df.filter(is_kind(USER)), limit, ranking_order("n", "name"), group_cols
    )


def top_words(
    counts_df: DataFrame,
    stopwords: DataFrame,
    limit: int,
    group_cols: Sequence[str] = (),
    rules: WordRules = STANDARD,
) -> DataFrame:
    """Return the counts for the ``limit`` most frequent words, excluding stopwords."""
    words = counts_df.filter(is_kind(WORD)).withColumn("word", F.col("name"))
    filtered_df = remove_stopwords(words, stopwords, strip=rules.strip_stopwords).drop(
        "word"
    )
    return top_k(filtered_df, limit, ranking_order("n", "name"), group_cols)


def to_report_entries(
    totals: DataFrame, rankings: dict[str, DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``totals`` and union it with ``rankings`` as rows of ``section``, ``position``, ``name`` and ``n``."""
    unpivoted_df = totals.unpivot(list(group_cols), None, "section", "n").withColumns(
        {"position": F.lit(1), "name": F.lit(None).cast("string")}
    )
    sections = [
        unpivoted_df,
        *(df.withColumn("section", F.lit(section)) for section, df in rankings.items()),
    ]
    return reduce(
        DataFrame.union,
        (df.select(*group_cols, "section", "position", "name", "n") for df in sections),
    )


def summary_document(entries: list[dict]) -> dict:
    """Build the summary's JSON document from entries sorted by rank."""
    sections = {
        section: [entry for entry in entries if entry["section"] == section]
        for section in "ABCDE"
    }
    return {
        **{section: sections[section][0]["n"] for section in "ABC"},
        "D": [[entry["name"], entry["n"]] for entry in sections["D"]],
        "E": [entry["name"] for entry in sections["E"]],
    }
