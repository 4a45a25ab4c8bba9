"""Incrementally update the review summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.report import write_report
from starsift.jobs.review_summary import (
    USER,
    WORD,
    YEAR,
    to_report_entries,
    count_reviews,
    is_kind,
    summary_document,
    explode_summary_keys,
    top_users,
    top_words,
)
from starsift.operators.ranking import ranking_order, top_k
from starsift.operators.words import remove_stopwords
from starsift.streaming.job import StreamJob

_LEADERBOARD_SCHEMA = "kind int, name string, n bigint"
# An extra ``kind`` alongside YEAR, USER and WORD, for the running count of distinct users.
_USER_COUNT_KIND = -1


class ReviewSummary(StreamJob):
    """Publishes ``report.json`` after each batch. All rows are counted, including late rows and duplicates.

    Spark's state store holds the running counts and emits only those updated by a batch. Counts never
    decrease, so the new top-k can be computed from the previous top-k and the updated counts, and the cost
    of a batch does not grow with the history.
    """

    columns = ("user_id", "date", "text")
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        stopwords: DataFrame,
        year: int | str,
        top_m: int,
        top_n: int,
    ):
        super().__init__(spark, output_path)
        self.stopwords = stopwords
        self.year = year
        self.top_m = top_m
        self.top_n = top_n

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_other_year = is_kind(YEAR) & (F.col("name") != str(self.year))
        keys = explode_summary_keys(stream).withColumn(
            "name", F.when(is_other_year, None).otherwise(F.col("name"))
        )
        # In a streaming query, current_timestamp() is the batch start time, even when the batch is retried.
        timestamped = keys.withColumn("batch_start", F.current_timestamp())
        is_new = F.min("batch_start") == F.max("batch_start")
        return timestamped.groupBy("kind", "name").agg(
            F.count("*").alias("n"), is_new.alias("is_new")
        )

    def apply(self, batch: DataFrame, batch_dir: str) -> None:
        spark = batch.sparkSession
        self._leaders(batch).write.parquet(f"{batch_dir}/leaders")
        entries = self._entries(
            spark.read.schema(_LEADERBOARD_SCHEMA).parquet(f"{batch_dir}/leaders")
        )
        write_report(entries, summary_document, f"{batch_dir}/report.json", lines={})

    def result(self) -> DataFrame:
        """Return the entries of the latest report."""
        return self._entries(self.output.read("leaders", _LEADERBOARD_SCHEMA))

    def _leaders(self, updates: DataFrame) -> DataFrame:
        """Return the top-k counts per kind. Reading ``updates`` commits the state store, so it is read only once."""
        count_row = F.struct("kind", "name", "n")
        user_increment = F.struct(
            F.lit(_USER_COUNT_KIND).alias("kind"),
            F.lit(None).alias("name"),
            F.lit(1).alias("n"),
        )
        new_user_rows = F.when(
            is_kind(USER) & F.col("is_new"), F.array(count_row, user_increment)
        )
        counts = (
            updates.select(F.inline(new_user_rows.otherwise(F.array(count_row))))
            .union(self.output.read("leaders", _LEADERBOARD_SCHEMA))
            .groupBy("kind", "name")
            .agg(
                F.when(is_kind(_USER_COUNT_KIND), F.sum("n"))
                .otherwise(F.max("n"))
                .alias("n")
            )
            .withColumn("word", F.when(is_kind(WORD), F.col("name")))
        )
        # Keep at least two rows per kind: YEAR has one count for the report year and one for all other years.
        k = max(self.top_m, self.top_n, 2)
        leaderboard = top_k(
            remove_stopwords(counts, self.stopwords),
            k,
            ranking_order("n", "name"),
            within=["kind"],
        )
        return leaderboard.select("kind", "name", "n")

    def _entries(self, leaderboard: DataFrame) -> DataFrame:
        totals = leaderboard.agg(
            count_reviews().alias("A"),
            count_reviews(self.year).alias("B"),
            F.zeroifnull(F.sum(F.when(is_kind(_USER_COUNT_KIND), F.col("n")))).alias(
                "C"
            ),
        )
        rankings = {
            "D": top_users(leaderboard, self.top_m),
            "E": top_words(leaderboard, self.stopwords, self.top_n),
        }
        return to_report_entries(totals, rankings)
