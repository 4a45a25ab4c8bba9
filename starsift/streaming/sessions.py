"""Sessionize a stream of reviews by user."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.dates import to_epoch_micros
from starsift.operators.salting import Salt
from starsift.sources.tables import write_table
from starsift.streaming.change_log import AppendLog
from starsift.streaming.job import StreamJob

_SESSION = ["user_id", "first_at", "last_at"]
_COUNTS = ["n_reviews", "n_businesses"]
_SCHEMA = (
    "user_id string, first_at timestamp_ntz, last_at timestamp_ntz, is_open boolean, business_id string, "
    "n_reviews bigint, n_businesses bigint"
)


class ReviewerSessions(StreamJob):
    """Emits each session once, when stream time has advanced more than ``gap`` past its last review.

    Batches must arrive in ``received_at`` order. Spark's ``session_window`` would have to keep all distinct
    businesses of a session in one state row, and the accounts this job is meant to detect are never idle.
    An open session is therefore stored as *fragments*, one row per business, and merged with the next batch.
    """

    columns = ("user_id", "business_id", "received_at")
    _CLOSED = AppendLog("closed", _SCHEMA)

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        gap: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, output_path)
        self.gap = gap

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Convert each review with a non-null ``user_id`` into a session fragment."""
        return stream.filter(F.isnotnull("user_id")).select(
            "user_id",
            F.col("received_at").alias("first_at"),
            F.col("received_at").alias("last_at"),
            "business_id",
            F.lit(1).alias("n_reviews"),
        )

    def apply(self, batch: DataFrame, batch_dir: str) -> None:
        fragments = batch.union(self._open_pieces().select(batch.columns))
        # Collect the timestamp as a string to avoid time zone conversion in Python.
        stream_time = F.lit(
            fragments.agg(F.max("last_at").cast("string")).first()[0]
        ).cast("timestamp_ntz")
        is_open = stream_time - F.col("last_at") <= self.gap
        sessions = (
            self._merge(fragments)
            .groupBy(
                *_SESSION,
                is_open.alias("is_open"),
                F.when(is_open, F.col("business_id")).alias("business_id"),
            )
            .agg(
                F.sum("n_reviews").alias("n_reviews"),
                F.count("business_id").alias("n_businesses"),
            )
        )
        closed_sessions = write_table(sessions, f"{batch_dir}/sessions").filter(
            ~F.col("is_open")
        )
        self._CLOSED.append(closed_sessions, self.output, batch_dir)

    def closed_sessions(self) -> DataFrame:
        """Return the sessions that later reviews can no longer extend."""
        return self._CLOSED.read(self.output).select(*_SESSION, *_COUNTS)

    def result(self) -> DataFrame:
        """Return all open and closed sessions with their review and distinct business counts."""
        open_sessions = (
            self._open_pieces()
            .groupBy(_SESSION)
            .agg(*(F.sum(name).alias(name) for name in _COUNTS))
        )
        return self.closed_sessions().unionByName(open_sessions)

    def _open_pieces(self) -> DataFrame:
        return self.output.read("sessions", _SCHEMA).filter("is_open")

    def _merge(self, fragments: DataFrame) -> DataFrame:
        """Assign each fragment its session's start and end, then sum reviews per session and business."""
        salt = Salt.measure(fragments, "user_id")
        if salt.has_hot_keys:
            fragments = self._shard_hot_users(fragments, salt)
        user_window = Window.partitionBy(salt.join_keys).orderBy("first_at")
        max_previous_end = F.max("last_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_window = Window.partitionBy(*salt.join_keys, "session")
        return (
            fragments.withColumn(
                "after_pause", F.col("first_at") - max_previous_end > self.gap
            )
            .withColumn("session", F.count_if("after_pause").over(user_window))
            .withColumns(
                {
                    "first_at": F.min("first_at").over(session_window),
                    "last_at": F.max("last_at").over(session_window),
                }
            )
            .groupBy("user_id", "first_at", "last_at", "business_id")
            .agg(F.sum("n_reviews").alias("n_reviews"))
        )

    def _shard_hot_users(self, fragments: DataFrame, salt: Salt) -> DataFrame:
        """Salt the fragments of hot users across shards, keeping session boundaries identical in every shard.

        Time is divided into buckets of width ``gap``, so a user's fragments that end in the same bucket always
        share a session. It is therefore enough to replicate one zero-count placeholder per bucket to every
        shard, spanning that bucket's fragments.
        """
        hot, non_hot = salt.split(fragments)
        end_micros = to_epoch_micros("last_at")
        time_bucket = (
            end_micros - F.pmod(end_micros, self.gap // timedelta(microseconds=1))
        ).alias("slot")
        bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        bucketed = hot.groupBy("user_id", time_bucket, "business_id").agg(
            *bounds, F.sum("n_reviews").alias("n_reviews")
        )
        placeholders = hot.groupBy("user_id", time_bucket).agg(
            *bounds, F.lit(0).alias("n_reviews")
        )
        review_fragments = non_hot.unionByName(bucketed.drop("slot"))
        salted = salt.spread(review_fragments, by=F.struct("business_id", "last_at"))
        return salted.unionByName(
            salt.replicate(placeholders.drop("slot")), allowMissingColumns=True
        )
