"""Continuously ingest raw review lines as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.jobs.load import prune_parsed_records
from starsift.sources.records import is_malformed, is_parsed, parse_reviews
from starsift.sources.scratch import cached
from starsift.sources.tables import (
    LINE_FIELDS,
    LINE_SCHEMA,
    REVIEW_FIELDS,
    REVIEW_SCHEMA,
)
from starsift.streaming.change_log import AppendLog
from starsift.streaming.job import StreamJob


class ReviewLoader(StreamJob):
    """Appends parsed reviews to the reviews table and malformed lines, unchanged, to the quarantine table."""

    columns = LINE_FIELDS
    _REVIEWS = AppendLog(
        "reviews", f"line_id bigint, file_name string, {REVIEW_SCHEMA}"
    )
    _QUARANTINE = AppendLog("quarantine", LINE_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return prune_parsed_records(parse_reviews(stream_df))

    def apply(self, batch_df: DataFrame, version_dir: str) -> None:
        with cached(batch_df):
            reviews_df = batch_df.filter(is_parsed()).select(
                "line_id", "file_name", *REVIEW_FIELDS
            )
            self._REVIEWS.append(reviews_df, self.output, version_dir)
            self._QUARANTINE.append(
                batch_df.filter(is_malformed()).select(LINE_FIELDS),
                self.output,
                version_dir,
            )

    def reviews(self) -> DataFrame:
        """Return all loaded reviews with their ``line_id`` and ``file_name``."""
        return self._REVIEWS.read(self.output)

    def quarantine(self) -> DataFrame:
        """Return all lines quarantined as malformed."""
        return self._QUARANTINE.read(self.output)

    def result(self) -> DataFrame:
        """Return one row per non-blank line, with a ``status`` of "loaded" or "quarantined"."""
        loaded_df = self.reviews().select(
            "line_id", F.lit("loaded").alias("status"), *REVIEW_FIELDS
        )
        quarantined_df = self.quarantine().select(
            "line_id", F.lit("quarantined").alias("status")
        )
        return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
