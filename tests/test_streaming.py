"""Tests for the streaming jobs' micro-batch processing and crash recovery."""

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.plans import streams
from starsift.sources.tables import DELIVERY_SCHEMA, LINE_SCHEMA, UPDATE_SCHEMA, Tables
from starsift.sources.versions import VersionedOutput
from starsift.streaming import change_log
from starsift.streaming.alerts import ThresholdAlerts
from starsift.streaming.current import CurrentBusinessRatings, CurrentCategoryRatings
from starsift.streaming.job import StreamJob
from starsift.streaming.landing import stream_table, union_streams
from starsift.streaming.load import ReviewLoader
from starsift.streaming.ratings import CategoryRatings, DailyReviews
from starsift.streaming.sessions import ReviewerSessions
from starsift.streaming.summary import ReviewSummary
from tests.helpers import assert_matches_sql, rows, work_done
from tests.odd_tables import arrow_table


class StreamJobHarness:
    """Simulates a scheduler by landing one file at a time and running a new job instance on it."""

    def __init__(
        self,
        spark,
        base_dir: Path,
        job_factory: Callable[..., StreamJob],
        *job_args,
        schema: str = DELIVERY_SCHEMA,
    ):
        self.landing = base_dir / "landing"
        self.landing.mkdir()
        self.new_job = lambda: job_factory(spark, str(base_dir / "output"), *job_args)
        self.stream = stream_table(spark, str(self.landing), schema)

    def land(self, batch: pa.Table) -> None:
        pq.write_table(
            batch, self.landing / f"{len(list(self.landing.iterdir()))}.parquet"
        )

    def run(self, crash_after: str | None = None) -> StreamJob:
        """Process all pending files, or simulate a crash right after the `crash_after` method returns."""
        job = self.new_job()
        if crash_after:
            original_method = getattr(job, crash_after)

            def call_then_crash(*args):
                original_method(*args)
                raise InterruptedError("planned crash")

            setattr(job, crash_after, call_then_crash)
        job.start(self.stream).awaitTermination()
        return job

    def deliver(self, *reviews: tuple) -> StreamJob:
        self.land(arrow_table(list(reviews), DELIVERY_SCHEMA))
        return self.run()


def timestamp_at(minutes: float) -> datetime:
    return datetime(2018, 3, 11) + timedelta(minutes=minutes)


def make_review(
    minutes: float,
    review_id="r",
    user="u",
    business="b",
    stars=4.0,
    date="2018-03-11",
    text="",
) -> tuple:
    return review_id, user, business, stars, date, text, timestamp_at(minutes)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ReviewLoader, streams.STREAM_LOAD_REVIEWS_SQL),
        (ReviewSummary, streams.STREAM_REVIEW_SUMMARY_SQL),
        (CategoryRatings, streams.STREAM_CATEGORY_RATINGS_SQL),
        (ThresholdAlerts, streams.STREAM_THRESHOLD_ALERTS_SQL),
        (DailyReviews, streams.STREAM_DAILY_REVIEWS_SQL),
        (CurrentBusinessRatings, streams.STREAM_CURRENT_BUSINESS_RATINGS_SQL),
        (ReviewerSessions, streams.STREAM_REVIEWER_SESSIONS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_rows_are_processed_exactly_once_with_crashes_before_and_after_publish(
    spark, odd_dir, tmp_path, job, sql
):
    tables = Tables(spark, odd_dir)
    job_args = {
        ReviewSummary: (tables.stopwords, 2018, 10, 10),
        CategoryRatings: (tables.businesses,),
    }.get(job, ())
    if job is ReviewLoader:
        table = pq.read_table(tables.path("review_lines"))
        schema = LINE_SCHEMA
    else:
        table = pq.read_table(tables.path("reviews")).sort_by("received_at")
        schema = DELIVERY_SCHEMA
    harness = StreamJobHarness(spark, tmp_path, job, *job_args, schema=schema)

    harness.land(table[:111])
    for method_name in ("apply", "_apply_once"):
        with pytest.raises(StreamingQueryException, match="planned crash"):
            harness.run(crash_after=method_name)
    harness.land(table[111:])

    assert_matches_sql(harness.run().result(), odd_dir, sql)


def test_rejects_output_that_does_not_match_checkpoint(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, DailyReviews)
    harness.deliver(make_review(0))
    next(tmp_path.glob("output/_published/v*")).unlink()

    with pytest.raises(
        StreamingQueryException, match="has 0 batches, but its checkpoint is at 1"
    ):
        harness.deliver(make_review(1))


def test_alert_fires_once_in_batch_that_exceeds_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_log, "BATCHES_PER_FOLD", 2)
    harness = StreamJobHarness(spark, tmp_path, ThresholdAlerts, [2, 4])

    def deliver_and_get_alerts(*minutes: int) -> list[tuple]:
        return rows(
            harness.deliver(
                *(make_review(minute, business=None) for minute in minutes)
            ).result()
        )

    assert deliver_and_get_alerts(1, 2) == []
    assert deliver_and_get_alerts(3) == [(None, 2, timestamp_at(3))]
    assert deliver_and_get_alerts(4) == [(None, 2, timestamp_at(3))]
    assert deliver_and_get_alerts(6, 5) == [
        (None, 2, timestamp_at(3)),
        (None, 4, timestamp_at(5)),
    ]


def test_edit_retracts_older_version_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "BATCHES_PER_FOLD", 2)
    harness = StreamJobHarness(spark, tmp_path, CurrentBusinessRatings)

    assert rows(harness.deliver(make_review(1, business="a", stars=1.0)).result()) == [
        ("a", 1, 1, 1.0)
    ]
    assert rows(harness.deliver(make_review(3, business="b", stars=5.0)).result()) == [
        ("b", 1, 1, 5.0)
    ]
    assert rows(harness.deliver(make_review(2, business="c", stars=2.0)).result()) == [
        ("b", 1, 1, 5.0)
    ]
    assert rows(harness.deliver(make_review(4, business="b", stars=None)).result()) == [
        ("b", 1, 0, None)
    ]


def test_small_batch_does_not_scan_history_or_rewrite_all_totals(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, CurrentBusinessRatings)
    first_version_dir = Path(
        harness.deliver(
            *(make_review(1, f"r{n}", business=f"b{n}") for n in range(500))
        ).output.current
    )
    original_contents = {
        file: file.read_bytes() for file in first_version_dir.rglob("*.parquet")
    }
    for file in original_contents:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")

    edit = make_review(2, "r0", business="b1", stars=2.0)
    duplicate = make_review(1, "r2", business="b2")
    job = harness.deliver(edit, duplicate, make_review(2, "new", business="b1"))

    assert spark.read.parquet(f"{job.output.current}/businesses").count() == 2
    for file, content in original_contents.items():
        file.write_bytes(content)
    actual = rows(job.result())
    assert len(actual) == 499 and actual[0] == ("b1", 3, 3, 10 / 3)


def test_change_log_is_compacted_and_lookup_skips_most_rows(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(change_log, "BATCHES_PER_FOLD", 2)
    output = VersionedOutput(spark, str(tmp_path))
    log = change_log.ChangeLog(
        "sums",
        "key string, n bigint",
        "key",
        fold=lambda df: df.groupBy("key").sum().toDF("key", "n"),
    )
    for _ in range(4):
        with output.publish() as version_dir:
            log.append(
                spark.range(4_000).selectExpr("string(id) AS key", "id AS n"),
                output,
                version_dir,
            )

    with work_done(spark) as metrics:
        assert rows(log.look_up(spark.sql("SELECT '7' AS key"), output)) == [("7", 28)]
    assert metrics.rows_read < 1_000
    assert all(
        f"{output.current}/sums_compacted/" in file
        for file in log.read(output).inputFiles()
    )


def test_category_ratings_reflect_review_edits_and_listing_updates_across_crashes(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, CurrentCategoryRatings)
    listings_dir = tmp_path / "listings"
    listings_dir.mkdir()
    harness.stream = union_streams(
        harness.stream, stream_table(spark, str(listings_dir), UPDATE_SCHEMA)
    )

    def write_listing_update(
        minutes: int, categories: str, is_removed: bool = False
    ) -> None:
        update = (
            minutes,
            "b",
            "Name",
            "Avon",
            categories,
            is_removed,
            timestamp_at(minutes),
        )
        pq.write_table(
            arrow_table([update], UPDATE_SCHEMA), listings_dir / f"{minutes}.parquet"
        )

    assert (
        rows(
            harness.deliver(
                make_review(1, "r1", stars=1.0), make_review(1, "r2", stars=4.0)
            ).result()
        )
        == []
    )
    write_listing_update(5, "Tea, Bars")
    for method_name in ("apply", "_apply_once"):
        with pytest.raises(StreamingQueryException, match="planned crash"):
            harness.run(crash_after=method_name)
    assert rows(harness.new_job().result()) == [("Bars", 2, 2.5, 1), ("Tea", 2, 2.5, 2)]
    write_listing_update(2, "Late")
    write_listing_update(6, "Tea, Tea")
    assert rows(harness.deliver(make_review(7, "r1", stars=5.0)).result()) == [
        ("Tea", 4, 4.5, 1)
    ]
    write_listing_update(8, "Tea", is_removed=True)
    assert rows(harness.run().result()) == []


def test_session_stays_open_across_restarts_and_is_written_once(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ReviewerSessions)

    assert (
        rows(
            harness.deliver(
                make_review(0, business="a"), make_review(30, user="v")
            ).closed_sessions()
        )
        == []
    )
    assert (
        rows(
            harness.deliver(
                make_review(30, business="a"), make_review(60, business=None)
            ).closed_sessions()
        )
        == []
    )
    job = harness.deliver(make_review(90.01))

    assert rows(job.closed_sessions()) == [
        ("u", timestamp_at(0), timestamp_at(60), 3, 1),
        ("v", timestamp_at(30), timestamp_at(30), 1, 1),
    ]
    assert job.result().count() == 3


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_sessions_are_unchanged_when_split_across_tasks(spark, tmp_path):
    epoch_offset_minutes = (datetime(1970, 1, 1) - timestamp_at(0)) / timedelta(
        minutes=1
    )
    reviews_around_epoch = [
        make_review(epoch_offset_minutes - 20),
        make_review(epoch_offset_minutes + 20),
    ]
    long_session_reviews = [
        make_review(30 * n, business=f"b{n % 7}") for n in range(100)
    ]

    job = StreamJobHarness(spark, tmp_path, ReviewerSessions).deliver(
        *reviews_around_epoch, *long_session_reviews
    )

    assert [row[3:] for row in rows(job.result())] == [(1, 1), (1, 1), (100, 7)]


def test_late_and_undated_rows_are_quarantined(spark, tmp_path):
    week_minutes = 7 * 24 * 60
    reviews = (
        make_review(-5, stars=2.0),
        make_review(week_minutes),
        make_review(week_minutes + 1, "late"),
        make_review(0, "undated", date="2018-02-30"),
    )

    job = StreamJobHarness(spark, tmp_path, DailyReviews).deliver(*reviews)

    assert rows(job.result()) == [(timestamp_at(0).date(), 2, 1, 3.0)]
    assert rows(job.set_aside()) == [(*reviews[2], "late"), (*reviews[3], "undated")]


def test_each_batch_publishes_a_new_summary(spark, odd_dir, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, ReviewSummary, Tables(spark, odd_dir).stopwords, 2018, 1, 1
    )

    def deliver_and_get_report(*reviews: tuple) -> dict:
        return json.loads(
            Path(harness.deliver(*reviews).output.current, "report.json").read_text()
        )

    first_report = deliver_and_get_report(
        make_review(0, text="tea tea the the the"), make_review(1, user="v", text="pie")
    )
    second_report = deliver_and_get_report(
        make_review(2, user="v", text="pie pie"), make_review(3, user=None, date="2017")
    )

    assert first_report == {"A": 2, "B": 2, "C": 2, "D": [["u", 1]], "E": ["tea"]}
    assert second_report == {"A": 4, "B": 3, "C": 3, "D": [["v", 2]], "E": ["pie"]}
