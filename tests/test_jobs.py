"""Check the persisted output of batch jobs after a first run, a rerun and an interrupted run."""

import gzip
import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starsift.jobs import backfill, export, listings, load, merge, refresh
from starsift.jobs.balanced_layout import describe_layout, write_balanced_layout
from starsift.jobs.review_summary import write_review_summary
from starsift.plans import ingest
from starsift.plans.listings import BUSINESS_CATEGORY_HISTORY_SQL
from starsift.sources.files import FileSystemClient
from starsift.sources.lines import read_lines, read_numbered_lines
from starsift.sources.records import MalformedInputError
from starsift.sources.tables import DELIVERY_SCHEMA, UPDATE_SCHEMA, Tables
from tests import plain
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_lines_df,
    rows,
    work_done,
)
from tests.small_dump import TRUNCATED_LINE


@pytest.fixture
def tables(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@contextmanager
def stopped_before_publishing():
    """Simulate a crash after the wrapped job writes its data but before it publishes."""

    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystemClient, "write_text", raise_interrupted)
        yield


def test_load_partitions_reviews_by_year_and_quarantines_malformed_lines(
    spark, dump, tmp_path
):
    loaded = load.load_reviews(read_numbered_lines(spark, dump.reviews), str(tmp_path))

    assert rows(loaded.table.select("line_id", "review_id")) == [
        (n + 1, f"r{n}") for n in range(9)
    ]
    assert rows(loaded.quarantine) == [(11, f"file:{dump.reviews}", TRUNCATED_LINE)]
    partition_dirs = {
        path.name for path in tmp_path.glob("*/status=parsed/review_year=*")
    }
    assert partition_dirs == {f"review_year={year}" for year in range(2015, 2020)}


@pytest.mark.parametrize("job", [load.load_reviews, load.load_businesses])
def test_reload_overwrites_both_outputs_and_strict_load_fails_cleanly(
    spark, tmp_path, job
):
    malformed_dump = make_lines_df(spark, ['{"business_id": "old"}', TRUNCATED_LINE])
    with pytest.raises(MalformedInputError, match="line 2 in dump.json"):
        job(malformed_dump, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())

    assert job(malformed_dump, str(tmp_path)).quarantine.count() == 1
    reloaded = job(
        make_lines_df(spark, ["", '{"business_id": "new"}']), str(tmp_path), strict=True
    )

    assert (rows(reloaded.table.select("business_id")), rows(reloaded.quarantine)) == (
        [("new",)],
        [],
    )


def test_review_merge_is_atomic_and_idempotent(spark, tables, tmp_path):
    path = str(tmp_path)
    lines = [
        '{"review_id": "i0", "stars": 1}',
        '{"review_id": "i0", "stars": 2}',
        '{"review_id": "new"}',
    ]
    dump = make_lines_df(spark, [*lines, '{"stars": 3}', TRUNCATED_LINE, ""])
    merge.store_current_reviews(tables.reviews, path)
    before = rows(merge.read_stored_reviews(spark, path))

    with stopped_before_publishing():
        merge.merge_review_dump(dump, path)
    assert_same_rows(merge.read_stored_reviews(spark, path), before)

    first_run, second_run = (merge.merge_review_dump(dump, path) for _ in range(2))
    is_in_dump = F.col("outcome") != "kept"
    assert rows(first_run.filter(is_in_dump)) == [
        ("i0", None, None, 2.0, None, None, "updated"),
        ("new", None, None, None, None, None, "inserted"),
    ]
    assert rows(second_run.filter(is_in_dump).select("outcome")) == [("unchanged",)] * 2
    assert_same_rows(
        merge.read_stored_reviews(spark, path), rows(first_run.drop("outcome"))
    )
    assert rows(merge.read_quarantine(spark, path)) == [
        (4, "dump.json", '{"stars": 3}'),
        (5, "dump.json", TRUNCATED_LINE),
    ]


def test_category_merge_is_atomic_and_idempotent(spark, tmp_path):
    path = str(tmp_path)
    listings = make_df(
        spark,
        "business_id string, categories string",
        [("a", "Tea, Bars"), ("b", "Gym"), ("c", "Zoo")],
    )
    lines = [
        '{"business_id": "a", "categories": "Tea,Pie"}',
        '{"business_id": "b"}',
        '{"categories": "X"}',
        TRUNCATED_LINE,
    ]
    merge.store_business_categories(listings, path)

    with stopped_before_publishing():
        merge.merge_business_dump(make_lines_df(spark, lines), path)
    assert merge.read_stored_categories(spark, path).count() == 4

    merge.merge_business_dump(make_lines_df(spark, lines), path)
    second_run = merge.merge_business_dump(make_lines_df(spark, lines), path)
    assert rows(merge.read_stored_categories(spark, path)) == [
        ("a", "Pie"),
        ("a", "Tea"),
        ("c", "Zoo"),
    ]
    assert rows(second_run.select("outcome")) == [("kept",)] * 3
    assert [row[2] for row in rows(merge.read_quarantine(spark, path))] == lines[2:]


def test_refresh_applies_each_file_exactly_once(spark, tables, odd_dir, tmp_path):
    def ingest_files(*part_numbers: int) -> None:
        lines = tables.review_lines.filter(
            F.col("file_name").isin([f"part-{n}.json" for n in part_numbers])
        )
        refresh.add_review_files(lines, tables.businesses, str(tmp_path))

    refresh.store_category_ratings(tables.reviews, tables.businesses, str(tmp_path))
    ingest_files(2)
    with stopped_before_publishing():
        ingest_files(0)
    ingest_files(0, 1, 2)
    ingest_files(1)

    ratings = refresh.read_category_ratings(spark, str(tmp_path))
    assert_matches_sql(ratings, odd_dir, ingest.REFRESH_CATEGORY_RATINGS_SQL)


def test_refresh_does_not_reopen_processed_files(spark, tmp_path):
    businesses = make_df(spark, "business_id string, categories string", [("b", "Tea")])
    old_file = tmp_path / "old.json.gz"
    ratings_path = f"{tmp_path}/ratings"
    old_file.write_bytes(gzip.compress(b'{"business_id": "b", "stars": 2}'))
    refresh.add_review_files(
        read_lines(spark, f"{tmp_path}/*.json*"), businesses, ratings_path
    )

    # Corrupt the processed file so that any attempt to reread it fails.
    old_file.write_bytes(b"no longer gzip")
    (tmp_path / "new.json").write_text('{"business_id": "b", "stars": 5}')
    refresh.add_review_files(
        read_lines(spark, f"{tmp_path}/*.json*"), businesses, ratings_path
    )

    assert rows(refresh.read_category_ratings(spark, ratings_path)) == [
        ("Tea", 2, 2, 3.5)
    ]


def test_refresh_skips_processed_parquet_row_groups(spark, tables, tmp_path):
    for name, n_lines in (("old.json", 20_000), ("new.json", 1)):
        make_lines_df(spark, ["{}"] * n_lines, name).write.mode("append").parquet(
            f"{tmp_path}/lines"
        )
        with work_done(spark) as metrics:
            refresh.add_review_files(
                read_lines(spark, f"{tmp_path}/lines"),
                tables.businesses,
                f"{tmp_path}/ratings",
            )
        assert n_lines <= metrics.rows_read < n_lines + 100


def day(day_of_month: int) -> datetime:
    return datetime(2018, 1, day_of_month)


def update(
    update_id: int,
    day_of_month: int,
    categories: str | None,
    is_removed: bool | None = None,
) -> tuple:
    return (
        update_id,
        "b",
        f"Name {update_id}",
        "Avon",
        categories,
        is_removed,
        day(day_of_month),
    )


def test_as_of_join_attaches_listing_at_review_arrival(spark):
    updates = make_df(
        spark,
        UPDATE_SCHEMA,
        [update(7, 2, "Tea"), update(3, 2, "Gyms"), update(1, 4, "Tea", True)],
    )
    arrivals = enumerate([("b", 1), ("b", 2), ("b", 3), ("b", 5), ("other", 5)])
    reviews = make_df(
        spark,
        DELIVERY_SCHEMA,
        [(f"r{n}", "u", b, 4.0, "", "", day(d)) for n, (b, d) in arrivals],
    )

    joined = listings.with_listing_at_arrival(reviews, updates)

    assert rows(joined.select("review_id", "status", "update_id", "name")) == [
        ("r0", "not_yet_listed", None, None),
        ("r1", "listed", 7, "Name 7"),
        ("r2", "listed", 7, "Name 7"),
        ("r3", "removed", 1, None),
        ("r4", "unknown", None, None),
    ]


def test_late_arriving_update_splits_validity_interval(spark, tmp_path):
    def merge_updates(*updates: tuple) -> list[tuple]:
        listings.merge_category_history(
            make_df(spark, UPDATE_SCHEMA, updates), str(tmp_path)
        )
        return [
            row[1:]
            for row in rows(listings.read_category_history(spark, str(tmp_path)))
        ]

    assert merge_updates(update(1, 1, "Tea,,"), update(2, 5, " Tea, Tea")) == [
        ("Tea", day(1), None)
    ]
    assert merge_updates(update(3, 3, "Bars")) == [
        ("Bars", day(3), day(5)),
        ("Tea", day(1), day(3)),
        ("Tea", day(5), None),
    ]


def test_history_merge_is_atomic_and_idempotent(spark, tables, odd_dir, tmp_path):
    listings.merge_category_history(tables.business_updates, str(tmp_path))
    with stopped_before_publishing():
        listings.merge_category_history(
            make_df(spark, UPDATE_SCHEMA, [update(5_000, 1, "Tea")]), str(tmp_path)
        )
    listings.merge_category_history(
        tables.business_updates.filter("update_id < 300"), str(tmp_path)
    )

    assert_matches_sql(
        listings.read_category_history(spark, str(tmp_path)),
        odd_dir,
        BUSINESS_CATEGORY_HISTORY_SQL,
    )


def test_backfill_resumes_and_skips_completed_years(spark, tables, tmp_path):
    def run_backfill(**options) -> list[str]:
        return backfill.backfill_yearly_summaries(
            tables.reviews, tables.stopwords, str(tmp_path), **options
        )

    assert {"2017", "2018", "2019"} <= set(run_backfill())
    expected = rows(backfill.read_yearly_summaries(spark, str(tmp_path)))
    missing, truncated, completed = (
        tmp_path / f"review_year={year}/report.json" for year in (2017, 2018, 2019)
    )
    missing.unlink()
    truncated.write_text(truncated.read_text()[:100])
    completed_mtime = completed.stat().st_mtime_ns

    assert run_backfill() == ["2017", "2018"]
    assert run_backfill() == []
    assert rows(backfill.read_yearly_summaries(spark, str(tmp_path))) == expected
    assert run_backfill(redo=[2018], top_n=1) == ["2018"]
    assert len(json.loads(truncated.read_text())["top_words"]) == 1
    assert completed.stat().st_mtime_ns == completed_mtime


def test_report_reads_latest_export(spark, tables, odd_dir, tmp_path):
    export_path = str(tmp_path / "export")
    report_path = str(tmp_path / "report.json")
    export.export_year(tables.reviews, 2017, export_path)
    export.export_year(tables.reviews, 2018, export_path)

    summary = write_review_summary(
        spark,
        export_path,
        report_path,
        tables.path("stopwords"),
        2018,
        1,
        1,
        strict=True,
    )

    n_reviews = sum(
        plain.year(row.date) == "2018" for row in plain.table(odd_dir, "reviews")
    )
    assert summary.document["A"] == summary.document["B"] == n_reviews


def assert_balanced(layout: list[tuple], business_ids: list) -> None:
    total_rows = len(business_ids)
    partition_sizes = Counter()
    assert {row[0]: row[1] for row in layout} == Counter(business_ids)
    for _, n_reviews, partition_ids, partition_rows in layout:
        assert (
            partition_ids == sorted(set(partition_ids))
            and sum(partition_rows) == n_reviews
        )
        assert len(partition_ids) == 1 or n_reviews > total_rows / 120
        partition_sizes.update(dict(zip(partition_ids, partition_rows)))
    assert set(partition_sizes) <= set(range(30))
    assert max(partition_sizes.values(), default=0) <= 1.25 * total_rows / 30 + 1


@pytest.mark.query("balanced_review_layout")
def test_balanced_layout_limits_partition_skew(data_dir, result):
    business_ids = [row.business_id for row in plain.table(data_dir, "reviews")]
    assert_balanced(rows(result), business_ids)


@pytest.mark.parametrize(
    "business_ids",
    [
        pytest.param([None] * 3_000, id="one business"),
        pytest.param(
            [f"b{n % 121}" for n in range(121 * 40)],
            id="all just small enough to stay whole",
        ),
        pytest.param(list("abcdefg"), id="fewer rows than partitions"),
    ],
)
def test_balanced_layout_preserves_all_rows_in_edge_cases(
    spark, tmp_path, business_ids
):
    source = make_df(
        spark, "review_id bigint, business_id string", enumerate(business_ids)
    )
    source.repartition(5).write.parquet(str(tmp_path / "reviews"))

    balanced = write_balanced_layout(
        spark.read.parquet(str(tmp_path / "reviews")), str(tmp_path / "layout"), 30
    )

    assert rows(balanced.drop("partition_id")) == rows(source)
    assert_balanced(rows(describe_layout(balanced)), business_ids)
