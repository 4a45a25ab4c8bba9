"""End-to-end tests for the CLI commands."""

import json
import shutil

import pytest

from starsift import cli, session
from starsift.jobs.refresh import read_category_ratings
from starsift.streaming.load import ReviewLoader
from tests.helpers import rows
from tests.small_dump import TRUNCATED_LINE


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments) -> dict:
        assert cli.main([str(argument) for argument in arguments]) == 0
        return json.loads(capsys.readouterr().out)

    yield run_command
    for key in session.SETTINGS:
        spark.conf.unset(key)


def test_report_commands(run, dump, tmp_path):
    output = tmp_path / "report.json"

    stats = run(
        "review-summary", dump.reviews, output, dump.stopwords, 2018, 1, 3, "--literal"
    )
    assert stats == {"reviews": {"parsed": 9, "blank": 1, "malformed": 1}}
    assert json.loads(output.read_text())["E"] == ["great", "pizza", ""]

    run("category-report", dump.reviews, dump.businesses, output, 1, "--rounded")
    assert json.loads(output.read_text()) == {"result": [["Bars", 4.3]]}

    run("partition-report", dump.reviews, output, "customized", 2, 3)
    assert json.loads(output.read_text()) == {
        "n_partitions": 2,
        "n_items": [6, 3],
        "result": [["xAx", 4]],
    }

    run("all-reports", dump.reviews, dump.businesses, dump.stopwords, tmp_path, 2018)
    assert json.loads((tmp_path / "summary.json").read_text())["A"] == 9


def test_load_and_merge_commands(run, dump, empty_dir, tmp_path):
    assert run("load-reviews", dump.reviews, tmp_path / "a") == {
        "loaded": 9,
        "quarantined": 1,
    }
    assert run("load-businesses", dump.businesses, tmp_path / "b") == {
        "loaded": 4,
        "quarantined": 1,
    }
    assert run("merge-businesses", empty_dir, dump.businesses, tmp_path / "c") == {
        "added": 5
    }
    assert run("merge-reviews", empty_dir, dump.reviews, tmp_path / "d") == {
        "inserted": 9
    }
    assert run("merge-reviews", empty_dir, dump.reviews, tmp_path / "d") == {
        "unchanged": 9
    }


def test_query_on_loaded_dumps_excludes_quarantined_rows(run, spark, dump, tmp_path):
    run("load-reviews", dump.reviews, tmp_path / "reviews.parquet")
    run("load-businesses", dump.businesses, tmp_path / "businesses.parquet")

    coverage = spark.read.parquet(
        run("query", "join_coverage", tmp_path, tmp_path / "coverage")["published"]
    )

    statuses = {
        "C": "uncategorized",
        "orphan": "unlisted",
        "unused": "unreviewed",
        "xAx": "ok",
        "yyBy": "ok",
    }
    assert dict(rows(coverage.select("business_id", "status"))) == statuses


def test_batch_job_commands(run, spark, dump, odd_dir, tmp_path):
    assert "2018" in run("backfill-summaries", odd_dir, tmp_path / "years")["years"]
    assert (
        spark.read.text(
            run("export-year", odd_dir, 2018, tmp_path / "export")["published"]
        ).count()
        > 0
    )

    run("refresh-ratings", odd_dir, dump.reviews, tmp_path / "ratings")
    assert read_category_ratings(spark, str(tmp_path / "ratings")).count() > 0

    balanced = spark.read.parquet(
        run("balance", odd_dir, 3, tmp_path / "layout")["published"]
    )
    review_count = spark.read.parquet(
        run("query", "review_count", odd_dir, tmp_path / "count")["published"]
    )
    assert rows(review_count) == [(balanced.count(),)]


def test_streaming_commands(run, spark, dump, odd_dir, tmp_path):
    for landing_dir, file in (
        ("lines", dump.reviews),
        ("reviews", f"{odd_dir}/reviews.parquet"),
    ):
        (tmp_path / landing_dir).mkdir()
        shutil.copy(file, tmp_path / landing_dir)

    assert run(
        "stream", "summary", odd_dir, tmp_path / "reviews", tmp_path / "summary"
    ) == {"batches": 1}
    for _ in range(2):
        assert run("stream-load", tmp_path / "lines", tmp_path / "loaded") == {
            "batches": 1
        }

    loader = ReviewLoader(spark, str(tmp_path / "loaded"))
    assert (loader.reviews().count(), rows(loader.quarantine().select("line"))) == (
        9,
        [(TRUNCATED_LINE,)],
    )


def test_listing_update_commands(run, odd_dir, tmp_path):
    for name in ("reviews", "business_updates"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{odd_dir}/{name}.parquet", tmp_path / name)
    reviews_dir = tmp_path / "reviews"
    updates_dir = tmp_path / "business_updates"

    assert "published" in run("attach-listings", odd_dir, tmp_path / "listed")
    assert "published" in run("merge-history", updates_dir, tmp_path / "history")
    assert run("stream-categories", reviews_dir, updates_dir, tmp_path / "ratings") == {
        "batches": 1
    }


@pytest.mark.usefixtures("run")
def test_invalid_input_exits_with_error_message(dump, tmp_path, capsys):
    assert cli.main(["load-reviews", dump.reviews, str(tmp_path), "--strict"]) == 1
    assert "line 11" in capsys.readouterr().err
    assert cli.main(["load-reviews", str(tmp_path / "missing"), str(tmp_path)]) == 1
    assert "does not exist" in capsys.readouterr().err


def test_list_prints_query_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert "The number of stored reviews." in capsys.readouterr().out
