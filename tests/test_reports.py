"""Test the three reports end to end, from text input to JSON output, against hand-computed results."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starsift.jobs.all_reports import publish_all_reports
from starsift.jobs.category_report import ROUNDED, write_category_report
from starsift.jobs.partition_report import partition_reviews, write_partition_report
from starsift.jobs.review_summary import LITERAL, write_review_summary
from starsift.plans import sql_terms as sql
from starsift.sources.files import FileSystemClient
from starsift.sources.lines import read_lines
from starsift.sources.records import (
    LineCounts,
    MalformedInputError,
    is_parsed,
    parse_reviews,
)
from tests.helpers import rows, run_sql, scratch_tables
from tests.small_dump import REVIEWS

REVIEW_LINE_COUNTS = LineCounts(parsed=9, blank=1, malformed=1)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "reports" / "report.json")


def read_json_report(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def test_review_summary(spark, dump, output):
    report = write_review_summary(
        spark, dump.reviews, output, dump.stopwords, 2018, 3, 6
    )

    assert report.lines == {"reviews": REVIEW_LINE_COUNTS}
    assert read_json_report(output) == {
        "A": 9,
        "B": 5,
        "C": 5,
        "D": [["u1", 3], ["u10", 2], ["u2", 2]],
        "E": ["great", "pizza", "café", "pasta", "don", "open"],
    }


def test_literal_summary_counts_empty_tokens_and_keeps_padded_stopwords(
    spark, dump, output
):
    write_review_summary(
        spark, dump.reviews, output, dump.stopwords, "2018", 3, 6, rules=LITERAL
    )
    assert read_json_report(output)["E"] == [
        "great",
        "pizza",
        "",
        "café",
        "pasta",
        "and",
    ]


def test_review_summary_overwrites_existing_output(spark, dump, output):
    write_review_summary(spark, dump.reviews, output, dump.stopwords, 2018, 100, 100)
    assert len(read_json_report(output)["D"]) == 5

    write_review_summary(spark, dump.reviews, output, dump.stopwords, 1999, 0, 0)
    assert read_json_report(output) == {"A": 9, "B": 0, "C": 5, "D": [], "E": []}


def test_category_report_ranks_before_rounding(spark, dump, output):
    report = write_category_report(spark, dump.reviews, dump.businesses, output, 10)

    assert read_json_report(output) == {
        "result": [["", 4.3], ["Cafes", 4.3], ["Pizza", 4.3], ["Bars", 4.2]]
    }
    assert report.lines == {
        "reviews": REVIEW_LINE_COUNTS,
        "businesses": LineCounts(parsed=4, blank=1, malformed=1),
    }


def test_rounded_category_report_ranks_after_rounding(spark, dump, output):
    write_category_report(
        spark, dump.reviews, dump.businesses, output, 2, rules=ROUNDED
    )
    assert read_json_report(output) == {"result": [["Bars", 4.3], ["Cafes", 4.3]]}


def test_customized_partition_report_threshold_is_exclusive(spark, dump, output):
    profile = write_partition_report(spark, dump.reviews, output, "customized", 4, 3)

    assert read_json_report(output) == {
        "n_partitions": 4,
        "n_items": [4, 0, 2, 3],
        "result": [["xAx", 4]],
    }
    assert (profile.lines, profile.lines.skipped) == (REVIEW_LINE_COUNTS, 2)
    profile.write(output, threshold=4)
    assert read_json_report(output)["result"] == []


@pytest.mark.parametrize("ids", [[], [None], [None, None, "a"], ["a", "b", None]])
def test_each_business_is_listed_once_regardless_of_most_frequent_key(
    spark, tmp_path, output, ids
):
    # Add enough malformed lines to outnumber the reviews of any single business.
    lines = [
        *(json.dumps({"business_id": business_id}) for business_id in ids),
        *["broken"] * 3,
    ]
    (tmp_path / "reviews").write_text("\n".join(lines))

    write_partition_report(
        spark, str(tmp_path / "reviews"), output, "customized", 400, 0
    )

    report = read_json_report(output)
    partition_sizes = Counter(
        {None: 0, "a": 304, "b": 308}[business_id] for business_id in ids
    )
    assert report["n_items"] == [
        partition_sizes[partition_id] for partition_id in range(400)
    ]
    assert Counter(map(tuple, report["result"])) == Counter(Counter(ids).items())


def test_reviews_are_written_to_correct_partition_directory(spark, dump):
    partitioned_df = partition_reviews(
        parse_reviews(read_lines(spark, dump.reviews)).filter(is_parsed()), 4
    )
    partition_ids_df = partitioned_df.select(
        "business_id", F.regexp_extract(F.input_file_name(), r"/partition_id=(\d)/", 1)
    )
    assert Counter(rows(partition_ids_df)) == {
        ("xAx", "0"): 4,
        ("C", "2"): 1,
        ("orphan", "2"): 1,
        ("yyBy", "3"): 3,
    }


def test_native_filesystem_concat_avoids_copy_through_driver(
    spark, tmp_path, monkeypatch
):
    concat_session = spark.newSession()
    concat_session.conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    concat_session.conf.set("fs.file.impl.disable.cache", "true")
    for name, text in {
        "head": "[",
        "part-10": ",2",
        "part-9": "1",
        "part-8": "",
        "tail": "]",
    }.items():
        (tmp_path / name).write_text(text)
    monkeypatch.delattr(FileSystemClient, "_replacing")

    FileSystemClient(concat_session).concatenate(
        f"{tmp_path}/out/list.json", str(tmp_path), ["head", "part-*", "tail"]
    )

    assert read_json_report(f"{tmp_path}/out/list.json") == [1, 2]


def test_all_reports_parse_input_once_and_clean_up_scratch_table(spark, dump, tmp_path):
    duplicate_paths = f"{dump.reviews},{dump.reviews[:-1]}*"
    limits = {
        "top_users": 1,
        "top_words": 2,
        "top_categories": 2,
        "n_partitions": 4,
        "threshold": 6,
    }

    with scratch_tables() as tables:
        reports = publish_all_reports(
            spark,
            duplicate_paths,
            dump.businesses,
            dump.stopwords,
            str(tmp_path),
            year=2018,
            **limits,
        )

    assert read_json_report(f"{tmp_path}/summary.json") == {
        "A": 18,
        "B": 10,
        "C": 5,
        "D": [["u1", 6]],
        "E": ["great", "pizza"],
    }
    assert read_json_report(f"{tmp_path}/categories.json") == {
        "result": [["", 4.3], ["Cafes", 4.3]]
    }
    partitions = read_json_report(f"{tmp_path}/partitions.json")
    assert partitions == {
        "n_partitions": 4,
        "n_items": [8, 0, 4, 6],
        "result": [["xAx", 8]],
    }
    assert reports.categories.lines["reviews"] == LineCounts(
        parsed=18, blank=2, malformed=2
    )
    businesses_table, reviews_table = (
        table for table in tables if "from_json" in table.plan
    )
    assert (
        "categories" in businesses_table.columns
        and "text" in reviews_table.columns
        and not reviews_table.path.exists()
    )


def test_persisted_layout_stores_every_review_in_correct_partition(
    spark, dump, output, tmp_path
):
    layout_dir = tmp_path / "layout"
    write_partition_report(
        spark, dump.reviews, output, "customized", 4, 3, layout_path=str(layout_dir)
    )

    assert read_json_report(output)["n_items"] == [4, 0, 2, 3]
    stored_rows = rows(read_lines(spark, str(layout_dir)))
    assert sorted(line for _, line in stored_rows) == sorted(map(json.dumps, REVIEWS))
    assert {
        json.loads(line)["business_id"]
        for file, line in stored_rows
        if "partition_id=2" in file
    } == {"C", "orphan"}


@pytest.mark.usefixtures("as_if_large")
def test_default_partition_report_matches_input_splits(
    spark, tmp_path, output, settings
):
    settings("spark.sql.files.maxPartitionBytes", 100)
    ids = [None, "", 'q"\n', "é", *(f"b{number % 8}" for number in range(16))]
    # Each line is 40 bytes except the last, which is 240. A split reads lines whose start offset is in (start, end].
    lines = [json.dumps({"business_id": business_id}).ljust(39) for business_id in ids]
    (tmp_path / "reviews").write_text("\n".join(lines) + " " * 201)

    write_partition_report(spark, str(tmp_path / "reviews"), output, "default", 30, 0)

    report = read_json_report(output)
    assert (report["n_partitions"], report["n_items"]) == (
        10,
        [3, 3, 2, 3, 2, 3, 2, 2, 0, 0],
    )
    assert Counter(map(tuple, report["result"])) == Counter(Counter(ids).items())


@pytest.mark.query("partition_report_default")
def test_default_partition_query_accounts_for_every_review(data_dir, result):
    counts = rows(
        run_sql(
            data_dir,
            f"SELECT business_id, count(*) FROM {sql.DUMP_REVIEWS} GROUP BY ALL",
        )
    )

    actual = rows(result)

    for threshold in (10, 1000):
        (_, section, _, n_reviews, n_partitions, n_items), *above_threshold = [
            row for row in actual if row[0] == threshold
        ]
        assert (section, len(n_items)) == ("layout", n_partitions)
        assert n_reviews == sum(n_items) == sum(n for _, n in counts)
        assert [row[1:] for row in above_threshold] == [
            ("result", business_id, n, None, None)
            for business_id, n in counts
            if n > threshold
        ]


def test_strict_mode_fails_and_writes_nothing(spark, dump, output):
    with pytest.raises(MalformedInputError):
        write_review_summary(
            spark, dump.reviews, output, dump.stopwords, 2018, 1, 1, strict=True
        )
    with pytest.raises(MalformedInputError):
        write_category_report(
            spark, dump.reviews, dump.businesses, output, 1, strict=True
        )
    with pytest.raises(MalformedInputError):
        write_partition_report(
            spark,
            dump.reviews,
            output,
            "customized",
            2,
            1,
            strict=True,
            layout_path=f"{output}.d",
        )
    with pytest.raises(MalformedInputError):
        publish_all_reports(
            spark,
            dump.reviews,
            dump.businesses,
            dump.stopwords,
            output,
            year=2018,
            strict=True,
        )

    assert not Path(output).parent.exists()


def test_strict_mode_accepts_blank_lines(spark, tmp_path, output):
    (tmp_path / "reviews").write_text("\n{}\n \n")
    write_partition_report(
        spark, str(tmp_path / "reviews"), output, "customized", 2, 0, strict=True
    )
    assert read_json_report(output) == {
        "n_partitions": 2,
        "n_items": [1, 0],
        "result": [[None, 1]],
    }


@pytest.mark.parametrize(("layout", "n_partitions"), [("custom", 4), ("customized", 0)])
def test_partition_report_rejects_invalid_layout_or_partition_count(
    spark, dump, output, layout, n_partitions
):
    with pytest.raises(ValueError):
        write_partition_report(spark, dump.reviews, output, layout, n_partitions, 1)
