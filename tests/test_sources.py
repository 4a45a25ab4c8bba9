"""Tests for file readers, versioned outputs and scratch table management."""

import gzip
import re
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starsift.jobs.export import export_year
from starsift.jobs.load import load_reviews
from starsift.sources import scratch
from starsift.sources.files import FileSystemClient
from starsift.sources.lines import read_lines, read_numbered_lines, read_stopwords
from starsift.sources.tables import Tables, ensure_min_parallelism
from starsift.sources.versions import ConcurrentWriteError, VersionedOutput
from starsift.streaming.change_log import AppendLog
from tests.helpers import make_lines_df, physical_plan, rows, scratch_tables
from tests.odd_tables import STOPWORDS


def test_lines_are_numbered_in_order_across_splits_and_files(spark, tmp_path, settings):
    settings("spark.sql.files.maxPartitionBytes", 200)
    settings("spark.sql.files.openCostInBytes", 1)
    lines = [f"line {number}" for number in range(150)]
    (tmp_path / "a.json").write_text("\n".join(lines[:3]))
    (tmp_path / "b.json").write_text("\r\n".join(lines[3:120]) + "\r\n")
    (tmp_path / "c.json.gz").write_bytes(gzip.compress("\n".join(lines[120:]).encode()))

    actual = rows(read_numbered_lines(spark, str(tmp_path)))

    assert [line for _, _, line in actual] == lines
    assert len({line_id for line_id, _, _ in actual}) == len(lines)
    assert rows(read_lines(spark, str(tmp_path))) == sorted(row[1:] for row in actual)


def test_stopwords_from_text_file_and_table_match(spark, tmp_path, odd_dir):
    (tmp_path / "stopwords").write_text("\n".join(STOPWORDS) + "\n", encoding="utf-8")
    from_table = rows(read_stopwords(spark, Tables(spark, odd_dir).path("stopwords")))
    assert (
        rows(read_stopwords(spark, str(tmp_path / "stopwords")))
        == from_table
        == sorted(zip(STOPWORDS))
    )


def test_single_row_group_is_repartitioned_even_if_file_has_many_splits(
    spark, sample_dir, settings
):
    settings("spark.sql.files.openCostInBytes", 1)
    n_nonempty_partitions = (
        ensure_min_parallelism(Tables(spark, sample_dir).reviews)
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert n_nonempty_partitions == spark.sparkContext.defaultParallelism


def test_only_published_versions_are_read(spark, tmp_path):
    def write_version(output: VersionedOutput, value: int, fail: bool = False) -> None:
        with output.publish() as version_dir:
            spark.range(value, value + 1).write.parquet(f"{version_dir}/table")
            if fail:
                raise InterruptedError

    assert rows(VersionedOutput(spark, str(tmp_path)).read("table", "id bigint")) == []
    write_version(VersionedOutput(spark, str(tmp_path)), 1)
    with pytest.raises(InterruptedError):
        write_version(VersionedOutput(spark, str(tmp_path)), 2, fail=True)
    stale_output = VersionedOutput(spark, str(tmp_path))
    write_version(VersionedOutput(spark, str(tmp_path)), 3)
    with pytest.raises(ConcurrentWriteError):
        write_version(stale_output, 4)

    output = VersionedOutput(spark, str(tmp_path))
    assert rows(output.read("table", "id bigint")) == [(3,)]
    assert rows(AppendLog("table", "id bigint").read(output)) == [(1,), (3,)]


def test_new_version_is_current_after_old_markers_are_deleted(spark, tmp_path):
    for _ in range(3):
        with VersionedOutput(spark, str(tmp_path)).publish():
            pass
    for marker in sorted(tmp_path.glob("_published/v*"))[:-1]:
        marker.unlink()

    with VersionedOutput(spark, str(tmp_path)).publish() as version_dir:
        pass

    assert VersionedOutput(spark, str(tmp_path)).current == version_dir


def test_write_text_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "precious").write_text("keep")

    with pytest.raises(IsADirectoryError):
        FileSystemClient(spark).write_text(str(tmp_path / "data"), "report")

    assert [path.name for path in tmp_path.rglob("*")] == ["data", "precious"]


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    scratch_df, metrics = scratch.materialize_and_measure(
        spark.range(5), total=F.sum("id")
    )

    assert metrics == {"total": 10}
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path)
        for file in scratch_df.inputFiles()
    )


def test_scratch_path_falls_back_to_warehouse_dir_only_if_shared(
    spark, monkeypatch, tmp_path
):
    conf = {"spark.sql.warehouse.dir": tmp_path.as_uri()}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default=None: conf.get(key)
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.scratch_path(spark).startswith(tmp_path.as_uri())

    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark)


def test_job_deletes_intermediate_scratch_tables_but_keeps_inputs_and_result(spark):
    @scratch.keeps_only_result
    def double_ids(df):
        return scratch.materialize(df).selectExpr("2 * id AS id")

    with scratch_tables() as written_tables:
        input_df = scratch.materialize(spark.range(3))
        result_df = scratch.keeps_only_result(
            lambda: double_ids(double_ids(input_df))
        )()

    assert rows(result_df) == [(0,), (4,), (8,)]
    assert [table.path.exists() for table in written_tables] == [
        True,
        False,
        False,
        False,
        True,
    ]


def test_release_ignores_non_scratch_tables(spark, odd_dir):
    stopwords = Tables(spark, odd_dir).stopwords
    scratch.release(stopwords)
    assert stopwords.count() == len(STOPWORDS)


def test_cached_dataframe_is_reused_and_unpersisted_on_error(spark):
    df = spark.range(3).selectExpr("id + 41 AS id")
    with pytest.raises(InterruptedError), scratch.cached(df):
        assert "InMemoryTableScan" in physical_plan(df.filter("id > 0"))
        raise InterruptedError
    assert "InMemoryTableScan" not in physical_plan(df.filter("id > 0"))


def test_reads_current_version_of_each_matched_export(spark, odd_dir, tmp_path):
    reviews = Tables(spark, odd_dir).reviews
    for year, name in ((2019, "a"), (2017, "a"), (2018, "b")):
        export_year(reviews, year, f"{tmp_path}/{name}")
    (tmp_path / "loose file.json").write_text("{}\n")
    n_exported = reviews.filter("left(date, 4) IN ('2017', '2018')").count()

    for paths, n_unversioned in {
        "*": 1,
        "": 1,
        "{a,b}": 0,
        f"a,{tmp_path}/b": 0,
    }.items():
        assert (
            read_lines(spark, f"{tmp_path}/{paths}").count()
            == n_exported + n_unversioned
        )
    with pytest.raises(FileNotFoundError, match="missing"):
        read_lines(spark, f"{tmp_path}/a,{tmp_path}/missing-*")


@pytest.mark.parametrize("folders", ["day", "file_name"])
def test_lines_table_format_is_detected_from_data_files(spark, tmp_path, folders):
    lines = make_lines_df(spark, ["a", "b", "c"])
    lines.withColumn("day", F.col("line_id") % 2).write.partitionBy(folders).parquet(
        f"{tmp_path}/lines"
    )

    assert rows(read_numbered_lines(spark, f"{tmp_path}/lines")) == rows(lines)
    assert rows(read_lines(spark, f"{tmp_path}/lines/*/part-*").select("line")) == [
        ("a",),
        ("b",),
        ("c",),
    ]
    (tmp_path / "more.json").write_text("d")
    assert read_lines(spark, f"{tmp_path}/lines,{tmp_path}/more.json").count() == 4
    with pytest.raises(ValueError, match="both Parquet and text"):
        read_lines(spark, str(tmp_path))


def test_year_filter_prunes_partitions_of_loaded_table(spark, dump, tmp_path):
    load_reviews(
        read_numbered_lines(spark, dump.reviews), f"{tmp_path}/reviews.parquet"
    )
    reviews = Tables(spark, str(tmp_path)).reviews_of_year(2018)

    assert reviews.count() == 5
    assert re.search(
        r"PartitionFilters: \[[^]]*review_year#\d+ <=> 2018", physical_plan(reviews)
    )
