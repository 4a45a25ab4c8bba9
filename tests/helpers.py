"""Helpers for building test DataFrames and comparing results."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession

from starsift.operators import fanout, salting
from starsift.sources import scratch
from starsift.sources.tables import LINE_SCHEMA, write_table
from tests.odd_tables import TABLE_NAMES, arrow_table


@contextmanager
def setting(spark: SparkSession, key: str, value) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths on small tables: salting, hub handling, many blocks, no broadcast joins."""
    with (
        pytest.MonkeyPatch.context() as patch,
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        patch.setattr(salting, "ROWS_PER_SHARD", 12)
        patch.setattr(fanout, "MIN_HUB_SIDE", 2)
        patch.setattr(fanout, "MIN_HUB_SHARE", 0)
        yield


def make_df(spark: SparkSession, schema: str, data: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(list(data), schema), schema)


def make_lines_df(
    spark: SparkSession, lines: Iterable[str], file_name: str = "dump.json"
) -> DataFrame:
    return make_df(
        spark,
        LINE_SCHEMA,
        [(line_no, file_name, line) for line_no, line in enumerate(lines, start=1)],
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    inputs = make_df(spark, f"place bigint, value {data_type}", enumerate(values))
    return [
        result
        for _, result in rows(
            inputs.select("place", column_fn("value").alias("result"))
        )
    ]


def physical_plan(result: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        result.explain()
    return stdout.getvalue()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        zip(*(column.to_pylist() for column in _as_arrow(result).columns)),
        key=_sort_key,
    )


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual = rows(actual)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    result = _as_arrow(actual)
    expected = run_sql(data_dir, sql)
    assert list(zip(result.column_names, result.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert_same_rows(result, rows(expected))


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, f"{value:020.6f}" if isinstance(value, float) else value)
        for value in row
    ]


@contextmanager
def scratch_tables() -> Iterator[list[SimpleNamespace]]:
    """Record the ``path``, ``columns`` and physical ``plan`` of every scratch table written inside the block."""
    writes = []

    def record_write(df: DataFrame, path: str, *args) -> DataFrame:
        local_path = Path(urlparse(path).path)
        writes.append(
            SimpleNamespace(path=local_path, columns=df.columns, plan=physical_plan(df))
        )
        return write_table(df, path, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "write_table", record_write)
        yield writes


@contextmanager
def work_done(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Collect input, shuffle and output metrics for the block's Spark jobs. The metrics are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    stages = list(
        _recorded_stages(spark, {stage_id for job in jobs for stage_id in job.stageIds})
    )
    assert stages, "no stage of the block was recorded"
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.rows_written = sum(stage.outputRecords() for stage in stages)
    metrics.bytes_moved = sum(
        stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages
    )


def _recorded_stages(spark: SparkSession, stage_ids: Iterable[int]) -> Iterator:
    """Yield the last attempt of each stage that is still in the status store.

    Spark retains 1,000 stages and evicts skipped ones first, regardless of age. Skipped stages did no work,
    so they are safe to omit.
    """
    status_store = spark.sparkContext._jsc.sc().statusStore()
    for stage_id in stage_ids:
        try:
            yield status_store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise
