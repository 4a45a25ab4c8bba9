"""Materialize, cache and clean up intermediate results shared between the steps of a job."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starsift.sources.files import FileSystemClient
from starsift.sources.tables import write_table

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tracks the directories created by materialize(). Only tracked directories are ever deleted.
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_job_scratch_tables: ContextVar[list[DataFrame]] = ContextVar(
    "scratch tables of the running job"
)


def scratch_path(spark: SparkSession, label: str = "table") -> str:
    """A fresh path in this application's own folder under ``spark.checkpoint.dir``, or else under the warehouse.

    That folder is removed when the application ends, so anything worth keeping belongs elsewhere.
    """
    return f"{_create_application_folder(spark, _shared_folder(spark))}/{label}-{uuid4().hex}"


def materialize(frame: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a scratch table, partitioned by the columns in ``folders``, and read it back.

    This truncates the lineage, keeps generated IDs stable, survives executor loss and gives Catalyst
    accurate size statistics for choosing a join strategy.
    """
    path = scratch_path(frame.sparkSession)
    materialized_df = write_table(frame, path, folders)
    _scratch_paths[materialized_df] = path
    _job_scratch_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_and_measure(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect aggregate metrics during the write.

    The metrics are observed in the write stage, where Spark does not double-count retried tasks.
    """
    observation = Observation()
    df = materialize(
        frame.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return df, observation.get


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. DataFrames that are not scratch tables are ignored."""
    for df in dfs:
        if path := _scratch_paths.pop(df, None):
            FileSystemClient(df.sparkSession).remove(path)


def keeps_only_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to materialize its result and then delete all other scratch tables it created."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        scratch_tables: list[DataFrame] = []
        caller_scratch_tables = _job_scratch_tables.get([])
        token = _job_scratch_tables.set(scratch_tables)
        try:
            result_df = job(*args, **kwargs)
            if result_df not in scratch_tables:
                result_df = materialize(result_df)
            scratch_tables.remove(result_df)
            caller_scratch_tables.append(result_df)
            return result_df
        finally:
            _job_scratch_tables.reset(token)
            release(*scratch_tables)

    return wrapper


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed.

    Small shuffle partitions are not coalesced when cached, so prefer :func:`materialize` for aggregates.
    """
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if (
        warehouse_dir.startswith("file:")
        and spark.sparkContext.master.partition("[")[0] != "local"
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return warehouse_dir


@cache
def _create_application_folder(spark: SparkSession, shared_folder: str) -> str:
    return FileSystemClient(spark).make_temporary_folder(shared_folder)
